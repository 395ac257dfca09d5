"""Near-duplicate document detection using fast similarity sketches, LSH banding and exact verification."""
