"""Near-duplicate detection for embeddings using spherical-cap filters and exact verification."""
