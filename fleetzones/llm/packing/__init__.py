"""Pack lexically similar documents together into training sequences."""
