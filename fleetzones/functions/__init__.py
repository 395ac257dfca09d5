"""Column expressions for distances, UTC timestamps and IDs."""
