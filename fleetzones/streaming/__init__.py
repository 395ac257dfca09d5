"""Structured Streaming jobs. Each `start_` function returns the queries that it started."""
