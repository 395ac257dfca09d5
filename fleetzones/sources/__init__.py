"""Readers and writers: input tables, the position topic, result tables and SQL databases."""
