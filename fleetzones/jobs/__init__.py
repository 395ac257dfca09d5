"""Batch jobs that write, repair and apply retention to stored tables."""
