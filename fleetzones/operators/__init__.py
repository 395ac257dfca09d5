"""Reusable DataFrame operators shared by the batch jobs, streaming jobs and analytics."""
