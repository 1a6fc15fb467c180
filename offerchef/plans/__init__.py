"""Batch jobs: the daily pipeline, its individual steps, and rerun and repair jobs."""
