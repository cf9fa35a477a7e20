"""Batch jobs that persist their results."""
