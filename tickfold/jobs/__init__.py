"""Batch jobs that maintain stored tables. Every job is safe to rerun after a failure."""
