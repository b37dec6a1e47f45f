"""Batch queries over the queue messages, and their reference SQL."""
