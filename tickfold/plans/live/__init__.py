"""Streaming queries, with reference SQL for their final results."""
