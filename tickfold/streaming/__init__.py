"""Structured Streaming jobs. Each `start_*` function returns the running queries of one job."""
