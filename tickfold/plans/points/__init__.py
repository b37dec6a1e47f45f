"""Queries over the time-series store, and their reference SQL."""
