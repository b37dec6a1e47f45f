"""Sinks and stored tables. Writes are append-only; files are never overwritten or deleted."""
