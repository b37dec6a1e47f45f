"""Queries over the CSV history, with reference SQL."""
