"""Queries over the daily returns, with reference SQL."""
