"""Queries over the tick archive, with reference SQL."""
