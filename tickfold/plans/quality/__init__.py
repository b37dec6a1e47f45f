"""Data quality checks across rows and tables."""
