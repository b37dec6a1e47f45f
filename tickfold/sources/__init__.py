"""Data sources: Parquet tables, CSV history directories, live queues and replays."""
