"""Statistical and machine learning queries, with reference SQL for those with an exact result."""
