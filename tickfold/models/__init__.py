"""Statistical estimators and trained models of returns.

Spark cleans, partitions and shuffles the data. Algorithms that are sequential or need dense linear
algebra run in NumPy inside a task, on one symbol's daily series or on a bounded block of series.
Each series is deduplicated to one value per trading day, even if the day was loaded repeatedly.
"""
