"""DataFrame helpers for controlling expression evaluation, parallelism and data skipping."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add `columns` so that each is evaluated once per row.

    After a plain `withColumns`, Spark inlines an expression into every downstream filter that uses
    it, which would parse the same text repeatedly. A generator acts as a barrier to this inlining.
    """
    record = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(record)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_from_min_bound(
    stored_df: DataFrame, column: str, bounds_df: DataFrame, bound_col: str
) -> DataFrame:
    """Keep rows where `column` is at least the minimum `bound_col`. The scan skips older row groups."""
    return stored_df.filter(col(column) >= bounds_df.agg(F.min(bound_col)).scalar())
