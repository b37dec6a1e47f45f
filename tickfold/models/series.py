"""Helpers for distributing the daily series from `daily.get_close_returns` across Spark tasks."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct, unix_date

from tickfold.operators.frames import get_shuffle_partitions

# Minimum number of daily returns for a symbol's statistics to be meaningful.
MIN_DAYS = 30


def repartition_by_symbol(returns_df: DataFrame) -> DataFrame:
    """Repartition by symbol with an explicit partition count.

    Spark would otherwise coalesce these partitions, which are small but compute-heavy.
    """
    spark = returns_df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return returns_df.repartition(num_partitions, "symbol")


def filter_eligible_series(returns_df: DataFrame, min_days: int) -> DataFrame:
    """Keep the rows of symbols that have at least `min_days` returns, not all equal."""
    symbol_window = Window.partitionBy("symbol")
    has_variance = F.min("close_return").over(symbol_window) < F.max(
        "close_return"
    ).over(symbol_window)
    is_eligible = has_variance & (count("*").over(symbol_window) >= min_days)
    flagged_df = repartition_by_symbol(returns_df).withColumn("qualifies", is_eligible)
    return flagged_df.where("qualifies").drop("qualifies")


def pack_series(returns_df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each symbol into one row with arrays `days` (epoch days, ascending) and `returns`.

    With `group_cols`, a symbol has one such row for each combination of values in those columns.
    """
    daily_return = struct(unix_date("trade_date").alias("day"), "close_return")
    series = sort_array(collect_list(daily_return))
    return returns_df.groupBy("symbol", *group_cols).agg(
        series["day"].alias("days"), series["close_return"].alias("returns")
    )


def fit_per_symbol(
    returns_df: DataFrame,
    fit_fn: Callable[[str, np.ndarray], Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Apply `fit_fn` to each symbol's date-ordered returns, giving one row of `schema` columns."""

    def fit_series(symbol_pdf: pd.DataFrame) -> pd.DataFrame:
        symbol = symbol_pdf["symbol"].iloc[0]
        returns = symbol_pdf.sort_values("trade_date")["close_return"].to_numpy()
        return pd.DataFrame([{"symbol": symbol, **fit_fn(symbol, returns)}])

    return returns_df.groupBy("symbol").applyInPandas(
        fit_series, f"symbol string, {schema}"
    )


def to_dense_matrix(
    series_pdf: pd.DataFrame, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Convert packed series to matrix rows, with one column per day of the sorted `calendar`."""
    matrix = np.full((len(series_pdf), len(calendar)), fill_value)
    row_indices = np.repeat(np.arange(len(series_pdf)), series_pdf["days"].map(len))
    col_indices = np.searchsorted(calendar, np.concatenate(series_pdf["days"].tolist()))
    matrix[row_indices, col_indices] = np.concatenate(series_pdf["returns"].tolist())
    return matrix
