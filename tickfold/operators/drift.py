"""Measure distribution drift between new window returns and the history they are appended to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, sqrt, try_divide, when

from tickfold.operators.ordering import ROWS_PER_RANGE, with_running_totals
from tickfold.storage.files import materialize

# Maps each sample name to the `origin` value of its rows.
_SAMPLE_ORIGINS = {"old": "history", "new": "window"}


def history_drift(
    extended_df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Compare the old and new close returns of each symbol in an extended history.

    Symbols with fewer than two returns in either sample are dropped. `max_share_gap` is the exact
    two-sample Kolmogorov-Smirnov distance. The input is scanned once to build a frequency table,
    from which all statistics are derived.
    """
    close_return = col("close_return")
    counts = (
        count_if(col("origin") == origin).alias(sample)
        for sample, origin in _SAMPLE_ORIGINS.items()
    )
    frequencies_df = (
        extended_df.filter(close_return.isNotNull())
        .groupBy("symbol", close_return)
        .agg(*counts)
    )
    sum_cols = {
        f"{sample}_sum": col(sample) * close_return for sample in _SAMPLE_ORIGINS
    }
    weighted_df = materialize(frequencies_df, "frequencies").withColumns(sum_cols)
    cumulative_df = with_running_totals(
        weighted_df,
        "symbol",
        ["close_return"],
        [*_SAMPLE_ORIGINS, *sum_cols],
        rows_per_range,
    )
    drift_df = cumulative_df.groupBy("symbol").agg(
        *(F.sum(sample).alias(f"n_{sample}") for sample in _SAMPLE_ORIGINS),
        F.max(_mean("new") - _mean("old")).alias("mean_shift"),
        try_divide(_std("new"), _std("old")).alias("std_ratio"),
        F.max(F.abs(_empirical_cdf("old") - _empirical_cdf("new"))).alias(
            "max_share_gap"
        ),
    )
    return drift_df.filter(least("n_old", "n_new") >= 2)


def _mean(sample: str) -> Column:
    return try_divide(f"total_{sample}_sum", f"total_{sample}")


def _empirical_cdf(sample: str) -> Column:
    return try_divide(f"running_{sample}", f"total_{sample}")


def _std(sample: str) -> Column:
    """Aggregate to the sample standard deviation, exactly 0 if there is only one distinct value."""
    sum_of_squares = F.sum(col(sample) * (col("close_return") - _mean(sample)) ** 2)
    has_variance = count_if(col(sample) > 0) > 1
    return when(
        has_variance, sqrt(try_divide(sum_of_squares, F.sum(sample) - 1))
    ).otherwise(0.0)
