"""Diagnostics for whether window returns are independent and identically distributed (i.i.d.).

The running statistics and the alerts assume that they are. Both functions take window returns, one
row per `symbol` and `window_end`, and skip rows with a null close return.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    pmod,
    signum,
    try_divide,
    unix_seconds,
    when,
)

from tickfold.functions.clock import DAY, MINUTE, floor_time
from tickfold.functions.moments import Moments
from tickfold.operators.windows import DEFAULT_WINDOW


def compute_autocorrelation(
    returns_df: DataFrame, lag_seconds: int = DEFAULT_WINDOW.slide
) -> DataFrame:
    """Compute the autocorrelation of each symbol's close returns at a lag of `lag_seconds`.

    Overlapping windows share price moves, so the effective sample size is smaller than the reported
    count. `correlation` is the Pearson coefficient and is null if either side is constant.
    `same_sign_share` is robust to outliers and only covers pairs where both returns are non-zero.
    """
    end_seconds = unix_seconds("window_end")
    earlier = col("earlier")
    later = col("later")
    non_null_df = returns_df.filter(col("close_return").isNotNull())
    # Explode each return into its two pairs and group by timestamp to avoid sorting the series.
    exploded_df = non_null_df.withColumn(
        "pair_end", explode(array(end_seconds, end_seconds + lag_seconds))
    )
    pairs_df = exploded_df.groupBy("pair_end", "symbol").agg(
        F.max(when(end_seconds < col("pair_end"), col("close_return"))).alias(
            "earlier"
        ),
        F.max(when(end_seconds == col("pair_end"), col("close_return"))).alias("later"),
    )
    std_product = Moments.of_group(earlier).std * Moments.of_group(later).std
    sign_product = signum(earlier) * signum(later)
    same_sign_share = try_divide(
        count_if(sign_product > 0), count_if(sign_product != 0)
    )
    return (
        pairs_df.dropna()
        .groupBy("symbol")
        .agg(
            count("*").alias("n_pairs"),
            try_divide(covar_samp(earlier, later), std_product).alias("correlation"),
            same_sign_share.alias("same_sign_share"),
        )
    )


def compute_intraday_profile(returns_df: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Compute the mean absolute close return per symbol and time-of-day slot of `window_end`.

    Each slot starts at `minute_of_day` (UTC). `relative_size` is the ratio of the slot's mean to
    the symbol's all-day mean; where it is well above 1, a fixed alert threshold fires too often.
    """
    slot_start = unix_seconds(floor_time(col("window_end"), slot_minutes * MINUTE))
    minute_of_day = (pmod(slot_start, DAY) / MINUTE).cast("int").alias("minute_of_day")
    slots_df = (
        returns_df.filter(col("close_return").isNotNull())
        .groupBy("symbol", minute_of_day)
        .agg(
            count("*").alias("n_returns"), avg(F.abs("close_return")).alias("avg_size")
        )
    )
    # Each window partition has at most 1440 rows, one per minute of the day.
    symbol_window = Window.partitionBy("symbol")
    n_returns = col("n_returns")
    slot_avg = col("avg_size")
    overall_avg = F.sum(n_returns * slot_avg).over(symbol_window) / F.sum(
        n_returns
    ).over(symbol_window)
    return slots_df.withColumn("relative_size", try_divide(slot_avg, overall_avg))
