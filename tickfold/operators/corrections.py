"""Measure the impact of late-arriving ticks on the streaming windows and compute corrections.

The functions take the output of `messages.filter_valid_ticks`, with or without redeliveries, and
ignore ticks that were published before their event time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tickfold.operators.messages import (
    LIVE_TICK_LAYOUT,
    MAX_DELAY_SECONDS,
    delay_seconds,
    arrival_status,
)
from tickfold.operators.windows import (
    DEFAULT_WINDOW,
    MIN_TICKS,
    SlidingWindow,
    first_last_aggregates,
    first_to_last_return,
    aggregate_panes,
    aggregate_windows,
    return_columns,
    window_columns,
)


def compute_complete_returns(
    ticks_df: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the returns of every window, including late-arriving ticks."""
    windows_df = aggregate_windows(
        ticks_df.filter(delay_seconds() >= 0), LIVE_TICK_LAYOUT, window
    )
    multi_tick_windows_df = windows_df.filter(LIVE_TICK_LAYOUT.ends_differ())
    return multi_tick_windows_df.select("symbol", *window_columns(), *return_columns())


def compute_late_tick_corrections(
    ticks_df: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Recompute the returns of every window that contains a late tick.

    `action` is 'update' if the on-time ticks alone produced a return, and 'insert' otherwise. For
    updates, `old_close_return` holds the close return of the on-time ticks.
    """
    arrival = col("arrival")
    n_ticks = col("n_ticks")
    n_late = col("n_late")
    is_on_time = arrival == "timely"
    eligible_df = ticks_df.withColumn(
        "arrival", arrival_status(max_delay_seconds)
    ).filter(arrival != "early")
    windows_df = (
        aggregate_panes(eligible_df, LIVE_TICK_LAYOUT, window, ["arrival"])
        .groupBy("symbol", window.over_windows())
        .agg(
            *first_last_aggregates("first", "last"),
            F.min(when(is_on_time, col("first"))).alias("first_timely"),
            F.max(when(is_on_time, col("last"))).alias("last_timely"),
            F.sum(n_ticks).alias("n_ticks"),
            F.sum(when(is_on_time, 0).otherwise(n_ticks)).alias("n_late"),
        )
    )
    was_published = n_ticks - n_late >= MIN_TICKS
    old_close_return = first_to_last_return("close", "first_timely", "last_timely")
    return windows_df.filter((n_ticks >= MIN_TICKS) & (n_late > 0)).select(
        "symbol",
        col("window.end").alias("window_end"),
        when(was_published, "update").otherwise("insert").alias("action"),
        n_ticks,
        n_late,
        *return_columns(),
        when(was_published, old_close_return).alias("old_close_return"),
    )


def evaluate_allowed_delays(
    ticks_df: DataFrame,
    delays: Sequence[int] = (5, 10, MAX_DELAY_SECONDS, 60, 300, 900, 3600),
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the window returns the stream would get wrong or miss, per allowed delay in seconds.

    A longer delay completes more windows but adds that much latency to every streaming result.
    """
    has_return = F.min("message_id") < F.max("message_id")
    windows_df = (
        ticks_df.filter(delay_seconds() >= 0)
        .groupBy(window.over("ts"), "symbol")
        .agg(has_return.alias("has_return"), F.max(delay_seconds()).alias("longest"))
        .filter("has_return")
    )
    allowed_delay = explode(lit(list(delays))).alias("max_delay_seconds")
    n_incomplete = count_if(col("longest") > col("max_delay_seconds"))
    return (
        windows_df.select("longest", allowed_delay)
        .groupBy("max_delay_seconds")
        .agg(
            count("*").alias("n_windows"),
            n_incomplete.alias("n_incomplete"),
            (n_incomplete / count("*")).alias("incomplete_share"),
        )
    )
