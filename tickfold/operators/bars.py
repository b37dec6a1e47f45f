"""Resample ticks to OHLCV bars, for both batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    lit,
    size,
    struct,
    try_divide,
    when,
    window,
)

from tickfold.functions.counting import id_bucket
from tickfold.operators.windows import TickLayout, first_last_aggregates
from tickfold.schemas import SIDES


def aggregate_minute_bars(ticks_df: DataFrame, layout: TickLayout) -> DataFrame:
    """Aggregate ticks, which may contain duplicates, into one OHLCV bar per symbol and minute.

    Only positive volumes are counted. `weighted_close` is the volume-weighted average close.
    """
    tick_id = col(layout.id)
    volume = col("volume")
    positive_volume = when(volume > 0, volume).otherwise(0.0).alias("volume")
    # Deduplicate to avoid inflating the sums. As in `counting`, the id bucket bounds the set size.
    distinct_trades = collect_set(struct(tick_id, "close", positive_volume))

    def sum_over_trades(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            distinct_trades, lit(0.0), lambda acc, trade: acc + value_fn(trade)
        )

    high_low_aggs = F.max("high").alias("high"), F.min("low").alias("low")
    partial_bars_df = ticks_df.groupBy(
        "symbol", window("ts", "1 minute"), id_bucket(layout.id)
    ).agg(
        *first_last_aggregates(layout.carrying(*SIDES).pack()),
        *high_low_aggs,
        size(distinct_trades).alias("n_ticks"),
        sum_over_trades(lambda trade: trade["volume"]).alias("volume"),
        sum_over_trades(lambda trade: trade["volume"] * trade["close"]).alias(
            "turnover"
        ),
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("n_ticks", "volume", "turnover"))
    bars_df = partial_bars_df.groupBy("symbol", "window").agg(
        *first_last_aggregates("first", "last"), *high_low_aggs, *sum_aggs
    )
    return bars_df.select(
        "symbol",
        col("window.start").alias("minute_start"),
        "n_ticks",
        "first.open",
        "high",
        "low",
        "last.close",
        volume,
        try_divide("turnover", volume).alias("weighted_close"),
    )
