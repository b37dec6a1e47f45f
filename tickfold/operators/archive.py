"""Returns, bars and data quality checks over archived ticks.

Every function takes the raw archive, including duplicates and invalid rows. None of them adds a
shuffle just to deduplicate: duplicates are removed in the shuffle that groups or sorts the ticks.
"""

from collections.abc import Sequence
from functools import reduce
from math import gcd
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from tickfold.functions.clock import MINUTE, floor_time, utc_date
from tickfold.functions.moments import Moments, count_columns, metric_columns
from tickfold.functions.numbers import finite_or_null, is_finite, simple_return
from tickfold.functions.quantiles import approx_percentiles, explode_percentiles
from tickfold.operators.bars import aggregate_minute_bars
from tickfold.operators.ordering import pair_consecutive_rows
from tickfold.operators.windows import (
    DEFAULT_WINDOW,
    SlidingWindow,
    TickLayout,
    first_last_aggregates,
    first_to_last_return,
    aggregate_windows,
    return_columns,
    window_columns,
)
from tickfold.schemas import PRICES, SIDES

ARCHIVE_ORDER = ("ts", "tick_id")
_TICK_LAYOUT = TickLayout(ARCHIVE_ORDER)

HORIZONS = (
    DEFAULT_WINDOW,
    SlidingWindow(60, 40),
    SlidingWindow(300, 200),
    SlidingWindow(900, 600),
)


def _is_complete() -> Column:
    not_null_checks = [col("symbol").isNotNull(), col("ts").isNotNull()]
    finite_checks = [col(price).isNotNull() & is_finite(col(price)) for price in PRICES]
    return reduce(and_, not_null_checks + finite_checks)


def filter_complete_ticks(archive_df: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a timestamp and four finite prices. Does not deduplicate."""
    return archive_df.filter(_is_complete()).withColumn(
        "volume", finite_or_null(col("volume"))
    )


def window_returns(
    archive_df: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    count_ticks: bool = False,
) -> DataFrame:
    """Compute one return record per symbol and window that contains at least two ticks.

    `count_ticks` adds the tick count as `n_ticks`; see `windows.aggregate_windows`.
    """
    windows_df = aggregate_windows(
        filter_complete_ticks(archive_df), _TICK_LAYOUT, window, count_ticks
    )
    return windows_df.filter(_TICK_LAYOUT.ends_differ()).select(
        "symbol",
        col("window.start").alias("window_start"),
        *window_columns(count_ticks),
        *return_columns(),
        col("last.tick_id").alias("last_tick_id"),
    )


def compute_horizon_metrics(
    archive_df: DataFrame, horizons: Sequence[SlidingWindow] = HORIZONS
) -> DataFrame:
    """Compute close return statistics per symbol and window length in a single scan."""
    if len({horizon.length for horizon in horizons}) < len(horizons):
        raise ValueError("horizons are reported by their length, which must differ")
    pane_start = floor_time(col("ts"), gcd(*(horizon.pane for horizon in horizons)))
    panes_df = (
        filter_complete_ticks(archive_df)
        .groupBy(unix_seconds(pane_start).alias("second"), "symbol")
        .agg(*first_last_aggregates(_TICK_LAYOUT.carrying("close").pack()))
    )
    pane_second = col("second")
    candidate_windows = [
        struct(
            lit(horizon.length).alias("window_seconds"),
            (pane_second - pmod(pane_second, horizon.slide) - offset).alias("start"),
        )
        for horizon in horizons
        for offset in range(0, horizon.length, horizon.slide)
    ]
    returns_df = (
        panes_df.select("*", inline(array(*candidate_windows)))
        .filter(pane_second < col("start") + col("window_seconds"))
        .groupBy("start", "window_seconds", "symbol")
        .agg(*first_last_aggregates("first", "last"))
        .filter(_TICK_LAYOUT.ends_differ())
        .withColumn("close_return", first_to_last_return("close"))
    )
    moments_by_side = {"close": Moments.of_group("close_return")}
    metrics_df = returns_df.groupBy("symbol", "window_seconds").agg(
        *count_columns(moments_by_side), *metric_columns(moments_by_side)
    )
    return metrics_df.filter(col("n_close") > 0)


def _tick_return(price: str) -> Column:
    return simple_return(col(price), col(f"previous.{price}")).alias(f"{price}_return")


def _pair_consecutive_closes(ticks_df: DataFrame) -> DataFrame:
    closes_df = ticks_df.select("symbol", *ARCHIVE_ORDER, "close")
    return pair_consecutive_rows(closes_df, "symbol", ARCHIVE_ORDER)


def tick_returns(archive_df: DataFrame) -> DataFrame:
    """Compute each tick's returns against its symbol's previous tick, regardless of time gap."""
    return pair_consecutive_rows(
        filter_complete_ticks(archive_df), "symbol", ARCHIVE_ORDER
    ).select(
        "tick_id",
        "symbol",
        "ts",
        col("previous.tick_id").alias("previous_tick_id"),
        *map(_tick_return, PRICES),
        "volume",
    )


def compute_return_quantiles(
    archive_df: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each symbol's tick-to-tick close returns."""
    returns_df = _pair_consecutive_closes(filter_complete_ticks(archive_df)).select(
        "symbol", _tick_return("close")
    )
    summary_df = returns_df.groupBy("symbol").agg(
        *approx_percentiles("close_return", percentiles)
    )
    exploded_df = summary_df.filter(col("n") > 0).select(
        "symbol", "n", explode_percentiles(percentiles, "value")
    )
    return exploded_df.select("symbol", "percent", "n", "value")


def find_suspect_ticks(archive_df: DataFrame, spike_factor: float = 2.0) -> DataFrame:
    """Return the distinct ticks that would distort returns, each with the first matching reason.

    An otherwise valid tick is a 'spike' if its close is more than `spike_factor` times the closes
    of both adjacent valid ticks, or below both by that factor.
    """
    low = col("low")
    high = col("high")
    volume = col("volume")
    reason = (
        when(~_is_complete(), "incomplete")
        .when(least(*PRICES) <= 0, "non_positive")
        .when((least(*SIDES) < low) | (greatest(*SIDES) > high), "bad_range")
        .when((volume < 0) | ~is_finite(volume), "bad_volume")
    )
    invalid_df = archive_df.filter(reason.isNotNull()).select(
        "tick_id", "symbol", "ts", reason.alias("reason")
    )
    spikes_df = _find_spikes(archive_df.filter(reason.isNull()), spike_factor)
    return invalid_df.distinct().unionByName(
        spikes_df.withColumn("reason", lit("spike"))
    )


def _find_spikes(ticks_df: DataFrame, spike_factor: float) -> DataFrame:
    """Find spikes by scoring each price jump's higher tick +1 and its lower tick -1.

    A spike is a tick whose scores sum to +2 or -2.
    """
    close = col("close")
    prev_close = col("previous.close")
    jump_sign = when(close > spike_factor * prev_close, 1).when(
        prev_close > spike_factor * close, -1
    )
    scores = array(
        struct("tick_id", "ts", jump_sign.alias("mark")),
        struct("previous.tick_id", "previous.ts", (-jump_sign).alias("mark")),
    )
    scored_df = (
        _pair_consecutive_closes(ticks_df)
        .filter(jump_sign.isNotNull())
        .select("symbol", inline(scores))
    )
    totals_df = scored_df.groupBy("tick_id", "symbol", "ts").agg(
        F.sum("mark").alias("marks")
    )
    return totals_df.filter(F.abs("marks") == 2).drop("marks")


def build_minute_bars(archive_df: DataFrame) -> DataFrame:
    """Build one OHLCV bar per symbol and minute; see `bars.aggregate_minute_bars`."""
    return aggregate_minute_bars(filter_complete_ticks(archive_df), _TICK_LAYOUT)


def compute_daily_history(archive_df: DataFrame) -> DataFrame:
    """Compute each symbol's daily open and close, with returns against its previous trading day."""
    daily_df = (
        filter_complete_ticks(archive_df)
        .groupBy("symbol", utc_date(col("ts")).alias("trade_date"))
        .agg(*first_last_aggregates(_TICK_LAYOUT.carrying(*SIDES).pack()))
    )
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    prices = {"open": col("first.open"), "close": col("last.close")}
    return daily_df.select(
        "symbol",
        "trade_date",
        (row_number().over(date_window) - 1).cast("bigint").alias("row_index"),
        *(price.alias(f"day_{side}") for side, price in prices.items()),
        *(
            simple_return(price, lag(price).over(date_window)).alias(f"{side}_return")
            for side, price in prices.items()
        ),
    )


def compute_realized_volatility(archive_df: DataFrame) -> DataFrame:
    """Compute the root sum of squares of minute-to-minute returns per symbol and day."""
    minute_closes_df = (
        filter_complete_ticks(archive_df)
        .filter(col("close") > 0)
        .groupBy(floor_time(col("ts"), MINUTE).alias("minute"), "symbol")
        .agg(max_by("close", struct(*ARCHIVE_ORDER)).alias("price"))
        .withColumn("trade_date", utc_date(col("minute")))
    )
    # Each window partition has at most 1440 rows, one per minute of the day.
    prev_price = lag("price").over(
        Window.partitionBy("symbol", "trade_date").orderBy("minute")
    )
    minute_return = col("move")
    returns_df = minute_closes_df.withColumn(
        "move", (col("price") - prev_price) / prev_price
    ).filter(minute_return.isNotNull())
    return returns_df.groupBy("symbol", "trade_date").agg(
        count("*").alias("n_returns"),
        sqrt(F.sum(minute_return * minute_return)).alias("realized_vol"),
        sqrt(
            F.sum(when(minute_return < 0, minute_return * minute_return).otherwise(0.0))
        ).alias("downside_vol"),
        F.max(F.abs(minute_return)).alias("largest_move"),
    )
