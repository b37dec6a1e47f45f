"""Short-term signals derived from the live return stream (`feed.live_returns`)."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lead,
    lit,
    row_number,
    sqrt,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.moments import Moments, metric_columns
from tickfold.operators.windows import DEFAULT_WINDOW, SlidingWindow
from tickfold.schemas import SIDES
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.feed import live_returns
from tickfold.streaming.intake import MessageIngestor
from tickfold.streaming.runner import QueryRunner

ROLLING_METRICS_SCHEMA = (
    "symbol string, window_end timestamp, n_returns bigint, avg_open_return double, "
    "avg_close_return double, std_open_return double, std_close_return double, "
    "volatility_open double, volatility_close double"
)
MARKET_BREADTH_SCHEMA = (
    "window_end timestamp, n_up bigint, n_down bigint, n_flat bigint, "
    "avg_close_return double, std_close_return double"
)
TOP_MOVER_SCHEMA = "window_end timestamp, place int, symbol string, close_return double, n_ticks bigint"
DECAYED_VOLATILITY_SCHEMA = (
    "symbol string, window_end timestamp, n bigint, decayed_vol double"
)
RETURN_ALERT_SCHEMA = (
    "symbol string, window_end timestamp, close_return double, "
    "history_avg double, history_std double, z_score double"
)

# Alert on returns more than this many standard deviations from their historical mean.
ALERT_Z_SCORE_THRESHOLD = 3.0

_BASELINE_SCHEMA = "symbol string, history_avg double, history_std double"
_EWMA_STATE_SCHEMA = (
    "symbol string, window_end timestamp, n bigint, level double, is_latest boolean"
)


def rolling_metrics(
    returns: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute statistics over a second `window`, grouping returns by their own window's end."""
    moments_by_side = {side: Moments.of_group(f"{side}_return") for side in SIDES}
    windows = returns.groupBy("symbol", window.over_windows()).agg(
        count("*").alias("n_returns"), *metric_columns(moments_by_side)
    )
    metric_names = (
        name for name in windows.columns if name not in ("symbol", "window")
    )
    return windows.select(
        "symbol", col("window.end").alias("window_end"), *metric_names
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Count up, down and flat symbols per window, with the mean and stddev of their returns."""
    close_return = col("close_return")
    moments = Moments.of_group(close_return)
    windows = (
        returns.filter(close_return.isNotNull())
        .groupBy("window")
        .agg(
            count_if(close_return > 0).alias("n_up"),
            count_if(close_return < 0).alias("n_down"),
            count_if(close_return == 0).alias("n_flat"),
            moments.mean.alias("avg_close_return"),
            moments.std.alias("std_close_return"),
        )
    )
    return windows.select(col("window.end").alias("window_end"), "*").drop("window")


def rank_top_movers(returns: DataFrame, top: int = 5) -> DataFrame:
    """Return the `top` symbols per window by absolute close return, excluding zero returns."""
    # Round so that equal relative moves at different prices tie.
    abs_return = F.round(F.abs("close_return"), 12)
    rank_window = Window.partitionBy("window_end").orderBy(abs_return.desc(), "symbol")
    rank = row_number().over(rank_window).alias("place")
    movers = returns.filter(col("close_return") != 0)
    ranked = movers.select("window_end", rank, "symbol", "close_return", "n_ticks")
    return ranked.filter(col("place") <= top)


def start_top_movers(
    returns: DataFrame, table: BatchTable, runner: QueryRunner, top: int = 5
) -> list[StreamingQuery]:
    """Write the top movers to `table` (`TOP_MOVER_SCHEMA`). `returns` must include `n_ticks`.

    All returns for a window arrive in the same micro-batch, so ranking is stateless.
    """

    def write_top_movers(batch_df: DataFrame, batch_id: int) -> None:
        table.append(rank_top_movers(batch_df, top), batch_id)

    return [runner.for_each_result("top-movers", returns, write_top_movers)]


def start_return_alerts(
    ingestor: MessageIngestor,
    history: DataFrame,
    path: str,
    z_threshold: float = ALERT_Z_SCORE_THRESHOLD,
) -> list[StreamingQuery]:
    """Write an alert to `path` for each close return whose absolute z-score exceeds `z_threshold`.

    The baseline statistics from `history` are checkpointed, so they stay fixed across restarts.
    """
    moments = Moments.of_group("close_return")
    statistics = history.groupBy("symbol").agg(
        moments.mean.alias("history_avg"), moments.std.alias("history_std")
    )
    baseline_table = ingestor.runner.state(
        ingestor.spark, "alert-baseline", _BASELINE_SCHEMA
    )
    baseline = baseline_table.append(statistics.filter(col("history_std") > 0), 0)
    z_score = (col("close_return") - col("history_avg")) / col("history_std")

    def start_queries(messages: DataFrame) -> list[StreamingQuery]:
        alerts = (
            live_returns(messages, ingestor.rules)
            .select("symbol", "window_end", "close_return")
            .join(baseline, "symbol")
            .withColumn("z_score", z_score)
            .filter(F.abs("z_score") > z_threshold)
        )
        return [ingestor.runner.to_table("alerts", alerts, path)]

    return ingestor.start(start_queries)


def update_ewma_variance(
    previous_state: DataFrame, returns: DataFrame, decay: float
) -> DataFrame:
    """Update each symbol's EWMA variance: `level = decay * level + (1 - decay) * close_return ** 2`.

    `previous_state` holds the latest `n` and `level`; its rows are returned with a null
    `window_end`. A symbol's level is initialized to its first squared return. The recurrence is a
    cumulative sum of terms scaled by powers of `decay`, computed in blocks to avoid overflow.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    block_size = math.ceil(-50 / math.log10(decay))
    symbol_window = Window.partitionBy("symbol").orderBy("window_end")
    block_window = Window.partitionBy("symbol", "block").orderBy("window_end")
    row_index = col("row")
    block_offset = col("row") % block_size
    block_level = col("own")

    squared_return = col("close_return") ** 2
    term = when(row_index == 0, coalesce("level", squared_return)).otherwise(
        (1 - decay) * squared_return
    )
    block_end_levels = collect_list(when(block_offset == block_size - 1, block_level))
    prior_blocks_level = aggregate(
        "block_ends",
        lit(0.0),
        lambda acc, end_level: acc * decay**block_size + end_level,
    )
    new_returns = returns.select("symbol", "window_end", "close_return").dropna(
        subset="close_return"
    )
    return (
        new_returns.unionByName(
            previous_state.select("symbol", "n", "level"), allowMissingColumns=True
        )
        .withColumn("row", row_number().over(symbol_window) - 1)
        .withColumn("block", floor(row_index / block_size))
        .withColumn(
            "own",
            F.sum(term / decay**block_offset).over(block_window) * decay**block_offset,
        )
        .withColumn(
            "block_ends",
            block_end_levels.over(
                symbol_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            "symbol",
            "window_end",
            F.sum(coalesce("n", lit(1))).over(symbol_window).alias("n"),
            (block_level + prior_blocks_level * decay ** (block_offset + 1)).alias(
                "level"
            ),
            lead("window_end").over(symbol_window).isNull().alias("is_latest"),
        )
    )


def start_decayed_volatility(
    returns: DataFrame, table: BatchTable, runner: QueryRunner, decay: float = 0.94
) -> list[StreamingQuery]:
    """Write the square root of each symbol's EWMA variance to `table` (`DECAYED_VOLATILITY_SCHEMA`)."""
    state_table = runner.state(
        returns.sparkSession, "decayed-levels", _EWMA_STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read_snapshot(before=batch_id).filter("is_latest")
        snapshot = state_table.append_snapshot(
            update_ewma_variance(previous_state, batch_df, decay), batch_id
        )
        new_rows = snapshot.dropna(subset="window_end")
        table.append(
            new_rows.select(
                "symbol", "window_end", "n", sqrt("level").alias("decayed_vol")
            ),
            batch_id,
        )

    return [runner.for_each_result("decayed-volatility", returns, process_batch)]
