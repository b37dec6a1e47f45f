"""Streaming jobs, run to completion over a replay of `tick_messages` or `daily_returns`.

Each query returns the output of its job once the replay has been processed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickfold.operators.points import RETURN_TAG, metrics_measurement, price_measurement
from tickfold.plans.inputs import write_history_folders, read_history_returns
from tickfold.schemas import POINT_KEY, PRICES
from tickfold.session import SHARED_CODEGEN_CONF
from tickfold.sources.messages import MessageColumns, read_message_stream
from tickfold.sources.replay import Replay, write_recording
from tickfold.sources.tables import read_table
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import new_scratch_path
from tickfold.storage.point_store import PointStore
from tickfold.streaming import app, loads, monitors, signals
from tickfold.streaming.feed import (
    DEFAULT_RULES,
    LIVE_RETURN_SCHEMA,
    MINUTE_BAR_SCHEMA,
    FeedRules,
)
from tickfold.streaming.intake import MessageIngestor, DeadLetterTable
from tickfold.streaming.quotes import QuoteTable
from tickfold.streaming.runner import QueryRunner, await_all
from tickfold.streaming.sessions import SESSION_CLOSE_SCHEMA
from tickfold.streaming.statistics import STATISTICS_FIELDS, RunningStatistics
from tickfold.streaming.watchers import JOB_STARTERS


class _ReplayRun:
    """Holds one job's replayed input, checkpoint and outputs in a new scratch directory."""

    def __init__(self, df: DataFrame, time_column: str, min_batches: int = 2):
        self._spark = df.sparkSession
        scratch_dir = new_scratch_path(self._spark, "stream")
        self.replay = Replay(df, time_column, f"{scratch_dir}/replay", min_batches)
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.replay.tasks)}
        self.runner = QueryRunner(
            f"{scratch_dir}/checkpoint", None, {**SHARED_CODEGEN_CONF, **shuffle_conf}
        )
        self.output_path = f"{scratch_dir}/output"
        self.store_path = f"{scratch_dir}/points"
        self.store = PointStore(self._spark, self.store_path)

    def stream(self, share: float = 1.0) -> DataFrame:
        """Return a stream over the first `share` of the input, given as a fraction."""
        self.replay.release(share)
        return self.replay.stream()

    def table(self, schema: str) -> BatchTable:
        """Return the output table of a job that writes one micro-batch at a time."""
        return BatchTable(self._spark, self.output_path, schema)

    def files(self, schema: str) -> DataFrame:
        """Read the output of a job that uses Spark's file sink."""
        return self._spark.read.schema(schema).parquet(self.output_path)


def _create_feed_run(
    spark: SparkSession, data_dir: str, min_batches: int = 2
) -> _ReplayRun:
    return _ReplayRun(
        read_table(spark, data_dir, "tick_messages"), "published_at", min_batches
    )


def _run_monitoring_job(spark: SparkSession, data_dir: str, job: str) -> _ReplayRun:
    run = _create_feed_run(spark, data_dir)
    await_all(
        JOB_STARTERS[job](run.stream(), run.output_path, run.runner, DEFAULT_RULES)
    )
    return run


def _run_return_points(
    spark: SparkSession, data_dir: str, rules: FeedRules = DEFAULT_RULES
) -> tuple[BatchTable, DeadLetterTable]:
    run = _create_feed_run(spark, data_dir)
    ingestor = MessageIngestor(run.stream(), run.runner, rules)
    table = run.table(LIVE_RETURN_SCHEMA)
    await_all(app.start_return_points(ingestor, run.store, table))
    return table, ingestor.side_table


def market_stream_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full application and list its return and statistics points, one row per field.

    The CSV history is loaded once. Each live window return then produces two points at the window
    end: the return itself, and the symbol's statistics over the history and all returns so far.
    """
    run = _create_feed_run(spark, data_dir)
    history_path = write_history_folders(spark, data_dir)
    await_all(
        app.start_market_app(run.stream(), history_path, run.store_path, run.runner)
    )
    return run.store.values().select(*POINT_KEY, "field", "value")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the application after a third of the feed, restart it, and return its final state.

    One row per symbol. The values match an uninterrupted run, because open windows and running
    statistics are restored from the checkpoint and the history is not added again.
    """
    run = _create_feed_run(spark, data_dir, min_batches=3)
    history_path = write_history_folders(spark, data_dir)
    live_runner = replace(run.runner, interval="200 milliseconds")
    no_timeout_rules = FeedRules(quiet_seconds=None)
    *data_queries, heartbeat_query = app.start_market_app(
        run.stream(1 / 3),
        history_path,
        run.store_path,
        live_runner,
        rules=no_timeout_rules,
    )
    try:
        for query in data_queries:
            query.processAllAvailable()
    finally:
        for query in (heartbeat_query, *data_queries):
            query.stop()
    await_all(
        app.start_market_app(run.stream(), history_path, run.store_path, run.runner)
    )
    return RunningStatistics(spark, run.runner).current()


def stream_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application on queue arrival time and return each session's closing statistics.

    One row per symbol and session. A session ends when the feed has been idle for an hour or has
    finished. Its last windows and closing rows are then written without waiting for a new message.
    """
    run = _create_feed_run(spark, data_dir)
    run.replay.release()
    columns = MessageColumns(payload="payload", id="message_id", time="published_at")
    queries = app.start_market_app(
        read_message_stream(spark, "parquet", run.replay.options, columns),
        write_history_folders(spark, data_dir),
        run.store_path,
        run.runner,
        rules=FeedRules(arrival_clock=True),
        closing_path=run.output_path,
    )
    await_all(queries)
    return run.table(SESSION_CLOSE_SCHEMA).read()


def replay_recorded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application once over text files of payloads and list its returns with statistics.

    A recording has no message IDs or arrival times. Every valid line is a tick, none is early or
    late, and ticks within the same second are processed in line order.
    """
    scratch_dir = new_scratch_path(spark, "recording")
    write_recording(
        read_table(spark, data_dir, "tick_messages"), f"{scratch_dir}/lines"
    )
    queries = app.start_market_app(
        read_message_stream(spark, "text", {"path": f"{scratch_dir}/lines"}),
        write_history_folders(spark, data_dir),
        f"{scratch_dir}/points",
        QueryRunner(f"{scratch_dir}/checkpoint", None, SHARED_CODEGEN_CONF),
        returns_path=f"{scratch_dir}/returns",
    )
    await_all(queries)
    return (
        BatchTable(spark, f"{scratch_dir}/returns", app.RETURN_WITH_STATISTICS_SCHEMA)
        .read()
        .drop("id")
    )


def stream_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window returns per symbol from the live feed and write them as points.

    One row per symbol and window with at least two on-time ticks. Invalid, early and late messages
    go to a dead-letter table and do not stop the stream.
    """
    table, _ = _run_return_points(spark, data_dir)
    return table.read().select(
        "symbol",
        col("window_end").alias("point_time"),
        price_measurement().alias("measurement"),
        lit(RETURN_TAG).alias("tag"),
        "n_ticks",
        *(col(f"{price}_return").alias(price) for price in PRICES),
        "volume",
        "id",
    )


def stream_untimely_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the early and late ticks that the return stream routed to its dead-letter table."""
    _, dead_letter_table = _run_return_points(spark, data_dir)
    return dead_letter_table.untimely()


def stream_historical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics over the history and all live returns, updated on every return.

    One row per live return, which is also written as a point. The state kept between batches is
    only five moments per symbol and side, so an update never rereads the history.
    """
    run = _create_feed_run(spark, data_dir)
    history_path = write_history_folders(spark, data_dir)
    ingestor = MessageIngestor(run.stream(), run.runner)
    table = run.table(app.RETURN_WITH_STATISTICS_SCHEMA)
    await_all(app.start_historical_metrics(ingestor, history_path, run.store, table))
    return table.read().select(
        "symbol",
        col("window_end").alias("as_of"),
        metrics_measurement().alias("measurement"),
        *StructType.fromDDL(STATISTICS_FIELDS).names,
    )


def tick_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw prices of the live feed as points, one per symbol and second.

    Late ticks are always included. Ticks within the same second are deduplicated to the one with
    the highest ID, since the store holds one point per series and timestamp.
    """
    run = _create_feed_run(spark, data_dir)
    await_all(app.start_price_points(run.stream(), run.store, run.runner))
    fields = ("open", "close", "high", "low", "volume")
    message_id = col("write_id").alias("message_id")
    points = run.store.columns(*fields)
    return points.select("measurement", "point_time", "tag", *fields, message_id)


def stream_arrival_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window returns on queue arrival time, so that no message is ever late.

    This is the fallback for a publisher whose event timestamps are missing or unreliable.
    """
    table, _ = _run_return_points(spark, data_dir, FeedRules(arrival_clock=True))
    return table.read().drop("id")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into one-minute price bars, each written as soon as it is final."""
    return _run_monitoring_job(spark, data_dir, "minute-bars").files(MINUTE_BAR_SCHEMA)


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short-term statistics by applying a second sliding window to the live returns.

    One row per symbol and outer window. Unlike the running statistics, which respond slowly when
    the history is long, these reflect a symbol's current behaviour.
    """
    return _run_monitoring_job(spark, data_dir, "rolling-metrics").files(
        signals.ROLLING_METRICS_SCHEMA
    )


def stream_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth per window: advancers, decliners, mean return and dispersion.

    This distinguishes market-wide moves from moves in a few symbols. Symbols are equally weighted.
    """
    return _run_monitoring_job(spark, data_dir, "market-breadth").files(
        signals.MARKET_BREADTH_SCHEMA
    )


def stream_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the largest move in each window.

    Symbols are ranked by absolute close return, for use in a watch list.
    """
    return (
        _run_monitoring_job(spark, data_dir, "top-movers")
        .table(signals.TOP_MOVER_SCHEMA)
        .read()
    )


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each live return over three standard deviations from its historical mean.

    The historical statistics are fixed during a run, so a volatile period cannot raise its own
    alert threshold.
    """
    run = _create_feed_run(spark, data_dir)
    ingestor = MessageIngestor(run.stream(), run.runner)
    await_all(
        signals.start_return_alerts(
            ingestor, read_history_returns(spark, data_dir), run.output_path
        )
    )
    return run.files(signals.RETURN_ALERT_SCHEMA)


def stream_decayed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exponentially weighted moving average (EWMA) volatility.

    One row per live close return. The new squared return has weight 0.06 and the previous variance
    estimate has weight 0.94.
    """
    return (
        _run_monitoring_job(spark, data_dir, "decayed-volatility")
        .table(signals.DECAYED_VOLATILITY_SCHEMA)
        .read()
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price and its return since that day's open.

    The table is upserted after every batch. A late tick can change the open, but never overwrites
    a newer price.
    """
    return QuoteTable(
        spark, _run_monitoring_job(spark, data_dir, "latest-quotes").output_path
    ).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries and the invalid, early, late and on-time messages per minute.

    A failing or lagging publisher shows up here first; in the returns its ticks would just be
    missing.
    """
    return _run_monitoring_job(spark, data_dir, "feed-health").files(
        monitors.FEED_HEALTH_SCHEMA
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a minute between the messages of a routing key.

    The key's returns and statistics are stale during a gap. Overnight breaks are excluded.
    """
    return (
        _run_monitoring_job(spark, data_dir, "feed-gaps")
        .table(monitors.FEED_GAP_SCHEMA)
        .read()
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the feed's delay, for tuning the allowed lateness of ticks."""
    return _run_monitoring_job(spark, data_dir, "feed-delays").files(
        monitors.DELAY_QUANTILE_SCHEMA
    )


def stream_restated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time daily statistics for each symbol as of every load.

    One row per symbol and load. A restated day replaces its old value from that load onward, and
    earlier rows are unchanged, so a backtest can avoid look-ahead bias.
    """
    run = _ReplayRun(read_table(spark, data_dir, "daily_returns"), "loaded_at")
    table = run.table(loads.LOAD_METRICS_SCHEMA)
    await_all(loads.start_restated_metrics(run.stream(), table, run.runner))
    return table.read_current(*loads.LOAD_KEY)
