"""Feed monitoring: message counts, delivery latency and gap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    struct,
    when,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import MINUTE, floor_time, seconds_between, utc_date
from tickfold.functions.counting import count_distinct_in_bucket, id_bucket
from tickfold.functions.quantiles import approx_percentiles, explode_percentiles
from tickfold.operators.messages import (
    delay_seconds,
    is_heartbeat,
    is_valid,
    arrival_status,
)
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.feed import DEFAULT_RULES, FeedRules, decoded
from tickfold.streaming.runner import QueryRunner

FEED_HEALTH_SCHEMA = (
    "minute_start timestamp, n_deliveries bigint, n_messages bigint, n_invalid bigint, "
    "n_early bigint, n_late bigint, n_timely bigint, n_symbols bigint"
)
DELAY_QUANTILE_SCHEMA = (
    "hour_start timestamp, percent int, n bigint, delay_seconds double"
)
FEED_GAP_SCHEMA = (
    "routing_key string, gap_start timestamp, gap_end timestamp, gap_seconds double"
)

_LAST_SEEN_SCHEMA = "routing_key string, last_seen timestamp"
_MESSAGE_STATUSES = ("invalid", "early", "late", "timely")


def feed_health(messages: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Return exact counts of deliveries, messages by status and symbols per minute of publish time.

    Streaming queries do not support distinct counts, so each needs its own aggregation stage: first
    messages per symbol, then symbols per minute.
    """
    status = when(is_valid(), arrival_status(rules.max_delay_seconds)).otherwise(
        "invalid"
    )
    status_counts = {
        f"n_{name}": when(col("kind") == name, col("n_messages")).otherwise(0)
        for name in _MESSAGE_STATUSES
    }
    totals = [
        F.sum(name).alias(name)
        for name in ("n_deliveries", "n_messages", *status_counts)
    ]
    minute_counts = (
        decoded(messages)
        .withColumns({"kind": status, "symbol": when(is_valid(), col("symbol"))})
        .withWatermark("published_at", rules.on_arrival().watermark)
        .groupBy(
            "symbol",
            window("published_at", "1 minute"),
            "kind",
            id_bucket("message_id"),
        )
        .agg(
            count("message_id").alias("n_deliveries"),
            count_distinct_in_bucket("message_id").alias("n_messages"),
        )
        .withColumns(status_counts)
        .groupBy("symbol", "window")
        .agg(*totals)
        .groupBy("window")
        .agg(*totals, count("symbol").alias("n_symbols"))
        .filter(col("n_messages") > 0)
    )
    return minute_counts.select(col("window.start").alias("minute_start"), "*").drop(
        "window"
    )


def delay_quantiles(
    messages: DataFrame,
    rules: FeedRules = DEFAULT_RULES,
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Return approximate delay percentiles of valid ticks per hour of publish time."""
    hourly_percentiles = (
        decoded(messages)
        .filter(is_valid() | is_heartbeat())
        .withWatermark("published_at", rules.on_arrival().watermark)
        # Unlike `dropDuplicates`, an aggregation deduplicates redeliveries before the shuffle.
        .groupBy(id_bucket("message_id"), window("published_at", "10 seconds"))
        .agg(
            collect_set(struct("message_id", delay_seconds().alias("delay"))).alias(
                "ticks"
            )
        )
        .select("window", explode("ticks.delay").alias("delay"))
        .groupBy(window(window_time("window"), "1 hour"))
        .agg(*approx_percentiles("delay", percents))
        .filter(col("n") > 0)
    )
    rows = hourly_percentiles.select(
        "window", "n", explode_percentiles(percents, "delay_seconds")
    )
    return rows.select(
        col("window.start").alias("hour_start"), "percent", "n", "delay_seconds"
    )


def find_gaps(
    messages: DataFrame, last_seen: DataFrame, max_silence_seconds: int
) -> DataFrame:
    """Return the gaps per routing key that end at one of `messages` and fall within one UTC date.

    A gap cannot fit inside a time bucket of `max_silence_seconds`, so only the first and last
    timestamp of each bucket are shuffled. Messages up to a key's `last_seen` are redeliveries.
    """
    published_at = col("published_at")
    buckets = messages.groupBy(
        "routing_key",
        utc_date(published_at).alias("date"),
        floor_time(published_at, max_silence_seconds),
    ).agg(F.min(published_at).alias("first"), F.max(published_at).alias("last"))
    last_seen_at = col("last_seen")
    gap_start = col("gap_start")
    gap_end = col("first")
    previous_last = lag("last").over(
        Window.partitionBy("routing_key", "date").orderBy("last")
    )
    return (
        buckets.join(last_seen, "routing_key", "left")
        .filter(last_seen_at.isNull() | (col("last") > last_seen_at))
        .withColumn("gap_start", coalesce(previous_last, last_seen_at))
        .withColumn("gap_seconds", seconds_between(gap_start, gap_end))
        .filter(
            (utc_date(gap_start) == col("date"))
            & (col("gap_seconds") > max_silence_seconds)
        )
        .select("routing_key", gap_start, gap_end.alias("gap_end"), "gap_seconds")
    )


def start_feed_gaps(
    messages: DataFrame,
    table: BatchTable,
    runner: QueryRunner,
    max_silence_seconds: int = MINUTE,
) -> list[StreamingQuery]:
    """Write gaps to `table` (`FEED_GAP_SCHEMA`). Any message counts as activity, valid or not."""
    snapshots = runner.state(messages.sparkSession, "last-seen", _LAST_SEEN_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_seen = snapshots.read_snapshot(before=batch_id)
        table.append(find_gaps(batch_df, last_seen, max_silence_seconds), batch_id)
        timestamps = batch_df.withColumnRenamed(
            "published_at", "last_seen"
        ).unionByName(last_seen)
        latest = timestamps.groupBy("routing_key").agg(
            F.max("last_seen").alias("last_seen")
        )
        snapshots.append_snapshot(latest, batch_id)

    activity = messages.select("routing_key", "published_at").dropna()
    return [runner.for_each_batch("feed-gaps", activity, process_batch)]
