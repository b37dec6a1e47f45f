"""A table of each symbol's latest price and its return since the day's open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    flatten,
    max_by,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import utc_date
from tickfold.functions.counting import id_bucket, bucket_bitmap
from tickfold.functions.numbers import simple_return
from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.messages import is_valid
from tickfold.operators.windows import first_last_aggregates
from tickfold.schemas import SIDES
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.feed import MARKET_TICK, decoded
from tickfold.streaming.runner import QueryRunner

_TICK_TYPE = (
    "struct<ts: timestamp, id: string, origin: string, message_id: bigint, "
    "open: double, close: double>"
)
_FIRST_LAST_TICK_FIELDS = f"first {_TICK_TYPE}, last {_TICK_TYPE}"
_LATEST_DAY_SCHEMA = (
    f"symbol string, date date, {_FIRST_LAST_TICK_FIELDS}, n_ticks bigint"
)
_ID_SET_SCHEMA = "symbol string, date date, block bigint, ids array<int>"

# Number of batches between compactions of the stored IDs. Compaction drops IDs from earlier days.
_BATCHES_PER_FOLD = 30


class QuoteTable:
    """The first and last tick and the tick count of each symbol's latest day, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, path, _LATEST_DAY_SCHEMA)

    def merge(self, partial_aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Merge partial daily aggregates and return the new snapshot.

        Their `n_ticks` must count only ticks that have not been merged before.
        """
        daily_aggregates = (
            partial_aggregates.unionByName(
                self._versions.read_snapshot(before=batch_id)
            )
            .groupBy("symbol", "date")
            .agg(
                *first_last_aggregates("first", "last"),
                F.sum("n_ticks").alias("n_ticks"),
            )
        )
        latest_day = max_by(struct("date", "first", "last", "n_ticks"), "date").alias(
            "day"
        )
        snapshot = (
            daily_aggregates.groupBy("symbol").agg(latest_day).select("symbol", "day.*")
        )
        return self._versions.append_snapshot(snapshot, batch_id)

    def read(self) -> DataFrame:
        """Return the current quote for each symbol."""
        day_open = col("first.open")
        return self._versions.read_snapshot().select(
            "symbol",
            "last.ts",
            "last.message_id",
            "last.close",
            day_open.alias("day_open"),
            simple_return(col("last.close"), day_open).alias("day_return"),
            col("n_ticks").alias("n_day_ticks"),
        )


def start_latest_quotes(
    messages: DataFrame, quotes: QuoteTable, runner: QueryRunner
) -> list[StreamingQuery]:
    """Update `quotes` with every valid tick whose timestamp is not after its publish time.

    Merging first and last ticks is order-independent and idempotent, so no watermark is needed. A
    late tick can change the day's open but never overwrites a newer price. Tick counts are
    deduplicated against the stored IDs of each symbol's latest day; a batch reads only the ID
    buckets from its own minimum ID onward.
    """
    recent_ids = runner.state(
        messages.sparkSession,
        "recent-ids",
        f"{_ID_SET_SCHEMA}, {_FIRST_LAST_TICK_FIELDS}",
    )
    compacted_ids = runner.state(messages.sparkSession, "folded-ids", _ID_SET_SCHEMA)
    bucket_key = ["symbol", "date", "block"]
    merged_ids = array_distinct(flatten(collect_list("ids")))

    def upsert_quotes(ticks: DataFrame, batch_id: int) -> None:
        date = utc_date(col("ts")).alias("date")
        bucket = id_bucket("message_id").alias("block")
        buckets = ticks.groupBy("symbol", date, bucket).agg(
            bucket_bitmap("message_id").alias("ids"),
            *first_last_aggregates(MARKET_TICK.carrying(*SIDES).pack()),
        )
        new_buckets = recent_ids.append(buckets, batch_id)
        previous_ids = compacted_ids.read_snapshot(before=batch_id).union(
            recent_ids.read(batch_id).select(*bucket_key, "ids")
        )
        seen_ids = (
            filter_from_min_bound(previous_ids, "block", new_buckets, "block")
            .groupBy(bucket_key)
            .agg(merged_ids.alias("seen"))
        )
        new_tick_count = size(array_except("ids", coalesce("seen", array()))).alias(
            "n_ticks"
        )
        partial_aggregates = new_buckets.join(seen_ids, bucket_key, "left").select(
            "symbol", "date", "first", "last", new_tick_count
        )
        latest_days = quotes.merge(partial_aggregates, batch_id)

        if batch_id % _BATCHES_PER_FOLD == _BATCHES_PER_FOLD - 1:
            latest_day_ids = previous_ids.union(
                new_buckets.select(*bucket_key, "ids")
            ).join(latest_days, bucket_key[:2], "semi")
            id_sets = latest_day_ids.groupBy(bucket_key).agg(merged_ids.alias("ids"))
            compacted_ids.append_snapshot(
                id_sets.sortWithinPartitions("block"), batch_id
            )
            for stored_batch_id in recent_ids.own_batches():
                recent_ids.discard(stored_batch_id)

    ticks = decoded(messages).filter(is_valid() & (col("ts") <= col("published_at")))
    projected_ticks = ticks.select(*MARKET_TICK.order, "symbol", *SIDES)
    return [runner.for_each_batch("quotes", projected_ticks, upsert_quotes)]
