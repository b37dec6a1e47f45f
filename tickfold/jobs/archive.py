"""Maintain the tick archive, appending ticks from the live feed after trading sessions."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tickfold.functions.clock import utc_date
from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.messages import LIVE_TICK_LAYOUT, parse_ticks
from tickfold.operators.ordering import with_running_totals
from tickfold.schemas import PRICES
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import materialize

_SCHEMA = (
    "origin string, source_id bigint, tick_id bigint, symbol string, ts timestamp, "
    "trade_date date, open double, high double, low double, close double, volume double"
)

# The bulk load of historical ticks sorts before the numbered feed batches.
_BULK_LOAD_BATCH_ID = -1


class ArchiveTable:
    """Tick archive stored at `path`. Concurrent writers are not supported.

    The directory is a Parquet table with the columns of `schemas.ARCHIVED_TICK_SCHEMA`, so any job
    that takes an archive can read it directly. Each tick also has an `origin` ('archive' or 'feed')
    and a `source_id`, its id in that source.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchTable(spark, path, _SCHEMA)

    def start_from(self, archive: DataFrame) -> None:
        """Bulk load historical ticks as is, deduplicated by `tick_id`. No-op if already loaded."""
        ticks = archive.dropDuplicates(["tick_id"]).withColumn("origin", lit("archive"))
        self._batches.append(_to_archive_rows(ticks, "tick_id"), _BULK_LOAD_BATCH_ID)

    def add_feed(self, messages: DataFrame) -> None:
        """Atomically append the valid ticks in `messages` that are not yet in the table.

        New ticks are assigned unused ids that increase in live feed order, so the archive preserves
        the stream's ordering.
        """
        existing_ticks = filter_from_min_bound(
            self.read().filter("origin = 'feed'"), "source_id", messages, "message_id"
        )
        new_ticks = parse_ticks(messages).join(
            existing_ticks, col("message_id") == col("source_id"), "anti"
        )
        new_ticks = materialize(new_ticks, "new-ticks").withColumns(
            {"origin": lit("feed"), "ticks": lit(1)}
        )
        if count := new_ticks.count():
            numbered = with_running_totals(
                new_ticks, "origin", LIVE_TICK_LAYOUT.order, ["ticks"]
            )
            tick_id = col("running_ticks") - 1 + self._first_unused_id(count)
            self._batches.append(
                _to_archive_rows(numbered.withColumn("tick_id", tick_id), "message_id")
            )

    def read(self) -> DataFrame:
        """Return all ticks."""
        return self._batches.read()

    def _first_unused_id(self, count: int) -> int:
        """Find the first of `count` free ids: above the maximum, else in the last gap that fits."""
        buckets = self.read().groupBy(shiftright("tick_id", 52))
        used_ranges = sorted(
            row[1:] for row in buckets.agg(F.min("tick_id"), F.max("tick_id")).collect()
        )
        bounds = [(None, -(2**63) - 1), *(used_ranges or [(0, 0)]), (2**63, None)]
        return max(
            prev_max + 1
            for (_, prev_max), (next_min, _) in pairwise(bounds)
            if next_min - prev_max > count
        )


def _to_archive_rows(ticks: DataFrame, source_id_col: str) -> DataFrame:
    trade_date = utc_date(col("ts")).alias("trade_date")
    id_cols = ("origin", col(source_id_col).alias("source_id"), "tick_id")
    return ticks.select(*id_cols, "symbol", "ts", trade_date, *PRICES, "volume")
