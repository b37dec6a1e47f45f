"""Stateless ingestion stage that feeds narrow rows to a streaming job's windowed aggregations.

It reads the source and decodes each message once. Rejected messages go to a dead-letter table in
the micro-batch they arrive in, so payloads never reach a shuffle or a state store.
"""

import logging
import threading
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.messages import (
    TICK_COLUMNS,
    decode_messages,
    is_heartbeat,
    payload_text,
)
from tickfold.session import overriding
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.feed import DEFAULT_RULES, FeedRules, decoded
from tickfold.streaming.runner import QueryRunner, await_all

# A callable that starts a job's queries on a stream of decoded messages.
Job = Callable[[DataFrame], list[StreamingQuery]]

# The values of `_summary_columns`, keyed by column name.
_Summary = Mapping[str, int | None]

_DEAD_LETTER_SCHEMA = "message_id bigint, published_at timestamp, reason string, payload binary, origin string"
_DECODED_SCHEMA = (
    "message_id bigint, origin string, published_at timestamp, symbol string, ts timestamp, "
    "id string, open double, high double, low double, close double, volume double, "
    "reason string, is_behind boolean"
)
_STAGED_SCHEMA = f"{_DECODED_SCHEMA}, event_micros bigint, objection string, payload binary, is_set_aside boolean"

# Staged batches are partitioned by `is_set_aside`. Each task writes both partitions concurrently
# and would only fall back to sorting on reaching this many open files.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_UNTIMELY_REASONS = ["early", "late"]
_OUT_OF_ORDER = "out_of_order"

# How often the downstream job runs while a backlog is being ingested.
_CATCH_UP_SECONDS = 30
_PREVIEW_WIDTH = 160
_MICROS_PER_SECOND = 1_000_000

_log = logging.getLogger(__name__)


class DeadLetterTable:
    """Rejected messages, stored at `path` with their raw payloads.

    Redeliveries are appended as they arrive and deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._messages = BatchTable(spark, path, _DEAD_LETTER_SCHEMA)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Append the messages rejected in a micro-batch."""
        self._messages.append(messages, batch_id)

    def quarantined(self) -> DataFrame:
        """Return the invalid messages, each with its rejection `reason`."""
        is_invalid = ~col("reason").isin(_OUT_OF_ORDER, *_UNTIMELY_REASONS)
        return self._messages.read().filter(is_invalid).distinct()

    def untimely(self) -> DataFrame:
        """Return the valid ticks whose `timeliness` column is 'early' or 'late'."""
        messages = self._messages.read().filter(col("reason").isin(_UNTIMELY_REASONS))
        ticks = decode_messages(messages.withColumnRenamed("reason", "timeliness"))
        return ticks.select(*TICK_COLUMNS, "timeliness").distinct()

    def out_of_order(self) -> DataFrame:
        """Return otherwise valid messages that arrived after their windows could have closed.

        This includes redeliveries that arrived that late, even if the first delivery was counted.
        """
        return self._messages.read().filter(col("reason") == _OUT_OF_ORDER).distinct()


class MessageIngestor:
    """Ingests `messages` for a single job, using the checkpoint of `runner`.

    The dead-letter table is stored at `side_path`, by default inside the checkpoint. The first
    `preview_rows` messages of each batch are printed.

    The ingestor tracks the maximum event time it has emitted, which is an upper bound on the job's
    watermarks. Messages too far behind it are dead-lettered, so the job never drops a late row.
    """

    def __init__(
        self,
        messages: DataFrame,
        runner: QueryRunner,
        rules: FeedRules = DEFAULT_RULES,
        side_path: str | None = None,
        preview_rows: int = 0,
    ):
        self.spark = messages.sparkSession
        self.runner = runner
        self.rules = rules
        self.side_table = DeadLetterTable(
            self.spark, side_path or f"{runner.checkpoint}/set-aside"
        )
        rule_columns = {
            "event_micros": unix_micros(rules.event_time()),
            "objection": rules.objection(),
        }
        self._messages = decoded(messages).withColumns(rule_columns)
        self._preview_rows = preview_rows
        self._folder = f"{runner.checkpoint}/staged"
        self._batches = BatchTable(
            self.spark, f"{self._folder}/messages", _STAGED_SCHEMA
        )
        self._heartbeats = BatchTable(
            self.spark, f"{self._folder}/heartbeats", _STAGED_SCHEMA
        )

        # Maximum event times emitted, in microseconds: including and excluding heartbeats.
        self._clock: int = rules.patience_seconds * _MICROS_PER_SECOND
        self._last_message: int | None = None
        self._last_active = time.monotonic()
        self._lock = threading.Lock()
        # Maps each superseded staged batch ID to the job's batch ID when it was superseded.
        self._overtaken: dict[int, int | None] = {}

    def start(self, job: Job, reach_seconds: int = 0) -> list[StreamingQuery]:
        """Start ingestion and `job`, and return the queries to await.

        `reach_seconds` is how long the job's results stay open beyond the window set in the rules.
        If the runner has no trigger interval, the whole backlog is ingested before this returns.
        """
        if self._batches.last_batch() is not None:
            messages = self.spark.read.schema(_STAGED_SCHEMA).parquet(
                f"{self._folder}/messages", recursiveFileLookup=True
            )
            self._advance_clock(
                _compute_summary(messages.union(self._heartbeats.read()))
            )
        # Glob each batch's contents: during listing, Spark only tolerates deletion of matched paths.
        staged = self.spark.readStream.schema(_DECODED_SCHEMA).parquet(
            f"{self._folder}/*/batch=*/[^_.]*"
        )
        accepted = staged.filter(~col("is_behind")).drop("is_behind")
        if self.runner.interval is None:
            return self._drain(lambda: job(accepted), reach_seconds)

        queries = job(accepted)
        # An idle source triggers no batches, so a separate rate stream acts as a timer.
        timer_stream = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return [
            self.runner.for_each_batch("intake", self._messages, self._take),
            *queries,
            self.runner.for_each_batch(
                "pulse", timer_stream, lambda *_: self._tend(queries, reach_seconds)
            ),
        ]

    def _drain(
        self, start_job: Callable[[], list], reach_seconds: int
    ) -> list[StreamingQuery]:
        ingest_query = self.runner.for_each_batch("intake", self._messages, self._take)
        try:
            while not ingest_query.awaitTermination(_CATCH_UP_SECONDS):
                superseded_ids = list(self._overtaken)
                await_all(start_job())
                self._discard(superseded_ids)
        finally:
            ingest_query.stop()
        if self.rules.quiet_seconds is not None:
            self._close_windows(reach_seconds)
        return start_job()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            if self._preview_rows:
                preview_columns = (
                    "message_id",
                    "published_at",
                    payload_text().alias("payload"),
                )
                batch_df.filter(~is_heartbeat()).select(*preview_columns).show(
                    self._preview_rows, _PREVIEW_WIDTH
                )
            previous_clock = self._clock
            staged, summary = self._stage(batch_df, batch_id)
            self._advance_clock(summary)
            if summary["set_aside"]:
                # Older checkpoints may contain batches that are not partitioned by this column.
                in_rejected_partition = coalesce("is_set_aside", lit(True))
                rejected = staged.filter(
                    in_rejected_partition & col("objection").isNotNull()
                )
                reason = col("objection").alias("reason")
                messages = rejected.select(
                    "message_id", "published_at", reason, "payload", "origin"
                )
                self.side_table.add(messages, batch_id)
            if summary["behind"]:
                _log.warning(
                    "batch %d: set %d messages aside as out of order",
                    batch_id,
                    summary["behind"],
                )
            # A restart recovers both maximum event times from staged batches, so keep the latest.
            if summary["last_message"] == self._clock > previous_clock:
                earlier_ids = [
                    staged_id
                    for staged_id in self._batches.own_batches()
                    if staged_id < batch_id
                ]
                self._overtaken = dict.fromkeys(earlier_ids) | self._overtaken
            self._last_active = time.monotonic()

    def _stage(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, _Summary]:
        """Stage `batch_df` for the job. Return the stored rows and a summary observed on write."""
        rows = self._triaged(batch_df)
        if self._batches.has(batch_id):
            # A replayed batch is not rewritten, so there is no write to observe.
            staged = self._batches.append(rows, batch_id)
            return staged, _compute_summary(staged)
        observation = Observation()
        rows = rows.observe(observation, *_summary_columns())
        with overriding(batch_df.sparkSession, _UNSORTED_WRITE_CONF):
            staged = self._batches.append(
                rows, batch_id, {"partitionBy": "is_set_aside"}
            )
        return staged, observation.get

    def _triaged(self, batch_df: DataFrame) -> DataFrame:
        """Flag rejected rows and return `_STAGED_SCHEMA` rows. Only rejects keep their payload."""
        is_behind = (
            col("event_micros")
            < self._clock - self.rules.patience_seconds * _MICROS_PER_SECOND
        )
        rejection_reason = coalesce("objection", when(is_behind, _OUT_OF_ORDER))
        validation_columns = {
            "is_behind": coalesce(is_behind, lit(False)),
            "objection": when(~is_heartbeat(), rejection_reason),
            "payload": when(rejection_reason.isNotNull(), col("payload")),
        }
        flagged = batch_df.drop("routing_key").withColumns(validation_columns)
        return flagged.withColumn("is_set_aside", col("objection").isNotNull())

    def _advance_clock(self, summary: _Summary) -> None:
        self._clock = max(self._clock, summary["clock"] or 0)
        if summary["last_message"] is not None:
            self._last_message = max(self._last_message or 0, summary["last_message"])

    def _close_windows(self, reach_seconds: int) -> None:
        """Emit heartbeats that advance the watermark and close the open windows.

        The first is `reach_seconds` after the last message. The second closes the windows of both
        that message and the first heartbeat.
        """
        if self._last_message is None:
            return
        horizon_micros = self._last_message + reach_seconds * _MICROS_PER_SECOND
        closing_micros = (
            horizon_micros
            + (self.rules.window.length + self.rules.patience_seconds + 1)
            * _MICROS_PER_SECOND
        )
        if closing_micros > self._clock:
            heartbeats = self.spark.range(
                horizon_micros, closing_micros + 1, closing_micros - horizon_micros, 1
            ).select(
                col("id").alias("event_micros"),
                timestamp_micros("id").alias("published_at"),
                lit(False).alias("is_behind"),
            )
            self._heartbeats.append_snapshot(heartbeats, closing_micros)
            self._clock = closing_micros

    def _tend(self, queries: list[StreamingQuery], reach_seconds: int) -> None:
        """Close windows if the feed is idle, and delete staged batches the job has consumed."""
        with self._lock:
            idle_seconds = time.monotonic() - self._last_active
            if (
                self.rules.quiet_seconds is not None
                and idle_seconds >= self.rules.quiet_seconds
            ):
                is_past_horizon = (
                    idle_seconds >= self.rules.quiet_seconds + reach_seconds
                )
                self._close_windows(reach_seconds if is_past_horizon else 0)

            progress_reports = [query.lastProgress for query in queries]
            if self._overtaken and None not in progress_reports:
                min_batch_id, max_batch_id = (
                    agg_fn(report.batchId for report in progress_reports)
                    for agg_fn in (min, max)
                )
                self._overtaken = {
                    staged_id: job_batch_id or max_batch_id
                    for staged_id, job_batch_id in self._overtaken.items()
                }
                # Leave a margin: the batch after the recorded one may already have been planned.
                self._discard(
                    [
                        staged_id
                        for staged_id, job_batch_id in self._overtaken.items()
                        if min_batch_id > job_batch_id + 2
                    ]
                )

    def _discard(self, batch_ids: list[int]) -> None:
        for batch_id in batch_ids:
            self._batches.discard(batch_id)
            self._overtaken.pop(batch_id, None)


def _summary_columns() -> list[Column]:
    """Return aggregates for the maximum event times and rejection counts of staged rows."""
    return [
        F.max("event_micros").alias("clock"),
        F.max(when(~is_heartbeat(), col("event_micros"))).alias("last_message"),
        count("objection").alias("set_aside"),
        count_if(col("objection") == _OUT_OF_ORDER).alias("behind"),
    ]


def _compute_summary(staged: DataFrame) -> _Summary:
    return staged.agg(*_summary_columns()).first().asDict()
