"""Utilities for starting, checkpointing and awaiting the queries of a streaming job."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickfold.session import overriding
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import Location

BATCH_INTERVAL = "10 seconds"

BatchHandler = Callable[[DataFrame, int], object]

# There are far fewer results than messages, so the stream's partition count would yield tiny files.
_RESULTS_PER_TASK = 20_000

# On a local file system, Spark's default checkpoint manager spawns several processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop's local file system already writes its own checksums.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class QueryRunner:
    """Starts streaming queries, resuming from the `checkpoint` directory if they have run before.

    A micro-batch is triggered every `interval`; with None, queries process the available input and
    stop. `settings` override the session config for these queries only. Use them to set the number
    of shuffle partitions, which cannot be changed once checkpointed.
    """

    checkpoint: str
    interval: str | None = BATCH_INTERVAL
    settings: Mapping[str, str] = field(default_factory=dict)

    def to_table(self, name: str, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row of `stream` exactly once to the Parquet table at `path`."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(name, stream.sparkSession, writer)

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its batch ID.

        After a failure, the last batch is replayed unchanged.
        """
        return self._start(
            name, stream.sparkSession, stream.writeStream.foreachBatch(handler)
        )

    def for_each_result(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like `for_each_batch`, but for stateful streams, which often emit empty batches.

        Empty batches are skipped. The rest are cached, so `handler` can read them repeatedly.
        """

        def handle_unless_empty(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Unlike `isEmpty`, `count` evaluates all partitions, as stateful operators require.
                if row_count := batch_df.count():
                    handler(
                        batch_df.coalesce(math.ceil(row_count / _RESULTS_PER_TASK)),
                        batch_id,
                    )
            finally:
                batch_df.unpersist()

        return self.for_each_batch(name, stream, handle_unless_empty)

    def state(self, spark: SparkSession, name: str, schema: str) -> BatchTable:
        """Return a table inside the checkpoint for state that a handler keeps across batches."""
        return BatchTable(spark, f"{self.checkpoint}/carried/{name}", schema)

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint}/queries/{name}"
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        checkpoint_conf = (
            _LOCAL_CHECKPOINT_CONF
            if Location(spark, self.checkpoint).is_local()
            else {}
        )
        # A query copies the session config when it starts.
        with overriding(spark, {**checkpoint_conf, **self.settings}):
            return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
