"""Replay a recorded table as a stream, in ascending time order."""

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
)

from tickfold.operators.frames import get_shuffle_partitions
from tickfold.storage.files import Location

# Add one task per this many rows in a micro-batch, up to the cluster's default parallelism.
_MIN_ROWS_PER_TASK = 10_000

# Above this limit, use more micro-batches instead of larger ones to keep streaming state bounded.
_MAX_ROWS_PER_TASK = 250_000


def write_recording(messages: DataFrame, path: str) -> None:
    """Write deduplicated message payloads as text, one per line, in files ordered by message id.

    Null payloads become empty lines, and line breaks within a payload are replaced with spaces.
    """
    line = coalesce(col("payload").cast("string"), lit(""))
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    lines_df = messages.select("message_id", line.alias("line")).distinct()
    num_files = max(2, get_shuffle_partitions(messages.sparkSession))
    sorted_df = lines_df.repartitionByRange(
        num_files, "message_id"
    ).sortWithinPartitions("message_id")
    sorted_df.select("line").write.option("maxRecordsPerFile", 0).text(path)


class Replay:
    """A replayable copy of `df` in `base_dir`, range-partitioned into files by `time_column`.

    Spark's file source orders files by modification time, so `release` assigns increasing times
    and moves the files to the input directory of `stream`. Each micro-batch reads `tasks` files.
    """

    def __init__(
        self, df: DataFrame, time_column: str, base_dir: str, min_batches: int = 2
    ):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = Location(self._spark, f"{base_dir}/waiting")
        self._inbox = Location(self._spark, f"{base_dir}/inbox")
        self._first_millis = int(time.time()) * 1000
        self._released = 0

        row_count = max(df.count(), 1)
        desired_tasks = math.ceil(row_count / min_batches / _MIN_ROWS_PER_TASK)
        self.tasks = min(desired_tasks, self._spark.sparkContext.defaultParallelism)
        num_batches = max(
            min_batches, math.ceil(row_count / self.tasks / _MAX_ROWS_PER_TASK)
        )

        # The `serial` tiebreaker lets a heavily skewed timestamp be split across several files.
        partitioned_df = df.withColumn(
            "serial", monotonically_increasing_id()
        ).repartitionByRange(num_batches * self.tasks, time_column, "serial")
        partitioned_df.drop("serial").write.option("maxRecordsPerFile", 0).parquet(
            self._waiting.path
        )
        self._files = sorted(
            self._waiting.names("part-*"), key=lambda name: int(name.split("-")[1])
        )
        self._inbox.make_folder()

    def release(self, fraction: float = 1.0) -> None:
        """Make approximately the first `fraction` of the recording available to the stream."""
        for index in range(self._released, math.ceil(fraction * len(self._files))):
            name = self._files[index]
            pending_file = self._waiting / name
            pending_file.set_modified(self._first_millis + 1000 * index)
            pending_file.move_to(self._inbox / name)
            self._released = index + 1

    @property
    def options(self) -> dict[str, str]:
        """Parquet source options for streaming the released rows."""
        return {"path": self._inbox.path, "maxFilesPerTrigger": str(self.tasks)}

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        return self._spark.readStream.load(
            format="parquet", schema=self._schema, **self.options
        )
