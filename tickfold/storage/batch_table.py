"""A table written in atomic, numbered batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tickfold.storage.files import Location, create_empty_table

# Retain the latest snapshot, one for micro-batch replay and one more for in-flight readers.
_SNAPSHOTS_TO_RETAIN = 3


class BatchTable:
    """A directory of `batch=<id>` partitions that any Spark job can read as a regular table.

    Each batch is written to a hidden staging directory and committed by an atomic rename. A batch
    id is written only once, so replaying a micro-batch after a failure is idempotent. Like a
    streaming checkpoint, this requires a file system with atomic renames.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._format = file_format

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).exists()

    def last_batch(self) -> int | None:
        """Return the highest committed batch id, or None if there are no batches."""
        return max(self._numbers(), default=None)

    def own_batches(self) -> list[int]:
        """Return the ids of the batches written by this process, in ascending order."""
        return [
            batch_id for batch_id in self._numbers() if self._folder(batch_id).is_own()
        ]

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Append `df` as `batch_id` (default: the next id) and return the stored batch."""
        if batch_id is None:
            last_id = self.last_batch()
            batch_id = 0 if last_id is None else last_id + 1
        if not self.has(batch_id):
            staging_dir = self._root.new_folder("_staged")
            df.write.save(staging_dir.path, self._format, **(options or {}))
            staging_dir.move_to(self._folder(batch_id))
        return self._load(self._folder(batch_id))

    def append_snapshot(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a snapshot that supersedes all earlier batches, and discard expired snapshots."""
        stored_df = self.append(df, batch_id)
        for expired_id in self._numbers()[:-_SNAPSHOTS_TO_RETAIN]:
            self.discard(expired_id)
        return stored_df

    def discard(self, batch_id: int) -> None:
        """Delete a batch if this process wrote it. Batches from earlier runs are kept."""
        self._folder(batch_id).remove_if_own()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id less than `before`."""
        df = self._read_numbered()
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def read_current(self, *key_columns: str) -> DataFrame:
        """Treat batches as upserts and return the row from the latest batch for each key."""
        df = self._read_numbered()
        columns = [name for name in df.columns if name != "batch"]
        value_struct = struct(*(name for name in columns if name not in key_columns))
        latest_df = df.groupBy(*key_columns).agg(
            max_by(value_struct, "batch").alias("newest")
        )
        return latest_df.select(*key_columns, "newest.*").select(*columns)

    def read_snapshot(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one with a batch id less than `before`.

        A micro-batch passes its own id so that a replay starts from the same state.
        """
        batch_ids = [
            batch_id
            for batch_id in self._numbers()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return create_empty_table(self._spark, self._schema)
        return self._load(self._folder(batch_ids[-1]))

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self._root.names("batch=*")
        )

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"batch={batch_id}"

    def _load(self, directory: Location, schema: str | None = None) -> DataFrame:
        return self._spark.read.load(
            directory.path, self._format, schema or self._schema
        )

    def _read_numbered(self) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        if not self._root.exists():
            return create_empty_table(self._spark, schema)
        return self._load(self._root, schema)
