"""Hash-partitioned blocks of rows, written once and read directly by tasks.

When each block is paired with many others, this avoids a shuffle that would replicate every row
once per pair. Tasks access `spark.checkpoint.dir` through Arrow's file system API.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tickfold.storage.files import Location, new_scratch_path


@dataclass(frozen=True)
class BlockStore:
    """Non-empty blocks in a scratch directory, indexed from 0."""

    uri: str
    folders: tuple[str, ...]

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        key: Column | str,
        max_blocks: int,
        prefix: str,
        part: str | None = None,
    ) -> Self:
        """Hash-partition `df` by `key` and write it as at most `max_blocks` blocks.

        The optional `part` column splits each block into separately readable subpartitions.
        """
        spark = df.sparkSession
        scratch_dir = Location(spark, new_scratch_path(spark, prefix))
        bucketed_df = df.withColumn("block", pmod(xxhash64(key), max_blocks))
        partition_columns = ["block", part] if part else ["block"]
        bucketed_df.repartition(*partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(scratch_dir.path)
        return cls(scratch_dir.uri(), tuple(sorted(scratch_dir.names("block=*"))))

    def __len__(self) -> int:
        return len(self.folders)

    def parts(self, block_index: int) -> set[str]:
        """Return a block's subpartition names. A given value has the same name in every block."""
        fs, root = FileSystem.from_uri(self.uri)
        entries = fs.get_file_info(FileSelector(f"{root}/{self.folders[block_index]}"))
        return {
            entry.base_name for entry in entries if entry.type == FileType.Directory
        }

    def read(
        self, block_index: int, part: str = "", columns: list[str] | None = None
    ) -> pa.Table:
        """Read a block or one of its subpartitions (see `parts`). Row order is not guaranteed."""
        fs, root = FileSystem.from_uri(self.uri)
        path = f"{root}/{self.folders[block_index]}/{part}".rstrip("/")
        return pq.read_table(path, columns=columns, filesystem=fs, partitioning=None)
