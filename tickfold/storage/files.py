"""Path utilities for Spark's configured file system, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Write options that disable Hadoop's hidden .crc checksum files on the local file system.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Directories created by this process. It never deletes anything outside them.
_owned_temp_folders: set[str] = set()


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, not HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def paths(self, pattern: str) -> list[str]:
        """List the paths under this directory that match the glob `pattern`."""
        matches = self._system.globStatus((self / pattern)._hadoop_path) or []
        return [match.getPath().toString() for match in matches]

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries in this directory that match the glob `pattern`."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subdirectory path owned by this process, without creating it."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        _owned_temp_folders.add(subdir.path)
        return subdir

    def is_own(self) -> bool:
        """Return whether this process owns the path or its parent through `new_folder`."""
        return (
            self.path in _owned_temp_folders
            or self.path.rpartition("/")[0] in _owned_temp_folders
        )

    def remove_if_own(self) -> None:
        """Recursively delete the path if this process owns it (see `is_own`), else do nothing."""
        if self.is_own():
            self._system.delete(self._hadoop_path, True)
            _owned_temp_folders.discard(self.path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not already exist."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._hadoop_path, epoch_millis, -1)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
        if self.is_own():
            _owned_temp_folders.discard(self.path)
            _owned_temp_folders.add(target.path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickfold-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty and prunes from plans."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once, write it to scratch space and read it back.

    This truncates lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts the result in joins only when it really is small.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))
