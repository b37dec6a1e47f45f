"""Spark session setup with defaults tuned for the jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Every streaming query runs in its own session. With artifact isolation enabled, each session would
# compile and warm up the same generated code again.
SHARED_CODEGEN_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    **SHARED_CODEGEN_CONF,
}

# Streaming state grows with the message rate, so clusters use RocksDB to keep it off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, else on the submitted master.

    `settings` override the defaults. Pass storage credentials there as `spark.hadoop.*` entries,
    or set them in the cluster configuration; the library never handles them itself.
    """
    deployment_conf = ROCKSDB_STATE_CONF
    if local_cores is not None:
        deployment_conf = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            "spark.ui.showConsoleProgress": "false",
        }
    options = {**_COMMON_CONF, **deployment_conf, **(settings or {})}
    return SparkSession.builder.appName("tickfold").config(map=options).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to the session within a `with` block, then restore the previous values."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
