"""Queries over the time-series store and its write log `point_writes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tickfold.jobs.points import backfill_returns, export_lines, reconcile_returns
from tickfold.operators.points import (
    downsample,
    is_return_or_metrics_point,
    parse_write_log,
)
from tickfold.plans.inputs import read_tick_archive, read_write_log
from tickfold.storage.files import materialize, new_scratch_path
from tickfold.storage.point_server import PointServer
from tickfold.storage.point_store import (
    PointStore,
    collect_points,
    resolve_latest_values,
)


def _build_store_from_log(spark: SparkSession, data_dir: str) -> PointStore:
    store = PointStore(spark, new_scratch_path(spark, "points"))
    store.apply_log(read_write_log(spark, data_dir))
    return store


def _build_store_in_batches(spark: SparkSession, data_dir: str) -> PointStore:
    write_log = read_write_log(spark, data_dir)
    median_write_id = lit(write_log.agg(percentile_approx("write_id", 0.5)).first()[0])
    store = PointStore(spark, new_scratch_path(spark, "points"))
    for batch_filter in (
        col("write_id") <= median_write_id,
        col("write_id") > median_write_id,
    ):
        store.apply_log(write_log.filter(batch_filter))
    return store


def _resolve_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_latest_values(parse_write_log(read_write_log(spark, data_dir)))


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the earlier writes in the log, then upsert the later ones into it.

    A later write overwrites only the fields it contains.
    """
    return _build_store_in_batches(spark, data_dir).values()


def compact_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store, expire all but the latest three dates, and return a maintenance report.

    One row per series and date. Every written entry is counted as superseded, expired or retained.
    """
    return _build_store_in_batches(spark, data_dir).maintain(keep_dates=3)


def backfill_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's window returns into the store built from the write log.

    Returns every stored value after the merge, and whether it was inserted, updated or kept.
    The backfill is idempotent and deletes nothing.
    """
    return backfill_returns(
        read_tick_archive(spark, data_dir), _build_store_from_log(spark, data_dir)
    )


def reconcile_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the return points that match the archive or need a backfill, per series and day."""
    return reconcile_returns(
        read_tick_archive(spark, data_dir), _build_store_from_log(spark, data_dir)
    )


def downsample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly aggregates of the deduplicated points for dashboards and long-term retention."""
    return materialize(downsample(_resolve_write_log(spark, data_dir)), "hourly-points")


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the write log as line protocol files of at most 1000 lines each.

    One row per write that has a value. A time-series database can load the files directly.
    """
    return export_lines(
        read_write_log(spark, data_dir), new_scratch_path(spark, "export")
    )


def deliver_points_to_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the deduplicated return and statistics points to the database.

    Returns one receipt per request. Unless the session sets `spark.tickfold.server.url`, nothing is
    sent and every receipt is marked 'dry_run'.
    """
    values = _resolve_write_log(spark, data_dir).filter(is_return_or_metrics_point())
    return PointServer.from_session(spark).deliver(
        materialize(collect_points(values), "outgoing")
    )
