"""Jobs that backfill, correct and export the time-series store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickfold.functions.line_protocol import is_valid_line
from tickfold.operators.archive import window_returns
from tickfold.operators.corrections import (
    compute_complete_returns,
    compute_late_tick_corrections,
)
from tickfold.operators.daily import get_current_returns, compute_end_of_day_metrics
from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.messages import MAX_DELAY_SECONDS, filter_valid_ticks
from tickfold.operators.metrics import compute_running_metrics
from tickfold.operators.points import (
    PRICE_MEASUREMENT_PREFIX,
    RETURN_FIELDS,
    RETURN_TAG,
    to_metrics_points,
    reconcile,
    to_return_points,
    encode_write_log,
)
from tickfold.operators.windows import DEFAULT_WINDOW, SlidingWindow
from tickfold.schemas import POINT_KEY
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import materialize
from tickfold.storage.point_server import POINTS_PER_WRITE
from tickfold.storage.point_store import PointStore

_EXPORTED_LINE_SCHEMA = "write_id bigint, series_key string, field_names string, time_ns bigint, line string"


def reconcile_returns(
    archive: DataFrame, store: PointStore, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile stored return points against the archive to find days that need a backfill."""
    field_cols = (col("fields")[name].alias(name) for name in RETURN_FIELDS)
    expected = to_return_points(window_returns(archive, window)).select(
        *POINT_KEY, *field_cols
    )
    is_price_measurement = col("measurement").startswith(PRICE_MEASUREMENT_PREFIX)
    stored = store.columns(*RETURN_FIELDS).filter(
        is_price_measurement & (col("tag") == RETURN_TAG)
    )
    return reconcile(expected, stored)


def backfill_returns(
    archive: DataFrame, store: PointStore, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Merge the archive's window returns into `store` and return the outcome for each value."""
    return store.changes(store.merge(to_return_points(window_returns(archive, window))))


def backfill_metrics(
    history: DataFrame,
    archive: DataFrame,
    store: PointStore,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write and return the running metrics as of each window return in the archive."""
    metrics = materialize(
        compute_running_metrics(history, window_returns(archive, window)), "metrics"
    )
    store.write(to_metrics_points(metrics))
    return metrics


def correct_late_ticks(
    messages: DataFrame,
    store: PointStore,
    window: SlidingWindow = DEFAULT_WINDOW,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Overwrite the return points whose windows missed a late tick, and return the corrections."""
    corrections = compute_late_tick_corrections(
        filter_valid_ticks(messages), window, max_delay_seconds
    )
    corrections = materialize(corrections, "corrections")
    store.write(to_return_points(corrections))
    return corrections


def correct_metrics(
    history: DataFrame,
    messages: DataFrame,
    store: PointStore,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Overwrite the live metrics points to include late ticks, and return the corrected metrics.

    A corrected return changes all subsequent metrics for its symbol, so `messages` must contain
    every message the stream has consumed since it loaded `history`.
    """
    returns = compute_complete_returns(filter_valid_ticks(messages), window)
    metrics = materialize(
        compute_running_metrics(history, returns, shape=False), "metrics"
    )
    store.write(to_metrics_points(metrics))
    return metrics


def publish_daily_metrics(daily_log: DataFrame, store: PointStore) -> None:
    """Write one point per symbol with metrics computed over all of its daily returns."""
    store.write(
        to_metrics_points(compute_end_of_day_metrics(get_current_returns(daily_log)))
    )


def export_lines(
    write_log: DataFrame, path: str, points_per_file: int = POINTS_PER_WRITE
) -> DataFrame:
    """Export a write log as text files under `path`, and return all lines exported so far.

    Exports are incremental: each is a numbered directory of previously unexported writes, ordered
    by `write_id`. They are first recorded in the hidden manifest table `_exported`, so the next run
    completes an interrupted export. Lines that a database would misparse stay in the manifest only.
    """
    manifest = BatchTable(
        write_log.sparkSession, f"{path}/_exported", _EXPORTED_LINE_SCHEMA
    )
    exports = BatchTable(write_log.sparkSession, path, "line string", "text")

    def export_latest_batch() -> None:
        sorted_lines = (
            manifest.read_snapshot()
            .filter(is_valid_line(col("line")))
            .orderBy("write_id")
        )
        write_options = {"maxRecordsPerFile": points_per_file}
        exports.append(
            sorted_lines.select("line"), manifest.last_batch(), write_options
        )

    if manifest.last_batch() is not None:
        export_latest_batch()
    exported = filter_from_min_bound(manifest.read(), "write_id", write_log, "write_id")
    if manifest.append(
        encode_write_log(write_log.join(exported, "write_id", "anti"))
    ).isEmpty():
        manifest.discard(manifest.last_batch())
    else:
        export_latest_batch()
    return manifest.read()
