"""Running statistics over historical and live returns, updated incrementally per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lead, lit, zeroifnull
from pyspark.sql.types import StructType

from tickfold.functions.moments import MOMENTS_TYPE, metric_columns
from tickfold.operators.metrics import (
    update_running_moments,
    select_running_metrics,
    pack_sides,
    unpack_side_moments,
)
from tickfold.schemas import SIDES
from tickfold.streaming.feed import LIVE_RETURN_SCHEMA
from tickfold.streaming.runner import QueryRunner

STATISTICS_FIELDS = (
    "n_open bigint, n_close bigint, avg_open_return double, avg_close_return double, "
    "std_open_return double, std_close_return double, "
    "volatility_open double, volatility_close double"
)

_TRACKING_COLUMNS = ("n_history", "n_windows", "last_window_end")
# These columns are passed through to the output if they are present in the input returns.
_RETURN_SCHEMA = f"{LIVE_RETURN_SCHEMA}, last_seen timestamp"
_STATE_SCHEMA = (
    f"{_RETURN_SCHEMA}, is_latest boolean, "
    "n_history bigint, n_windows bigint, last_window_end timestamp, "
    f"open {MOMENTS_TYPE}, close {MOMENTS_TYPE}"
)


class RunningStatistics:
    """Running moments per symbol, stored in the checkpoint of `runner`.

    Snapshot 0 holds the history, aggregated to one row per symbol. Micro-batch n continues from the
    latest rows of the previous snapshot and writes snapshot n + 1. The history is therefore read
    only once per checkpoint, and a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, runner: QueryRunner):
        self._snapshots = runner.state(spark, "statistics", _STATE_SCHEMA)

    def start_from(self, load_history: Callable[[], DataFrame]) -> None:
        """Initialize the state from the history, unless this checkpoint is already initialized."""
        if self._snapshots.has(0):
            return
        null_timestamp = lit(None).cast("timestamp")
        initial_state = (
            load_history()
            .groupBy("symbol")
            .agg(
                null_timestamp.alias("window_end"),
                lit(True).alias("is_latest"),
                count("*").alias("n_history"),
                lit(0).cast("bigint").alias("n_windows"),
                null_timestamp.alias("last_window_end"),
                *pack_sides(),
            )
        )
        self._snapshots.append(initial_state, 0)

    def advance(self, returns: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch of live returns and return each row with the statistics `as_of` it."""
        snapshot_id = batch_id + 1
        previous_state = _get_latest_state(
            self._snapshots.read_snapshot(before=snapshot_id)
        )
        columns = [
            name
            for name in StructType.fromDDL(_RETURN_SCHEMA).names
            if name in returns.columns
        ]
        symbol_window = Window.partitionBy("symbol").orderBy("window_end")
        cumulative_window = symbol_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        updated_state = update_running_moments(
            previous_state, returns.select(columns)
        ).select(
            *columns,
            lead("window_end").over(symbol_window).isNull().alias("is_latest"),
            F.sum(zeroifnull("n_history")).over(cumulative_window).alias("n_history"),
            F.sum(coalesce("n_windows", lit(1)))
            .over(cumulative_window)
            .alias("n_windows"),
            coalesce("window_end", "last_window_end").alias("last_window_end"),
            *SIDES,
        )
        return select_running_metrics(
            self._snapshots.append_snapshot(updated_state, snapshot_id), keep=columns
        )

    def current(self) -> DataFrame:
        """Return one row per symbol with its historical and live return counts and statistics."""
        latest_state = _get_latest_state(self._snapshots.read_snapshot())
        return latest_state.select(
            "symbol", *_TRACKING_COLUMNS, *metric_columns(unpack_side_moments())
        )


def _get_latest_state(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter("is_latest").select("symbol", *_TRACKING_COLUMNS, *SIDES)
