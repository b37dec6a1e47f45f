"""Maintain the return history: bulk loaded from CSV once, then extended with window returns."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.metrics import history_to_extended, window_returns_to_extended
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import materialize

_SCHEMA = (
    "symbol string, origin string, open_return double, close_return double, "
    "window_end timestamp, last_tick_id bigint"
)

# The bulk-loaded history sorts before the numbered batches of window returns.
_BULK_LOAD_BATCH_ID = -1


class HistoryTable:
    """Extended return history stored at `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchTable(spark, path, _SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        """Bulk load the initial history. No-op if already loaded."""
        self._batches.append(history_to_extended(history), _BULK_LOAD_BATCH_ID)

    def extend(self, window_returns: DataFrame) -> None:
        """Append windows not yet in the table, scanning only from the earliest incoming window."""
        new_rows = window_returns_to_extended(window_returns)
        if self._batches.last_batch() not in (None, _BULK_LOAD_BATCH_ID):
            new_rows = materialize(new_rows, "new-windows")
            existing_rows = filter_from_min_bound(
                self.read(), "window_end", new_rows, "window_end"
            )
            new_rows = new_rows.join(
                existing_rows, ["symbol", "window_end"], "left_anti"
            ).select(*new_rows.columns)
        self._batches.append(new_rows)

    def read(self) -> DataFrame:
        """Return all rows. `origin` is either 'history' or 'window'."""
        return self._batches.read()
