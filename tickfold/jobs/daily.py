"""Maintain the current daily returns table by upserting nightly loads."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.daily import DAY_KEY, get_current_versions
from tickfold.operators.frames import filter_from_min_bound
from tickfold.schemas import DAILY_RETURN_SCHEMA
from tickfold.storage.batch_table import BatchTable

_CURRENT_SCHEMA = (
    "symbol string, trade_date date, return_id bigint, open_return double, close_return double, "
    "loaded_at timestamp, first_loaded_at timestamp, n_versions bigint"
)


class DailyReturnTable:
    """Daily returns under `path`, one row per symbol and day. Concurrent writers are not supported.

    Every version is kept in an append-only log. A merge recomputes the affected days from that log,
    reading no further back than the earliest of them. Merges are therefore idempotent and
    order-independent, and a failed merge can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, f"{path}/versions", DAILY_RETURN_SCHEMA)
        self._current = BatchTable(spark, f"{path}/current", _CURRENT_SCHEMA)

    def merge(self, loads: DataFrame) -> None:
        """Upsert `loads`, inserting new days and replacing restated ones."""
        existing_versions = filter_from_min_bound(
            self._versions.read(), "return_id", loads, "return_id"
        )
        self._versions.append(
            loads.distinct().join(existing_versions, "return_id", "left_anti")
        )
        recent_versions = filter_from_min_bound(
            self._versions.read(), "trade_date", loads, "trade_date"
        )
        affected_versions = recent_versions.join(
            loads.select(*DAY_KEY).distinct(), list(DAY_KEY), "left_semi"
        )
        self._current.append(get_current_versions(affected_versions))

    def read(self) -> DataFrame:
        """Return the current version for each symbol and day."""
        return self._current.read_current(*DAY_KEY)
