"""Incremental refresh of daily statistics after each nightly load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.restatements import (
    YEAR_KEY,
    YEAR_SUMMARY_SCHEMA,
    compute_metrics_per_load,
    trade_year,
    summarize_years,
)
from tickfold.schemas import DAILY_RETURN_SCHEMA
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.runner import QueryRunner

LOAD_METRICS_SCHEMA = (
    "symbol string, loaded_at timestamp, n_days bigint, n_close bigint, "
    "avg_close_return double, std_close_return double, volatility_close double"
)
LOAD_KEY = ("symbol", "loaded_at")

_AFFECTED_YEAR_SCHEMA = "symbol string, year date, start timestamp"


def start_restated_metrics(
    loads: DataFrame, table: BatchTable, runner: QueryRunner
) -> list[StreamingQuery]:
    """Upsert `compute_metrics_per_load` results into `table` (`LOAD_METRICS_SCHEMA`) by `LOAD_KEY`.

    Any past day may be restated, so all versions are retained. A micro-batch reads versions only
    for the years it affects and uses a one-row summary for every other year. Each symbol's rows are
    rewritten from its earliest load in the batch onward, so a load may span batches or arrive late.
    """
    versions = runner.state(loads.sparkSession, "daily-versions", DAILY_RETURN_SCHEMA)
    summaries = runner.state(loads.sparkSession, "year-summaries", YEAR_SUMMARY_SCHEMA)
    affected_years_table = runner.state(
        loads.sparkSession, "touched-years", _AFFECTED_YEAR_SCHEMA
    )

    def refresh_metrics(batch_df: DataFrame, batch_id: int) -> None:
        new_versions = versions.append(batch_df, batch_id)
        affected_years = affected_years_table.append_snapshot(
            _find_affected_years(versions.read(), new_versions), batch_id
        )
        affected_versions = filter_from_min_bound(
            versions.read(), "trade_date", affected_years, "year"
        )
        affected_versions = affected_versions.select("*", trade_year()).join(
            affected_years, list(YEAR_KEY)
        )
        unaffected_summaries = summaries.read_snapshot(before=batch_id).join(
            affected_years, list(YEAR_KEY), "anti"
        )

        # Treat earlier versions as loaded at `start`, so they produce no output rows of their own.
        changelog = affected_versions.withColumn(
            "loaded_at", greatest("loaded_at", "start")
        )
        table.append(
            compute_metrics_per_load(changelog, unaffected_summaries), batch_id
        )
        summaries.append_snapshot(
            summarize_years(affected_versions).unionByName(unaffected_summaries),
            batch_id,
        )

    return [runner.for_each_batch("restated-metrics", loads, refresh_metrics)]


def _find_affected_years(versions: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each symbol's earliest load in `batch_df` as `start`, with every year loaded since."""
    earliest_loads = batch_df.groupBy("symbol").agg(F.min("loaded_at").alias("start"))
    recent_versions = filter_from_min_bound(
        versions, "loaded_at", batch_df, "loaded_at"
    )
    years = recent_versions.groupBy("symbol", trade_year()).agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    affected_years = years.join(earliest_loads, "symbol").filter(
        col("last_loaded_at") >= col("start")
    )
    return affected_years.drop("last_loaded_at")
