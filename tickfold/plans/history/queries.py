"""Queries over the CSV history in `history_lines`, optionally extended with archived returns."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.jobs.history import HistoryTable
from tickfold.jobs.points import backfill_metrics
from tickfold.operators import drift, history, metrics
from tickfold.plans.inputs import (
    read_archive_returns,
    read_tick_archive,
    read_lines_with_headers,
    write_history_folders,
    read_history_returns,
)
from tickfold.sources.history_files import load_history
from tickfold.storage.files import materialize, new_scratch_path
from tickfold.storage.point_store import PointStore


def _load_extended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.extend_history(
        read_history_returns(spark, data_dir), read_archive_returns(spark, data_dir)
    )


def load_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folders into a typed table, dropping malformed lines and filling blanks with 0.

    One row per valid line. Downstream jobs can read the table instead of parsing the files again.
    """
    return materialize(
        load_history(spark, write_history_folders(spark, data_dir)), "history"
    )


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the lines rejected during loading, with their location and reject reason.

    Together with the loaded rows, they account for every data line in the files.
    """
    return materialize(
        history.get_rejected_lines(read_lines_with_headers(spark, data_dir)),
        "history-rejects",
    )


def audit_history_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, rejected and filled data per symbol, and whether a strict load would pass.

    Run this before starting the application: the history is ingested only once, so any data quality
    issues persist in the statistics.
    """
    return history.audit_folders(read_lines_with_headers(spark, data_dir))


def history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's full history to disk, with rows numbered from newest to oldest.

    A symbol's latest n returns can then be selected with the filter `position <= n`.
    """
    return materialize(
        history.number_newest_first(read_lines_with_headers(spark, data_dir)),
        "ordered-history",
    )


def history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and their ratio for each symbol's historical returns.

    These are the initial values of the live statistics.
    """
    statistics = metrics.compute_return_metrics(read_history_returns(spark, data_dir))
    return statistics.drop("n_close").withColumnRenamed("n_open", "n")


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history as a table and append the archive's window returns to it.

    `origin` identifies the source of each row. Returns are not deduplicated by value, but a rerun
    does not append the same window again.
    """
    table = HistoryTable(spark, new_scratch_path(spark, "extended-history"))
    table.start_from(read_history_returns(spark, data_dir))
    table.extend(read_archive_returns(spark, data_dir))
    return table.read()


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics pooled across all symbols for the history, the window returns and both.

    Always returns three rows, showing how much the new returns shift the market-wide statistics.
    """
    return metrics.compute_pooled_metrics(_load_extended_history(spark, data_dir))


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each symbol's window returns and the history they are appended to.

    A large mean shift, standard deviation ratio or distribution distance indicates that the running
    statistics mix two different distributions.
    """
    return drift.history_drift(_load_extended_history(spark, data_dir))


def backfill_historical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the running statistics from the CSV history and the archive, and write the points.

    One row per archived window return, including skewness and kurtosis. Use this after an outage or
    a change to the history; a rerun overwrites the points from the previous run.
    """
    history_returns = load_history(spark, write_history_folders(spark, data_dir))
    store = PointStore(spark, new_scratch_path(spark, "points"))
    return backfill_metrics(history_returns, read_tick_archive(spark, data_dir), store)
