"""Queries over the recorded ticks in `tick_archive`."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.jobs.archive import ArchiveTable
from tickfold.operators import archive, diagnostics
from tickfold.plans.inputs import (
    read_archive_returns,
    read_tick_archive,
    read_tick_messages,
)
from tickfold.sources.history_files import write_history
from tickfold.storage.files import materialize, new_scratch_path


def window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per symbol over 15-second windows that slide every 10 seconds.

    Each price of a window's last tick is compared with the same price of its first tick. This is
    the batch equivalent of the live stream, applied to recorded sessions.
    """
    return archive.window_returns(read_tick_archive(spark, data_dir), count_ticks=True)


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's returns relative to the previous tick of the same symbol.

    This is the finest granularity available. The previous tick may be from an earlier day.
    """
    return archive.tick_returns(read_tick_archive(spark, data_dir))


def suspect_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that would distort returns: incomplete bars, invalid prices and isolated spikes.

    One row per suspect tick, with the first matching reason. The archive itself is stored without
    validation.
    """
    return archive.find_suspect_ticks(read_tick_archive(spark, data_dir))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of one-minute price bars with volume and volume-weighted price.

    Charts and lower-frequency analyses read these instead of raw ticks. Minutes without ticks have
    no bar.
    """
    return materialize(
        archive.build_minute_bars(read_tick_archive(spark, data_dir)), "minute-bars"
    )


def build_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day returns and write them as the CSV history used to bootstrap a stream.

    One row per symbol and trading day. The output folders load without rejected lines.
    """
    daily_history = materialize(
        archive.compute_daily_history(read_tick_archive(spark, data_dir)),
        "daily-history",
    )
    write_history(daily_history, new_scratch_path(spark, "history-csv"))
    return daily_history


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return statistics for windows of 15 seconds to 15 minutes to help choose a length."""
    return archive.compute_horizon_metrics(read_tick_archive(spark, data_dir))


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of close returns between overlapping windows."""
    return diagnostics.compute_autocorrelation(read_archive_returns(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude of each symbol's window returns by five-minute time-of-day bucket."""
    return diagnostics.compute_intraday_profile(read_archive_returns(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its one-minute returns.

    Unlike the `volatility` statistic, which is a ratio, this measures how much the price moved.
    """
    return archive.compute_realized_volatility(read_tick_archive(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of tick-to-tick returns per symbol.

    One row per symbol and percentile. Mergeable sketches avoid sorting the returns.
    """
    return archive.compute_return_quantiles(read_tick_archive(spark, data_dir))


def archive_live_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feed's ticks to the archive table and return the full archive.

    Backfills and history builds then cover the live sessions too. The append is idempotent.
    """
    table = ArchiveTable(spark, new_scratch_path(spark, "archive"))
    table.start_from(read_tick_archive(spark, data_dir))
    table.add_feed(read_tick_messages(spark, data_dir))
    return table.read()
