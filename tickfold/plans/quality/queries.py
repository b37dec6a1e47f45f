"""Queries that detect data quality issues in the inputs before they affect the statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators import quality
from tickfold.operators.messages import parse_ticks, filter_valid_ticks
from tickfold.plans.inputs import (
    read_tick_archive,
    read_current_returns,
    read_history_returns,
    read_tick_messages,
)
from tickfold.sources.tables import read_table


def republished_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ticks that were resent as new messages and so are double-counted in windows."""
    return quality.find_republished_ticks(
        parse_ticks(read_tick_messages(spark, data_dir))
    )


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three minutes in which a symbol's ticks all had the same close.

    A stale feed produces zero returns, which understate the symbol's volatility.
    """
    return quality.find_stale_quotes(read_tick_archive(spark, data_dir))


def suspect_tick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's statistics with and without its suspect ticks."""
    return quality.compute_suspect_tick_impact(read_tick_archive(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols have history, which have ticks, and which look misspelled.

    A symbol without history has no baseline for its statistics, and misspelled ticks are missing
    from the intended symbol.
    """
    ticks = filter_valid_ticks(read_tick_messages(spark, data_dir))
    archive = read_tick_archive(spark, data_dir)
    return quality.compute_symbol_coverage(
        read_history_returns(spark, data_dir), archive, ticks
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within the date range of each symbol's daily returns.

    One row per gap. Compounded returns and drawdowns that span a gap are incomplete.
    """
    return quality.find_missing_days(read_table(spark, data_dir, "daily_returns"))


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that look like unadjusted stock splits.

    Such a return is not a real gain or loss, but it dominates the symbol's statistics.
    """
    return quality.find_suspected_splits(read_current_returns(spark, data_dir))
