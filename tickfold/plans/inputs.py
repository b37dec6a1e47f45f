"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.archive import window_returns
from tickfold.operators.daily import get_close_returns, get_current_returns
from tickfold.operators.history import parse_history, join_headers
from tickfold.sources.history_files import write_history_lines
from tickfold.sources.tables import read_table
from tickfold.storage.files import new_scratch_path


def read_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `tick_messages` table, including duplicates and invalid rows."""
    return read_table(spark, data_dir, "tick_messages")


def read_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `point_writes` table, including duplicates and invalid rows."""
    return read_table(spark, data_dir, "point_writes")


def read_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `tick_archive` table, including duplicates and invalid rows."""
    return read_table(spark, data_dir, "tick_archive")


def read_archive_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `tick_archive` and compute its window returns."""
    return window_returns(read_tick_archive(spark, data_dir))


def read_current_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each symbol and day from `daily_returns`."""
    return get_current_returns(read_table(spark, data_dir, "daily_returns"))


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current, finite close returns from `daily_returns`."""
    return get_close_returns(read_table(spark, data_dir, "daily_returns"))


def read_lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `history_lines`, joined with the position and width of each file's header."""
    return join_headers(read_table(spark, data_dir, "history_lines"))


def read_history_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `history_lines` and parse it into typed history rows."""
    return parse_history(read_lines_with_headers(spark, data_dir))


def write_history_folders(spark: SparkSession, data_dir: str) -> str:
    """Write `history_lines` out as CSV files and return the output directory."""
    path = new_scratch_path(spark, "history-csv")
    write_history_lines(read_table(spark, data_dir, "history_lines"), path)
    return path
