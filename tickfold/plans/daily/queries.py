"""Queries over the `daily_returns` load log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from tickfold.functions.clock import utc_date
from tickfold.jobs.daily import DailyReturnTable
from tickfold.jobs.points import publish_daily_metrics
from tickfold.operators import daily, risk
from tickfold.operators.metrics import compute_return_metrics
from tickfold.plans.inputs import read_current_returns, read_daily_closes
from tickfold.schemas import SIDES
from tickfold.sources.tables import read_table
from tickfold.storage.files import new_scratch_path
from tickfold.storage.point_store import PointStore


def merge_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current table from earlier loads, then upsert the last month's loads into it.

    One row per symbol and day, keeping the highest `return_id`. Loads may arrive out of order or
    more than once.
    """
    log = read_table(spark, data_dir, "daily_returns")
    load_date = utc_date(col("loaded_at"))
    cutoff_date = lit(log.agg(add_months(F.max(load_date), -1)).first()[0])
    table = DailyReturnTable(spark, new_scratch_path(spark, "daily-returns"))
    table.merge(log.filter(load_date <= cutoff_date))
    table.merge(log.filter(load_date > cutoff_date))
    return table.read()


def shape_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each symbol's open and close returns.

    These capture asymmetry and fat tails, which the mean and standard deviation do not.
    """
    columns = (
        f"{name}_{side}" for name in ("n", "skewness", "kurtosis") for side in SIDES
    )
    return compute_return_metrics(
        read_current_returns(spark, data_dir), shape=True
    ).select("symbol", *columns)


def metrics_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's end-of-day statistics as one point and return the stored fields.

    The point is timestamped at the midnight following the symbol's last day and written to the
    series that dashboards read.
    """
    store = PointStore(spark, new_scratch_path(spark, "points"))
    publish_daily_metrics(read_table(spark, data_dir, "daily_returns"), store)
    return store.values().select("measurement", "field", "tag", "point_time", "value")


def trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over each symbol's last 20 close returns.

    One row per symbol and day, showing how return and risk change over time.
    """
    return daily.compute_trailing_metrics(read_daily_closes(spark, data_dir))


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly statistics and compounded returns per symbol.

    One row per symbol, `grain` and period, for use in performance reports.
    """
    return daily.compute_calendar_metrics(read_daily_closes(spark, data_dir))


def ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten symbols by the ratio of mean return to standard deviation.

    Each row includes the previous rank, which may be outside the top ten, to distinguish consistent
    leaders from new entrants.
    """
    return daily.rank_by_ratio(read_daily_closes(spark, data_dir))


def ratio_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each month's top ten symbols through the following month.

    One row per month, with the return of holding all ranked symbols as a benchmark. This shows
    whether one month's ratio is predictive of the next month's returns.
    """
    return daily.backtest_ratio_strategy(read_daily_closes(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's close returns with a bin width of 0.5%.

    The two outer bins collect the tails beyond 10% in either direction, which makes skew and
    outliers easy to spot.
    """
    return daily.compute_return_histogram(read_daily_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's compounded return and maximum drawdown.

    The maximum drawdown is the largest peak-to-trough loss an investor could have incurred.
    """
    return risk.compute_max_drawdown(read_daily_closes(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day historical value at risk and expected shortfall at 95% and 99%.

    Both are exact and reported as positive losses: the tail threshold and the mean tail loss.
    """
    return risk.compute_value_at_risk(read_daily_closes(spark, data_dir))


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count next-day breaches of a 99% loss limit derived from the running statistics.

    One row per symbol and year. A breach rate well above 1% means the limit underestimates risk.
    """
    return risk.backtest_risk_limit(read_daily_closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's returns on the market return.

    The market return is the mean across all symbols. `beta` is the regression slope and `alpha` is
    the intercept.
    """
    return risk.compute_market_beta(read_daily_closes(spark, data_dir))
