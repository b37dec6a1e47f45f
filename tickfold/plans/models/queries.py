"""Statistical and machine learning queries over `daily_returns` and `tick_archive`."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.models import (
    correlation,
    direction,
    factor,
    forecast,
    garch,
    portfolio,
    profiles,
    regimes,
    robust,
)
from tickfold.plans.inputs import read_current_returns, read_daily_closes
from tickfold.sources.tables import read_table


def sigma_clipped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics after iteratively dropping returns beyond three standard deviations.

    One unadjusted split can dominate the raw standard deviation; these values reflect typical days.
    """
    return robust.compute_sigma_clipped_metrics(read_daily_closes(spark, data_dir))


def bootstrap_ratio_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each symbol's mean-to-stddev ratio.

    If the interval contains 0, the symbol's apparent edge may be noise.
    """
    return robust.compute_bootstrap_ratio_interval(read_daily_closes(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers by daily return.

    Peers can serve as hedges or proxies. Each pair is compared only on its overlapping dates.
    """
    return correlation.correlated_peers(read_daily_closes(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least 0.6.

    Symbols in one cluster offer little diversification. An unlinked symbol forms its own cluster.
    """
    return correlation.correlation_clusters(read_daily_closes(spark, data_dir))


def principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of the daily returns.

    `explained_share` is the fraction of total variance explained by this common factor.
    """
    return factor.principal_factor(read_daily_closes(spark, data_dir))


def min_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only minimum-variance portfolio from the daily returns of all symbols.

    One row per symbol, including zero weights. It shows how much risk diversification can remove.
    """
    return portfolio.min_variance_portfolio(read_daily_closes(spark, data_dir))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast the next day's standard deviation.

    Because of volatility clustering, this forecasts risk better than long-run volatility does.
    """
    return garch.fit_garch_per_symbol(read_daily_closes(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's trading days as calm or turbulent using a hidden Markov model.

    The labels use future data, so they are suitable for historical analysis but not for trading.
    """
    return regimes.label_volatility_regimes(read_daily_closes(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four risk profiles.

    Symbols in a profile rank similarly by mean, standard deviation, skewness and kurtosis, and can
    share risk limits.
    """
    return profiles.cluster_symbols(read_daily_closes(spark, data_dir))


def close_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict close returns at the open for the latest 20% of dates, training on earlier dates.

    One row per held-out day, with both the actual and the predicted return for model evaluation.
    """
    return forecast.close_return_forecast(read_current_returns(spark, data_dir))


def tick_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each next price move is up, for the latest archived day.

    The model is trained only on earlier days. Each row includes the actual outcome for evaluation.
    """
    return direction.tick_direction_model(read_table(spark, data_dir, "tick_archive"))
