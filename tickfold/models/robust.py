"""Outlier-robust statistics and bootstrap confidence intervals for the mean-to-std ratio."""

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from tickfold.models.series import (
    MIN_DAYS,
    fit_per_symbol,
    repartition_by_symbol,
    filter_eligible_series,
)

# Resamples are drawn in chunks of about this many values, to bound a task's memory.
_VALUES_PER_CHUNK = 250_000


def clip_outliers(returns: np.ndarray, n_sigma: float) -> tuple[np.ndarray, int]:
    """Iteratively drop values more than `n_sigma` standard deviations from the mean.

    Return the remaining values and the number of rounds that removed outliers.
    """
    n_rounds = 0
    while np.ptp(returns) > 0:
        is_outlier = np.abs(returns - returns.mean()) > n_sigma * returns.std(ddof=1)
        if not is_outlier.any():
            break
        returns = returns[~is_outlier]
        n_rounds = n_rounds + 1
    return returns, n_rounds


def compute_sigma_clipped_metrics(
    returns_df: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute each symbol's close return statistics after applying `clip_outliers`."""
    if n_sigma < 1:
        raise ValueError("clipping at less than one deviation can remove every value")

    def compute_metrics(_: str, returns: np.ndarray) -> dict[str, object]:
        inliers, n_rounds = clip_outliers(returns, n_sigma)
        # Shift by the first value so that a constant series has a standard deviation of exactly 0.
        offsets = inliers - inliers[0]
        return {
            "n_rounds": n_rounds,
            "n_kept": len(inliers),
            "n_removed": len(returns) - len(inliers),
            "avg_close_return": inliers[0] + offsets.mean(),
            "std_close_return": offsets.std(ddof=1) if len(inliers) > 1 else None,
        }

    schema = (
        "n_rounds int, n_kept bigint, n_removed bigint, "
        "avg_close_return double, std_close_return double"
    )
    ratio = try_divide("avg_close_return", "std_close_return")
    metrics_df = fit_per_symbol(
        repartition_by_symbol(returns_df), compute_metrics, schema
    )
    return metrics_df.withColumn("volatility_close", ratio)


def bootstrap_ratios(
    returns: np.ndarray, n_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the mean-to-std ratios of `n_resamples` bootstrap samples, redrawing constant ones."""
    sample_size = len(returns)
    ratios = np.empty(0)
    while len(ratios) < n_resamples:
        chunk_size = min(
            n_resamples - len(ratios), _VALUES_PER_CHUNK // sample_size + 1
        )
        samples = returns[rng.integers(sample_size, size=(chunk_size, sample_size))]
        samples = samples[np.ptp(samples, axis=1) > 0]
        ratios = np.append(ratios, samples.mean(axis=1) / samples.std(axis=1, ddof=1))
    return ratios


def compute_bootstrap_ratio_interval(
    returns_df: DataFrame,
    confidence_level: float = 0.9,
    n_resamples: int = 1000,
    min_days: int = MIN_DAYS,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each symbol's mean-to-std ratio.

    Sampling depends only on `seed` and the symbol, so reruns and task retries are deterministic.
    """

    def compute_interval(symbol: str, returns: np.ndarray) -> dict[str, object]:
        rng = np.random.default_rng([seed, zlib.crc32(symbol.encode())])
        ratios = bootstrap_ratios(returns, n_resamples, rng)
        low, high = np.quantile(
            ratios,
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            method="nearest",
        )
        ratio = returns.mean() / returns.std(ddof=1)
        return {
            "n": len(returns),
            "volatility_close": ratio,
            "ratio_low": low,
            "ratio_high": high,
        }

    schema = "n bigint, volatility_close double, ratio_low double, ratio_high double"
    return fit_per_symbol(
        filter_eligible_series(returns_df, min_days), compute_interval, schema
    )
