"""Risk measures over `daily.get_close_returns`, which has one row per symbol and trading day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    max_by,
    row_number,
    try_divide,
    when,
    year,
)

from tickfold.functions.moments import Moments
from tickfold.operators.daily import symbol_date_window
from tickfold.operators.metrics import with_frame_moments

# The standard normal distribution's 99th percentile.
Z_SCORE_99 = 2.326

# Drawdowns within this tolerance of the maximum are treated as equal to it.
_DRAWDOWN_TOLERANCE = 1e-9


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, compounding returns from an initial wealth of 1.

    Returns of -1 or less are skipped. Wealth is tracked in log space to avoid overflow.
    """
    running_frame = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close_return = col("close_return")
    drawdown = col("drawdown")
    max_drawdown = col("worst")
    log_peak = greatest(F.max("log_wealth").over(running_frame), lit(0.0))
    daily_drawdowns = (
        closes.filter(close_return > -1)
        .withColumn("log_wealth", F.sum(log(1 + close_return)).over(running_frame))
        .withColumn("drawdown", 1 - exp(col("log_wealth") - log_peak))
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("symbol")))
    )
    is_trough = (max_drawdown > 0) & (max_drawdown - drawdown <= _DRAWDOWN_TOLERANCE)
    return daily_drawdowns.groupBy("symbol").agg(
        count("*").alias("n_days"),
        expm1(max_by("log_wealth", "trade_date")).alias("total_return"),
        F.max(drawdown).alias("max_drawdown"),
        F.min(when(is_trough, col("trade_date"))).alias("trough_date"),
        max_by(drawdown, "trade_date").alias("last_drawdown"),
    )


def compute_value_at_risk(
    closes: DataFrame, confidences: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute exact historical value at risk and expected shortfall, as positive losses."""
    symbol_window = Window.partitionBy("symbol")
    ranked = closes.withColumns(
        {
            "rank": row_number().over(symbol_window.orderBy("close_return")),
            "n": count("*").over(symbol_window),
        }
    )
    tail_returns = (
        ranked.withColumn("confidence", explode(lit(list(confidences))))
        .withColumn("n_tail", expr("(n * (100 - confidence) + 99) div 100"))
        .filter(col("rank") <= col("n_tail"))
    )
    loss = 0.0 - col("close_return")
    return tail_returns.groupBy("symbol", "confidence", "n", "n_tail").agg(
        F.min(loss).alias("value_at_risk"),
        # Floating-point rounding can put the mean of equal losses slightly below their minimum.
        greatest(avg(loss), F.min(loss)).alias("expected_shortfall"),
    )


def backtest_risk_limit(
    closes: DataFrame, z_score: float = Z_SCORE_99, min_days: int = 30
) -> DataFrame:
    """Count breaches of a loss limit estimated from all prior days, per symbol and year."""
    preceding_frame = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    with_moments, prior_moments = with_frame_moments(
        closes, "close_return", preceding_frame
    )
    excess = prior_moments.mean - z_score * prior_moments.std - col("close_return")
    breach = when(excess > 0, excess)
    tested_days = with_moments.filter(prior_moments.n >= min_days)
    return tested_days.groupBy("symbol", year("trade_date").alias("trade_year")).agg(
        count("*").alias("n_tested"),
        count(breach).alias("n_breaches"),
        (count(breach) / count("*")).alias("breach_rate"),
        F.max(breach).alias("worst_excess"),
    )


def compute_market_beta(closes: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each symbol's returns on the market return, the equal-weighted daily mean."""
    daily_mean = Moments.of_group("close_return").mean
    market_returns = closes.groupBy("trade_date").agg(daily_mean.alias("market_return"))
    symbol_moments = Moments.of_group("close_return")
    market_moments = Moments.of_group("market_return")
    co_moment = symbol_moments.n * covar_pop("close_return", "market_return")
    beta = when(
        symbol_moments.varied, try_divide(co_moment, market_moments.m2)
    ).otherwise(0.0)
    regressions = (
        # Safe to broadcast: one row per date, regardless of the number of symbols.
        closes.join(broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            symbol_moments.n.alias("n_days"),
            beta.alias("beta"),
            (symbol_moments.mean - beta * market_moments.mean).alias("alpha"),
            try_divide(beta * co_moment, symbol_moments.m2).alias("r_squared"),
            market_moments.varied.alias("market_moved"),
        )
    )
    return regressions.filter((col("n_days") >= min_days) & col("market_moved")).drop(
        "market_moved"
    )
