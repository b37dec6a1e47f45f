"""Statistics over dated daily returns.

The load log may contain any number of duplicates and restatements of a day. `get_current_returns`
partially aggregates them before the shuffle and returns one row per symbol and day. After that, a
symbol has only about 260 rows per year, so windows partitioned by symbol are safe.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    product,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tickfold.functions.clock import utc_midnight
from tickfold.functions.moments import Moments, count_columns, metric_columns
from tickfold.functions.numbers import finite_or_null
from tickfold.operators.metrics import with_frame_moments
from tickfold.schemas import SIDES
from tickfold.storage.files import materialize

DAY_KEY = ("symbol", "trade_date")


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def latest_value(column: str) -> Column:
    """Aggregate `column` to its value at the highest `return_id`, even if that value is null."""
    return max_by(column, "return_id")


def _latest_return_aggregates() -> list[Column]:
    return_cols = [f"{side}_return" for side in SIDES]
    return [finite_or_null(latest_value(name)).alias(name) for name in return_cols]


def get_current_returns(log_df: DataFrame) -> DataFrame:
    """Return the latest returns per symbol and day, with non-finite values set to null."""
    return log_df.groupBy(*DAY_KEY).agg(*_latest_return_aggregates())


def get_close_returns(log_df: DataFrame) -> DataFrame:
    """Return `symbol`, `trade_date` and the latest `close_return` for days where it is finite."""
    closes_df = get_current_returns(log_df).select(*DAY_KEY, "close_return")
    return closes_df.filter(col("close_return").isNotNull())


def get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Like `get_current_returns`, but with lineage columns. The input must be deduplicated."""
    return versions_df.groupBy(*DAY_KEY).agg(
        F.max("return_id").alias("return_id"),
        *_latest_return_aggregates(),
        latest_value("loaded_at").alias("loaded_at"),
        F.min("loaded_at").alias("first_loaded_at"),
        count("*").alias("n_versions"),
    )


def compute_end_of_day_metrics(current_df: DataFrame) -> DataFrame:
    """Compute all-time statistics per symbol, with `as_of` the midnight after its last day."""
    moments_by_side = {side: Moments.of_group(f"{side}_return") for side in SIDES}
    as_of = utc_midnight(date_add(F.max("trade_date"), 1))
    return current_df.groupBy("symbol").agg(
        as_of.alias("as_of"), *metric_columns(moments_by_side)
    )


def compute_trailing_metrics(closes_df: DataFrame, days: int = 20) -> DataFrame:
    """Compute rolling statistics over a symbol's last `days` close returns, current day included."""
    frame = symbol_date_window().rowsBetween(1 - days, Window.currentRow)
    rolling_df, moments = with_frame_moments(closes_df, "close_return", frame)
    moments_by_side = {"close": moments}
    first_date = first("trade_date").over(frame).alias("first_date")
    return rolling_df.select(
        *DAY_KEY,
        first_date,
        *count_columns(moments_by_side),
        *metric_columns(moments_by_side),
    )


def compute_calendar_metrics(closes_df: DataFrame) -> DataFrame:
    """Compute each symbol's statistics and compound return per calendar month and year."""
    periods = (
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in ("month", "year")
    )
    moments_by_side = {"close": Moments.of_group("close_return")}
    compound_return = (product(1 + col("close_return")) - 1).alias("compound_return")
    return (
        closes_df.select("symbol", "close_return", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            *count_columns(moments_by_side),
            *metric_columns(moments_by_side),
            compound_return,
        )
    )


def _compute_monthly_scores(closes_df: DataFrame, min_days: int) -> DataFrame:
    """Materialize scores per symbol and month. `standing` sorts best first; null if unranked."""
    moments = Moments.of_group("close_return")
    ratio = col("volatility_close")
    monthly_df = closes_df.groupBy(
        trunc("trade_date", "month").alias("month_start"), "symbol"
    ).agg(
        moments.n.alias("n_close"),
        moments.ratio.alias("volatility_close"),
        (product(1 + col("close_return")) - 1).alias("month_return"),
    )
    # Round so that floating-point summation order cannot break ties between symbols.
    sort_key = struct(-F.round(ratio, 9), "symbol")
    is_ranked = (col("n_close") >= min_days) & ratio.isNotNull()
    return materialize(monthly_df, "monthly-scores").withColumn(
        "standing", when(is_ranked, sort_key)
    )


def _select_top_symbols(scores_df: DataFrame, top: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("month_start").orderBy("standing"))
    top_df = (
        scores_df.withColumn("place", rank).filter(col("place") <= top).drop("standing")
    )
    return materialize(top_df, "monthly-leaders")


def rank_by_ratio(closes_df: DataFrame, top: int = 10, min_days: int = 10) -> DataFrame:
    """Return each month's `top` symbols by mean-to-deviation ratio, with their prior-month rank.

    Avoids a full sort of each month: the top symbols come from a top-k that is first applied per
    task, and the previous rank is computed by counting the symbols that ranked at least as high.
    """
    scores_df = _compute_monthly_scores(closes_df, min_days).dropna(subset="standing")
    top_df = _select_top_symbols(scores_df, top)

    # Both broadcast tables have at most `top` rows per calendar month.
    join_keys = ["month_start", "symbol"]
    prev_scores_df = scores_df.select(
        add_months("month_start", 1).alias("month_start"), "symbol", "standing"
    )
    top_prev_scores_df = prev_scores_df.join(broadcast(top_df), join_keys, "left_semi")
    prev_ranks_df = (
        prev_scores_df.select("month_start", col("standing").alias("rival"))
        .join(broadcast(top_prev_scores_df), "month_start")
        .groupBy(*join_keys)
        .agg(
            count_if(col("rival") <= col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_df.join(prev_ranks_df, join_keys, "left").select(
        "month_start",
        "place",
        "symbol",
        "n_close",
        "volatility_close",
        "previous_place",
    )


def backtest_ratio_strategy(
    closes_df: DataFrame, top: int = 10, min_days: int = 10
) -> DataFrame:
    """Backtest holding each month's `top` symbols from `rank_by_ratio` through the next month.

    Positions are equally weighted, and the benchmark holds all ranked symbols. A symbol with no
    data in the holding month returns 0, and transaction costs are ignored. The result has one row
    per month that has at least one candidate and one trading day.
    """
    monthly_df = _compute_monthly_scores(closes_df, min_days)
    scores_df = monthly_df.dropna(subset="standing")
    top_df = _select_top_symbols(scores_df, top)

    def shift_and_flag(df: DataFrame, months: int, flag_col: str) -> DataFrame:
        shifted_month = add_months("month_start", months).alias("month_start")
        return df.select(shifted_month, "symbol", lit(True).alias(flag_col))

    # The broadcast tables have at most `top` rows per month; the unpartitioned window has one.
    join_keys = ["month_start", "symbol"]
    realized_return = zeroifnull("month_return")
    is_new_position = col("is_held") & col("was_held").isNull()
    results_df = (
        shift_and_flag(scores_df, 1, "is_candidate")
        .join(
            broadcast(monthly_df.select("month_start").distinct()),
            "month_start",
            "semi",
        )
        .join(monthly_df, join_keys, "left")
        .join(broadcast(shift_and_flag(top_df, 1, "is_held")), join_keys, "left")
        .join(broadcast(shift_and_flag(top_df, 2, "was_held")), join_keys, "left")
        .groupBy("month_start")
        .agg(
            count("is_held").cast("int").alias("n_held"),
            count_if(is_new_position).cast("int").alias("n_entered"),
            avg(when(col("is_held"), realized_return)).alias("strategy_return"),
            avg(realized_return).alias("benchmark_return"),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    wealth_cols = {
        f"{name}_wealth": product(1 + col(f"{name}_return")).over(cumulative_window)
        for name in ("strategy", "benchmark")
    }
    return results_df.withColumns(wealth_cols)


def compute_return_histogram(
    closes_df: DataFrame, bins_per_unit: int = 200, tail_bin: int = 20
) -> DataFrame:
    """Compute a histogram of each symbol's close returns with bin width 1 / `bins_per_unit`.

    Bin 0 starts at a return of 0. Outliers are clamped into bins `tail_bin` and -1 - `tail_bin`.
    """
    scaled = col("close_return") * float(bins_per_unit)
    clamped = least(greatest(scaled, lit(-1.0 - tail_bin)), lit(float(tail_bin)))
    bins_df = closes_df.groupBy("symbol", floor(clamped).cast("int").alias("bin")).agg(
        count("*").alias("n")
    )
    symbol_window = Window.partitionBy("symbol")
    total = F.sum("n").over(symbol_window)
    running_total = F.sum("n").over(symbol_window.orderBy("bin"))
    return bins_df.withColumns(
        {"share": col("n") / total, "cumulative_share": running_total / total}
    )
