"""Cross-row data quality checks for issues that would silently bias the statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from tickfold.functions.clock import MINUTE, seconds_between, utc_date
from tickfold.functions.moments import Moments, count_columns, metric_columns
from tickfold.operators.archive import (
    ARCHIVE_ORDER,
    find_suspect_ticks,
    filter_complete_ticks,
    window_returns,
)
from tickfold.operators.daily import DAY_KEY, symbol_date_window
from tickfold.operators.ordering import pair_consecutive_rows, with_running_totals
from tickfold.schemas import PRICES, SIDES
from tickfold.storage.files import materialize


def find_republished_ticks(ticks: DataFrame) -> DataFrame:
    """Find ticks that were published in more than one distinct message for a symbol.

    Unlike redeliveries, these messages each count as a separate tick in window aggregations.
    `matched_by` is 'id' for messages matched on their id, or 'content' for messages without an id,
    which are matched on timestamp, prices and volume. `differs` flags messages that share an id but
    have different content, and `ts` is the earliest timestamp.
    """
    content = struct("ts", *PRICES, "volume")
    has_id = col("id").isNotNull()
    grouped = ticks.groupBy("id", "symbol", when(~has_id, content).alias("content"))
    publish_stats = grouped.agg(
        F.min("ts").alias("ts"),
        when(has_id, "id").otherwise("content").alias("matched_by"),
        count("*").alias("n_messages"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        (F.min(content) < F.max(content)).alias("differs"),
    )
    return publish_stats.filter(col("n_messages") > 1).drop("content")


def find_stale_quotes(
    archive: DataFrame, min_seconds: int = 3 * MINUTE, min_ticks: int = 3
) -> DataFrame:
    """Find intraday runs of consecutive ticks in which a symbol's close price did not change.

    A run is reported if it has at least `min_ticks` ticks and spans at least `min_seconds`.
    """
    closes = filter_complete_ticks(archive).select("symbol", *ARCHIVE_ORDER, "close")
    unchanged_pairs = pair_consecutive_rows(closes, "symbol", ARCHIVE_ORDER).filter(
        (col("close") == col("previous.close"))
        & (utc_date(col("ts")) == utc_date(col("previous.ts")))
    )
    # A tick starts a run if it appears in an unchanged pair, but never as the second element.
    exploded_pair = posexplode(array("previous", struct(*ARCHIVE_ORDER, "close")))
    ticks = unchanged_pairs.select("symbol", exploded_pair).select(
        "symbol", "pos", "col.*"
    )
    flagged_ticks = ticks.groupBy(closes.columns).agg((1 - F.max("pos")).alias("opens"))
    with_run_ids = with_running_totals(
        materialize(flagged_ticks, "frozen"), "symbol", ARCHIVE_ORDER, ["opens"]
    )
    runs = with_run_ids.groupBy("symbol", "running_opens").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("close").alias("close"),
        count("*").alias("n_ticks"),
    )
    meets_min_duration = seconds_between(col("first_ts"), col("last_ts")) >= min_seconds
    return runs.filter(meets_min_duration & (col("n_ticks") >= min_ticks)).drop(
        "running_opens"
    )


def compute_suspect_tick_impact(archive: DataFrame) -> DataFrame:
    """Compute close return statistics per symbol, with ('raw') and without ('sound') suspect ticks.

    Spark broadcasts the suspect ticks if their measured size allows it, and otherwise splits the
    join partitions that are skewed by heavily duplicated ticks.
    """
    suspect_ids = materialize(find_suspect_ticks(archive).select("tick_id"), "suspects")
    variants = {
        "raw": archive,
        "sound": archive.join(suspect_ids, "tick_id", "left_anti"),
    }
    raw_returns, clean_returns = (
        window_returns(ticks).select("symbol", col("close_return").alias(name)).dropna()
        for name, ticks in variants.items()
    )
    moments = {name: Moments.of_group(name) for name in variants}
    returns = raw_returns.unionByName(clean_returns, allowMissingColumns=True)
    return returns.groupBy("symbol").agg(
        *count_columns(moments), *metric_columns(moments)
    )


def compute_symbol_coverage(
    history: DataFrame, archive: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Report which sources contain each symbol and assign it a coverage `status`.

    A symbol with ticks but no history is 'misspelled' if it is padded or not uppercase, and
    'no_history' otherwise. A symbol with history but no ticks is 'no_ticks'. The rest are 'ok'.
    """
    occurrences = (
        history.select("symbol", lit(1).alias("in_history"))
        .unionByName(
            filter_complete_ticks(archive).select("symbol", "ts"),
            allowMissingColumns=True,
        )
        .unionByName(ticks.select("symbol", "published_at"), allowMissingColumns=True)
    )
    coverage = occurrences.groupBy("symbol").agg(
        count("in_history").alias("n_history"),
        F.max("ts").alias("last_archived_ts"),
        F.max("published_at").alias("last_published_at"),
    )
    no_history = col("n_history") == 0
    status = (
        when(no_history & (col("symbol") != upper(trim("symbol"))), "misspelled")
        .when(no_history, "no_history")
        .when(coalesce("last_archived_ts", "last_published_at").isNull(), "no_ticks")
        .otherwise("ok")
    )
    return coverage.withColumn("status", status)


def find_missing_days(log: DataFrame) -> DataFrame:
    """Find gaps in each symbol's daily returns, counting only dates that other symbols have."""
    days = log.select(*DAY_KEY).distinct()
    day_before = col("day_before")
    day_after = col("day_after")
    gap_dates = sequence(date_add(day_before, 1), date_sub(day_after, 1))
    skipped_days = (
        days.select(
            "symbol",
            lag("trade_date").over(symbol_date_window()).alias("day_before"),
            col("trade_date").alias("day_after"),
        )
        .filter(date_diff(day_after, day_before) > 1)
        .withColumn("trade_date", explode(gap_dates))
    )
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    trading_days = broadcast(log.select("trade_date").distinct())
    gaps = skipped_days.join(trading_days, "trade_date").groupBy(
        "symbol", day_before, day_after
    )
    return gaps.agg(count("*").alias("n_missing"))


def find_suspected_splits(
    current_returns: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Find days on which both the open and close returns suggest a stock split or reverse split.

    Both prices must be within `tolerance` of 1/k or k times the previous day's, for an integer
    k > 1. `new_shares` is the implied split ratio, in new shares per old share.
    """
    price_ratios = {side: 1 + col(f"{side}_return") for side in SIDES}
    close_ratio = price_ratios["close"]
    new_shares = when(close_ratio >= 1, 1 / F.round(close_ratio)).when(
        close_ratio > 0, F.round(1 / close_ratio)
    )
    max_error = greatest(
        *(F.abs(price_ratios[side] * col("new_shares") - 1) for side in SIDES)
    )
    candidates = current_returns.dropna().withColumn("new_shares", new_shares)
    return candidates.filter((col("new_shares") != 1) & (max_error <= tolerance))
