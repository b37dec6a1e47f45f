"""Aggregate and running statistics over historical returns, window returns or both.

Inputs have the columns `symbol`, `open_return` and `close_return`; null returns are skipped.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, inline, lead, lit, struct, when

from tickfold.functions.clock import HOUR, floor_time
from tickfold.functions.moments import (
    AGGREGATES,
    Moments,
    count_columns,
    metric_columns,
    shape_columns,
)
from tickfold.schemas import SIDES
from tickfold.storage.files import materialize


def compute_return_metrics(
    returns_df: DataFrame, group_cols: Sequence[str] = ("symbol",), shape: bool = False
) -> DataFrame:
    """Compute the count, mean, standard deviation and mean-to-deviation ratio in a single scan.

    `shape` adds skewness and kurtosis. An empty `group_cols` aggregates over all rows.
    """
    moments_by_side = {side: Moments.of_group(f"{side}_return") for side in SIDES}
    shape_cols = shape_columns(moments_by_side) if shape else []
    return returns_df.groupBy(*group_cols).agg(
        *count_columns(moments_by_side), *metric_columns(moments_by_side), *shape_cols
    )


def extend_history(history_df: DataFrame, window_returns_df: DataFrame) -> DataFrame:
    """Union history and window returns, tagging each row's `origin`. Duplicates are preserved."""
    return history_to_extended(history_df).unionByName(
        window_returns_to_extended(window_returns_df)
    )


def history_to_extended(history_df: DataFrame) -> DataFrame:
    """Convert loaded history to the extended history schema."""
    null_window_cols = {
        "window_end": lit(None).cast("timestamp"),
        "last_tick_id": lit(None).cast("bigint"),
    }
    return _to_extended_schema(history_df.withColumns(null_window_cols), "history")


def window_returns_to_extended(window_returns_df: DataFrame) -> DataFrame:
    """Convert window returns to the extended history schema."""
    return _to_extended_schema(window_returns_df, "window")


def _to_extended_schema(df: DataFrame, origin: str) -> DataFrame:
    columns = ("open_return", "close_return", "window_end", "last_tick_id")
    return df.select("symbol", lit(origin).alias("origin"), *columns)


def compute_pooled_metrics(extended_df: DataFrame) -> DataFrame:
    """Compute statistics across all symbols, one row per `scope`: 'history', 'window' and 'all'."""
    origins_by_scope = {
        "history": ["history"],
        "window": ["window"],
        "all": ["history", "window"],
    }
    scope_structs = []
    for scope, origins in origins_by_scope.items():
        in_scope = col("origin").isin(origins)
        moments_by_side = {
            side: Moments.of_group(when(in_scope, col(f"{side}_return")))
            for side in SIDES
        }
        columns = (*count_columns(moments_by_side), *metric_columns(moments_by_side))
        scope_structs.append(struct(lit(scope).alias("scope"), *columns))
    return extended_df.agg(array(*scope_structs).alias("scopes")).select(
        inline("scopes")
    )


def aggregate_moments(
    returns_df: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Aggregate returns by `group_cols` into the packed moment columns `open` and `close`."""
    return returns_df.groupBy(*group_cols).agg(*pack_sides())


@cache
def pack_sides() -> tuple[Column, ...]:
    """Return aggregates that pack the open and close return moments into `open` and `close`."""
    return tuple(
        Moments.of_group(f"{side}_return").pack().alias(side) for side in SIDES
    )


def unpack_side_moments() -> dict[str, Moments]:
    """Unpack the `open` and `close` columns into moments keyed by side."""
    return {side: Moments.unpack(side) for side in SIDES}


def accumulate_moments(
    df: DataFrame, columns: Sequence[str], window_spec: WindowSpec
) -> DataFrame:
    """Merge each row's packed moments in `columns` with those of all preceding rows in `window_spec`.

    Power sums are centered on the partition's first mean. It lies within the range of the data, so
    little precision is lost when the sums are re-centered.
    """
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    center_cols, sum_cols, merged_cols = {}, {}, {}
    for name in columns:
        center_cols[f"{name}_centre"] = first(f"{name}.mean", ignorenulls=True).over(
            cumulative_window
        )
        terms, merged_cols[name] = _centered_power_sums(name)
        sum_cols.update(
            {
                sum_name: F.sum(term).over(cumulative_window)
                for sum_name, term in terms.items()
            }
        )
    return (
        df.withColumns(center_cols)
        .withColumns(sum_cols)
        .withColumns(merged_cols)
        .select(*df.columns)
    )


@cache
def _centered_power_sums(name: str) -> tuple[dict[str, Column], Column]:
    """Return per-row power sums keyed by total column name, and the moments of those totals."""
    center = col(f"{name}_centre")
    power_sums = Moments.unpack(name).power_sums(center)
    terms = {f"{name}_sum{power}": term for power, term in enumerate(power_sums)}
    return (
        terms,
        Moments.from_power_sums([col(sum_name) for sum_name in terms], center).pack(),
    )


def update_running_moments(
    prior_moments_df: DataFrame,
    returns_df: DataFrame,
    partition_cols: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Accumulate window returns in chronological order, starting from `prior_moments_df`.

    Each return is output with the cumulative moments up to and including itself. The prior rows
    are also output, with a null `window_end`. Each `partition_cols` group is processed by a single
    task, so its returns must span a bounded time range.
    """
    row_moments = {
        side: Moments.of_value(col(f"{side}_return")).pack() for side in SIDES
    }
    combined_df = returns_df.withColumns(row_moments).unionByName(
        prior_moments_df, allowMissingColumns=True
    )
    return accumulate_moments(
        combined_df, SIDES, Window.partitionBy(*partition_cols).orderBy("window_end")
    )


def compute_running_metrics(
    history_df: DataFrame, returns_df: DataFrame, shape: bool = True
) -> DataFrame:
    """For each window return, compute statistics of its symbol's history and returns up to `as_of`.

    Each symbol's series is partitioned by hour and processed in parallel. Only one summary row per
    hour passes through the per-symbol window that computes each hour's starting moments.
    """
    hour = floor_time(col("window_end"), HOUR).alias("hour")
    columns = ("symbol", "window_end", "open_return", "close_return")
    returns_df = materialize(returns_df.select(*columns), "window-returns").select(
        *columns, hour
    )

    partial_moments_df = aggregate_moments(returns_df, ["symbol", "hour"]).unionByName(
        aggregate_moments(history_df), allowMissingColumns=True
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    prior_moments_df = (
        accumulate_moments(partial_moments_df, SIDES, symbol_window)
        .withColumn("hour", lead("hour").over(symbol_window))
        .filter(col("hour").isNotNull())
    )
    running_df = update_running_moments(
        prior_moments_df, returns_df, ["symbol", "hour"]
    )
    return select_running_metrics(running_df, shape)


def select_running_metrics(
    running_df: DataFrame, shape: bool = False, keep: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Select the `keep` columns and per-return statistics from `update_running_moments` output."""
    returns_df = running_df.filter(col("window_end").isNotNull())
    return returns_df.select(
        *keep, col("window_end").alias("as_of"), *_statistic_columns(shape)
    )


@cache
def _statistic_columns(shape: bool) -> tuple[Column, ...]:
    moments_by_side = unpack_side_moments()
    return (
        *count_columns(moments_by_side),
        *metric_columns(moments_by_side),
        *(shape_columns(moments_by_side) if shape else []),
    )


def with_frame_moments(
    df: DataFrame, value_col: str, frame: WindowSpec
) -> tuple[DataFrame, Moments]:
    """Return `df` with intermediate columns added, and the moments of `value_col` over `frame`."""
    windowed_df = df.withColumns(
        {
            f"frame_{name}": agg_func(value_col).over(frame)
            for name, agg_func in AGGREGATES.items()
        }
    )
    return windowed_df, Moments.from_aggregates(
        {name: col(f"frame_{name}") for name in AGGREGATES}
    )
