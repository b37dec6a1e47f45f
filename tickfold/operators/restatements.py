"""Point-in-time statistics of daily returns, as of each load.

Restated values are never subtracted from running sums, because that would leave permanent
floating-point error. Final versions are simply accumulated. Superseded versions are handled as in a
segment tree: the loads at which one becomes current or is replaced are numbered as steps, each
version's range of steps is split into blocks whose lengths are powers of two, and each step merges
the blocks that contain it. As a result, n superseded versions produce at most 2 n log n rows,
regardless of how long each was current.

Duplicates are combined before the shuffle. For a given symbol and load, a single task processes
only one year of days together, and later stages see one row per year.
"""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    inline,
    last,
    lead,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from tickfold.functions.moments import (
    MOMENTS_TYPE,
    Moments,
    count_columns,
    metric_columns,
)
from tickfold.functions.numbers import finite_or_null
from tickfold.operators.daily import DAY_KEY, get_current_returns, latest_value
from tickfold.operators.frames import with_columns_evaluated_once
from tickfold.operators.metrics import accumulate_moments, with_frame_moments

YEAR_SUMMARY_SCHEMA = f"symbol string, year date, n_days bigint, close {MOMENTS_TYPE}"
YEAR_KEY = ("symbol", "year")


def trade_year() -> Column:
    """Truncate `trade_date` to the first day of its calendar year."""
    return trunc("trade_date", "year").alias("year")


def summarize_years(log: DataFrame) -> DataFrame:
    """Aggregate current close returns by symbol and calendar year into `YEAR_SUMMARY_SCHEMA`."""
    by_year = get_current_returns(log).groupBy("symbol", trade_year())
    moments = Moments.of_group("close_return")
    return by_year.agg(count("*").alias("n_days"), moments.pack().alias("close"))


def compute_metrics_per_load(
    log: DataFrame, other_years: DataFrame | None = None
) -> DataFrame:
    """Compute point-in-time close return statistics for each symbol and `loaded_at`.

    `other_years` is the `summarize_years` output for years that were loaded before `log` and do not
    appear in it. These years contribute to every row.
    """
    loads = _aggregate_final_moments(log).unionByName(
        _aggregate_superseded_moments(log), allowMissingColumns=True
    )
    if other_years is not None:
        # These rows have a null `loaded_at`, so they sort before the first load.
        loads = loads.unionByName(other_years, allowMissingColumns=True)

    load_window = Window.partitionBy("symbol").orderBy("loaded_at", "year")
    running_frame = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    as_of_columns = {
        "n_days": F.sum("n_days").over(running_frame),
        "passing": coalesce(
            last("passing", ignorenulls=True).over(running_frame), _empty_moments()
        ),
        "ends_load": ~lead("loaded_at").over(load_window).eqNullSafe(col("loaded_at")),
    }
    return (
        accumulate_moments(loads, ["close"], load_window)
        .withColumns(as_of_columns)
        .filter(col("loaded_at").isNotNull() & col("ends_load"))
        .select("symbol", "loaded_at", "n_days", *_statistic_columns())
    )


def explode_version_blocks(log: DataFrame) -> DataFrame:
    """Explode each superseded `value` into one row per block of steps during which it is current.

    A `block` at a given `level` covers 2^level steps, starting at block * 2^level.
    """
    start_step, end_step = col("step"), col("end")

    def block_struct(level: Column, block: Column) -> Column:
        return struct(level.alias("level"), block.cast("bigint").alias("block"))

    def boundary_blocks(level: Column) -> Column:
        """Return the first and last block in the range, unless a parent block covers them."""
        low = ceil(start_step / _block_width(level))
        high = floor(end_step / _block_width(level))
        return array(
            when((low < high) & (low % 2 == 1), block_struct(level, low)),
            when((low < high) & (high % 2 == 1), block_struct(level, high - 1)),
        )

    steps = _number_load_steps(log)
    end_steps = steps.withColumnsRenamed({"loaded_at": "replaced_at", "step": "end"})
    intervals = _get_superseded_versions(log).join(steps, ["symbol", "loaded_at"])
    intervals = intervals.join(end_steps, ["symbol", "replaced_at"])
    levels = sequence(lit(0), length(F.bin(end_step - start_step)) - 1)
    blocks = array_compact(flatten(transform(levels, boundary_blocks)))
    return intervals.select("symbol", "value", inline(blocks))


def _aggregate_final_moments(log: DataFrame) -> DataFrame:
    """Count new days and compute the moments of never-superseded values, per load and year."""
    # Unlike `groupBy`, a window keeps no hash tables in memory alongside the sort of the versions.
    load_window = Window.partitionBy(*YEAR_KEY, "loaded_at").orderBy("trade_date")
    full_frame = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_value = when(col("replaced_at").isNull(), col("value"))
    versions, moments = with_frame_moments(
        _versions(log).withColumn("value", final_value), "value", full_frame
    )
    aggregates = {
        "n_days": count_if("is_first").over(full_frame),
        "close": _without_higher_moments(moments),
    }
    aggregated = versions.withColumns(
        {**aggregates, "place": row_number().over(load_window)}
    )
    return aggregated.filter(col("place") == 1).select(
        *YEAR_KEY, "loaded_at", *aggregates
    )


def _aggregate_superseded_moments(log: DataFrame) -> DataFrame:
    """Compute the moments of the values that are current at each step but superseded later."""
    blocks = (
        explode_version_blocks(log)
        .groupBy("symbol", "level", "block")
        .agg(_without_higher_moments(Moments.of_group("value")).alias("own"))
    )
    width = _block_width(col("level"))
    covered_steps = explode(
        sequence(col("block") * width, (col("block") + 1) * width - 1)
    )
    step_rows = blocks.withColumn("step", covered_steps).unionByName(
        _number_load_steps(log), allowMissingColumns=True
    )
    blocks_per_step = step_rows.groupBy("symbol", "step").agg(
        F.max("loaded_at").alias("loaded_at"),
        sort_array(collect_list("own")).alias("blocks"),
    )
    return with_columns_evaluated_once(
        blocks_per_step, {"passing": _merge_block_moments()}
    ).drop("step", "blocks")


def _block_width(level: Column) -> Column:
    return call_function("shiftleft", lit(1), level)


def _without_higher_moments(moments: Moments) -> Column:
    """Pack `moments` with null third and fourth moments, which per-load statistics do not need."""
    null_double = lit(None).cast("double")
    return replace(moments, m3=null_double, m4=null_double).pack()


def _empty_moments() -> Column:
    return Moments.of_value(lit(None).cast("double")).pack()


@cache
def _merge_block_moments() -> Column:
    def merge_moments(acc: Column, block_moments: Column) -> Column:
        return Moments.unpack(acc).merge(Moments.unpack(block_moments)).pack()

    return aggregate("blocks", _empty_moments(), merge_moments)


@cache
def _statistic_columns() -> tuple[Column, ...]:
    moments_by_side = {
        "close": Moments.unpack("close").merge(Moments.unpack("passing"))
    }
    return *count_columns(moments_by_side), *metric_columns(moments_by_side)


def _number_load_steps(log: DataFrame) -> DataFrame:
    """Assign a per-symbol `step` number to each load that adds or replaces a superseded value."""
    load_times = explode(array("loaded_at", "replaced_at")).alias("loaded_at")
    step = row_number().over(Window.partitionBy("symbol").orderBy("loaded_at"))
    return (
        _get_superseded_versions(log)
        .select("symbol", load_times)
        .distinct()
        .withColumn("step", step)
    )


def _get_superseded_versions(log: DataFrame) -> DataFrame:
    return _versions(log).filter(
        col("value").isNotNull() & col("replaced_at").isNotNull()
    )


def _versions(log: DataFrame) -> DataFrame:
    """Return the highest version of each day per load, with `replaced_at` if it is superseded.

    A version becomes current only if its `return_id` exceeds those of all earlier loads for that
    day. Otherwise its `value` is null.
    """
    valid_rows = log.filter(col("symbol").isNotNull() & col("loaded_at").isNotNull())
    latest_per_load = valid_rows.groupBy(*DAY_KEY, "loaded_at").agg(
        F.max("return_id").alias("return_id"),
        finite_or_null(latest_value("close_return")).alias("close_return"),
    )
    day_window = Window.partitionBy(*YEAR_KEY, "trade_date").orderBy("loaded_at")
    preceding_frame = day_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_id = col("best_before")
    becomes_current = max_previous_id.isNull() | (col("return_id") > max_previous_id)
    return (
        # Repartition by year so the per-day windows and per-load aggregates share one shuffle.
        latest_per_load.select("*", trade_year())
        .repartition(*YEAR_KEY)
        .withColumn("best_before", F.max("return_id").over(preceding_frame))
        .withColumn("is_first", max_previous_id.isNull())
        .withColumn("value", when(becomes_current, col("close_return")))
        .withColumn("current_from", when(becomes_current, col("loaded_at")))
        .withColumn(
            "replaced_at", expr("lead(current_from) IGNORE NULLS").over(day_window)
        )
    )
