"""Order-dependent operations on series that are too large for a single task.

A window partitioned by symbol sends a symbol's entire series to one task. This module instead
range-partitions the data, using randomly sampled rows as boundaries. Ranges are of similar size
even when the data is skewed toward one symbol or timestamp. A window runs within each range, and
only the values needed across a boundary are passed from one range to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    get,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickfold.operators.frames import (
    get_shuffle_partitions,
    with_columns_evaluated_once,
)
from tickfold.storage.files import materialize

# Target average range size. Ranges grow beyond it once the number of ranges is capped.
ROWS_PER_RANGE = 20_000

_RANGES_PER_TASK = 16

# The boundaries are sent to every task; this limit keeps them to a few megabytes.
_MAX_RANGE_BOUNDARIES = 50_000

_SEED = 20_240_228


class _RangePartitioner:
    """Range-partition `df` by `columns`, using sampled rows as boundaries.

    The boundaries are materialized so they are consistent across plan branches and task retries.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], rows_per_range: int):
        self._sort_key = struct(*columns)
        target_size = min(
            _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            _MAX_RANGE_BOUNDARIES,
        )
        sample_df = materialize(
            df.select(*columns).sample(1 / rows_per_range, _SEED), "cuts"
        )
        sample_size = sample_df.count()
        if sample_size > target_size:
            sample_df = materialize(
                sample_df.sample(target_size / sample_size, _SEED).limit(
                    _MAX_RANGE_BOUNDARIES
                ),
                "cuts",
            )
            sample_size = sample_df.count()
        self._search_steps = sample_size.bit_length()
        self._cuts = sample_df.agg(
            sort_array(collect_set(self._sort_key)).alias("cuts")
        )

    def cut_rows(self) -> DataFrame:
        """Return the boundary rows, each with the `range_id` of the range that it starts."""
        boundaries_df = self._cuts.select(posexplode("cuts"))
        return boundaries_df.select("col.*", (col("pos") + 1).alias("range_id"))

    def place(self, df: DataFrame) -> DataFrame:
        """Add `range_id` (number of boundaries at or before the row) and the boundary flag `is_cut`."""
        sort_key = col("sort_key")
        n_passed = col("passed")
        boundaries = self._cuts.scalar()
        df = df.withColumns({"sort_key": self._sort_key, "passed": lit(0)})
        # Binary search, unrolled into one projection per step.
        for step in reversed(range(self._search_steps)):
            candidate = n_passed + 2**step
            should_advance = get(boundaries, candidate - 1) <= sort_key
            df = df.withColumn(
                "passed", when(should_advance, candidate).otherwise(n_passed)
            )
        range_cols = {
            "range_id": n_passed,
            "is_cut": get(boundaries, n_passed - 1).eqNullSafe(sort_key),
        }
        return with_columns_evaluated_once(df, range_cols).drop("sort_key", "passed")


def pair_consecutive_rows(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Deduplicate rows and add each row's predecessor within its `key_col` group as `previous`.

    The first row of each group is dropped. Rows with equal `key_col` and `order_cols` must be exact
    duplicates. A single shuffle both sorts and deduplicates: a row duplicated often enough to cause
    skew is sampled as a boundary, and boundary rows are filtered out before the shuffle and added
    back once to each adjacent range.
    """
    value_cols = [
        name for name in df.columns if name != key_col and name not in order_cols
    ]
    partitioner = _RangePartitioner(
        df, [key_col, *order_cols, *value_cols], rows_per_range
    )
    adjacent_range_ids = explode(array(col("range_id") - 1, col("range_id")))
    boundaries_df = partitioner.cut_rows().withColumn("range_id", adjacent_range_ids)
    partitioned_df = (
        partitioner.place(df)
        .filter(~col("is_cut"))
        .drop("is_cut")
        .unionByName(boundaries_df)
    )

    range_window = Window.partitionBy("range_id", key_col).orderBy(*order_cols)
    paired_df = partitioned_df.withColumn(
        "previous", lag(struct(*order_cols, *value_cols)).over(range_window)
    )
    is_duplicate = struct(*order_cols) == struct(
        *(f"previous.{name}" for name in order_cols)
    )
    return paired_df.filter(col("previous").isNotNull() & ~is_duplicate).drop(
        "range_id"
    )


def with_running_totals(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a per-key cumulative sum `running_<name>` and total `total_<name>` for each of `sum_cols`.

    Rows are summed in `order_cols` order, which must be unique within a key. `df` is scanned three
    times, so pass a materialized table.
    """
    partitioned_df = _RangePartitioner(
        df, [key_col, *order_cols], rows_per_range
    ).place(df)
    key_window = Window.partitionBy(key_col)
    preceding_ranges = key_window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy("range_id", key_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = subtotals_df.select(
        "range_id",
        key_col,
        *(
            F.sum(name).over(preceding_ranges).alias(f"carried_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(key_window).alias(f"total_{name}") for name in sum_cols),
    )

    range_window = Window.partitionBy("range_id", key_col).orderBy(*order_cols)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(offsets_df, ["range_id", key_col]).select(
        *df.columns,
        *(
            (zeroifnull(f"carried_{name}") + F.sum(name).over(cumulative_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )
