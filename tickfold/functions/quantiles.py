"""Approximate percentiles based on mergeable sketches, for both batch and streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
)

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 10_000


def approx_percentiles(value: Column | str, percents: Sequence[int]) -> list[Column]:
    """Build aggregates for the exact count `n` and an `estimates` array, one entry per percent."""
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx(value, quantiles, ACCURACY)
    return [count(value).alias("n"), estimates.alias("estimates")]


def explode_percentiles(percents: Sequence[int], value_col: str) -> Column:
    """Explode `estimates` into one row per entry, with columns `percent` and `value_col`."""
    entries = (
        struct(lit(percent).alias("percent"), get("estimates", index).alias(value_col))
        for index, percent in enumerate(percents)
    )
    return inline(array(*entries))
