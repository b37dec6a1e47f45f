"""Mergeable central moments and the return statistics derived from them.

Five values (count, mean, M2, M3, M4) are sufficient for every statistic the library reports. They
can be stored and merged, so new returns are added incrementally without rescanning the history.
The merge formulas follow Chan, Golub and LeVeque (1979) and Pébay (2008).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

MOMENTS_TYPE = "struct<n: bigint, mean: double, m2: double, m3: double, m4: double>"

# Built-in aggregate functions used to derive the moments. Spark prunes any that are unused.
AGGREGATES = {
    "count": count,
    "least": F.min,
    "greatest": F.max,
    "average": avg,
    "variance": var_pop,
    "skewness": F.skewness,
    "kurtosis": F.kurtosis,
}


def _shift_power_sums(sums: Sequence[Column], offset: Column) -> list[Column]:
    """Convert sums of x^k to sums of (x + offset)^k for k = 0..4, using the binomial theorem."""
    shifted = []
    for power in range(len(sums)):
        total = sums[0]
        for k in range(1, power + 1):
            total = total * offset + comb(power, k) * sums[k]
        shifted.append(total)
    return shifted


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, mean, and sums of the 2nd to 4th powers of the deviations from the mean.

    `mean` is null if there are no values. If all values are equal, `mean` is exactly that value
    and `m2` is exactly 0, so floating-point error never shows up as variance.
    """

    n: Column
    mean: Column
    m2: Column
    m3: Column
    m4: Column

    @classmethod
    def of_value(cls, value: Column) -> Moments:
        """Return the moments of a single value, or empty moments if it is null."""
        zero = lit(0.0)
        return cls(value.isNotNull().cast("bigint"), value, zero, zero, zero)

    @classmethod
    def of_group(cls, value: Column | str) -> Moments:
        """Build aggregate expressions for the moments of a group's non-null values."""
        return cls.from_aggregates(
            {name: agg_fn(value) for name, agg_fn in AGGREGATES.items()}
        )

    @classmethod
    def from_aggregates(cls, aggs: Mapping[str, Column]) -> Moments:
        """Derive the moments from the results of `AGGREGATES`."""
        has_variance = aggs["least"] < aggs["greatest"]
        m2 = aggs["count"] * aggs["variance"]
        m3 = m2 * sqrt(aggs["variance"]) * aggs["skewness"]
        m4 = m2 * aggs["variance"] * (aggs["kurtosis"] + 3)
        mean = when(has_variance, aggs["average"]).otherwise(aggs["least"])
        return cls(
            aggs["count"],
            mean,
            *(when(has_variance, m).otherwise(0.0) for m in (m2, m3, m4)),
        )

    @classmethod
    def from_power_sums(cls, sums: Sequence[Column], centre: Column) -> Moments:
        """Derive the moments from power sums about `centre`. Inverse of `power_sums`."""
        mean_offset = try_divide(sums[1], sums[0])
        _, _, m2, m3, m4 = _shift_power_sums(sums, -coalesce(mean_offset, lit(0.0)))
        return cls(sums[0], centre + mean_offset, greatest(m2, lit(0.0)), m3, m4)

    @classmethod
    def unpack(cls, column: Column | str) -> Moments:
        """Read the moments from a struct column of `MOMENTS_TYPE`."""
        struct_col = col(column) if isinstance(column, str) else column
        return cls(*(struct_col[field] for field in cls.__dataclass_fields__))

    def pack(self) -> Column:
        """Return the moments as a struct column of `MOMENTS_TYPE`."""
        return struct(*(value.alias(field) for field, value in vars(self).items()))

    def power_sums(self, centre: Column) -> list[Column]:
        """Return sums of (x - centre)^k for k = 0..4. Sums about the same centre are additive."""
        offset = coalesce(self.mean - centre, lit(0.0))
        return _shift_power_sums([self.n, lit(0.0), self.m2, self.m3, self.m4], offset)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both samples."""
        n = self.n + other.n
        pooled_mean = self.mean + (other.mean - self.mean) * try_divide(other.n, n)
        mean = coalesce(pooled_mean, self.mean, other.mean)
        self_sums = self.power_sums(mean)
        other_sums = other.power_sums(mean)
        return Moments(
            n, mean, *(self_sums[power] + other_sums[power] for power in (2, 3, 4))
        )

    @property
    def varied(self) -> Column:
        """Whether the variance is nonzero, i.e. at least two values differ."""
        return self.m2 > 0

    @property
    def std(self) -> Column:
        """Sample standard deviation, or null for fewer than two values."""
        return when(self.n > 1, sqrt(try_divide(self.m2, self.n - 1)))

    @property
    def ratio(self) -> Column:
        """Mean divided by standard deviation, or null if there is no variance."""
        return try_divide(self.mean, self.std)

    @property
    def skewness(self) -> Column:
        """Population skewness, or null if there is no variance."""
        return try_divide(sqrt(self.n) * self.m3, self.m2**1.5)

    @property
    def kurtosis(self) -> Column:
        """Population excess kurtosis, or null if there is no variance."""
        return try_divide(self.n * self.m4, self.m2**2) - 3


def count_columns(moments_by_side: Mapping[str, Moments]) -> list[Column]:
    """Return an `n_<side>` column for each side, such as 'open' or 'close'."""
    return [moments.n.alias(f"n_{side}") for side, moments in moments_by_side.items()]


def metric_columns(moments_by_side: Mapping[str, Moments]) -> list[Column]:
    """Return the `avg_<side>_return`, `std_<side>_return` and `volatility_<side>` columns.

    Volatility here is the signed ratio avg / std. The name is kept because dashboards depend on it.
    """
    return [
        *(
            moments.mean.alias(f"avg_{side}_return")
            for side, moments in moments_by_side.items()
        ),
        *(
            moments.std.alias(f"std_{side}_return")
            for side, moments in moments_by_side.items()
        ),
        *(
            moments.ratio.alias(f"volatility_{side}")
            for side, moments in moments_by_side.items()
        ),
    ]


def shape_columns(moments_by_side: Mapping[str, Moments]) -> list[Column]:
    """Return the `skewness_<side>` and `kurtosis_<side>` columns."""
    return [
        *(
            moments.skewness.alias(f"skewness_{side}")
            for side, moments in moments_by_side.items()
        ),
        *(
            moments.kurtosis.alias(f"kurtosis_{side}")
            for side, moments in moments_by_side.items()
        ),
    ]
