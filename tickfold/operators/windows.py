"""Sliding windows and window returns, measured from a window's first tick to its last.

Only the first and last ticks are needed, and they are computed with min and max. Spark can
therefore aggregate partially before the shuffle, streaming state holds two ticks per open window
regardless of tick rate, and duplicates do not affect the result. The same functions work for batch
and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window_time

from tickfold.functions.counting import count_distinct_in_bucket, id_bucket
from tickfold.functions.numbers import simple_return
from tickfold.schemas import PRICES

# A window needs at least two ticks to have a return.
MIN_TICKS = 2


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned windows [start, end) of `length` seconds, starting every `slide` seconds."""

    length: int = 15
    slide: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(f"need 0 < slide <= length, got {self}")

    @property
    def pane(self) -> int:
        """The pane length in seconds: the longest interval that never crosses a window boundary."""
        return gcd(self.length, self.slide)

    def over(self, time_col: Column | str) -> Column:
        """Return a `window` column that assigns each row to every window containing `time_col`."""
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    def over_windows(self) -> Column:
        """Apply `over` to already windowed rows, using the last instant of their `window`."""
        return self.over(window_time("window"))


DEFAULT_WINDOW = SlidingWindow()


@dataclass(frozen=True)
class TickLayout:
    """The sort columns (`order`) and payload columns (`values`) of a packed tick.

    The last column of `order` is an integer that identifies the tick.
    """

    order: tuple[str, ...]
    values: tuple[str, ...] = (*PRICES, "volume")

    @property
    def id(self) -> str:
        return self.order[-1]

    def carrying(self, *values: str) -> "TickLayout":
        """Return a copy with the same sort columns and the given payload columns."""
        return replace(self, values=values)

    def pack(self) -> Column:
        """Pack a tick into a struct that sorts by `order`."""
        return struct(*self.order, *self.values)

    def ends_differ(self) -> Column:
        """Check that `first` and `last` are distinct ticks, which is required for a return."""
        return col(f"first.{self.id}") != col(f"last.{self.id}")


def first_last_aggregates(
    first: Column | str, last: Column | str | None = None
) -> list[Column]:
    """Build the `first` and `last` aggregates over packed ticks or partial aggregates of them."""
    return [
        F.min(first).alias("first"),
        F.max(first if last is None else last).alias("last"),
    ]


def aggregate_windows(
    ticks: DataFrame,
    layout: TickLayout,
    window: SlidingWindow,
    count_ticks: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `first` and `last` tick per `symbol`, `window` and `by` columns.

    `count_ticks` adds the exact distinct tick count, `n_ticks`, at the cost of a second shuffle.
    """
    if not count_ticks:
        return ticks.groupBy("symbol", window.over("ts"), *by).agg(
            *first_last_aggregates(layout.pack())
        )
    by_window = aggregate_panes(ticks, layout, window, by).groupBy(
        "symbol", window.over_windows(), *by
    )
    return by_window.agg(
        *first_last_aggregates("first", "last"), F.sum("n_ticks").alias("n_ticks")
    )


def aggregate_panes(
    ticks: DataFrame, layout: TickLayout, window: SlidingWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate `first`, `last` and `n_ticks` per `symbol`, pane, id bucket and `by` columns.

    The output's `window` column holds the pane. Overlapping windows then only need to replicate
    these partial aggregates instead of individual ticks.
    """
    pane = F.window("ts", f"{window.pane} seconds")
    return ticks.groupBy("symbol", pane, id_bucket(layout.id), *by).agg(
        *first_last_aggregates(layout.pack()),
        count_distinct_in_bucket(layout.id).alias("n_ticks"),
    )


def first_to_last_return(
    price: str, first: str = "first", last: str = "last"
) -> Column:
    """Compute the simple return of `price` from the `first` tick to the `last` tick."""
    return simple_return(col(f"{last}.{price}"), col(f"{first}.{price}"))


def window_columns(count_ticks: bool = False) -> list[Column]:
    """Return the `window_end` and optional `n_ticks` columns for `aggregate_windows` output."""
    window_end = col("window.end").alias("window_end")
    return [window_end, col("n_ticks")] if count_ticks else [window_end]


@cache
def return_columns() -> tuple[Column, ...]:
    """Build the four `<price>_return` columns and last `volume` from `first_last_aggregates`."""
    returns = (first_to_last_return(price).alias(f"{price}_return") for price in PRICES)
    return *returns, col("last.volume").alias("volume")
