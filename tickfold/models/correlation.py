"""Exact pairwise correlations between symbols, using the overlapping days of each pair.

With missing days there is no exact shortcut to the top peers, so every pair is computed, but pairs
are never joined or shuffled as rows. Symbols are hash-partitioned into blocks of bounded size, and
each block is stored once. A task reads two blocks, correlates them with a few matrix products and
emits only a few rows per symbol. It accumulates the products one calendar period at a time, so its
memory use is independent of both the number of symbols and the length of their history.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    get,
    median,
    row_number,
    size,
    sort_array,
    unix_date,
    zeroifnull,
)

from tickfold.functions.numbers import is_finite
from tickfold.models.series import MIN_DAYS, to_dense_matrix, pack_series
from tickfold.operators.components import connected_components
from tickfold.storage.blocks import BlockStore
from tickfold.storage.files import materialize

SYMBOLS_PER_BLOCK = 1000
DAYS_PER_PERIOD = 1024

# A variance below this fraction of its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4

# Round correlations to this many decimals for ranking, so ties do not depend on summation order.
_RANK_DECIMALS = 9


class Tile(NamedTuple):
    """Correlations of `symbols` (rows) with `peers` (columns); NaN where not comparable."""

    symbols: np.ndarray
    peers: np.ndarray
    n_days: np.ndarray
    correlation: np.ndarray

    def mirrored(self) -> "Tile":
        return Tile(self.peers, self.symbols, self.n_days.T, self.correlation.T)


class ReturnsBlock(NamedTuple):
    """A block's returns for one period. `values` has one row per symbol and NaN for missing days.

    `centres` holds the centring value (a typical return) of each symbol with data in this period.
    A symbol's centre is the same in all its periods.
    """

    values: np.ndarray
    centres: np.ndarray


PeriodPairs = Iterable[tuple[ReturnsBlock, ReturnsBlock]]


def correlate(
    read_periods: Callable[[], PeriodPairs], shape: tuple[int, int], min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation of every left/right row pair.

    Both cover all periods. The correlation is NaN if a pair overlaps on fewer than `min_days` days
    or either series is constant on them. The periods are read a second time only if a pair's
    overlapping returns are far enough from their centre to lose precision.
    """
    sums = np.zeros((6, *shape))
    for left, right in read_periods():
        has_x, has_y = (
            np.isfinite(block.values).astype(float) for block in (left, right)
        )
        x, y = (
            np.nan_to_num(block.values - block.centres[:, None])
            for block in (left, right)
        )
        for total, (lhs, rhs) in zip(sums, _sum_product_operands(has_x, has_y, x, y)):
            total += lhs @ rhs.T

    n, _, _, sum_xx, sum_yy, _ = sums
    correlation, is_unstable = _pearson_from_sums(sums)
    is_comparable = (n >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    correlation[~is_comparable] = np.nan
    rows, columns = np.nonzero(is_comparable & is_unstable)
    if len(rows):
        correlation[rows, columns] = _correlate_pairs(read_periods(), rows, columns)
    return n.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def _sum_product_operands(
    has_x: np.ndarray, has_y: np.ndarray, x: np.ndarray, y: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the operand pairs whose dot products over days are the `_pearson_from_sums` inputs."""
    return [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x**2, has_y),
        (has_x, y**2),
        (x, y),
    ]


def _pearson_from_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlations for `sums` and a mask of the numerically unstable ones."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / n
        centred_yy = sum_yy - sum_y**2 / n
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(centred_xx * centred_yy)
    is_unstable = (centred_xx < _CANCELLATION_THRESHOLD * sum_xx) | (
        centred_yy < _CANCELLATION_THRESHOLD * sum_yy
    )
    return correlation, is_unstable


def _correlate_pairs(
    periods: PeriodPairs, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Correlate left row `rows[i]` with right row `columns[i]` for each i.

    Each pair is centred on its first overlapping day, so a constant series becomes exactly zero.
    """
    sums = np.zeros((6, len(rows)))
    centres = np.zeros((2, len(rows)))
    for left, right in periods:
        for start in range(0, len(rows), len(left.values)):
            batch = slice(start, start + len(left.values))
            values = np.stack([left.values[rows[batch]], right.values[columns[batch]]])
            overlap = np.isfinite(values).all(axis=0)
            first_values = values[:, np.arange(len(overlap)), overlap.argmax(axis=1)]
            centres[:, batch] = np.where(
                sums[0, batch] > 0, centres[:, batch], first_values
            )
            x, y = np.where(overlap, values - centres[:, batch, None], 0.0)
            for total, (lhs, rhs) in zip(
                sums, _sum_product_operands(overlap, overlap, x, y)
            ):
                total[batch] += (lhs * rhs).sum(axis=1)
    return _pearson_from_sums(sums)[0]


def _pack_series_by_period(closes: DataFrame) -> DataFrame:
    """Pack returns into one row per symbol and `period`, with per-symbol `n_days` and `centre`."""
    with_period_df = closes.withColumn(
        "period", floor(unix_date("trade_date") / DAYS_PER_PERIOD)
    )
    series_df = pack_series(with_period_df.repartition("symbol"), "period")
    sorted_returns = sort_array(F.filter("returns", is_finite))
    period_median = get(sorted_returns, (size(sorted_returns) / 2).cast("int"))
    symbol_window = Window.partitionBy("symbol")
    return series_df.withColumns(
        {
            "n_days": F.sum(size("days")).over(symbol_window),
            "centre": median(period_median).over(symbol_window),
        }
    )


def _get_block_symbols(blocks: BlockStore, block_id: int) -> pa.Array:
    """Return the distinct symbols of a block, sorted by code point."""
    symbols = pa.array([], pa.string())
    for period in blocks.parts(block_id):
        period_symbols = blocks.read(block_id, period, ["symbol"])["symbol"]
        symbols = pa.chunked_array([symbols, *period_symbols.chunks]).unique()
    return symbols.sort()


def _build_returns_block(
    series: pa.Table, symbols: pa.Array, calendar: np.ndarray
) -> ReturnsBlock:
    """Convert one stored period of a block to a `ReturnsBlock` with a row for each of `symbols`."""
    rows = pc.index_in(series["symbol"], symbols).to_numpy()
    values = np.full((len(symbols), len(calendar)), np.nan)
    centres = np.zeros(len(symbols))
    values[rows] = to_dense_matrix(series.to_pandas(), calendar, np.nan)
    centres[rows] = series["centre"].to_numpy()
    return ReturnsBlock(values, centres)


def _compute_tile(
    blocks: BlockStore, left_id: int, right_id: int, min_days: int
) -> Tile:
    """Correlate two blocks over their common periods."""
    symbols, peers = (
        _get_block_symbols(blocks, block_id) for block_id in (left_id, right_id)
    )

    def read_periods() -> PeriodPairs:
        for period in sorted(blocks.parts(left_id) & blocks.parts(right_id)):
            left, right = (
                blocks.read(block_id, period) for block_id in (left_id, right_id)
            )
            calendar = np.union1d(
                *(pc.list_flatten(table["days"]) for table in (left, right))
            )
            yield _build_returns_block(left, symbols, calendar), _build_returns_block(
                right, peers, calendar
            )

    labels = (array.to_numpy(zero_copy_only=False) for array in (symbols, peers))
    return Tile(*labels, *correlate(read_periods, (len(symbols), len(peers)), min_days))


def _map_tiles(
    series_df: DataFrame,
    reduce_tile: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_days: int,
    symbols_per_block: int,
) -> DataFrame:
    """Apply `reduce_tile` to the correlation tile of every ordered pair of blocks.

    `series_df` is the materialized output of `_pack_series_by_period`.
    """
    spark = series_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_symbols = series_df.select("symbol").distinct().count()
    # Use enough blocks to bound the block size and to give every core a pair of blocks.
    n_blocks = max(
        math.ceil(n_symbols / symbols_per_block), math.isqrt(2 * parallelism)
    )
    eligible_df = series_df.where(col("n_days") >= min_days).drop("n_days")
    blocks = BlockStore.deal(
        eligible_df, "symbol", n_blocks, "series-blocks", part="period"
    )

    def correlate_blocks(left_id: int, right_id: int) -> Iterator[pd.DataFrame]:
        tile = _compute_tile(blocks, left_id, right_id, min_days)
        if left_id == right_id:
            np.fill_diagonal(tile.correlation, np.nan)
            symmetric = np.minimum(tile.correlation, tile.correlation.T)
            yield reduce_tile(tile._replace(correlation=symmetric))
        else:
            yield from (reduce_tile(tile), reduce_tile(tile.mirrored()))

    def correlate_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Tile IDs enumerate the lower triangle of the block matrix in row-major order.
        for tile_id in (id_ for batch in batches for id_ in batch["id"]):
            right_id = (math.isqrt(8 * tile_id + 1) - 1) // 2
            yield from correlate_blocks(tile_id - math.comb(right_id + 1, 2), right_id)

    n_tiles = math.comb(len(blocks) + 1, 2)
    return spark.range(n_tiles, numPartitions=max(n_tiles, 1)).mapInPandas(
        correlate_tiles, schema
    )


def correlated_peers(
    closes: DataFrame,
    top: int = 5,
    min_days: int = MIN_DAYS,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's `top` most correlated peers, breaking ties by ascending peer name."""

    def select_top_peers(tile: Tile) -> pd.DataFrame:
        score = np.round(tile.correlation, _RANK_DECIMALS)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top]
        rows = np.indices(top_indices.shape)[0].ravel()
        columns = top_indices.ravel()
        result = {
            "symbol": tile.symbols[rows],
            "peer": tile.peers[columns],
            "n_days": tile.n_days[rows, columns],
            "correlation": tile.correlation[rows, columns],
            "score": score[rows, columns],
        }
        return pd.DataFrame(result).dropna()

    schema = (
        "symbol string, peer string, n_days bigint, correlation double, score double"
    )
    series_df = materialize(_pack_series_by_period(closes), "series")
    candidates_df = _map_tiles(
        series_df, select_top_peers, schema, min_days, symbols_per_block
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    )
    ranked_df = candidates_df.select(
        "symbol", rank.alias("place"), "peer", "n_days", "correlation"
    )
    return ranked_df.where(col("place") <= top)


def find_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a bipartite adjacency matrix with the lowest column in its component.

    Every row must have at least one edge.
    """
    sentinel = adjacency.shape[1]
    row_labels = adjacency.argmax(axis=1)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        new_labels = column_labels[
            np.where(adjacency, column_labels, sentinel).min(axis=1)
        ]
        if np.array_equal(new_labels, row_labels):
            return row_labels
        row_labels = new_labels


def correlation_clusters(
    closes: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_DAYS,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with correlation >= `threshold`.

    Each tile emits one edge per symbol while preserving the connectivity of its full edge set, so
    even a large group of identical series produces only a few rows per symbol.
    """

    def extract_edges(tile: Tile) -> pd.DataFrame:
        adjacency = tile.correlation >= threshold
        has_edge = adjacency.any(axis=1)
        adjacency = adjacency[has_edge]
        result = {
            "symbol": tile.symbols[has_edge],
            "n_links": adjacency.sum(axis=1),
            "hub": tile.peers[find_component_labels(adjacency)],
        }
        return pd.DataFrame(result)

    series_df = materialize(_pack_series_by_period(closes), "series")
    schema = "symbol string, n_links bigint, hub string"
    edges_df = _map_tiles(series_df, extract_edges, schema, min_days, symbols_per_block)
    edges_df = materialize(edges_df, "links")

    components_df = connected_components(edges_df.select("symbol", "hub")).toDF(
        "symbol", "least"
    )
    degrees_df = edges_df.groupBy("symbol").agg(F.sum("n_links").alias("n_links"))
    members_df = (
        series_df.select("symbol")
        .distinct()
        .join(components_df, "symbol", "left")
        .join(degrees_df, "symbol", "left")
        .withColumn("cluster_symbol", coalesce("least", "symbol"))
    )
    non_root_counts_df = components_df.groupBy(
        col("least").alias("cluster_symbol")
    ).count()
    return members_df.join(non_root_counts_df, "cluster_symbol", "left").select(
        "symbol",
        "cluster_symbol",
        (zeroifnull("count") + 1).alias("cluster_size"),
        zeroifnull("n_links").alias("n_links"),
    )
