"""Approximate nearest-neighbour search by query-aware collision counting (Huang et al., 2015).

The index holds one sorted array per random projection. In each array, the search centres a window
on the query's projected value, then widens all windows together instead of rehashing at a larger
radius. Vectors that fall in enough windows are verified by computing their exact distance.

Vectors and queries are stored once, in blocks, and a task reads one block of each. Vector blocks
are searched in waves of increasing size. A query's results so far bound its radius in the next
wave, so later blocks verify fewer vectors and emit very few matches.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, row_number, struct

from tickfold.llm.arrays import binomial_lower_bound, concat_ranges
from tickfold.storage.blocks import BlockStore
from tickfold.storage.files import create_empty_table, materialize

# Window half-width as a multiple of the search radius. A vector one radius away from the query
# falls in the window with probability `_COLLISION_PROBABILITY`.
_HALF_WIDTH = 1.2
_COLLISION_PROBABILITY = math.erf(_HALF_WIDTH / math.sqrt(2))

# Visiting one window entry costs about as much as range-checking this many positions.
_PLACES_PER_VISIT = 32
_MAX_TASKS = 100_000

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CollisionSearch:
    """Settings for finding each true neighbour with a probability of at least `target_recall`.

    More `projections` mean more collision counting but fewer exact distance computations. The
    radius grows by a factor of at least `growth` per step, capped at the k-th smallest distance
    verified so far. Each wave multiplies the number of blocks searched by `wave_growth`.
    """

    projections: int = 128
    target_recall: float = 0.97
    growth: float = 1.2
    index_block_rows: int = 8192
    query_block_rows: int = 4096
    wave_growth: int = 16
    seed: int = 1


class SortedProjections:
    """A random projection index over one block of vectors."""

    def __init__(self, vectors: np.ndarray, config: CollisionSearch):
        rng = np.random.default_rng(config.seed)
        self.vectors, self.growth = vectors, config.growth
        self.lines = rng.normal(size=(config.projections, vectors.shape[1]))
        self.threshold = binomial_lower_bound(
            len(self.lines), _COLLISION_PROBABILITY, config.target_recall
        )
        values = self.lines @ vectors.T
        order = np.argsort(values, axis=1)
        self.rows = order.ravel().astype(np.min_scalar_type(len(vectors)))
        self.places = np.empty(order.shape, self.rows.dtype)
        np.put_along_axis(self.places, order, np.arange(len(vectors)), 1)
        # Complex numbers sort by real part first, so one binary search covers all projections.
        self.line_numbers = np.arange(len(self.lines))
        self.keys = (
            self.line_numbers[:, None] + 1j * np.take_along_axis(values, order, 1)
        ).ravel()

    def nearest(
        self, query: np.ndarray, k: int, is_excluded: np.ndarray, bound: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices verified for `query`, in ascending order, and their distances.

        The search stops when `k` verified rows lie within the radius or the radius reaches `bound`.
        All true neighbours are then within the radius, so each meets the collision threshold with
        a probability of at least the target recall.
        """
        centres = self.line_numbers + 1j * (self.lines @ query)
        prev_lower = prev_upper = self.keys.searchsorted(centres)
        counts = np.zeros(len(self.vectors), np.int64)
        is_pending = ~is_excluded
        distances = np.full(len(self.vectors), np.inf)
        # Enforce a minimum radius, since projections of equal vectors may differ by rounding error.
        min_radius = 1e-9 * np.abs(query).max() + np.finfo(float).tiny
        k = min(k, len(counts))
        # Size the initial windows to hold about k vectors on either side.
        edges = self.keys[
            np.minimum(prev_lower + k, (self.line_numbers + 1) * len(counts) - 1)
        ]
        radius = max(min_radius, min(bound, np.median(np.abs((edges - centres).imag))))
        while is_pending.any():
            half_width = complex(0, _HALF_WIDTH * radius)
            lower = self.keys.searchsorted(centres - half_width)
            upper = self.keys.searchsorted(centres + half_width, "right")
            starts = np.append(lower, prev_upper)
            stops = np.append(prev_lower, upper)
            if (stops - starts).sum() * _PLACES_PER_VISIT < self.places.size:
                new_rows = self.rows[concat_ranges(starts, stops - starts)]
                counts += np.bincount(new_rows, minlength=len(counts))
            else:
                counts[:] = self._collisions(lower, upper)
            prev_lower, prev_upper = lower, upper

            candidates = np.flatnonzero(is_pending & (counts >= self.threshold))
            is_pending[candidates] = False
            diffs = self.vectors.take(candidates, axis=0)
            diffs -= query
            distances[candidates] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            max_radius = min(bound, np.partition(distances, k - 1)[k - 1])
            if max_radius <= radius:
                break
            # Estimate the k-th neighbour's distance from the k-th highest collision rate.
            collision_rate = max(1, np.partition(counts, -k)[-k]) / (
                len(self.lines) + 1
            )
            estimate = (
                _HALF_WIDTH * radius / NormalDist().inv_cdf((1 + collision_rate) / 2)
            )
            radius = min(max_radius, max(radius * self.growth, estimate))
        verified = np.flatnonzero(~is_pending & ~is_excluded)
        return verified, distances[verified]

    def _collisions(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Count the windows containing each vector, using its positions in the sorted arrays."""
        starts = (lower - self.line_numbers * len(self.vectors)).astype(
            self.places.dtype
        )
        widths = (upper - lower).astype(self.places.dtype)
        # Positions are unsigned, so those before a window wrap around and fail the range check.
        in_window = self.places - starts[:, None] < widths[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(self.lines))
        )


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    config: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, or all vectors if there are fewer.

    Both tables have `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a
    1-based `rank`, `vec_id` and `score`, the exact Euclidean distance. Ties go to the smaller id,
    and vectors with the same id as the query are excluded.

    Rows are dropped if the id or vector is null, or the vector is empty, all zeros, or has a null
    or non-finite component. Only vectors of the same dimension are compared. Matches are
    deduplicated by id, keeping the minimum distance. If either table is empty, so is the result.
    """
    if config.wave_growth < 2:
        raise ValueError("a wave must at least double the number of blocks searched")
    index = _partition_into_blocks(
        _filter_valid_vectors(vectors_df), config.index_block_rows
    )
    queries_df = materialize(_filter_valid_vectors(queries_df), "queries")
    top_k_df = _rank_top_k(
        create_empty_table(queries_df.sparkSession, _MATCH_SCHEMA), k
    )
    num_searched = 0
    while num_searched < len(index):
        wave = range(
            num_searched, min(len(index), max(num_searched, 1) * config.wave_growth)
        )
        bounds_df = (
            top_k_df.filter(col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "bound_id", "bound")
        )
        matches_df = _search_wave(
            index, wave, queries_df.join(bounds_df, "vec_id", "left"), k, config
        )
        top_k_df = materialize(
            _rank_top_k(top_k_df.drop("rank").union(matches_df), k), "neighbours"
        )
        num_searched = wave.stop
    return top_k_df


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        col("vec_id").cast("long"), col("embedding").alias("embedding")
    )


def _partition_into_blocks(df: DataFrame, rows_per_block: int) -> BlockStore:
    partition_key = struct("vec_id", "embedding")
    num_blocks = df.count() // rows_per_block + 1
    return BlockStore.deal(df.distinct(), partition_key, num_blocks, "vector-blocks")


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    deduped_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_wave(
    index: BlockStore,
    wave: range,
    queries_df: DataFrame,
    k: int,
    config: CollisionSearch,
) -> DataFrame:
    """Search every query block against each `index` block listed in `wave`."""
    default_bounds = {"bound": math.inf, "bound_id": 2**63 - 1}
    query_blocks = _partition_into_blocks(
        queries_df.fillna(default_bounds), config.query_block_rows
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_id in batch["id"].to_pylist():
                wave_offset, query_block_id = divmod(tile_id, len(query_blocks))
                yield from _search_tile(
                    index.read(wave[wave_offset]),
                    query_blocks.read(query_block_id),
                    k,
                    config,
                )

    num_tiles = len(wave) * len(query_blocks)
    tiles_df = queries_df.sparkSession.range(
        num_tiles, numPartitions=min(max(num_tiles, 1), _MAX_TASKS)
    )
    return tiles_df.mapInArrow(search_partition, _MATCH_SCHEMA)


def _search_tile(
    block: pa.Table, queries: pa.Table, k: int, config: CollisionSearch
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` matches in `block` that rank no worse than `(bound, bound_id)`."""
    length_expr = pc.list_value_length(pc.field("embedding"))
    lengths = (pc.list_value_length(rows["embedding"]) for rows in (block, queries))
    for dim in np.intersect1d(*lengths).tolist():
        vector_rows, query_rows = (
            rows.filter(length_expr == dim) for rows in (block, queries)
        )
        vector_rows = vector_rows.sort_by("vec_id")
        matches = []
        ids = vector_rows["vec_id"].to_numpy()
        index = SortedProjections(_to_matrix(vector_rows), config)
        columns = (
            query_rows[name].to_numpy() for name in ("vec_id", "bound_id", "bound")
        )
        for query, query_id, bound_id, bound in zip(_to_matrix(query_rows), *columns):
            rows, distances = index.nearest(query, k, ids == query_id, bound)
            within_bound = (distances < bound) | (
                (distances == bound) & (ids[rows] <= bound_id)
            )
            top_k = np.argsort(distances, stable=True)[: min(k, within_bound.sum())]
            matches.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
        )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
