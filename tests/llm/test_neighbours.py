"""Tests for collision-counting nearest neighbour search, using brute force as the reference."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import with_extra_columns
from tickfold.llm import neighbours
from tickfold.llm.neighbours import (
    CollisionSearch,
    SortedProjections,
    nearest_neighbours,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def on_a_sphere(count):
    vectors = np.random.default_rng(0).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def in_clusters(count):
    rng = np.random.default_rng(0)
    scales = 10.0 ** (np.arange(count) % 40 % 4 - 2)[:, None]
    centres = 1000 * rng.normal(size=(40, 16))
    return centres[np.arange(count) % 40] + scales * rng.normal(size=(count, 16))


@pytest.mark.parametrize("scatter", [on_a_sphere, in_clusters])
@pytest.mark.parametrize("wave_growth", [2, 16])
def test_recall_against_brute_force_across_blocks(spark, scatter, wave_growth):
    vectors = scatter(3000).astype(np.float32).astype(np.float64)
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    search = CollisionSearch(
        index_block_rows=1200, query_block_rows=25, wave_growth=wave_growth
    )
    results = sorted(
        collect_rows(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, search
            )
        )
    )
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 11)
    ]
    hits = 0
    for query_id, _, vec_id, score in results:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert vec_id != query_id and score == pytest.approx(
            distances[vec_id], rel=1e-12
        )
        hits += vec_id in np.argsort(distances)[:11]
    assert hits / len(results) >= 0.97


def test_verifies_only_small_fraction_of_vectors():
    vectors = on_a_sphere(8000)
    index = SortedProjections(vectors, CollisionSearch())
    verified_counts = [
        len(index.nearest(vectors[row], 10, np.arange(8000) == row)[0])
        for row in range(20)
    ]
    assert np.mean(verified_counts) < 0.35 * len(vectors)


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(vec_id, [0.1, 0.7, -3.0]) for vec_id in range(400)]
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1"),
        3,
        CollisionSearch(index_block_rows=99),
    )
    assert_rows_equal(result_df, [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)])


def test_smaller_id_from_later_wave_wins_tie_at_distance_bound(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(0, [1.0, 1.0]), *((n, [4.0, 5.0]) for n in range(1, 60))],
    )
    search = CollisionSearch(index_block_rows=10, wave_growth=3)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 8, search
    )
    assert_rows_equal(result_df, [(0, rank, rank, 5.0) for rank in range(1, 9)])


def test_tile_search_prunes_duplicates_that_lose_tie_at_distance_bound():
    block = pa.table({"vec_id": range(50), "embedding": [[1.0]] * 50})
    query = pa.table(
        {"vec_id": [99], "embedding": [[1.0]], "bound_id": [2], "bound": [0.0]}
    )
    (result,) = neighbours._search_tile(block, query, 10, CollisionSearch())
    assert result["vec_id"].to_pylist() == [0, 1, 2]


def test_distance_bound_reduces_verified_candidates():
    vectors = on_a_sphere(2000)
    index = SortedProjections(vectors, CollisionSearch())
    self_mask = np.arange(2000) == 0
    unbounded, bounded = (
        index.nearest(vectors[0], 10, self_mask, bound)[0] for bound in (inf, 1.0)
    )
    assert set(bounded) <= set(unbounded) and len(bounded) < len(unbounded) / 4


@pytest.mark.parametrize("count", [1, 255, 256, 900])
def test_window_scan_and_position_comparison_yield_same_candidates(monkeypatch, count):
    vectors, candidates = in_clusters(count), []
    index = SortedProjections(vectors, CollisionSearch())
    exclude_mask = np.zeros(count, bool)
    for cost in (0, 10**9):
        monkeypatch.setattr(neighbours, "_PLACES_PER_VISIT", cost)
        queries = [*vectors[:10], 1e6 * vectors[0]]
        candidates.append(
            [index.nearest(query, 10, exclude_mask)[0].tolist() for query in queries]
        )
    assert candidates[0] == candidates[1]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate(invalid_vectors, start=10), (None, [1.0, 1.0])]
    rows += [(0, [1.0, 0.0]), *[(1, [4.0, 4.0])] * 2, (2, [1.0, 1e30]), (1, [9.0, 6.0])]
    vectors_df = with_extra_columns(
        make_df(spark, VECTOR_SCHEMA, rows), ["score", "rank", "dimensions"]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert_rows_equal(result_df, [(0, 1, 1, 5.0), (0, 2, 2, float(np.float32(1e30)))])


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).isEmpty()
