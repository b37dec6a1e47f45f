"""Tests for the batch, word and group helpers shared by the operators."""

import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat

from tests.llm.corpus import make_documents_df, with_extra_columns
from tickfold.llm import words
from tickfold.llm.arrays import binomial_lower_bound, to_list_array, union_sets
from tickfold.llm.batches import BATCH_BYTES, with_kernel_columns
from tickfold.llm.groups import map_tiles, pair_blocks
from tickfold.llm.key_index import KeyIndex

KEYS = st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1), max_size=300)
TEXTS = st.lists(st.none() | st.text("ab1é中😀 .\n\xa0—", max_size=30), max_size=6)


@given(TEXTS)
def test_split_words_matches_regex(texts):
    patterns = {
        words.WHITESPACE: r"\S+",
        words.NON_LETTERS: "[abé中]+",
        words.NON_ALPHANUMERICS: r"\w+",
    }
    for separators, pattern in patterns.items():
        actual = words.split_words(
            pa.array(["cut off", *texts], pa.string())[1:], separators
        )
        assert to_list_array(*actual).to_pylist() == [
            re.findall(pattern, text or "") for text in texts
        ]


@given(st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=30))
def test_hash_words_is_deterministic_and_collision_free(sample_words):
    hashes = words.hash_words(pa.array(sample_words * 2, pa.string())).tolist()
    assert (
        len(set(zip(sample_words * 2, hashes)))
        == len(set(sample_words))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_union_sets_uses_smallest_member_as_root(pairs):
    sets = [{member} for member in range(12)]
    for left, right in pairs:
        for member in (merged := sets[left] | sets[right]):
            sets[member] = merged
    roots = np.arange(12)
    union_sets(roots, *np.array(pairs).T)
    assert roots.tolist() == list(map(min, sets))


@given(KEYS, KEYS)
def test_key_index_returns_first_position_of_each_key(keys, extra_keys):
    positions = KeyIndex.of(np.array(keys, np.int64)).find(
        np.array(keys + extra_keys, np.int64)
    )
    assert positions.tolist() == [[*keys, key].index(key) for key in keys + extra_keys]


def test_binomial_lower_bound_matches_tail_probabilities():
    assert [
        binomial_lower_bound(3, 0.5, confidence) for confidence in (0.1, 0.5, 0.8, 0.9)
    ] == [3, 2, 1, 0]


def test_kernel_columns_overwrite_same_name_columns_and_preserve_others(spark):
    df = with_extra_columns(
        make_documents_df(spark, ["ab", None]), ["SIZE", "_0", "a.b", "twice", "twice"]
    )
    result_df = with_kernel_columns(
        df, "text", lambda texts: [[7] * len(texts)], "size int"
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "_0",
        "a.b",
        "twice",
        "twice",
        "size",
    ]
    assert tuple(result_df.orderBy("doc_id").tail(1)[0]) == (
        1,
        None,
        "_0",
        "a.b",
        "twice",
        "twice",
        7,
    )


def test_invalid_utf8_is_replaced_before_reaching_kernel(spark):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"A\xff").cast("string").alias("text"))
    lowercased_df = with_kernel_columns(
        invalid_df, "text", lambda texts: [pc.utf8_lower(texts)], "text string"
    )
    assert lowercased_df.first().text == "a\ufffd"


def test_kernel_batch_size_is_bounded(spark):
    df = spark.range(40, numPartitions=1).withColumn(
        "text", repeat(lit("x"), BATCH_BYTES // 8)
    )
    batch_sizes_df = with_kernel_columns(
        df, "text", lambda texts: [[len(texts)] * len(texts)], "batch_rows int"
    )
    row_count, max_batch_rows = batch_sizes_df.agg(
        count("*"), F.max("batch_rows")
    ).first()
    assert row_count == 40 and max_batch_rows <= 12


@pytest.mark.parametrize("unsettled", [0, 3, 90])
def test_bounded_tiles_cover_all_pairs_with_an_unsettled_member(spark, unsettled):
    columns = {"group": lit(7), "share": lit(0.1), "settled": col("id") >= unsettled}
    members_df = pair_blocks(spark.range(90).withColumns(columns), "id")

    def list_tiles(rows, offsets):
        tiles = [
            rows["id"][start:stop].to_pylist() for start, stop in pairwise(offsets)
        ]
        return pa.record_batch({"ids": tiles})

    tiles = [
        row.ids
        for row in map_tiles(members_df, "id", list_tiles, "ids array<long>").collect()
    ]
    covered_pairs = {pair for ids in tiles for pair in combinations(ids, 2)}
    assert covered_pairs >= {
        pair for pair in combinations(range(90), 2) if pair[0] < unsettled
    }
    assert (
        all(len(ids) <= 35 for ids in tiles)
        and len(tiles) <= {0: 0, 3: 10, 90: 55}[unsettled]
    )
