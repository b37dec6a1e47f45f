"""Tests for benchmark decontamination, using brute-force edit distance as the reference."""

import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tickfold.llm.cgk import WalkHasher, substring_edit_distance
from tickfold.llm.decontamination import (
    HashFilter,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, text):
    """Return the minimum edit distance from `item` to any substring of `text`, using full DP."""
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_contaminated_text(item, num_edits, seed):
    rng, edited = random.Random(seed), list(item)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[pos : pos + num_deleted] = [f"other{pos}"] * num_inserted
    return " ".join(
        [
            *words(seed % 30, (seed, "before")),
            *edited,
            *words(seed % 7, (seed, "after")),
        ]
    )


SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


@given(SEQUENCES.filter(len), SEQUENCES)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_cgk_embedding_preserves_word_order_and_has_low_distortion():
    hasher = WalkHasher.draw(200, 50, np.random.default_rng(0))
    original = np.random.default_rng(1).integers(1, 2**32, size=201, dtype=np.uint32)
    embeddings = hasher.embed(np.array([original[:200], np.delete(original, 10)]))
    visited_words = [
        word for word in dict.fromkeys(embeddings[:, 0, 0].tolist()) if word
    ]
    assert (
        visited_words == original[: len(visited_words)].tolist()
        and len(visited_words) > 150
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 10


def test_meets_target_recall_at_max_edit_distance():
    items = [words(5 + item_id, item_id) for item_id in range(60)]
    benchmark = pa.table({"item_id": range(60), "text": list(map(" ".join, items))})
    texts = [
        make_contaminated_text(items[seed % 60], len(items[seed % 60]) // 5, seed)
        for seed in range(1200)
    ]
    matches = BenchmarkIndex.build(benchmark, 0.2, 0.99, seed=1).leaks(pa.array(texts))
    assert np.mean([(seed, seed % 60) in matches for seed in range(1200)]) >= 0.99


@pytest.mark.parametrize("kept", [slice(10, 50), slice(8, 50), slice(0, 40)])
def test_detects_items_truncated_at_either_end(kept):
    items = [words(50, item_id) for item_id in range(200)]
    benchmark = pa.table({"item_id": range(200), "text": list(map(" ".join, items))})
    # The truncated copies are synthetic test data.
    texts = [" ".join(item[kept]) for item in items]
    matches = BenchmarkIndex.build(benchmark, 0.2, 0.99, seed=1).leaks(pa.array(texts))
    assert matches == {
        (row, row): 50 - len(item[kept]) for row, item in enumerate(items)
    }


@pytest.mark.parametrize("runs", [1, 2, 3])
@pytest.mark.parametrize("removes, adds", [(1, 0), (0, 1), (1, 1)])
def test_meets_target_recall_with_contiguous_edits(runs, removes, adds):
    items = [words(15 + item_id % 75, item_id) for item_id in range(600)]
    benchmark = pa.table({"item_id": range(600), "text": list(map(" ".join, items))})
    rng, texts = random.Random(0), []
    # The edited copies are synthetic test data.
    for row, item in enumerate(items):
        edited = list(item)
        run_length = len(item) // 5 // runs
        for _ in range(runs):
            pos = rng.randrange(len(edited) - run_length + 1)
            edited[pos : pos + removes * run_length] = words(
                adds * run_length, (row, pos), "de"
            )
        texts.append(" ".join([*words(row % 2 * 20, (row, "before")), *edited]))
    matches = BenchmarkIndex.build(benchmark, 0.2, 0.99, seed=1).leaks(pa.array(texts))
    assert np.mean([(row, row) in matches for row in range(600)]) >= 0.99


def test_hash_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        2**64, size=(2, 6000), dtype=np.uint64
    )
    hash_filter = HashFilter.of(members)
    assert (
        hash_filter.holds(members).all()
        and hash_filter.holds(non_members).mean() < 1 / 32
    )
    assert not HashFilter.of(members[:0]).holds(non_members).any()


def test_serialized_index_is_under_15x_benchmark_size():
    texts = [generate_text(15 + item_id % 45, item_id) for item_id in range(3000)]
    index = BenchmarkIndex.build(
        pa.table({"item_id": range(3000), "text": texts}), 0.2, 0.99, seed=1
    )
    assert len(pickle.dumps(index)) < 15 * sum(map(len, texts))


def test_detects_long_items_by_their_segments():
    items = [words(length, length) for length in (65, 130, 700, 5000)]
    benchmark = pa.table({"item_id": range(4), "text": list(map(" ".join, items))})
    texts = [
        make_contaminated_text(items[seed % 4], len(items[seed % 4]) // 5, seed)
        for seed in range(20)
    ]
    matches = BenchmarkIndex.build(benchmark, 0.2, 0.99, seed=1).leaks(
        pa.array([*texts, texts[3][:9000]])
    )
    assert matches.keys() == {(seed, seed % 4) for seed in range(20)}


def test_find_contamination_matches_brute_force_across_blocks(spark):
    items = [words(length, length) for length in (1, 2, 4, 9, 15, 16, 23, 40, 59)]
    texts = [
        make_contaminated_text(items[seed % 9], len(items[seed % 9]) // 9, seed).upper()
        for seed in range(27)
    ]
    texts += [make_contaminated_text(item, len(item) // 2, 7) for item in items[4:]]
    texts += [", ".join(items[7] + items[8] + items[7]), generate_text(300, "clean")]
    # An item split across two documents should match neither.
    texts += [" ".join(items[8][:30]), " ".join(items[8][30:])]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, re.findall(r"\w+", text.lower())))
        <= len(item) // 5
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    assert_rows_equal(
        find_contamination(
            make_documents_df(spark, texts).coalesce(1), benchmark, block_bytes=500
        ),
        expected,
    )


def test_drops_only_contaminated_rows_in_edge_cases(spark):
    item = generate_text(20, "item")
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")],
    )
    clean_rows = [(1, None), (2, ""), *[(3, generate_text(50, 3))] * 2]
    contaminated_rows = [
        (4, f"{generate_text(300_000, 4)} {item}"),
        (None, item),
        *[(5, f"{item} " * 500)] * 2,
    ]
    docs = with_extra_columns(
        make_df(spark, TEXT_SCHEMA, clean_rows + contaminated_rows),
        ["item_id", "edits"],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        [(*row, "item_id", "edits") for row in clean_rows],
    )


def test_empty_tables_have_no_contamination(spark):
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, []),
                make_df(spark, BENCHMARK_SCHEMA, [(1, "an item")]),
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, ["a text"]),
                make_df(spark, BENCHMARK_SCHEMA, []),
            )
        )
        == []
    )
