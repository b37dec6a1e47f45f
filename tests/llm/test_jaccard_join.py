"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tickfold.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tickfold.llm.lsh_forest import LshForest


def brute_force_jaccard_join(texts):
    """Return each text's index, cluster id and link count by comparing all shingle set pairs."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 5 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * len(shingle_sets[left] | shingle_sets[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return zip(range(len(texts)), cluster_ids, link_counts)


def make_near_duplicate(base_words, num_edits, seed):
    edited = list(base_words)
    for pos in random.Random(seed).sample(range(len(base_words)), num_edits):
        edited[pos] = f"new{seed}"
    return " ".join(edited)


def test_clusters_and_link_counts_match_brute_force(spark):
    cluster_words = words(200, "crowd")
    chain_words = words(400, "chain")
    long_doc_words = words(60_000, "long")
    boundary_words = [f"w{i}" for i in range(9)]
    texts = [
        *(make_near_duplicate(cluster_words, seed % 6, seed) for seed in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            generate_text(30, "shared") + " " + generate_text(30, seed)
            for seed in range(40)
        ),
        *(make_near_duplicate(long_doc_words, 100, seed) for seed in range(2)),
        # Pairs exactly at the similarity threshold and just below it.
        *(" ".join(boundary_words[:count]) for count in (9, 8, 7)),
        *["Two words", "two\xa0 WORDS\n", "twow ords", "two", None, None, "", " \n"],
    ]
    random.Random(0).shuffle(texts)
    result_df = jaccard_join(
        make_documents_df(spark, texts),
        forest=LshForest(block_leaves=16),
        block_documents=4,
    )
    assert_rows_equal(result_df.drop("n_rows"), brute_force_jaccard_join(texts))


def test_dense_cluster_is_linked_without_pairwise_verification(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("no tile should be verified")

    monkeypatch.setattr("tickfold.llm.jaccard_join._verify", fail_if_called)
    base_words = words(150, "template")
    cluster_size = 3000
    result_df = jaccard_join(
        make_documents_df(
            spark,
            (make_near_duplicate(base_words, 1, seed) for seed in range(cluster_size)),
        )
    )
    assert_rows_equal(
        result_df.select("class_id", "n_links").distinct(), [(0, cluster_size - 1)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_words = words(200, "base")
    expected_rows = [
        (1, make_near_duplicate(base_words, 1, 1)),
        (4, "repeated"),
        (5, None),
        (6, ""),
        (7, ""),
        (None, "repeated"),
    ]
    rows = [
        *expected_rows,
        (2, make_near_duplicate(base_words, 1, 2)),
        (3, make_near_duplicate(base_words, 1, 1)),
        (4, "repeated"),
        (8, "repeated"),
    ]
    extra_columns = ["class_id", "stays", "version", "group", "row"]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_df(spark, TEXT_SCHEMA, rows), extra_columns)
    )
    assert_rows_equal(
        deduplicated_df, [(*row, *extra_columns) for row in expected_rows]
    )


def test_empty_table_has_no_clusters(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_prefix_is_shortened_only_until_target_recall_is_met():
    prefix_lengths = [
        LshForest(target_recall=recall).shortest_prefix(0.8)
        for recall in (0.99, 0.999, 0.9999)
    ]
    assert prefix_lengths == [8, 7, 6] and LshForest().shortest_prefix(0.6) == 2
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2).shortest_prefix(0.5)


def test_prefix_collision_rate_at_threshold_matches_theory():
    forest, num_pairs = LshForest(), 2000
    shingles = np.random.default_rng(0).integers(
        2**63, size=(num_pairs, 50), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        forest.signatures(side.ravel(), 45 * np.arange(num_pairs + 1)).reshape(
            num_pairs, forest.trees, -1
        )
        for side in (shingles[:, :45], shingles[:, 5:])
    )
    collisions = (left_signatures == right_signatures)[
        :, :, : forest.shortest_prefix(0.8)
    ].all(axis=2)
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.01)
        and collisions.any(axis=1).mean() >= 0.999
    )
