"""Tests for the corpus queries on the sample tables, checked against plain Python references."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm.test_pii import reference_base_spans
from tickfold.llm import queries
from tickfold.llm.pii_patterns import BASE_KINDS
from tickfold.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="module")
def folder(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return {row["doc_id"]: row for row in table(folder, "documents")}


def table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_accuracy_on_held_out_labels(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    scored_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert len(scored_by_id) == len(table(folder, "documents"))
    assert all(
        row.held_out == (fold(row.doc_id, 4) == 2) for row in scored_by_id.values()
    )
    held_out_labels = [
        label
        for label in table(folder, "labels")
        if scored_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scored_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.95
    )


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    predictions = queries.predicted_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: fold(doc_id, 5) == 0 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )


def test_shards_are_balanced_with_contiguous_slots(spark, folder, docs):
    shards_df = queries.shuffled_shards(spark, folder)
    contents = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert_rows_equal(shards_df.drop("shard", "slot"), expected)
    assert_rows_equal(
        shards_df.select("slot", "shard"),
        [divmod(position, 16) for position in range(len(docs))],
    )


def test_shard_files_store_full_documents_at_assigned_slots(spark, folder, docs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("shards-*"))
    assignments = queries.shuffled_shards(spark, folder).collect()
    (output_dir,) = set(checkpoint_dir.glob("shards-*")) - existing_dirs
    stored_rows = {
        (row["shard"], row["slot"]): row
        for row in pq.read_table(output_dir).to_pylist()
    }
    assert len(stored_rows) == len(assignments) == len(docs)
    assert all(
        docs[row.doc_id].items() <= stored_rows[row.shard, row.slot].items()
        for row in assignments
    )


def test_near_duplicate_classes_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.NEAR_DUPLICATE_CLASSES_SQL).to_arrow_table()
    assert_tables_equal(queries.near_duplicate_classes(spark, folder), expected)


def test_token_digests_match_reference_tokenizer(spark, folder, docs):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    encoded = {
        doc_id: reference_tokenizer.encode(doc["text"]).ids
        for doc_id, doc in docs.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(reference_tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in encoded.items()
    ]
    assert_rows_equal(queries.token_digests(spark, folder), expected)


def test_personal_data_includes_all_base_spans(spark, folder, docs):
    results = queries.personal_data_spans(spark, folder).collect()
    assert len(results) == len(docs) and any(row.spans for row in results)
    for row in results:
        spans = sorted(
            reference_base_spans(docs[row.doc_id]["text"]), key=lambda span: span[1]
        )
        formatted_spans, kind_counts = [
            "{}:{}:{}".format(*span) for span in spans
        ], Counter(s[0] for s in spans)
        assert row[1:6] == (
            *(kind_counts[kind] for kind in BASE_KINDS),
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_nearest_embeddings_meet_recall_target(spark, folder):
    rows = table(folder, "embeddings")
    ids, vectors = (
        np.array([row[column] for row in rows]) for column in ("vec_id", "embedding")
    )
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_contamination_flags_exactly_documents_containing_benchmark_items(
    spark, folder, docs
):
    benchmark_texts = [item["text"] for item in table(folder, "benchmark")]
    expected = [
        (doc_id, any(text in doc["text"] for text in benchmark_texts))
        for doc_id, doc in docs.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, folder).drop("matches"), expected
    )
