"""Tests for the Feistel permutation, shard assignment and shard writing."""

import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import TEXT_SCHEMA, make_documents_df, with_extra_columns
from tickfold.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tickfold.session import overriding


@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_invertible_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutes_trillion_rows_without_lookup_table():
    permutation = FeistelPermutation(10**12)
    indices = np.array([0, 1, 10**12 - 1])
    assert (permutation.backward(permutation.forward(indices)) == indices).all()
    with pytest.raises(ValueError, match="only the numbers"):
        permutation.forward(np.array([10**12]))


def test_permutation_is_uncorrelated_with_input_and_other_seeds():
    indices = np.arange(10_000)
    order_a, order_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )


def test_shard_and_slot_derive_from_global_rank_across_range_partitions(spark):
    ids = list(range(-3000, 4000, 7))
    ids_df = make_df(spark, "doc_id long", zip(ids)).repartition(5)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(ids_df, 16, seed=3)
    positions = FeistelPermutation(len(ids), 3).forward(np.arange(len(ids)))
    assert_rows_equal(
        sharded_df, zip(ids, range(len(ids)), positions % 16, positions // 16)
    )


def test_null_tied_and_duplicate_rows_get_unique_positions(spark):
    rows = [(None, None), (1, "x" * 10**6), (1, ""), *[(2, "same")] * 8]
    input_df = with_extra_columns(
        make_df(spark, TEXT_SCHEMA, rows), ["slot", "row", "key", "a.b", "position"]
    )
    sharded_df = assign_shards(input_df, 3)
    assert Counter(collect_rows(sharded_df.select("doc_id", "text"))) == Counter(rows)
    assert_rows_equal(
        sharded_df.select("slot", "shard", "position"),
        [(*divmod(n, 3), "position") for n in range(11)],
    )


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, "abcdefghij"), 2), str(tmp_path / "out")
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(5)]


def list_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_block_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def test_writes_shards_in_batches_and_cleans_up_shuffle_files(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    original_write = DataFrameWriter.parquet
    snapshots = []

    def write_and_record_state(writer, path):
        existing_files = list_shuffle_files(spark)
        original_write(writer, path)
        deadline = time.monotonic() + 10
        while (
            leftover_files := list_shuffle_files(spark) - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        rows_written = sum(
            pq.read_metadata(file).num_rows for file in output_dir.glob("*/*.parquet")
        )
        snapshots.append(
            (rows_written, len(leftover_files), (output_dir / "_SUCCESS").exists())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_state)
    write_shards(assign_shards(make_documents_df(spark, "ab" * 40), 8), str(output_dir))
    assert snapshots == [
        (0, 0, False),
        (20, 0, False),
        (40, 0, False),
        (60, 0, False),
        (80, 0, True),
    ]


def test_write_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assign_shards(make_documents_df(spark, "abc"), 2), str(tmp_path))
