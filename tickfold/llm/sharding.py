"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

A row's shuffled position determines its shard and slot, and vice versa. A reader can therefore
locate any row from the row count and the seed alone.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from tickfold.llm.arrays import mix64
from tickfold.session import overriding
from tickfold.storage.files import materialize

_FEISTEL_ROUNDS = 6

# Without this, the files of a completed shuffle stay on disk until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of [0, `size`) that needs no lookup table (Black and Rogaway, 2002).

    A Feistel network permutes integers of an even bit width. Results of `size` or more are passed
    through the network again until they fall in range (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position (slot * num_shards + shard)."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        base = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(base + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        left = values >> np.uint64(half_bits)
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return right << np.uint64(half_bits) | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a zero-based `row_number` ordered by `order_by`, and its shuffled `shard` and `slot`.

    Shard row counts differ by at most one, and slots are contiguous from 0. The result does not
    depend on how `df` is partitioned. Null keys sort first. Rows that tie on `order_by`, including
    duplicates, get distinct positions in arbitrary order. Empty input gives empty output. `df` is
    read twice, so materialize it first if it is expensive to compute.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_struct = struct("*").dropFields("row_number", "shard", "slot")
    numbered_df, num_rows = _assign_row_numbers(
        df.select(row_struct.alias("row"), struct(*order_by).alias("key"))
    )
    permutation = FeistelPermutation(num_rows, seed)

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute_row_numbers("row_number")).select(
        "row.*",
        "row_number",
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str, num_passes: int = 4) -> None:
    """Write the output of `assign_shards` as one directory per shard, with files in slot order.

    Shards are written in `num_passes` passes, and only the current pass keeps shuffle files on
    disk. Each pass rereads `sharded_df`, so more passes trade runtime for disk space. `path` must
    not already exist. Its `_SUCCESS` marker is written only after all shards are complete.
    """
    if num_passes < 1:
        raise ValueError("there must be at least one wave")
    with overriding(sharded_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        for pass_index in range(num_passes):
            pass_df = sharded_df.filter(pmod("shard", num_passes) == pass_index)
            sorted_df = pass_df.repartitionByRange(
                "shard", "slot"
            ).sortWithinPartitions("shard", "slot")
            writer = sorted_df.write.mode("append" if pass_index else "error").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs",
                pass_index == num_passes - 1,
            )
            writer.partitionBy("shard").parquet(path)


def _assign_row_numbers(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each `row` with its global row number in `key` order, and the total row count.

    The sorted range partitions are materialized so that row numbers are stable across task retries.
    """
    # The `arrival` tiebreaker lets a run of equal keys be split across range partitions.
    with_tiebreaker = keyed_df.withColumn("arrival", monotonically_increasing_id())
    sorted_df = with_tiebreaker.repartitionByRange(
        "key", "arrival"
    ).sortWithinPartitions("key", "arrival")
    id_cols = [
        spark_partition_id().alias("range"),
        monotonically_increasing_id().alias("place"),
    ]
    with overriding(keyed_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized_df = materialize(sorted_df.select("row", *id_cols), "sorted-rows")

    partition_stats = sorted(
        materialized_df.groupBy("range").agg(F.min("place"), F.count("*")).collect()
    )
    row_offsets = [0, *accumulate(count for _, _, count in partition_stats)]
    shifts = {
        partition_id: offset - min_id
        for (partition_id, min_id, _), offset in zip(partition_stats, row_offsets)
    }
    shift_lookup = np.array(
        [
            shifts.get(partition_id, 0)
            for partition_id in range(max(shifts, default=0) + 1)
        ]
    )
    row_number = col("place") + lit(shift_lookup)[col("range")]
    return (
        materialized_df.select("row", row_number.alias("row_number")),
        row_offsets[-1],
    )
