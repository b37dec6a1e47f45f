"""Skew-resistant joins and pairwise comparisons for data with very large groups."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickfold.operators.salting import join_salted, salt_bitmask

MAX_BROADCAST_ROWS = 500_000

_TILE_KEYS = ["group", "low_block", "high_block"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough.

    Joining it to documents then avoids shuffling their text. Larger tables use a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def assign_block(member_col: str, n_blocks_col: str) -> Column:
    """Hash each member of a `group` to a block, taking the block count from `n_blocks_col`."""
    return pmod(xxhash64(member_col, "group"), col(n_blocks_col))


def pair_blocks(members: DataFrame, member_col: str) -> DataFrame:
    """Add `block` and `partners` columns so each pair in a `group` is compared in one tile.

    `share` is the fraction of a block that a member occupies. Members marked `settled` are known to
    match each other and are compared only with unsettled members, so a group of near-identical
    members needs few or no tiles.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("share")).otherwise(0)))

    is_settled = col("settled")
    n_unsettled = col("unsettled_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("unsettled_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
        salt_bitmask(member_col),
    )
    block = when(is_settled, n_unsettled + assign_block(member_col, "settled_blocks"))
    n_partners = when(is_settled, n_unsettled).otherwise(
        n_unsettled + col("settled_blocks")
    )
    return join_salted(
        members, block_counts.filter(n_unsettled > 0), "group", member_col
    ).select(
        *members.drop("share", "settled").columns,
        block.otherwise(assign_block(member_col, "unsettled_blocks")).alias("block"),
        sequence(lit(0), n_partners - 1).alias("partners"),
    )


def map_tiles(
    members: DataFrame,
    order: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to the tiles of each `group` without materializing pairs as rows.

    Each member is replicated to one tile per block in its `partners`. A tile consists of that block
    and the member's own `block`, so its size is bounded. `kernel` receives complete tiles, each
    sorted by `order`, and their offsets. Rows also include their tile's `low_block` and
    `high_block`.
    """
    tile_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    exploded = members.withColumn("partner", explode("partners")).withColumns(tile_cols)
    tiles = exploded.drop("partners", "partner").repartition(*_TILE_KEYS)
    return tiles.sortWithinPartitions(*_TILE_KEYS, order).mapInArrow(
        lambda batches: (kernel(*args) for args in _align_batches_to_tiles(batches)),
        schema,
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[name].to_numpy()) for name in _TILE_KEYS], axis=0
        )
        starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])
