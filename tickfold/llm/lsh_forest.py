"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over sets of hashed shingles.

Each tree is a trie of labels, where a label is a sequence of one-byte MinHash values. A trie is
represented by its sorted labels. Leaves that are further apart in sort order share a shorter
prefix, so widening the comparison window is equivalent to ascending the trie.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tickfold.llm.arrays import (
    binomial_lower_bound,
    string_buffers,
    mix64,
    odd_multipliers,
    offsets_to_row_indices,
    union_sets,
)
from tickfold.llm.groups import map_tiles, assign_block, pair_blocks
from tickfold.operators.components import connected_components
from tickfold.operators.salting import join_salted, salt_bitmask
from tickfold.storage.files import materialize

# Number of shingles per MinHash chunk, small enough to fit in the CPU cache.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds pairs at the similarity threshold with at least `target_recall`.

    Recall is higher for more similar pairs. Subtrees with more than `block_leaves` leaves are
    searched in tiles.
    """

    trees: int = 32
    depth: int = 8
    target_recall: float = 0.9999
    block_leaves: int = 1024
    seed: int = 1

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's concatenated labels for all trees. The sets must be non-empty."""
        multipliers = odd_multipliers(
            np.random.default_rng(self.seed), self.trees * self.depth
        )
        min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        chunk_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _CACHED_SHINGLES)
        )
        for first, last in pairwise(np.unique([*chunk_starts, len(offsets) - 1])):
            values = shingles[offsets[first] : offsets[last]].astype(np.uint32)
            starts = offsets[first:last] - offsets[first]
            permuted = np.empty_like(values)
            for row, multiplier in zip(min_hashes, multipliers):
                np.multiply(values, multiplier, out=permuted)
                np.minimum.reduceat(permuted, starts, out=row[first:last])
        return mix64(min_hashes.T.astype(np.uint64, order="C")).astype(np.uint8)

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def shortest_prefix(self, threshold: float) -> int:
        """Return the prefix length to match: the longest whose recall exceeds the target."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(threshold, prefix_length) > self.target_recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach the target recall at {threshold}"
        )

    def neighbourhoods(self, signatures_df: DataFrame, threshold: float) -> DataFrame:
        """Return the `connected_components` of the candidate pairs.

        `signatures_df` is a materialised table of `doc_id` and `signature`. Two documents are
        candidates if they share a prefix of length `shortest_prefix` in some tree and their full
        signatures match in enough positions to be consistent with the threshold.

        Large subtrees are first searched within each block, which connects a near-duplicate cluster
        of any size. Only leaves outside the largest component are then compared across blocks.
        """
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        prefix = substring(self._label(), 1, self.shortest_prefix(threshold))
        subtree_key = xxhash64("tree", prefix).alias("group")
        leaves_df = signatures_df.select("doc_id", "signature", tree).select(
            "doc_id", "tree", subtree_key
        )
        sizes_df = leaves_df.groupBy("group").agg(
            count("*").alias("size"), salt_bitmask("doc_id")
        )
        num_blocks = ceil(col("size") / self.block_leaves).alias("blocks")
        subtrees_df = sizes_df.filter(col("size") > 1).select(
            "group", "salts", num_blocks
        )
        # Drop leaves in singleton subtrees, which account for most rows.
        candidates_df = materialize(
            join_salted(leaves_df, subtrees_df, "group", "doc_id"), "leaves"
        )

        blocked_df = candidates_df.withColumn("block", assign_block("doc_id", "blocks"))
        intra_edges_df = self._search(
            blocked_df.withColumn("partners", array("block")), signatures_df, threshold
        )
        components_df = connected_components(intra_edges_df)
        multi_block_df = candidates_df.filter(col("blocks") > 1)
        if multi_block_df.isEmpty():
            return components_df
        marked_df = _mark_largest_component_settled(
            multi_block_df, components_df
        ).withColumn("share", lit(1 / self.block_leaves))
        cross_edges_df = self._search(
            pair_blocks(marked_df, "doc_id"), signatures_df, threshold
        )
        return (
            components_df
            if cross_edges_df.isEmpty()
            else connected_components(components_df.union(cross_edges_df))
        )

    def _label(self) -> Column:
        return substring("signature", col("tree") * self.depth + 1, self.depth)

    def _search(
        self, leaves_df: DataFrame, signatures_df: DataFrame, threshold: float
    ) -> DataFrame:
        """Materialise edges spanning the candidate pairs, at most one per leaf and tile."""
        confidence = self.target_recall / self.recall(
            threshold, self.shortest_prefix(threshold)
        )
        min_matches = binomial_lower_bound(
            self.trees * self.depth, threshold, confidence
        )
        joined_df = leaves_df.join(
            signatures_df.select("doc_id", "signature"), "doc_id"
        )
        columns = ("group", "block", "partners", "doc_id", "signature")
        edges_df = map_tiles(
            joined_df.select(*columns, self._label().alias("label")),
            order="label",
            kernel=lambda rows, offsets: _link_subtree_leaves(
                rows, offsets, min_matches
            ),
            schema="doc_id long, other_id long",
        )
        return materialize(edges_df.distinct(), "candidate-links")


def _mark_largest_component_settled(
    leaves_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Mark the leaves in each subtree's largest component as `settled`."""
    joined_df = leaves_df.join(components_df.toDF("doc_id", "least"), "doc_id", "left")
    assigned_df = joined_df.withColumn("least", coalesce("least", "doc_id"))
    sizes_df = assigned_df.groupBy("group", "least").agg(
        count("*").alias("size"), salt_bitmask("doc_id")
    )
    largest_component = F.max(struct("size", "least"))["least"].alias("largest")
    subtrees_df = sizes_df.groupBy("group").agg(
        largest_component, bit_or("salts").alias("salts")
    )
    marked_df = join_salted(assigned_df, subtrees_df, "group", "doc_id")
    is_settled = (col("least") == col("largest")).alias("settled")
    return materialize(
        marked_df.select("group", "doc_id", "tree", is_settled), "settled-leaves"
    )


def _link_subtree_leaves(
    leaves: pa.RecordBatch, offsets: np.ndarray, min_matches: int
) -> pa.RecordBatch:
    """Link similar leaves in each sorted subtree by comparing them at increasing distances.

    A leaf's scan stops at the end of its subtree, or as soon as the subtree is connected. A subtree
    of near-duplicates therefore takes only a few iterations, regardless of its size.
    """
    signatures = string_buffers(leaves["signature"])[0].reshape(len(leaves), -1)
    subtree_ids = offsets_to_row_indices(offsets)
    ends = offsets[1:][subtree_ids]
    roots = np.arange(len(leaves))
    active, gap = roots.copy(), 1
    while len(active := active[active + gap < ends[active]]):
        unlinked = active[roots[active] != roots[active + gap]]
        matches = (signatures[unlinked] == signatures[unlinked + gap]).sum(
            axis=1, dtype=np.uint16
        )
        if len(similar := unlinked[matches >= min_matches]):
            union_sets(roots, similar, similar + gap)
            is_disconnected = np.maximum.reduceat(roots, offsets[:-1]) > offsets[:-1]
            active = active[is_disconnected[subtree_ids[active]]]
        gap += 1
    ids = leaves["doc_id"].to_numpy()
    is_linked = ids != ids[roots]
    return pa.record_batch(
        {"doc_id": ids[is_linked], "other_id": ids[roots][is_linked]}
    )
