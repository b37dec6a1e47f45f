"""Audit the fixity of a replicated WARC collection using Merkle trees.

Each replica's records are hashed bottom-up into ordered offset ranges, longer spans, files, file
buckets (the `shelf` column) and finally a single root. Replicas with equal root hashes are
identical. Otherwise, the audit descends only into mismatched nodes and compares only the records
under them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickfold.llm.warc import scan_extents
from tickfold.storage.files import materialize

# The path from the root to a record. A node at depth n is keyed by the first n of these columns.
TREE_PATH_COLUMNS = ("shelf", "file", "span", "range", "offset")

_NUM_FILE_BUCKETS = 4096
_RANGES_PER_SPAN = 256


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica.

    `levels[n]` contains the `replica`, path columns and `hash` of the nodes at depth n. The leaf
    level also includes the remaining columns from `scan_extents`.
    """

    replicas: list[str]
    levels: list[DataFrame]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash, or None for an empty replica."""
        root_rows = self.levels[0].select("replica", lower(F.hex("hash"))).collect()
        return dict.fromkeys(self.replicas) | dict(root_rows)

    def suspects(self) -> DataFrame:
        """Return the leaves of all replicas in the ranges where the replicas differ."""
        if len(set(self.roots().values())) == 1:
            return self.levels[-1].limit(0)
        nodes = self.levels[1]
        for depth in range(1, len(TREE_PATH_COLUMNS)):
            path_cols = list(TREE_PATH_COLUMNS[:depth])
            all_match = (count("*") == len(self.replicas)) & (
                F.min("hash") == F.max("hash")
            )
            mismatched = (
                nodes.groupBy(path_cols)
                .agg(all_match.alias("agree"))
                .filter(~col("agree"))
            )
            nodes = self.levels[depth + 1].join(mismatched, path_cols, "semi")
        return nodes


def build_forest(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = 2**18
) -> MerkleForest:
    """Scan each named replica's directory once and materialize its Merkle tree.

    Each record is assigned to the range of `range_bytes` that contains its start offset. This
    bounds the fan-out of a range, and even a 1 TB file has only about 16,000 spans.
    """
    scans = (
        scan_extents(spark, directory).withColumn("replica", lit(name))
        for name, directory in replicas.items()
    )
    path_cols = {
        "shelf": pmod(xxhash64("file"), lit(_NUM_FILE_BUCKETS)),
        "span": expr(f"offset div {range_bytes * _RANGES_PER_SPAN}"),
        "range": expr(f"offset div {range_bytes}"),
    }
    extents = (
        reduce(DataFrame.union, scans)
        .withColumns(path_cols)
        .withColumnRenamed("digest", "hash")
    )
    levels = [materialize(extents, "merkle-leaves")]
    for depth in reversed(range(len(TREE_PATH_COLUMNS))):
        children = sort_array(collect_list(struct(TREE_PATH_COLUMNS[depth], "hash")))
        parent_hash = unhex(sha2(to_json(children), 256)).alias("hash")
        parents = (
            levels[0].groupBy("replica", *TREE_PATH_COLUMNS[:depth]).agg(parent_hash)
        )
        levels.insert(0, materialize(parents, "merkle-level"))
    return MerkleForest(list(replicas), levels)


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Locate every difference between the replicas.

    The canonical version of a record is the one with the most valid copies across replicas, with
    ties going to the replica listed first. Each row has a `replica` and one `finding`:

    - `unreadable`: the bytes at `offset` are not a valid record;
    - `missing`: the replica has no valid copy of the record expected at `offset`;
    - `altered`: the replica has a different version of the record, at `offset`;
    - `moved`: the replica has the canonical version, but at a different `offset`.

    The other columns are `file`, `length`, `record_id`, `url` and `restore_from`, a replica with
    the canonical version. Records with the same id are matched in offset order. Identical replicas
    produce no findings, even if they are empty or have the same corruption.
    """
    suspects = materialize(forest.suspects(), "merkle-suspects")
    replica_names = lit(forest.replicas)

    corrupt = suspects.filter(col("record_id").isNull())
    n_replicas = count("*").over(Window.partitionBy("file", "offset", "hash"))
    divergent = corrupt.withColumn("holders", n_replicas).filter(
        col("holders") < size(replica_names)
    )
    unreadable = divergent.select(
        "replica", "file", "offset", "length", lit("unreadable").alias("finding")
    )

    id_window = Window.partitionBy("file", "record_id", "replica").orderBy("offset")
    valid = suspects.dropna(subset="record_id").withColumn(
        "repeat", row_number().over(id_window)
    )
    copy = struct("replica", "hash", "offset", "length", "url")
    records = valid.groupBy("file", "record_id", "repeat").agg(
        collect_list(copy).alias("copies")
    )

    def score_copy(candidate):
        same_hash = F.filter("copies", lambda other: other.hash == candidate.hash)
        same_offset = F.filter(
            same_hash, lambda other: other.offset == candidate.offset
        )
        score = array(
            size(same_hash),
            size(same_offset),
            -array_position(replica_names, candidate.replica),
        )
        return struct(score.alias("standing"), candidate.alias("copy"))

    resolved = records.withColumn(
        "right", array_max(transform("copies", score_copy))["copy"]
    )
    replica_copy = get(F.filter("copies", lambda x: x.replica == col("replica")), 0)
    compared = resolved.withColumn("replica", explode(replica_names)).withColumn(
        "held", replica_copy
    )
    finding = (
        when(col("held").isNull(), "missing")
        .when(col("held.hash") != col("right.hash"), "altered")
        .when(col("held.offset") != col("right.offset"), "moved")
    )
    findings = compared.select(
        "replica",
        "file",
        *(coalesce("held", "right")[name].alias(name) for name in ("offset", "length")),
        finding.alias("finding"),
        "record_id",
        "right.url",
        col("right.replica").alias("restore_from"),
    )
    return findings.dropna(subset="finding").unionByName(
        unreadable, allowMissingColumns=True
    )
