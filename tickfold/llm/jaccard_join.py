"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are reduced to one representative. An LSH forest groups the representatives into
neighbourhoods of candidate matches, and all pairs in a neighbourhood are then verified on their
shingles. Pairs exist only as cells of a tile's similarity matrix; each tile outputs a link count
and one spanning edge per document. A cluster of close variants of one text skips pairwise
verification entirely.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickfold.llm.arrays import (
    string_buffers,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    union_sets,
)
from tickfold.llm.batches import map_batches
from tickfold.llm.groups import broadcast_if_small, map_tiles, assign_block, pair_blocks
from tickfold.llm.lsh_forest import LshForest
from tickfold.llm.words import WHITESPACE, hash_ngrams, hash_words, split_words
from tickfold.operators.components import connected_components
from tickfold.operators.salting import join_salted, salt_bitmask
from tickfold.storage.files import materialize

# Approximate maximum number of words per verification block.
_BLOCK_WORDS = 2**19
# Number of cells of the document-by-shingle matrix to multiply at a time.
_MATRIX_CELLS = 2**21
# Number of members sampled to compute the centre of a large neighbourhood.
_CENTRE_SAMPLE_SIZE = 9


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    block_documents: int = 1024,
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose Jaccard similarity is at least `threshold`.

    Returns one row per document: `doc_id`; `class_id`, the minimum id in its connected component;
    `n_links`, the number of other documents linked to it; and `n_rows`, its row count in `docs`.

    Texts are lowercased and split on whitespace. A text shorter than a shingle is one shingle.
    Texts that are null or have no words are never linked. Rows with the same id are treated as one
    document, with one of their texts chosen by hash. Rows with a null id and all other columns are
    ignored, and empty input gives an empty result. Every link is verified on the full texts;
    `forest` bounds the false negative rate.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    signatures = materialize(
        _compute_signatures(texts, shingle_words, forest), "signatures"
    )
    unique_docs = materialize(_deduplicate_by_content(signatures), "distinct-texts")

    members = _get_group_members(
        forest.neighbourhoods(unique_docs, threshold), unique_docs, block_documents
    )
    members = _mark_cores_settled(
        materialize(members, "neighbourhoods"), texts, shingle_words, threshold
    )
    tile_links = map_tiles(
        _with_texts(pair_blocks(members, "doc_id"), members, texts),
        order="block",
        kernel=lambda batch, offsets: _verify(batch, offsets, shingle_words, threshold),
        schema="doc_id long, other_id long, links long",
    )
    verified = materialize(tile_links.union(_core_links(members)), "verified-links")

    components = connected_components(verified.select("doc_id", "other_id")).toDF(
        "doc_id", "least"
    )
    link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    joined = unique_docs.join(link_counts, "doc_id", "left").join(
        components, "doc_id", "left"
    )
    linked = joined.select(
        "content",
        "salts",
        coalesce("least", "doc_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    ).filter(col("n_links") > 0)
    return join_salted(signatures, linked, "content", "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Keep one row per `jaccard_join` cluster: the one with the minimum id, with all its columns.

    Documents with no words and rows with a null id are never clustered, and are kept.
    """
    clusters = jaccard_join(docs, **join_options)
    is_canonical = col("doc_id") == col("class_id")
    duplicates = clusters.filter(~is_canonical | (col("n_rows") > 1)).select(
        "doc_id", is_canonical.alias("stays")
    )
    duplicates = materialize(duplicates, "duplicates")
    unique_docs = docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )
    repeated_ids = duplicates.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "semi",
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_shingle_layout(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts and return the words, shingle starts and per-text shingle offsets."""
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
    n_shingles = np.maximum(counts + padding - width + 1, 0)
    return (
        padded,
        concat_ranges(counts_to_offsets(counts + padding)[:-1], n_shingles),
        counts_to_offsets(n_shingles),
    )


def _compute_signatures(texts: DataFrame, width: int, forest: LshForest) -> DataFrame:
    """Compute each document's word digest (`content`) and signature; null if it has no words."""

    def hash_batch(doc_ids: pa.Array, versions: pa.Array, batch: pa.Array) -> list:
        words, offsets = split_words(pc.utf8_lower(batch), WHITESPACE)
        padded, starts, shingle_offsets = _build_shingle_layout(
            hash_words(words), offsets, width
        )
        signature_rows = forest.signatures(
            hash_ngrams(padded, width)[starts], np.unique(shingle_offsets)
        )
        word_bytes, byte_offsets = string_buffers(words)
        lengths = np.diff(byte_offsets).astype(np.int32)
        digests = [None] * len(batch)
        signatures = [None] * len(batch)
        for doc, signature in zip(np.flatnonzero(np.diff(offsets)), signature_rows):
            start, stop = offsets[doc], offsets[doc + 1]
            digest = hashlib.sha256(hashlib.sha256(lengths[start:stop]).digest())
            digest.update(word_bytes[byte_offsets[start] : byte_offsets[stop]])
            digests[doc], signatures[doc] = digest.digest()[:16], signature.tobytes()
        return [doc_ids, versions, np.diff(offsets), digests, signatures]

    schema = "doc_id long, version long, n_words long, content binary, signature binary"
    min_version = F.min(struct("version", "n_words", "content", "signature")).alias(
        "chosen"
    )
    by_id = map_batches(texts, hash_batch, schema).groupBy("doc_id")
    return by_id.agg(min_version, count("*").alias("n_rows")).select(
        "doc_id", "n_rows", "chosen.*"
    )


def _deduplicate_by_content(signatures: DataFrame) -> DataFrame:
    """Keep the minimum-id document per content digest, with the total count as `copies`."""
    representative = F.min(struct("doc_id", "version", "n_words", "signature")).alias(
        "least"
    )
    by_content = signatures.filter(col("content").isNotNull()).groupBy("content")
    aggregated = by_content.agg(
        representative, count("*").alias("copies"), salt_bitmask("doc_id")
    )
    return aggregated.select("content", "copies", "salts", "least.*")


def _get_group_members(
    neighbourhoods: DataFrame, unique_docs: DataFrame, block_documents: int
) -> DataFrame:
    """Return the documents in each neighbourhood (`group`), each with its `share` of a block."""
    self_edges = neighbourhoods.select("least", "least").distinct()
    members = (
        neighbourhoods.union(self_edges)
        .toDF("doc_id", "group")
        .join(unique_docs, "doc_id")
    )
    share = greatest(col("n_words") / _BLOCK_WORDS, lit(1 / block_documents))
    return members.select(
        "group", "doc_id", "version", "copies", least(share, lit(1.0)).alias("share")
    )


def _with_texts(df: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the text onto `df`, a subset of `members`, without shuffling non-member texts."""
    join_keys = ["doc_id", "version"]
    member_texts = texts.join(
        broadcast_if_small(members.select(join_keys)), join_keys, "semi"
    ).distinct()
    return df.join(member_texts.withColumn("text", make_valid_utf8("text")), join_keys)


def _mark_cores_settled(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Mark the core of each multi-block neighbourhood as `settled`.

    Jaccard distance is a metric, so by the triangle inequality all documents within half the
    maximum distance of a centre are linked to each other and need no pairwise comparison. The
    centre is the set of shingles that occur in a majority of a small sample of members.
    """
    sample_ids = (
        min_by("doc_id", xxhash64("doc_id", lit(seed)))
        for seed in range(_CENTRE_SAMPLE_SIZE)
    )
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("share")).alias("blocks"),
        array(*sample_ids).alias("voters"),
        salt_bitmask("doc_id"),
    )
    large_groups = group_stats.filter(col("blocks") > 1)
    if large_groups.isEmpty():
        return members.withColumn("settled", lit(False))

    def make_assignment(block: Column, partners: Column) -> Column:
        return struct(block.alias("block"), partners.alias("partners"))

    # The sampled members (`voters`) form block -1, which is paired with every other block.
    as_member = make_assignment(assign_block("doc_id", "blocks"), array(lit(-1)))
    as_sample = make_assignment(lit(-1), sequence(lit(0), col("blocks") - 1))
    assignments = array(
        as_member, when(array_contains("voters", col("doc_id")), as_sample)
    )
    assigned = join_salted(members, large_groups, "group", "doc_id").select(
        "group", "doc_id", "version", inline(array_compact(assignments))
    )
    core_flags = map_tiles(
        _with_texts(assigned, members, texts),
        order="block",
        kernel=lambda batch, offsets: _flag_near_centre(
            batch, offsets, width, (1 + threshold) / 2
        ),
        schema="doc_id long, settled boolean",
    )
    flagged = members.join(core_flags, "doc_id", "left").fillna(False, "settled")
    return materialize(flagged, "neighbourhood-cores")


def _core_links(members: DataFrame) -> DataFrame:
    """Return the links `_verify` would produce within each core, without comparing pairs."""
    cores = members.filter("settled")
    totals = cores.groupBy("group").agg(
        F.min("doc_id").alias("other_id"),
        F.sum("copies").alias("total"),
        salt_bitmask("doc_id"),
    )
    link_count = (col("total") - col("copies")).alias("links")
    return join_salted(cores, totals, "group", "doc_id").select(
        "doc_id", "other_id", link_count
    )


def _assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode shingles and return their collision-free ids and per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts), WHITESPACE)
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    padded, starts, shingle_offsets = _build_shingle_layout(word_ids, offsets, width)
    shingles = np.stack([padded[starts + shift] for shift in range(width)], axis=1)
    packed = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingles), [None, pa.py_buffer(shingles)]
    )
    return (
        packed.dictionary_encode().indices.to_numpy().astype(np.int64),
        shingle_offsets,
    )


def _jaccard_similarities(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact Jaccard similarities of `left` to `right` documents; self-pairs are invalid."""
    n_docs = len(offsets) - 1
    cells = np.sort(
        shingles[offsets[0] : offsets[-1]] * n_docs + offsets_to_row_indices(offsets)
    )
    shingle_ids, doc_indices = np.divmod(cells[np.diff(cells, prepend=-1) > 0], n_docs)
    sizes = np.bincount(doc_indices, minlength=n_docs)

    # A shingle found in only one document is in no intersection, so it needs no matrix column.
    is_first = np.diff(shingle_ids, prepend=-1) > 0
    is_shared = ~(is_first & np.append(is_first[1:], True))
    col_indices = np.cumsum(is_first[is_shared]) - 1
    doc_indices = doc_indices[is_shared]
    n_cols = col_indices.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // n_docs)
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, n_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros((n_docs, min(chunk_size, n_cols - start)), np.float32)
        incidence[doc_indices[chunk], col_indices[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _flag_near_centre(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, width: int, min_similarity: float
) -> pa.RecordBatch:
    """Flag members whose similarity to their tile's majority-vote centre exceeds `min_similarity`."""
    shingles, offsets = _assign_shingle_ids(batch["text"], width)
    shingle_sets = [
        np.unique(shingles[start:stop]) for start, stop in pairwise(offsets)
    ]
    is_sample = batch["block"].to_numpy() < 0
    settled = []
    for start, stop in pairwise(tile_offsets):
        samples = shingle_sets[start : start + is_sample[start:stop].sum()]
        candidates, counts = np.unique(np.concatenate(samples), return_counts=True)
        centre = candidates[2 * counts > len(samples)]
        for shingle_set in shingle_sets[start:stop]:
            overlap = len(np.intersect1d(shingle_set, centre, assume_unique=True))
            settled.append(
                overlap
                > (min_similarity + 1e-9) * (len(shingle_set) + len(centre) - overlap)
            )
    return pa.record_batch({"doc_id": batch["doc_id"], "settled": settled}).filter(
        ~is_sample
    )


def _verify(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, width: int, threshold: float
) -> pa.RecordBatch:
    """Return the link count and union-find root of each linked document in each tile."""
    shingles, offsets = _assign_shingle_ids(batch["text"], width)
    columns = ("doc_id", "copies", "block", "low_block", "high_block")
    doc_ids, copies, blocks, low_blocks, high_blocks = (
        batch[name].to_numpy() for name in columns
    )
    links = np.zeros_like(doc_ids)
    root_ids = doc_ids.copy()
    for start, stop in pairwise(tile_offsets):
        # A single-block tile compares the block with itself; a two-block tile only across blocks.
        n_docs = stop - start
        tile_blocks = blocks[start:stop]
        left = slice(0, tile_blocks.searchsorted(low_blocks[start], "right"))
        right = slice(tile_blocks.searchsorted(high_blocks[start]), n_docs)
        matches = (
            _jaccard_similarities(shingles, offsets[start : stop + 1], left, right)
            >= threshold
        )
        src, dst = np.nonzero(np.triu(matches, 1) if left == right else matches)
        dst += right.start
        np.add.at(links[start:stop], src, copies[start:stop][dst])
        np.add.at(links[start:stop], dst, copies[start:stop][src])
        roots = np.arange(n_docs)
        union_sets(roots, src, dst)
        root_ids[start:stop] = doc_ids[start + roots]
    return pa.record_batch(
        {"doc_id": doc_ids, "other_id": root_ids, "links": links}
    ).filter(links > 0)
