"""Detect benchmark contamination in documents by approximate word-level matching.

Each item is split into enough windows that at least one has at most one edit, wherever the allowed
edits fall. The windows are embedded by random walks (CGK embedding) and indexed in hash tables,
grouped by width. Document windows are hashed in the same way, and each collision between similar
windows is verified by computing the exact edit distance to the whole item.

Embedding is the expensive step, so an n-gram filter skips windows that cannot match any item: an
edit changes at most three of a window's word trigrams, and the rest must occur in the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tickfold.llm.arrays import counts_to_offsets, concat_ranges
from tickfold.llm.batches import map_batches
from tickfold.llm.cgk import WalkHasher, substring_edit_distance
from tickfold.llm.groups import broadcast_if_small
from tickfold.llm.words import NON_ALPHANUMERICS, hash_ngrams, hash_words, split_words
from tickfold.storage.files import materialize

_NGRAM_SIZE = 3
# Maximum edits a window must tolerate. Random walks rarely resynchronize after a longer gap.
_WINDOW_EDITS = 1
# Long random walks diverge too much, so longer items are indexed as multiple windows.
_MAX_WIDTH = 64
# Maximum size of an embedding batch, measured as steps * walks * windows.
_EMBEDDED_CELLS = 2**21


@dataclass(frozen=True)
class HashFilter:
    """A single-hash Bloom filter over 64-bit hashes: no false negatives, few false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build a filter from `hashes`, allocating 32 to 64 bits per hash."""
        hash_filter = cls(np.zeros(4 << len(hashes).bit_length(), np.uint8))
        np.bitwise_or.at(hash_filter.bits, *hash_filter._places(hashes))
        return hash_filter

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._places(hashes)
        return self.bits.take(byte_indices) & masks != 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask for each hash."""
        bit_indices = (hashes >> np.uint64(62 - len(self.bits).bit_length())).view(
            np.int64
        )
        return bit_indices >> 3, np.uint8(1) << (bit_indices.astype(np.uint8) & 7)


@dataclass(frozen=True)
class WindowHashTables:
    """Item windows of one width, with hash tables stored as sorted keys and window indices."""

    hasher: WalkHasher
    edits: int
    windows: np.ndarray
    items: np.ndarray
    keys: np.ndarray
    entries: np.ndarray
    known_keys: HashFilter

    @classmethod
    def of(
        cls, hasher: WalkHasher, max_edits: int, windows: np.ndarray, items: np.ndarray
    ) -> Self:
        batch_size = max(1, _EMBEDDED_CELLS // hasher.coins.size)
        batches = (
            windows[i : i + batch_size] for i in range(0, len(windows), batch_size)
        )
        keys = np.hstack(list(map(hasher.keys, batches))).ravel()
        known_keys = HashFilter.of(keys)
        keys = _high_32_bits(keys)
        order = np.argsort(keys)
        entries = (order % len(items)).astype(np.int32)
        return cls(hasher, max_edits, windows, items, keys[order], entries, known_keys)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield collisions of the windows at `starts` with similar ones, as item << 32 | start."""
        windows = sliding_window_view(symbols, self.hasher.width)
        batch_size = max(1, _EMBEDDED_CELLS // self.hasher.coins.size)
        for i in range(0, len(starts), batch_size):
            batch_starts = starts[i : i + batch_size]
            keys = self.hasher.keys(windows[batch_starts]).ravel()
            filter_hits = np.flatnonzero(self.known_keys.holds(keys))
            keys = _high_32_bits(keys[filter_hits])
            low, high = (
                self.keys.searchsorted(keys, side) for side in ("left", "right")
            )
            entries = self.entries[concat_ranges(low, high - low)]
            match_starts = np.repeat(
                batch_starts[filter_hits % len(batch_starts)], high - low
            )
            entries, match_starts = self._alike(entries, symbols, match_starts)
            yield np.unique(self.items[entries] << 32 | match_starts)

    def _alike(
        self, entries: np.ndarray, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop spurious collisions: k edits remove at most k words and shift the rest by <= k."""
        mismatches = np.zeros(len(entries), np.int8)
        for pos, column in enumerate(self.windows.T):
            words, shifts = column[entries], range(
                pos - self.edits, pos + self.edits + 1
            )
            mismatches += np.all(
                [words != symbols[starts + shift] for shift in shifts], axis=0
            )
            keep = mismatches <= self.edits
            entries, starts, mismatches = entries[keep], starts[keep], mismatches[keep]
        return entries, starts


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one block of benchmark items, with each item's edit budget."""

    item_ids: list[int]
    words: pa.ListArray
    budgets: np.ndarray
    triples: HashFilter
    tables: list[WindowHashTables]

    @classmethod
    def build(
        cls, items: pa.Table, max_edit_share: float, target_recall: float, seed: int
    ) -> Self:
        words, offsets = _tokenize(items["text"].combine_chunks())
        hashes = hash_words(words)
        lengths = np.diff(offsets)
        budgets = np.floor(lengths * max_edit_share + 1e-9).astype(np.int64)
        # By the pigeonhole principle, some window of each item has at most budget // n_windows edits.
        n_windows = np.maximum(
            budgets // (_WINDOW_EDITS + 1) + 1, -(-lengths // _MAX_WIDTH)
        )
        widths = lengths // n_windows

        tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            max_edits = int((budgets // n_windows)[item_indices].max())
            window_items = np.repeat(item_indices, n_windows[item_indices])
            ordinals = concat_ranges(
                np.zeros_like(item_indices), n_windows[item_indices]
            )
            starts = (
                offsets[window_items]
                + ordinals * lengths[window_items] // n_windows[window_items]
            )
            windows = sliding_window_view(_low_32_bits(hashes), width)[starts]
            hasher = WalkHasher.calibrated(width, max_edits, target_recall, seed)
            tables.append(WindowHashTables.of(hasher, max_edits, windows, window_items))
        item_words = pa.LargeListArray.from_arrays(offsets, words)
        trigram_filter = HashFilter.of(hash_ngrams(hashes, _NGRAM_SIZE))
        return cls(
            items["item_id"].to_pylist(), item_words, budgets, trigram_filter, tables
        )

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (row of `texts`, item) pair."""
        words, offsets = _tokenize(texts)
        matches: dict[tuple[int, int], int] = {}
        for row, item, start, stop in self._candidates(hash_words(words), offsets):
            edits = substring_edit_distance(
                self.words[item].as_py(), words[start:stop].to_pylist()
            )
            if edits <= self.budgets[item]:
                matches[row, item] = min(edits, matches.get((row, item), edits))
        return matches

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Return the row, item and word range for each run of windows colliding with an item."""
        # Separate texts with zero padding so that a window never extends into the next text.
        counts = np.diff(offsets)
        padding = max((tables.hasher.width for tables in self.tables), default=0)
        padded = np.insert(
            hashes, np.repeat(offsets[1:], np.where(counts, padding, 0)), 0
        )
        padded_offsets = counts_to_offsets(np.where(counts, counts + padding, 0))
        cum_hits = np.zeros(len(padded) + 1, np.int32)
        np.cumsum(
            self.triples.holds(hash_ngrams(padded, _NGRAM_SIZE)) & (padded != 0),
            out=cum_hits[1:],
        )
        symbols = _low_32_bits(padded)
        collisions = [offsets[:0]]
        for tables in self.tables if len(padded) else []:
            n_trigrams = max(tables.hasher.width - _NGRAM_SIZE + 1, 0)
            hits = cum_hits[n_trigrams:] - cum_hits[: len(cum_hits) - n_trigrams]
            starts = np.flatnonzero(
                hits[: len(padded)] >= n_trigrams - _NGRAM_SIZE * tables.edits
            )
            collisions += tables.collisions(symbols, starts[padded[starts] != 0])

        items, starts = np.divmod(np.sort(np.concatenate(collisions)), 2**32)
        rows = np.searchsorted(padded_offsets, starts, "right") - 1
        starts += offsets[rows] - padded_offsets[rows]
        # A colliding window can start up to one window width away from the start of the match.
        max_match_len = (
            self.words.value_lengths().to_numpy()[items] + self.budgets[items]
        )
        lows = np.maximum(starts - max_match_len, offsets[rows])
        highs = np.minimum(starts + 2 * max_match_len, offsets[rows + 1])
        is_first = (np.diff(items, prepend=-1) != 0) | (lows >= np.roll(highs, 1))
        is_last = np.roll(is_first, -1)
        return np.stack(
            [rows[is_first], items[is_first], lows[is_first], highs[is_last]], axis=1
        ).tolist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    target_recall: float = 0.99,
    block_bytes: int = 2**23,
    seed: int = 1,
) -> DataFrame:
    """Return one row per matching document (`doc_id`, `text`) and item (`item_id`, `text`).

    A document matches an item if inserting, deleting or replacing at most `max_edit_share` of the
    item's words turns it into a contiguous span of the document. Words are lowercased runs of
    letters and digits. Returns `doc_id`, `item_id` and the minimum number of `edits`. Exact matches
    are always found. Matches that use the full edit budget are found with a probability of roughly
    `target_recall` or higher, whether the edits are scattered or consecutive and regardless of the
    position in the document.

    The benchmark is sent to tasks in blocks of about `block_bytes` of text, and each block requires
    one pass over the documents. Texts that are null or have no words match nothing. Rows with the
    same id, including null, count as one, and other columns are ignored. Documents and items may
    have any length. If either input is empty, the result is empty.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    texts = docs.select(col("doc_id").cast("long"), "text")
    matches = None
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = BenchmarkIndex.build(
            block_items.toArrow(), max_edit_share, target_recall, seed
        )
        block_matches = materialize(_search(texts, index), "leaks")
        matches = matches.union(block_matches) if matches else block_matches
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_contamination`, keeping all columns."""
    matches = find_contamination(docs, benchmark, **search_options)
    contaminated = materialize(matches.select("doc_id").distinct(), "contaminated")
    return docs.join(
        broadcast_if_small(contaminated),
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]),
        "anti",
    )


def _search(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search_batch(doc_ids: pa.Array, batch: pa.Array) -> list:
        matches = index.leaks(batch)
        rows = pa.array([row for row, _ in matches], pa.int64())
        return [
            doc_ids.take(rows),
            [index.item_ids[item] for _, item in matches],
            list(matches.values()),
        ]

    return map_batches(texts, search_batch, "doc_id long, item_id long, edits int")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts), NON_ALPHANUMERICS)


def _low_32_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _high_32_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.uint32)
