"""The rules of a lower-casing BPE tokenizer with word-end marks, read from its JSON file."""

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tickfold.llm.arrays import string_buffers, offsets_to_row_indices, to_list_array
from tickfold.llm.key_index import KeyIndex

# Longer words are merged individually and excluded from lexicons.
SHORT_WORD_BYTES = 64

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches English contractions, runs of letters, single digits, and runs of other symbols.
_DEFAULT_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Plain text is Latin script without whitespace, apostrophes or the dotted capital I. All Unicode
# versions in use treat it the same way, and normalising it is just per-character lowercasing.
_SPECIAL_CHAR_PATTERN = r"[^!-&(-~\x{a1}-\x{12f}\x{131}-\x{24f}]"
_IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(0x250)])
_IS_DIGIT = np.array([chr(code_point).isnumeric() for code_point in range(0x250)])
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@dataclass(frozen=True)
class WordBpe:
    """A BPE vocabulary and its merge rules, ordered by rank."""

    tokens: pa.Array
    special_ids: dict[str, int]
    word_pattern: str
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merge_pairs: KeyIndex
    merge_results: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a `tokenizers` JSON file. Raises ValueError for unsupported tokenizer types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word-end marks"
            )
        model = config["model"]
        vocab = model["vocab"]
        merges = model["merges"]
        suffix = model["end_of_word_suffix"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {id_: token for token, id_ in (vocab | special_ids).items()}
        # Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
        fallback_code_points = iter(range(256, 512))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
            for byte in range(256)
        ]
        return cls(
            pa.array([id_to_token[id_] for id_ in range(len(id_to_token))]),
            special_ids,
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            np.array([vocab[char] for char in byte_chars]),
            np.array([vocab[char + suffix] for char in byte_chars]),
            KeyIndex.of(
                np.array([vocab[left] << 32 | vocab[right] for left, right in merges])
            ),
            np.array([vocab[left + right] for left, right in merges]),
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Normalise text chunks and split them into words. Each special token is one word."""
        # The empty pattern matches everything, so a custom word pattern always uses the library.
        non_plain_pattern = (
            _SPECIAL_CHAR_PATTERN if self.word_pattern == _DEFAULT_WORD_PATTERN else ""
        )
        pattern = "|".join([non_plain_pattern, *map(regex.escape, self.special_ids)])
        needs_fallback = pc.match_substring_regex(chunks, pattern)
        plain_words = _split_plain_text(chunks.filter(pc.invert(needs_fallback)))
        if len(plain_words) == len(chunks):
            return plain_words
        all_words = pa.concat_arrays(
            [plain_words, self._split_by_library(chunks.filter(needs_fallback))]
        )
        return all_words.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges to `words` and return the token IDs and the word index of each.

        Each pass merges the leftmost lowest-rank pair in every word that still has one. Token order
        is preserved within a word, but word order is not.
        """
        data, offsets = string_buffers(words)
        ids = self.byte_ids[data]
        word_indices = offsets_to_row_indices(offsets)
        ids[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        results = [(ids[:0], word_indices[:0])]

        is_long = np.diff(offsets) > SHORT_WORD_BYTES
        if is_long.any():
            rank_by_pair = {
                pair: rank for rank, pair in enumerate(self.merge_pairs.keys.tolist())
            }
            for row in np.flatnonzero(is_long):
                merged = self._merge_long(
                    ids[offsets[row] : offsets[row + 1]].tolist(), rank_by_pair
                )
                results.append((np.array(merged), np.full(len(merged), row)))
            ids = ids[~is_long[word_indices]]
            word_indices = word_indices[~is_long[word_indices]]

        ranks = self._ranks(ids, word_indices, np.arange(len(ids)))
        while len(ids):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), word_starts
            )
            has_merge = best_pairs >> 32 < len(self.merge_results)
            merge_positions = best_pairs[has_merge] & 0xFFFFFFFF
            is_active = np.repeat(has_merge, np.diff(word_starts, append=len(ids)))
            finished = np.flatnonzero(~is_active)
            results.append((ids[finished], word_indices[finished]))

            ids[merge_positions] = self.merge_results[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            active = np.flatnonzero(is_active)
            ids = ids[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(ids, word_indices, stale)
        return tuple(map(np.concatenate, zip(*results)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to space-separated tokens, skipping null and unknown IDs."""
        values = ids.values
        is_valid = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self.tokens))
        )
        is_valid = is_valid.fill_null(False).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(is_valid)])[ids.offsets.to_numpy()]
        tokens = self.tokens.take(values.filter(is_valid))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")

    def _split_by_library(self, chunks: pa.Array) -> pa.ListArray:
        """Split into words with `tokenizers`, whose Unicode tables may differ from Python's."""
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        special_regex = regex.compile(f"({special_pattern or '(?!)'})")
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        )

        def split_chunk(chunk: str) -> Iterator[str]:
            for part in special_regex.split(chunk):
                if part in self.special_ids:
                    yield part
                else:
                    pre_tokens = splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                    yield from (word for word, _ in pre_tokens)

        return pa.array(
            [list(split_chunk(chunk)) for chunk in chunks.to_pylist()],
            pa.list_(pa.string()),
        )

    def _ranks(
        self, ids: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each position, or the last rank + 1 if it has none."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = np.where(
            (word_indices[positions] == word_indices[next_positions])
            & (positions < next_positions),
            ids[positions] << 32 | ids[next_positions],
            -1,
        )
        return self.merge_pairs.find(pairs)

    def _merge_long(self, ids: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply the merges to one word using a heap, in O(n log n) time instead of O(n^2)."""
        tombstone = -1
        ids.append(tombstone)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if ids[pos] == tombstone
                else rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
            )

        heap = [
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merge_results[rank]), tombstone
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for start in (prev_pos[pos], pos):
                    if (rank := get_rank(start)) is not None:
                        heapq.heappush(heap, (rank, start))
        return [id_ for id_ in ids if id_ != tombstone]


def _split_plain_text(chunks: pa.Array) -> pa.ListArray:
    """Split plain text as the default pattern does: around each digit and each run of letters."""
    data, offsets = string_buffers(pc.utf8_lower(chunks))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), "<u2")
    # Clipping is safe: only letters lowercase to beyond the tables, whose last entry is a letter.
    is_letter, is_digit = (
        table.take(code_points, mode="clip") for table in (_IS_LETTER, _IS_DIGIT)
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_word_start[char_offsets[1:]] = (
        (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
    )
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
    )
    return to_list_array(words, np.cumsum(is_word_start, dtype=np.int32)[offsets] - 1)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(model.get(option) for option in unsupported_options)
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and config["decoder"] is None
    )
