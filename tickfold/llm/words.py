"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickfold.llm.arrays import string_buffers, mix64, concat_ranges

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Separators(NamedTuple):
    """Regex patterns for word separators: one for ASCII characters and one for non-ASCII."""

    ascii: bytes
    others: str | None = None


ASCII_WHITESPACE = Separators(rb"\s")
WHITESPACE = Separators(rb"\s", r"[^\x00-\x7f\PZ]|\x{85}")
NON_LETTERS = Separators(rb"[^A-Za-z]", r"[^\x00-\x7f\pL\pM]")
NON_ALPHANUMERICS = Separators(rb"[^A-Za-z0-9]", r"[^\x00-\x7f\pL\pM\pN]")


def split_words(texts: pa.Array, separators: Separators) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the offset of each text's first word."""
    if separators.others:
        texts = pc.replace_substring_regex(texts, separators.others, " ")
    data, offsets = string_buffers(texts)
    separator_bytes = set(b"".join(re.findall(separators.ascii, bytes(range(128)))))
    translation_table = bytes(byte not in separator_bytes for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)

    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over 8-byte blocks."""
    data, offsets = string_buffers(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = ends - starts
        blocks = block_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64)

    starts, ends = offsets[:-1], offsets[1:]
    hashes = hash_blocks(starts, ends)
    long_word_indices = np.flatnonzero(ends - starts > 8)
    extra_block_counts = (ends[long_word_indices] - starts[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    block_indices = concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + 8 * block_indices, ends[word_indices]),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each position, zero-padded at the end."""
    ngram_hashes = hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes[:-shift] += hashes[shift:]
    return mix64(ngram_hashes)
