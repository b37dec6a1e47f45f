"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays based on a random bit that depends only on the
step and the word. Two walks misaligned by an edit drift until they realign, and emit the same
output from then on. This maps edit distance to Hamming distance, for which sampling positions is a
locality-sensitive hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tickfold.llm.arrays import mix64, odd_multipliers

MAX_WALKS = 256

_SAMPLINGS_PER_WALK = 4
_POSITIONS_PER_SAMPLING = 3
_NUM_TRIALS = 1000


@dataclass(frozen=True)
class WalkHasher:
    """Hashes windows of `width` words by sampling steps from independent CGK random walks."""

    width: int
    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int, rng: np.random.Generator) -> Self:
        """Generate random walks of two steps per word, enough to traverse a window on average.

        Steps are sampled from equal strata of the walk, so a sample rarely reads a word twice.
        """
        shape = (_SAMPLINGS_PER_WALK, num_walks, _POSITIONS_PER_SAMPLING)
        fractions = (np.arange(shape[-1]) + rng.random(shape)) / shape[-1]
        return cls(
            width,
            odd_multipliers(rng, 2 * width, num_walks),
            (fractions * 2 * width).astype(int),
        )

    @classmethod
    def calibrated(
        cls, width: int, num_edits: int, target_recall: float, seed: int
    ) -> Self:
        """Add walks until recall on synthetic copies with `num_edits` edits meets `target_recall`.

        The target must be met for scattered edits and for every type and position of contiguous
        edits. Trials use random sequences, so the result is corpus-independent. In real text,
        windows that start just before or after a copy can also match it, which improves recall.
        """
        rng = np.random.default_rng([seed, width])
        hashers = [cls.draw(width, 2, rng)]
        for originals, copies in _generate_trials(width, num_edits, rng):
            num_tried = 0
            while len(copies) > (1 - target_recall) * _NUM_TRIALS:
                if 2 * num_tried >= MAX_WALKS:
                    raise ValueError(
                        f"{MAX_WALKS} walks miss the target recall; allow fewer edits"
                    )
                if num_tried == len(hashers):
                    hashers.append(cls.draw(width, 2, rng))
                missed = (
                    hashers[num_tried].keys(originals)
                    != hashers[num_tried].keys(copies)
                ).all(axis=0)
                originals = originals[missed]
                copies = copies[missed]
                num_tried = num_tried + 1
        multipliers, steps = zip(
            *((hasher.coins, hasher.sampled_steps) for hasher in hashers)
        )
        return cls(width, np.hstack(multipliers), np.hstack(steps))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings of shape (step, walk, window), zero-padded past a window's end."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (self.width + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint32)
        for words, multipliers in zip(embeddings, self.coins):
            padded.take(positions, out=words, mode="clip")
            positions += (words * multipliers[:, None]) >> np.uint32(31)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys of shape (table, window). Each table is seeded to keep its keys apart."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(self.coins.shape[1])
        table_ids = np.arange(self.sampled_steps[..., 0].size, dtype=np.uint64)
        keys = mix64(table_ids + np.uint64(1)).reshape(-1, len(walk_ids), 1)
        for steps in np.moveaxis(self.sampled_steps, -1, 0):
            keys = (keys + embeddings[steps, walk_ids]) * np.uint64(0x9E3779B97F4A7C15)
        return keys.reshape(len(table_ids), -1)


def _generate_trials(
    width: int, num_edits: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (originals, copies) for scattered edits, then each contiguous edit type and offset."""
    words = odd_multipliers(rng, _NUM_TRIALS, width + num_edits)
    scattered_copies = [
        _apply_random_edits(row.tolist(), width, num_edits, rng) for row in words
    ]
    yield words[:, :width], np.array(scattered_copies, np.uint32)
    for pos in range(width if num_edits else 0):
        for num_deleted, num_inserted in (
            (num_edits, num_edits),
            (num_edits, 0),
            (0, num_edits),
        ):
            inserted_words = odd_multipliers(rng, _NUM_TRIALS, num_inserted)
            copies = np.hstack(
                [words[:, :pos], inserted_words, words[:, pos + num_deleted :]]
            )
            yield words[:, :width], copies[:, :width]


def _apply_random_edits(
    words: list[int], width: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, deletions and insertions, and return the first `width` words."""
    for pos, edit_type, word in zip(
        *(rng.integers(high, size=num_edits) for high in (width, 3, 2**32))
    ):
        words[pos : pos + (edit_type < 2)] = [] if edit_type == 1 else [word]
    return words[:width]


def substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses the bit-parallel algorithm of Myers (1999), which stores one column of the distance matrix
    as two bit vectors: the positive (`vp`) and negative (`vn`) vertical deltas.
    """
    match_masks: dict = {}
    for pos, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        eq = match_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance
