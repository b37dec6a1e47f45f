"""Bitmap index over the arcs of a byte automaton, for vectorized transition lookups."""

from typing import NamedTuple, Self

import numpy as np

from tickfold.llm.arrays import counts_to_offsets


class ArcIndex(NamedTuple):
    """Arc labels as four 64-bit masks per state. An arc's index is the rank of its set bit."""

    masks: np.ndarray
    arcs_before: np.ndarray

    @classmethod
    def of(cls, sources: np.ndarray, labels: np.ndarray, num_states: int) -> Self:
        """Build the index. Arcs must be sorted by source state, then by label."""
        masks = np.zeros(4 * num_states, np.uint64)
        np.bitwise_or.at(masks, 4 * sources + (labels >> 6), _bit_mask(labels))
        return cls(masks, counts_to_offsets(np.bitwise_count(masks))[:-1])

    def follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the (state, label) pairs with an arc, and those arcs' indices."""
        mask_indices = 4 * states + (labels >> 6)
        masks = self.masks[mask_indices]
        bits = _bit_mask(labels)
        matched = np.flatnonzero((masks & bits) != 0)
        lower_bits = (masks & (bits - np.uint64(1)))[matched]
        return matched, self.arcs_before[mask_indices[matched]] + np.bitwise_count(
            lower_bits
        )


def _bit_mask(labels: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (labels & 63).astype(np.uint64)
