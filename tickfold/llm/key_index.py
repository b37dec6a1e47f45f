"""An array-backed hash table for vectorized key lookups."""

from typing import NamedTuple, Self

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex(NamedTuple):
    """A linear-probing index of 64-bit `keys`. Slots store a position, or `len(keys)` if empty."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Index `keys` with a load factor below 0.25. Duplicates map to their first occurrence."""
        sentinel = len(keys)
        index = cls(
            keys,
            np.full(4 << sentinel.bit_length(), sentinel, np.min_scalar_type(sentinel)),
        )
        pending = np.arange(sentinel, dtype=index.slots.dtype)
        slot_indices = index._home(keys)
        while len(pending):
            is_empty = index.slots[slot_indices] == sentinel
            np.minimum.at(index.slots, slot_indices[is_empty], pending[is_empty])
            collided = index.slots[slot_indices] != pending
            pending = pending[collided]
            slot_indices = (slot_indices[collided] + 1) % len(index.slots)
        return index

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key in `keys`, or `len(keys)` if it is not found."""
        slot_indices = self._home(query_keys)
        positions = self.slots.take(slot_indices).astype(np.int64)
        pending = np.flatnonzero(positions < len(self.keys))
        while len(
            pending := pending[
                self.keys.take(positions[pending]) != query_keys[pending]
            ]
        ):
            slot_indices[pending] += 1
            positions[pending] = self.slots.take(slot_indices[pending], mode="wrap")
            pending = pending[positions[pending] < len(self.keys)]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self.slots).bit_length())
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> shift).view(np.int64)
