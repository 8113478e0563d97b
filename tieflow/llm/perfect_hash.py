"""Minimal perfect hashing with cascading bit arrays (Limasset et al., 2017), using about four bits per key."""

from typing import NamedTuple, Self

import numpy as np

from tieflow.llm.arrays import lengths_to_offsets, hash_to_bucket, splitmix64


class PerfectHash(NamedTuple):
    """Maps n distinct keys, each a row of two 64-bit hashes, to slots 0 to n - 1 without storing the keys.

    Each level has about one bit per unassigned key and assigns the keys that hash without a collision.
    A key's slot is the number of set bits before its bit; ``ranks`` holds that number for every word of ``bits``.
    """

    bits: np.ndarray
    ranks: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for one or more distinct keys."""
        levels = []
        while len(keys):
            size = -(-len(keys) // 64) * 64
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits))[:-1].astype(np.uint32)
        return cls(bits, ranks, np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            positions = level_start + _places(keys[pending], level, size)
            words = self.bits[positions >> 6]
            masks = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = (words & masks) != 0
            slots[pending[is_set]] = (
                self.ranks[positions >> 6] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return hash_to_bucket(splitmix64(splitmix64(keys[:, 0], level) ^ keys[:, 1]), size)
