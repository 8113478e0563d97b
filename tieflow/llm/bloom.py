"""Log-frequency Bloom filters (Talbot and Osborne, 2007): approximate counts in a few bits per key."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from tieflow.llm.arrays import hash_to_bucket, splitmix64

_BITS_PER_ENTRY = 12
_WORDS_PER_ENTRY, _BITS_PER_WORD = 2, 4

# Minimum count per quantization level: 1, 2, 3, 4, 6, 8, 12, 18, 26, etc. A level decodes to its geometric midpoint.
_LEVEL_MIN_COUNTS = np.ceil(1.5 ** np.arange(100)).astype(np.int64)
_LEVEL_ESTIMATES = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))
        .round()
        .astype(np.int64),
    ]
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the filter's bit array from distinct 64-bit keys, inserting each at every level up to its count's level."""
    levels = np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right").astype(np.uint8)
    words = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 16, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for indices, masks in _iter_word_masks(keys, level, len(words)):
            np.bitwise_or.at(words, indices, masks)
    return words


def estimate_counts(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Estimate each key's count by probing levels until a miss. More levels are probed per step as keys drop out.

    Estimates are within about 25% of the stored count. About one probe in 200 is a false positive, which overestimates
    a key by one level, or reports a count of 1 for an absent key.
    """
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    start = 0
    while len(active) and start < len(_LEVEL_ESTIMATES) - 1:
        stop = min(start + start // 2 + 1, len(_LEVEL_ESTIMATES) - 1)
        probes = _iter_word_masks(
            keys[active], np.arange(start, stop, dtype=np.uint64)[:, None], len(words)
        )
        is_present = np.logical_and.reduce(
            [words.take(indices) & masks == masks for indices, masks in probes]
        )
        levels[active] += sum(accumulate(is_present, np.logical_and))
        active = active[is_present.all(axis=0)]
        start = stop
    return _LEVEL_ESTIMATES[levels]


def _iter_word_masks(
    keys: np.ndarray, level: int | np.ndarray, num_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks for the keys. Several bits share a word to reduce memory accesses."""
    for seed in range(_WORDS_PER_ENTRY):
        hashes = splitmix64(keys + level, seed)
        masks = np.zeros_like(hashes)
        for bit in range(_BITS_PER_WORD):
            masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
        yield hash_to_bucket(hashes, num_words), masks
