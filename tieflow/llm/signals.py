"""Quality signals and hashed features that measure how prose-like a text is, without language-specific word lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.llm.arrays import segment_ids, splitmix64, segment_sums
from tieflow.llm.text import Words
from tieflow.tasks.arrays import flag_run_starts

_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _SPACE = range(7)

# Lookup table from byte to character class. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[0x80:] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".?")] = _STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = _PUNCTUATION
_BYTE_CLASSES[ord(" ")] = _SPACE

_SHORT_WORD_BYTES = 3


class TextSignals:
    """Quality signals for a batch of texts. All ``signals`` are 0 for a text without words.

    Most are fractions of a text's words or bytes. ``variety`` is the root type-token ratio: the number of distinct
    words divided by the square root of the word count.
    """

    def __init__(self, texts: pa.StringArray):
        words = Words(texts)
        classes = np.frombuffer(
            words.data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        self._bounds = words.bounds
        self._rows = segment_ids(words.bounds)
        self._hashes = words.hashes()
        self._first_kinds = classes[words.offsets[:-1]]
        self._last_kinds = classes[words.offsets[1:] - 2]

        word_counts = np.diff(words.bounds)
        byte_bounds = words.offsets[words.bounds]
        byte_counts = np.diff(byte_bounds) - word_counts
        self._per_word = 1 / np.maximum(word_counts, 1)

        def byte_fraction(target: int) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(classes == target), byte_bounds)
            ) / np.maximum(byte_counts, 1)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, words.bounds) * self._per_word

        prev_hashes = np.where(flag_run_starts(self._rows), 0, np.roll(self._hashes, 1))
        is_short = np.diff(words.offsets) - 1 <= _SHORT_WORD_BYTES
        is_first_occurrence = self._firsts(self._hashes)
        self.signals = {
            "words": word_counts.astype(float),
            "word_length": byte_counts * self._per_word,
            "symbols": byte_fraction(_SYMBOL),
            "capitals": byte_fraction(_UPPER),
            "digits": byte_fraction(_DIGIT),
            "plain_words": word_fraction(
                (self._first_kinds <= _UPPER) & (self._last_kinds != _SYMBOL)
            ),
            "short_words": word_fraction(is_short & (self._last_kinds == _LOWER)),
            "sentence_ends": word_fraction(self._last_kinds == _STOP),
            "top_word": self._top_counts(is_first_occurrence) * self._per_word,
            "variety": segment_sums(is_first_occurrence, words.bounds)
            * np.sqrt(self._per_word),
            "stutters": word_fraction(prev_hashes == self._hashes),
            "repeated_pairs": word_fraction(
                ~self._firsts(splitmix64(splitmix64(prev_hashes) ^ self._hashes))
            ),
        }

    def features(
        self, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield hashed ``(rows, columns, values)`` for relative word and word-shape frequencies and binned signals."""
        shapes = self._first_kinds.astype(np.uint64) << 8 | self._last_kinds
        word_weights = self._per_word[self._rows]
        for hashes in (self._hashes, splitmix64(shapes)):
            yield self._rows, (hashes >> (64 - bits)).view(np.int64), word_weights
        for seed, values in enumerate(self.signals.values(), 1):
            bins = (2 * np.log2(1 + 20 * values)).astype(np.uint64)
            yield np.arange(len(bins)), (splitmix64(bins, seed) >> (64 - bits)).view(
                np.int64
            ), np.ones(len(bins))

    def _firsts(self, hashes: np.ndarray) -> np.ndarray:
        """Sort the per-word hashes within each text and flag the first occurrence of each value, in sorted order."""
        row_bits = len(self._bounds).bit_length()
        return flag_run_starts(
            np.sort(self._rows.view(np.uint64) << (64 - row_bits) | hashes >> row_bits)
        )

    def _top_counts(self, is_first_occurrence: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(is_first_occurrence)
        max_counts = np.zeros(len(self._per_word), np.int64)
        np.maximum.at(
            max_counts, self._rows[starts], np.diff(starts, append=len(self._rows))
        )
        return max_counts
