"""Utilities for slicing text batches and splitting them into words, stored as flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tieflow.llm.arrays import (
    as_binary,
    to_python_list,
    lengths_to_offsets,
    from_binary,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target bytes of text per slice, which bounds array sizes in a task. Longer documents are never split.
SLICE_BYTES = 2 << 20

_SPACE = ord(" ")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split document batches into evenly sized, non-empty slices of up to about ``SLICE_BYTES`` of text."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        split_points = np.linspace(
            0, offsets[-1], max(1, round(offsets[-1] / SLICE_BYTES)), endpoint=False
        )
        for start, stop in pairwise(
            np.unique([*np.searchsorted(offsets, split_points), len(batch)])
        ):
            yield batch.slice(start, stop - start)


def extract_texts(batch: pa.RecordBatch | pa.Table) -> pa.StringArray:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_python_list(texts.cast(pa.binary()))
            ],
            pa.string(),
        )
    return texts


class Words:
    """The words of a batch of texts, stored in one buffer with a single space after each word.

    Word ``i`` and its space are ``data[offsets[i]:offsets[i + 1]]``; text ``j`` has words ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(self, texts: pa.StringArray):
        raw_bytes, text_bounds = from_binary(
            pc.binary_join_element_wise(texts, "", " ")
        )
        in_word = (raw_bytes != _SPACE) & ((raw_bytes < 0x09) | (raw_bytes > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_boundaries[::2]
        stops = word_boundaries[1::2]
        in_word[stops] = True
        self.data = raw_bytes[in_word]
        self.offsets = lengths_to_offsets(stops - starts + 1)
        self.data[self.offsets[1:] - 1] = _SPACE
        self.bounds = np.searchsorted(starts, text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        words = as_binary(self.data, self.offsets).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(words.dictionary)), np.uint64
        )
        return vocab_hashes[words.indices.to_numpy()]
