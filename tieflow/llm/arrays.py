"""Utilities for NumPy ragged arrays, hashing, and conversion to and from Arrow."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import flag_run_starts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets that start at 0 and end at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    for start, stop in pairwise(
        [*np.flatnonzero(flag_run_starts(values)).tolist(), len(values)]
    ):
        yield int(values[start]), slice(start, stop)


def splitmix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers using the SplitMix64 constants."""
    mixed = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to ``[0, num_buckets)`` using their upper 32 bits, preserving order."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary view of a contiguous array, with one value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view and the offsets of a string or binary array that has no nulls."""
    array = array.cast(pa.large_binary())
    offsets = np.frombuffer(
        array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_python_list(array: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()
