"""Concatenate string columns and constant markers into one Arrow buffer, without creating a Python string per row."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieflow.llm.arrays import lengths_to_offsets, from_binary

# Scatter indices take eight bytes per byte copied, so copy in chunks of this size to limit memory use.
_BYTES_AT_ONCE = 1 << 18


class Marker:
    """A segment that is the same ASCII string in every row."""

    def __init__(self, text: str):
        self._bytes = np.frombuffer(text.encode("ascii"), np.uint8)
        self.byte_lengths = self.char_lengths = len(text)

    def scatter(self, target: np.ndarray, starts: np.ndarray) -> None:
        """Write each row's bytes to ``target`` at its offset in ``starts``."""
        target[starts[:, None] + np.arange(len(self._bytes))] = self._bytes


class EscapedColumn:
    """A per-row segment. ``escape`` is doubled, and is inserted after the first byte of every control string."""

    def __init__(self, strings: pa.StringArray, controls: Sequence[str], escape: str):
        self._data, self._bounds = from_binary(strings)
        self._escape = ord(escape)
        candidates = {
            first: np.flatnonzero(self._data == ord(first))
            for first, *_ in (escape, *controls)
        }
        control_escapes = [
            self._matches(control.encode("ascii"), candidates[control[0]]) + 1
            for control in controls
        ]
        self._escaped = np.unique(
            np.concatenate([candidates[escape], *control_escapes])
        )
        self._earlier_escapes = np.searchsorted(self._escaped, self._bounds)
        self.byte_lengths = np.diff(self._bounds + self._earlier_escapes)
        self.char_lengths = pc.utf8_length(strings).to_numpy() + np.diff(
            self._earlier_escapes
        )

    def scatter(self, target: np.ndarray, starts: np.ndarray) -> None:
        """Write each row's escaped bytes to ``target`` at its offset in ``starts``."""
        row_shifts = starts - (self._bounds + self._earlier_escapes)[:-1]

        def get_shifts(positions: np.ndarray) -> np.ndarray:
            return row_shifts[self._rows_at(positions)] + np.searchsorted(
                self._escaped, positions, "right"
            )

        # All bytes between consecutive split points shift by the same amount.
        splits = np.union1d(self._bounds, self._escaped)
        shifts = get_shifts(splits[:-1])
        for start in range(0, len(self._data), _BYTES_AT_ONCE):
            stop = min(start + _BYTES_AT_ONCE, len(self._data))
            first = np.searchsorted(splits, start, "right") - 1
            last = np.searchsorted(splits, stop)
            byte_shifts = np.repeat(
                shifts[first:last], np.diff(splits[first : last + 1].clip(start, stop))
            )
            target[np.arange(start, stop) + byte_shifts] = self._data[start:stop]
        target[self._escaped + get_shifts(self._escaped) - 1] = self._escape

    def _matches(self, control: bytes, positions: np.ndarray) -> np.ndarray:
        positions = positions[
            positions + len(control) <= self._bounds[self._rows_at(positions) + 1]
        ]
        for offset, byte in enumerate(control):
            positions = positions[self._data[positions + offset] == byte]
        return positions

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1


Segment = Marker | EscapedColumn


def assemble_strings(
    segments: Sequence[Segment], bounds: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Concatenate segments row by row, producing one string per group of rows ``bounds[g]:bounds[g + 1]``.

    Also returns each row's segment start offsets and its end offset, in code points relative to its group's string.
    """
    byte_lengths, char_lengths = np.empty((2, bounds[-1], len(segments)), np.int64)
    for column, segment in enumerate(segments):
        byte_lengths[:, column], char_lengths[:, column] = (
            segment.byte_lengths,
            segment.char_lengths,
        )
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    char_offsets = lengths_to_offsets(char_lengths.ravel())

    buffer = pa.allocate_buffer(byte_offsets[-1])
    for column, segment in enumerate(segments):
        segment.scatter(
            np.frombuffer(buffer, np.uint8), byte_offsets[column : -1 : len(segments)]
        )
    offsets = pa.array(byte_offsets[bounds * len(segments)], pa.int32()).buffers()[1]
    strings = pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, offsets, buffer]
    )

    indices = np.arange(bounds[-1])[:, None] * len(segments) + np.arange(
        len(segments) + 1
    )
    group_starts = np.repeat(char_offsets[bounds[:-1] * len(segments)], np.diff(bounds))
    return strings, char_offsets[indices] - group_starts[:, None]
