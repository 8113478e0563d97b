"""Suffix automata (Blumer et al., 1985) for vectorized, greedy longest-match parsing of texts into phrases."""

import math
from collections.abc import Sequence
from functools import cache

import numpy as np

from tieflow.llm.arrays import lengths_to_offsets, segment_sums

# Sentinel bytes for lane padding and free table slots. They must not appear in any text.
_PADDING, _FREE = 0x00, 0xFF

_LANE_BYTES = 512
_WARMUP_BYTES = 48

# Vectorized retries need at least this many mispredicted lanes, with at most this fraction left after each pass.
_LEAST_LANES, _LEAST_PROGRESS = 64, 0.9


class Lanes:
    """Texts split into fixed-length lanes, so that one array operation reads the next byte of every lane."""

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.bounds = lengths_to_offsets(self.lengths // _LANE_BYTES + 1)
        self.padding = _LANE_BYTES - self.lengths % _LANE_BYTES
        padded = b"".join(
            text + bytes([_PADDING]) * count
            for text, count in zip(texts, self.padding, strict=True)
        )
        self.steps = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()


class SuffixAutomaton:
    """An automaton that recognizes the substrings of a text.

    The transition table uses row displacement compression, and each state is identified by its row offset. The entry
    at ``state + byte`` is ``next_state << 8 | byte``, where the low byte checks that the entry belongs to that row.
    """

    def __init__(self, text: bytes):
        self.text_bytes = len(text)
        transitions = _build_transitions(text)
        offsets = _pack_transitions(transitions)
        self._stuck = max(offsets) + 1
        self._table = np.full(
            self._stuck + 256, _FREE, np.uint32 if self._stuck < 2**24 else np.int64
        )
        slots = [
            offset + byte
            for offset, edges in zip(offsets, transitions, strict=True)
            for byte in edges
        ]
        self._table[slots] = [
            offsets[target] << 8 | byte
            for edges in transitions
            for byte, target in edges.items()
        ]
        self._restart = np.full(256, self._stuck, self._table.dtype)
        self._restart[list(transitions[0])] = [
            offsets[target] for target in transitions[0].values()
        ]

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text. A phrase is the longest match at the current position, or one unknown byte.

        Each lane starts in the previous lane's end state. That state is predicted from a short warm-up, and
        mispredicted lanes are rescanned, so the result matches a sequential scan of the whole text.
        """
        dead_states = np.full(lanes.steps.shape[1], self._stuck, self._table.dtype)
        starts = np.roll(self._read(lanes.steps[-_WARMUP_BYTES:], dead_states)[0], 1)
        ends, counts = self._read(lanes.steps, starts)
        pending = np.flatnonzero(starts != np.roll(ends, 1))
        prev_num_pending = math.inf
        while _LEAST_LANES <= len(pending) <= prev_num_pending * _LEAST_PROGRESS:
            starts[pending] = ends[pending - 1]
            ends[pending], counts[pending] = self._read(
                lanes.steps.take(pending, axis=1), starts[pending]
            )
            pending, prev_num_pending = np.flatnonzero(starts != np.roll(ends, 1)), len(
                pending
            )

        # Periodic text, such as a run of spaces, never recovers from a wrong start state, so scan it sequentially.
        read_lane = cache(self._read_lane)
        for lane in pending.tolist():
            while lane < len(starts) and starts[lane] != ends[lane - 1]:
                starts[lane] = ends[lane - 1]
                ends[lane], counts[lane] = read_lane(
                    lanes.steps[:, lane].tobytes(), int(starts[lane])
                )
                lane += 1
        return segment_sums(counts, lanes.bounds) - lanes.padding

    def _read_lane(self, text: bytes, state: int) -> tuple[int, int]:
        table = memoryview(self._table)
        restart = memoryview(self._restart)
        phrase_count = 0
        for byte in text:
            if (entry := table[state + byte]) & 0xFF == byte:
                state = entry >> 8
            else:
                state = restart[byte]
                phrase_count = phrase_count + 1
        return state, phrase_count

    def _read(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.uint16)
        for symbols in steps:
            entries = self._table.take(states + symbols)
            is_new_phrase = entries.astype(np.uint8) != symbols
            states = np.where(is_new_phrase, self._restart.take(symbols), entries >> 8)
            phrase_counts += is_new_phrase
        return states, phrase_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the automaton one byte at a time. State 0 is the initial state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def _pack_transitions(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique row offset so that no two transitions share a slot."""
    offsets = [0] * len(transitions)
    offset = 0
    occupied = 0
    # States with the most transitions are visited most often, so pack them together for cache locality.
    for state in sorted(
        range(len(transitions)), key=lambda state: -len(transitions[state])
    ):
        row_mask = sum(1 << byte for byte in transitions[state])
        while occupied & row_mask:
            offset, occupied = offset + 1, occupied >> 1
        offsets[state] = offset
        offset = offset + 1
        occupied = (occupied | row_mask) >> 1
    return offsets
