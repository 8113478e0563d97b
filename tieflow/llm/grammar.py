"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tieflow.llm.arrays import as_binary, lengths_to_offsets, from_binary, splitmix64
from tieflow.llm.tokenizing import ID_TYPE

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 5

# Each round considers only the pairs whose count is within this factor of the highest count.
_ROUND_SPAN = 32

_SYMBOLS_PER_INDEX_ENTRY = 256


class Grammar(NamedTuple):
    """A compressed sequence of token ids that supports random-access decoding.

    Symbol ``s`` is the terminal ``alphabet[s]`` if ``s < len(alphabet)``, otherwise the pair of symbols
    ``rules[s - len(alphabet)]``. It expands to ``lengths[s]`` ids. ``marks`` is a sparse index holding the offset of
    every 256th symbol in the decoded sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Self:
        """Repeatedly replace the most frequent pairs with new symbols until no further rule would save space.

        Each round replaces many distinct pairs at once, resolving overlaps in favour of the more frequent pair.
        Symbols are stored as 16-bit integers if they all fit, otherwise as 32-bit integers.
        """
        alphabet, symbols = _dictionary_encode(ids)
        sequence = _Sequence(symbols)
        rules = [np.zeros((0, 2), np.int32)]
        lengths = np.ones(len(alphabet), "<u4")
        while len(new_rules := sequence.replace_pairs(first_unused=len(lengths))):
            rules.append(new_rules)
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
            )
        dtype = _symbol_dtype(len(lengths))
        symbols = sequence.joined().astype(dtype)
        rules = np.concatenate(rules).astype(dtype)
        marks = lengths_to_offsets(lengths.take(symbols))[:-1:_SYMBOLS_PER_INDEX_ENTRY]
        return cls(
            alphabet.astype(ID_TYPE), rules, lengths, symbols, marks.astype("<i8")
        )

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, symbols: bytes, marks: bytes
    ) -> Self:
        """Deserialise a grammar from the fields returned by ``to_bytes``."""
        expansion_lengths = np.frombuffer(lengths, "<u4")
        dtype = _symbol_dtype(len(expansion_lengths))
        return cls(
            np.frombuffer(alphabet, ID_TYPE),
            np.frombuffer(rules, dtype).reshape(-1, 2),
            expansion_lengths,
            np.frombuffer(symbols, dtype),
            np.frombuffer(marks, "<i8"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each field as little-endian integers."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``start:stop``, expanding only the symbols that cover them."""
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        block_symbols = self.symbols[
            first * _SYMBOLS_PER_INDEX_ENTRY : last * _SYMBOLS_PER_INDEX_ENTRY
        ]
        offsets = self.marks[first] + lengths_to_offsets(
            self.lengths.take(block_symbols)
        )
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        distinct_symbols, indices = _dictionary_encode(block_symbols[first:last])
        ids, _ = from_binary(
            as_binary(*self._expand(distinct_symbols)).take(indices), ID_TYPE
        )
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expand(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(self.lengths[symbols])
        ids = np.empty(offsets[-1], ID_TYPE)
        starts = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[starts[is_terminal]] = self.alphabet[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - len(self.alphabet)].T
            starts = starts[~is_terminal]
            symbols = np.concatenate([left, right])
            starts = np.concatenate([starts, starts + self.lengths[left]])
        return ids, offsets


class _Sequence:
    """A sequence being compressed, whose working set holds only the symbols that can still be merged.

    A new pair is never more frequent than the pair that previously spanned the same boundary. The boundary inside a
    rare pair can therefore be closed permanently, and a symbol between two closed boundaries is final.
    """

    def __init__(self, symbols: np.ndarray):
        self._all = symbols.copy()
        self._symbols = symbols
        self._places = np.arange(len(symbols), dtype=np.int32)
        self._is_open = self._places < len(symbols) - 1

    def joined(self) -> np.ndarray:
        """Return the full sequence with all merges so far applied."""
        return self._all.compress(self._all >= 0)

    def replace_pairs(self, first_unused: int) -> np.ndarray:
        """Run one replacement round and return the new rules. The result is empty only if no pair saves space."""
        symbols = self._symbols
        starts = np.flatnonzero(self._is_open)
        # A 64-bit view with a stride of one 32-bit symbol reads each adjacent pair as a single integer.
        encoded = pa.array(
            np.ndarray(len(symbols[1:]), "<u8", symbols, strides=4)[starts]
        ).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        overlapping = _find_overlapping_pairs(codes, starts)
        counts = np.bincount(codes)
        net_counts = counts - np.bincount(codes[overlapping], minlength=len(pairs))

        # Break ties by hash. With symbol order, a long duplicated passage could shrink by only one pair per round.
        top_ids = np.flatnonzero(
            net_counts >= max(MIN_PAIR_COUNT, net_counts.max(initial=0) / _ROUND_SPAN)
        )
        ranks = np.zeros(len(pairs), np.int32)
        ranks[
            top_ids[np.lexsort((splitmix64(pairs[top_ids]), net_counts[top_ids]))]
        ] = np.arange(1, len(top_ids) + 1)
        priority = np.zeros(len(symbols), np.int32)
        priority[starts], priority[starts[overlapping]] = ranks.take(codes), 0
        idx = np.flatnonzero(_greedy_matching(priority).take(starts))
        is_rule = np.bincount(codes.take(idx), minlength=len(pairs)) >= MIN_PAIR_COUNT
        idx = idx.compress(is_rule.take(codes.take(idx)))

        self._is_open[starts] = (counts >= MIN_PAIR_COUNT).take(codes)
        self._merge(
            starts.take(idx),
            (first_unused - 1 + np.cumsum(is_rule, dtype=np.int32)).take(
                codes.take(idx)
            ),
        )
        return pairs[is_rule].view("<i4").reshape(-1, 2)

    def _merge(self, starts: np.ndarray, new_symbols: np.ndarray) -> None:
        is_active = self._is_open | np.roll(self._is_open, 1)
        self._symbols[starts] = self._all[self._places.take(starts)] = new_symbols
        self._all[self._places.take(starts + 1)], is_active[starts + 1] = -1, False
        self._is_open[starts] = self._is_open.take(starts + 1)
        active = np.flatnonzero(is_active)
        self._symbols, self._places, self._is_open = (
            self._symbols[active],
            self._places[active],
            self._is_open[active],
        )


def _symbol_dtype(symbols: int) -> str:
    return "<u2" if symbols <= 2**16 else "<u4"


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    values = values.astype(np.intp)
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present, dtype=np.int32) - 1).take(
        values
    )


def _greedy_matching(priority: np.ndarray) -> np.ndarray:
    """Return a mask of non-adjacent positions with priority above 0, selected greedily by descending priority."""
    pending = np.pad(priority, 1)
    is_selected = np.zeros(len(priority), bool)
    while (
        is_local_max := (pending[1:-1] > pending[:-2]) & (pending[1:-1] > pending[2:])
    ).any():
        is_selected |= is_local_max
        padded_mask = np.pad(is_local_max, 1)
        pending[1:-1] *= ~(padded_mask[:-2] | is_local_max | padded_mask[2:])
    return is_selected


def _find_overlapping_pairs(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the indices of every second pair in each run of a repeated symbol, where consecutive pairs overlap."""
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    repeats = repeats[starts[repeats] == starts[repeats - 1] + 1]
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_start) % 2 == 0]
