"""Task-local threshold joins on inner products, pruned by suffix-norm bounds (L2AP; Anastasiu and Karypis, 2014)."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np

from tieflow.llm.arrays import concat_ranges
from tieflow.llm.leaders import INT64_MAX, FLOAT_TOLERANCE, integer_products

# Dimensions are indexed or omitted in bands of this size, so that postings can be scored by matrix multiplication.
BAND_WIDTH = 8

_SCORES_PER_CHUNK = 1 << 18

Triples = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """Integer-valued vectors. ``suffixes[row, band]`` is a row's L2 norm from that band onwards; the last is 0."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def measure(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Self:
        """Build vectors with their suffix norms. Pruning works best if the largest-magnitude dimensions come first."""
        sq_norms = np.add.reduceat(
            values**2, np.arange(0, values.shape[1], BAND_WIDTH), axis=1
        )
        suffix_norms = np.sqrt(
            np.cumsum(np.pad(sq_norms, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1]
        )
        return cls(ids, labels, values, suffix_norms)

    @property
    def norms(self) -> np.ndarray:
        """The L2 norm of each full vector."""
        return self.suffixes[:, 0]

    def take(self, rows: np.ndarray) -> Self:
        """Return the vectors selected by ``rows``."""
        return type(self)(*(field[rows] for field in self))


class ScoreWindows(NamedTuple):
    """Inclusive score ranges, each belonging to one ``anchor``, sorted by anchor.

    A window whose ``high`` is ``INT64_MAX`` has no upper bound.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class InvertedIndex:
    """Maps each band of dimensions to the rows that are non-zero in it, using prefix filtering.

    ``ratio`` is the minimum threshold-to-norm ratio over all anchors. A suffix with a smaller norm cannot produce a
    match on its own, so it is not indexed and only its norm is kept.
    """

    def __init__(self, stored: Vectors, ratio: float):
        self._stored = stored
        num_bands = stored.suffixes.shape[1] - 1
        prefix_lengths = np.count_nonzero(stored.suffixes[:, :-1] >= ratio, axis=1)
        self._omitted = stored.suffixes * (
            np.arange(num_bands + 1) == prefix_lengths[:, None]
        )
        is_nonzero = np.logical_or.reduceat(
            stored.values != 0, np.arange(num_bands) * BAND_WIDTH, axis=1
        )
        is_indexed = is_nonzero & (np.arange(num_bands) < prefix_lengths[:, None])

        self.postings: list[tuple[slice, np.ndarray | slice, np.ndarray]] = []
        for _, band_group in groupby(
            range(num_bands), lambda band: is_indexed[:, band].tobytes()
        ):
            first_band, *other_bands = band_group
            dimensions = slice(
                first_band * BAND_WIDTH,
                (first_band + len(other_bands) + 1) * BAND_WIDTH,
            )
            rows = (
                slice(None)
                if is_indexed[:, first_band].all()
                else np.flatnonzero(is_indexed[:, first_band])
            )
            self.postings.append(
                (
                    dimensions,
                    rows,
                    np.ascontiguousarray(stored.values[rows, dimensions]),
                )
            )

    def candidates(
        self, anchors: Vectors, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(anchor, row)`` pairs that may score in range, given their partial score and suffix bound."""
        partial_scores = np.zeros((len(self._stored.ids), len(anchors.ids)))
        for dimensions, rows, weights in self.postings:
            partial_scores[rows] += weights @ anchors.values[:, dimensions].T
        error_bounds = self._omitted @ anchors.suffixes.T
        error_bounds += FLOAT_TOLERANCE * self._stored.norms.max() * anchors.norms
        flat_indices = np.flatnonzero(partial_scores + error_bounds >= lows)
        row, anchor = np.divmod(flat_indices, len(lows))
        is_candidate = (
            partial_scores.take(flat_indices) - error_bounds.take(flat_indices)
            <= highs[anchor]
        )
        return anchor[is_candidate], row[is_candidate]


def fill_windows(
    anchors: Vectors,
    stored: Vectors,
    windows: ScoreWindows,
    k: int,
    same_label: bool,
    depths: Sequence[float],
) -> Iterator[Triples]:
    """Yield ``(window, stored id, score)`` for the top ``k`` rows in each window, breaking ties by smallest id.

    With ``same_label``, rows must have the anchor's label and a different id; otherwise, a different label. One join
    runs per entry in ``depths``, which must end with 1. Each join searches that top fraction of every window's score
    range, and only windows with fewer than ``k`` matches are retried at the next depth.
    """
    caps = np.minimum(
        windows.high,
        anchors.norms[windows.anchor]
        * stored.norms.max(initial=0)
        * (1 + FLOAT_TOLERANCE),
    )
    pending = np.flatnonzero((windows.low <= caps) & (len(stored.ids) > 0))
    for depth in depths:
        anchor, low, high = (field[pending] for field in windows)
        narrowed_windows = ScoreWindows(
            anchor, low + ((caps[pending] - low) * (1 - depth)).astype(np.int64), high
        )
        is_done = np.full(len(pending), depth == 1)
        for window, row, score in _join(
            anchors, stored, narrowed_windows, k, same_label
        ):
            is_done[
                window[k - 1 :][
                    window[k - 1 :] == window[: max(len(window) - k + 1, 0)]
                ]
            ] = True
            is_final = is_done[window]
            yield pending[window[is_final]], stored.ids[row[is_final]], score[is_final]
        pending = pending[~is_done]


def _join(
    anchors: Vectors, stored: Vectors, windows: ScoreWindows, k: int, same_label: bool
) -> Iterator[Triples]:
    """Probe the index once per anchor, over its windows' combined range. Each batch has complete windows, in order."""
    active_anchors, window_starts, counts = np.unique(
        windows.anchor, return_index=True, return_counts=True
    )
    if not len(active_anchors):
        return
    lows = np.minimum.reduceat(windows.low, window_starts)
    highs = np.maximum.reduceat(windows.high, window_starts)
    highs = np.where(highs == INT64_MAX, np.inf, highs)
    index = InvertedIndex(
        stored, (lows / np.maximum(anchors.norms[active_anchors], 1)).min()
    )
    chunk_size = _SCORES_PER_CHUNK // len(stored.ids) + 1
    for chunk in np.split(
        np.arange(len(active_anchors)),
        range(chunk_size, len(active_anchors), chunk_size),
    ):
        probes = anchors.take(active_anchors[chunk])
        probe, row = index.candidates(probes, lows[chunk], highs[chunk])
        is_not_self = probes.ids[probe] != stored.ids[row] if same_label else True
        eligible = np.flatnonzero(
            ((probes.labels[probe] == stored.labels[row]) == same_label) & is_not_self
        )
        probe, row = probe[eligible], row[eligible]
        score = _compute_exact_scores(probes, stored, probe, row)

        window = concat_ranges(window_starts[chunk][probe], counts[chunk][probe])
        row, score = (
            np.repeat(values, counts[chunk][probe]) for values in (row, score)
        )
        matches = np.flatnonzero(
            (windows.low[window] <= score) & (score <= windows.high[window])
        )
        matches = matches[
            np.lexsort((stored.ids[row[matches]], -score[matches], window[matches]))
        ]
        top_k = matches[
            np.arange(len(matches)) - np.searchsorted(window[matches], window[matches])
            < k
        ]
        yield window[top_k], row[top_k], score[top_k]


def _compute_exact_scores(
    anchors: Vectors, stored: Vectors, anchor: np.ndarray, row: np.ndarray
) -> np.ndarray:
    num_chunks = len(row) * stored.values.shape[1] // _SCORES_PER_CHUNK + 1
    pairs = zip(
        np.array_split(anchor, num_chunks), np.array_split(row, num_chunks), strict=True
    )
    return np.concatenate(
        [
            integer_products(
                anchors.values[a], stored.values[r], anchors.norms[a] * stored.norms[r]
            )
            for a, r in pairs
        ]
    )
