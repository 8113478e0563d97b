"""Exact top-k retrieval over vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

To reach a score t in a bucket with maximum norm b, a vector needs a cosine similarity of at least t / (|q| b) with the
query. If this local threshold exceeds 1, the search ends. If it is high, it bounds each coordinate of the normalised
vector to an interval. If it is low, only norm-based pruning applies. The remaining candidates are verified.
"""

from collections.abc import Iterator

import numpy as np

from tieflow.llm.arrays import concat_ranges, iter_runs
from tieflow.llm.leaders import FLOAT_TOLERANCE, TopKTracker

# A bucket ends where norms drop below this fraction of its first norm, subject to these minimum and maximum sizes.
_LENGTH_RATIO = 0.9
_LEAST_ROWS = 32
_MOST_ROWS = 2_048

# Below this cosine the intervals prune too few candidates to be worth computing.
_MIN_PRUNING_COSINE = 0.7

_FOCUS_COORDINATES = 4

# Approximate cost of checking one pair's coordinates, relative to scoring one pair in a matrix product.
_COORDINATE_COST = 8

_QUERIES_PER_SCAN = 256


def search_buckets(tracker: TopKTracker) -> None:
    """Update the tracker with every stored vector that could be in a top k. Vectors must be sorted by descending norm."""
    # The suffix maximum bounds all later norms even if rounding has left them slightly out of order.
    norm_bounds = np.maximum.accumulate(tracker.norms[::-1])[::-1] * (
        1 + FLOAT_TOLERANCE
    )
    for bucket in _iter_buckets(norm_bounds):
        min_norms = tracker.floor.clip(min=0) / np.where(
            tracker.query_norms > 0, tracker.query_norms, 1
        )
        candidate_counts = np.searchsorted(-norm_bounds[bucket], -min_norms, "right")
        if not candidate_counts.any():
            return
        prunable = np.flatnonzero(
            (candidate_counts > 0)
            & (min_norms > _MIN_PRUNING_COSINE * norm_bounds[bucket.start])
        )
        if len(prunable):
            min_cosines = min_norms[prunable] / norm_bounds[bucket.start]
            candidate_counts[
                _prune_by_coordinates(
                    tracker, bucket, prunable, min_cosines, candidate_counts[prunable]
                )
            ] = 0
        _prune_by_length(tracker, bucket, candidate_counts)
        tracker.settle()


def _iter_buckets(norms: np.ndarray) -> Iterator[slice]:
    start, neg_norms = 0, -norms
    while start < len(norms):
        num_similar = (
            np.searchsorted(neg_norms, _LENGTH_RATIO * neg_norms[start], "right")
            - start
        )
        stop = min(start + np.clip(num_similar, _LEAST_ROWS, _MOST_ROWS), len(norms))
        yield slice(start, stop)
        start = stop


def _prune_by_length(
    tracker: TopKTracker, bucket: slice, candidate_counts: np.ndarray
) -> None:
    """Scan the bucket prefix whose norms are large enough, batching queries with similar candidate counts."""
    active_queries = np.argsort(-candidate_counts)[: np.count_nonzero(candidate_counts)]
    for start in range(0, len(active_queries), _QUERIES_PER_SCAN):
        queries = active_queries[start : start + _QUERIES_PER_SCAN]
        tracker.scan(
            queries, slice(bucket.start, bucket.start + candidate_counts[queries[0]])
        )


def _prune_by_coordinates(
    tracker: TopKTracker,
    bucket: slice,
    queries: np.ndarray,
    min_cosines: np.ndarray,
    scan_costs: np.ndarray,
) -> np.ndarray:
    """Process and return the queries for which pruning on their largest coordinates is cheaper than a scan."""
    norms = tracker.norms[bucket, None]
    unit_vectors = tracker.vectors[bucket] / np.where(norms > 0, norms, 1)
    unit_queries = tracker.queries[queries] / tracker.query_norms[queries, None]
    focus_axes = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]

    # By the triangle inequality, two vectors' angles to an axis differ by at most the angle between the vectors.
    angles = np.arccos(np.take_along_axis(unit_queries, focus_axes, axis=1).clip(-1, 1))
    max_angle = np.arccos(min_cosines.clip(max=1))[:, None] + np.sqrt(FLOAT_TOLERANCE)
    low = np.cos((angles + max_angle).clip(max=np.pi)) - FLOAT_TOLERANCE
    high = np.cos((angles - max_angle).clip(min=0)) + FLOAT_TOLERANCE

    by_axis = np.argsort(focus_axes[:, 0])
    processed = []
    for axis, run in iter_runs(focus_axes[by_axis, 0]):
        order = np.argsort(unit_vectors[:, axis])
        group = by_axis[run]
        starts, stops = np.searchsorted(
            unit_vectors[order, axis], [low[group, 0], high[group, 0]]
        )
        is_cheaper = _COORDINATE_COST * (stops - starts) < scan_costs[group]
        group = group[is_cheaper]
        counts = (stops - starts)[is_cheaper]
        query_idx = group.repeat(counts)
        row_idx = order[concat_ranges(starts[is_cheaper], counts)]
        coordinates = unit_vectors[row_idx[:, None], focus_axes[query_idx]]
        is_feasible = (
            (low[query_idx] <= coordinates) & (coordinates <= high[query_idx])
        ).all(axis=1)
        tracker.verify(
            queries[query_idx[is_feasible]], bucket.start + row_idx[is_feasible]
        )
        processed.append(queries[group])
    return np.concatenate(processed)
