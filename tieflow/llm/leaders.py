"""Incremental top-k inner product search for a block of queries against a shard of vectors, within one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieflow.llm.arrays import concat_ranges

# Relative tolerance used to widen bounds, far larger than any floating-point rounding error.
FLOAT_TOLERANCE = 1e-9

# Integer scores that overflow 64 bits are clamped to plus or minus this value.
INT64_MAX = 2**63 - 1

_SCORES_PER_BATCH = 1 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def integer_products(
    left: np.ndarray, right: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Compute exact row-wise inner products of integer-valued vectors.

    ``upper_bounds`` bounds the magnitude of each result, for example by the product of the two norms.
    """
    scores = np.empty(len(left), np.int64)
    fits_int64 = upper_bounds < 2.0**62
    with np.errstate(invalid="ignore"):
        scores[fits_int64] = np.einsum(
            "ij,ij->i",
            left[fits_int64].astype(np.int64),
            right[fits_int64].astype(np.int64),
        )
    for i in np.flatnonzero(~fits_int64):
        product = sum(
            int(x) * int(y)
            for x, y in zip(left[i].tolist(), right[i].tolist(), strict=True)
        )
        scores[i] = max(-INT64_MAX, min(product, INT64_MAX))
    return scores


class TopKTracker:
    """Tracks the top ``k`` rows of ``stored`` for each row of ``probes``, among the candidates seen so far.

    ``floor`` holds a lower bound on each query's k-th best score. Matrix products are used only to select candidates.
    Final scores are summed left to right in the vectors' original dtype, so identical vectors get exactly the same
    score regardless of their position.
    """

    def __init__(self, probes: pa.Table, stored: pa.Table, width: int, k: int):
        self._probes, self._k = probes, k
        self._query_ids = probes["query_id"].to_numpy()
        self._ids = stored["vec_id"].to_numpy()
        self._exact = as_matrix(probes["query"], width), as_matrix(
            stored["embedding"], width
        )
        self.queries, self.vectors = (
            matrix.astype(float, copy=False) for matrix in self._exact
        )
        self.query_norms, self.norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (self.queries, self.vectors)
        )
        self.floor = np.full(len(probes), -np.inf)
        self._margin = FLOAT_TOLERANCE * self.query_norms * self.norms.max(initial=0)
        self._found = [
            (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0, self._exact[0].dtype),
            )
        ]
        self._unsettled = 0

    def scan(self, query_indices: np.ndarray, rows: slice) -> None:
        """Score a slice of stored rows against the given queries and verify the top-k candidates."""
        vectors, ids = self.vectors[rows], self._ids[rows]
        for chunk in np.array_split(
            query_indices, len(query_indices) * len(ids) // _SCORES_PER_BATCH + 1
        ):
            scores = self.queries[chunk] @ vectors.T
            cutoffs = self.floor[chunk]
            over_k = np.flatnonzero(
                np.count_nonzero(scores >= cutoffs[:, None], axis=1) > self._k
            )
            if len(over_k):
                masked = np.where(
                    self._query_ids[chunk[over_k], None] == ids, -np.inf, scores[over_k]
                )
                cutoffs[over_k] = np.maximum(
                    cutoffs[over_k], np.partition(masked, -self._k, axis=1)[:, -self._k]
                )
                self.floor[chunk] = cutoffs
            query_idx, row_idx = np.divmod(
                np.flatnonzero(scores >= (cutoffs - self._margin[chunk])[:, None]),
                len(ids),
            )
            self.verify(chunk[query_idx], rows.start + row_idx)

    def verify(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        """Compute and record exact scores for (query, row) candidate pairs, skipping self-matches by id."""
        pairs = np.flatnonzero(self._query_ids[query_indices] != self._ids[row_indices])
        for chunk in np.array_split(
            pairs, len(pairs) * self.vectors.shape[1] // _SCORES_PER_BATCH + 1
        ):
            query_idx = query_indices[chunk]
            row_idx = row_indices[chunk]
            left = self._exact[0][query_idx]
            right = self._exact[1][row_idx]
            if left.dtype.kind == "i":
                scores = integer_products(
                    left, right, self.query_norms[query_idx] * self.norms[row_idx]
                )
            else:
                scores = np.cumsum(left * right, axis=1)[:, -1].copy()
            self._found.append((query_idx, row_idx, scores))
        self._unsettled += len(pairs)
        if self._unsettled > self._k * len(self.floor):
            self.settle()

    def settle(self) -> None:
        """Prune candidates to the top ``k`` per query, breaking ties by ascending id, and update ``floor``."""
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        counts = np.bincount(query_idx)
        rank = concat_ranges(np.ones_like(counts), counts)
        kth = order[rank == self._k]
        top_k = order[rank <= self._k]
        self.floor[query_idx[kth]] = np.maximum(self.floor[query_idx[kth]], scores[kth])
        self._found, self._unsettled = [
            (query_idx[top_k], row_idx[top_k], scores[top_k])
        ], 0

    def best(self) -> tuple[pa.Table, np.ndarray]:
        """Return the top-k matches as ``(query_no, query_id, vec_id, score)`` and their row indices in ``stored``."""
        self.settle()
        query_idx, row_idx, scores = self._found[0]
        matches = self._probes.select(["query_no", "query_id"]).take(query_idx)
        return (
            matches.append_column("vec_id", [self._ids[row_idx]]).append_column(
                "score", [scores]
            ),
            row_idx,
        )
