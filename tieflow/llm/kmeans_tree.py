"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014), for inner product search."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 8

# An internal node is prioritised as if its best leaf scored this many standard deviations above its centroid.
_OPTIMISM_FACTOR = 1.5


class _Split(NamedTuple):
    centres: np.ndarray
    spreads: np.ndarray
    children: list[int]


class KMeansTree:
    """Recursively clusters a sample until each leaf holds at most ``leaf_rows`` vectors, or only identical ones.

    Leaf ids are assigned from 0 in depth-first order, so nearby leaves have similar ids. Internal node ids are negative.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ):
        self._branching = branching
        self._leaf_rows = leaf_rows
        self._splits: list[_Split] = []
        leaf_centroids: list[np.ndarray] = []
        self._root = self._grow(sample, leaf_centroids, np.random.default_rng(seed))
        self.leaves = len(leaf_centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int64)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node >= 0:
                leaf_ids[rows] = node
            elif len(rows):
                centroids, _, children = self._splits[~node]
                nearest = _nearest_centroid(vectors[rows], centroids)
                stack.extend(
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, keeping unexplored branches in a priority queue."""
        queue = [(0.0, self._root)]
        std_weight = _OPTIMISM_FACTOR * math.sqrt(query @ query)
        while queue:
            _, node = heapq.heappop(queue)
            if node >= 0:
                yield node
                continue
            centroids, std_devs, children = self._splits[~node]
            for priority, child in zip(
                (centroids @ query + std_weight * std_devs).tolist(),
                children,
                strict=True,
            ):
                heapq.heappush(queue, (-priority, child))

    def _grow(
        self,
        vectors: np.ndarray,
        leaf_centroids: list[np.ndarray],
        rng: np.random.Generator,
    ) -> int:
        num_clusters = min(self._branching, math.ceil(len(vectors) / self._leaf_rows))
        centroids, labels = _kmeans(vectors, num_clusters, rng)
        if len(centroids) == 1:
            leaf_centroids.append(centroids[0])
            return len(leaf_centroids) - 1

        children, std_devs = [], []
        for label in range(len(centroids)):
            first_leaf = len(leaf_centroids)
            children.append(self._grow(vectors[labels == label], leaf_centroids, rng))
            std_devs.append(
                math.sqrt(np.var(leaf_centroids[first_leaf:], axis=0).mean())
            )
        self._splits.append(_Split(centroids, np.array(std_devs), children))
        return -len(self._splits)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ seeding. Return the non-empty clusters' centroids and the vector labels."""
    seeds = [vectors[rng.integers(len(vectors))]]
    distances = np.inf
    while (
        len(seeds) < k
        and (
            distances := np.minimum(distances, ((vectors - seeds[-1]) ** 2).sum(axis=1))
        ).any()
    ):
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])

    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        non_empty_clusters, labels = np.unique(
            _nearest_centroid(vectors, centroids), return_inverse=True
        )
        membership = (labels == np.arange(len(non_empty_clusters))[:, None]).astype(
            float
        )
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, labels
