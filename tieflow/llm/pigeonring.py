"""Similarity join of 64-bit fingerprints by Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l d / (d + 1) bits. That segment must match
exactly, so it serves as a blocking key, and the longer chains prune the candidate pairs.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.llm.limits import PAGE_FINGERPRINTS
from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join
from tieflow.tasks.arrays import Columns, smallest_connected, rebatch_by_group

_BUCKET_KEYS = ["probe", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_page", "high_page"]


class SegmentRing:
    """The ring of bit segments for a given maximum Hamming distance. Each segment is split into two halves."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("max_distance must be between 0 and 31")
        self.max_distance = max_distance
        self.size = max_distance + 1
        bit_offsets = [
            64 * half // (2 * self.size) for half in range(2 * self.size + 1)
        ]
        self._halves = [
            (1 << stop) - (1 << start) for start, stop in pairwise(bit_offsets)
        ]
        self._chains = np.array(
            [list(accumulate(self._from(start)))[1::2] for start in range(self.size)],
            np.uint64,
        )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start segment, mask)`` probes used to build blocking keys.

        Every pair within ``max_distance`` is equal under some mask that starts where its valid chain does. A mask
        covers a chain of ``length`` segments, minus the halves in which the budgets allow the pair to differ. Longer
        chains give longer keys and thus smaller buckets, at the cost of more probes.
        """
        probes = []
        for start in range(self.size):
            halves = self._from(start)[: 2 * length]
            for excluded in combinations(range(2 * length), self.budget(length)):
                if all(
                    mismatches <= self.budget(half // 2 + 1)
                    for mismatches, half in enumerate(excluded, 1)
                ):
                    probes.append(
                        (start, sum(halves) - sum(halves[half] for half in excluded))
                    )
        return probes

    def close(self, xors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the pair XORs that meet every chain budget from ``starts`` and ``max_distance``."""
        candidates = np.arange(len(xors))
        for length in range(2, self.size):
            in_budget = np.bitwise_count(
                xors & self._chains[:, length - 1].take(starts)
            ) <= self.budget(length)
            candidates = candidates[in_budget]
            xors = xors[in_budget]
            starts = starts[in_budget]
        return candidates[np.bitwise_count(xors) <= self.max_distance]

    def _from(self, start: int) -> list[int]:
        return self._halves[2 * start :] + self._halves[: 2 * start]


def link_fingerprints(fingerprints: Checkpoint, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct fingerprints that preserve the similarity graph's components.

    Key length grows with the row count so that a typical bucket fills a fraction of a page. Skewed buckets are
    hash-partitioned into pages, and each pair of pages (a tile) is compared in one task. Tasks emit a spanning forest
    of their matches rather than every matching pair.
    """
    spark = fingerprints.spark
    ring = SegmentRing(max_distance)
    page_size = PAGE_FINGERPRINTS.of(spark)
    for length in range(1, min(ring.size, 5) + 1):
        starts, masks = zip(*ring.probes(length), strict=True)
        if (
            fingerprints.rows / 2 ** min(mask.bit_count() for mask in masks)
            <= page_size / 2
        ):
            break

    keys_sql = ", ".join(
        f"fingerprint & {mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    keyed_df = fingerprints.df.selectExpr(
        "fingerprint", f"posexplode(array({keys_sql})) AS (probe, key)"
    )
    skewed_counts_df = (
        keyed_df.groupBy(*_BUCKET_KEYS).count().where(f"count > {page_size}")
    )
    skewed_buckets = checkpoint(
        skewed_counts_df.selectExpr(
            *_BUCKET_KEYS, f"ceil(count / {page_size}) AS pages"
        )
    )
    tiles_df = (
        skew_join(keyed_df, skewed_buckets, _BUCKET_KEYS, "left")
        .withColumn("page", F.expr("pmod(xxhash64(fingerprint), coalesce(pages, 1))"))
        .withColumn("other", F.expr("explode(sequence(0, coalesce(pages, 1) - 1))"))
        .withColumns(
            {
                "low_page": F.least("page", "other"),
                "high_page": F.greatest("page", "other"),
            }
        )
        .select(*_TILE_KEYS, "page", "fingerprint")
        .repartition(shuffle_partitions(spark), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "page")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, _TILE_KEYS):
            roots = _label_tile_components(rows, ring, np.take(starts, rows["probe"]))
            children = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "src": rows["fingerprint"][roots[children]],
                    "dst": rows["fingerprint"][children],
                }
            )

    return tiles_df.mapInArrow(emit_edges, "src BIGINT, dst BIGINT").distinct()


def _label_tile_components(
    rows: Columns, ring: SegmentRing, starts: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component within the tile.

    Each iteration compares every left-side row with one candidate.
    """
    fingerprints = rows["fingerprint"].view(np.uint64)
    roots = np.arange(len(starts))
    side_ids = 2 * rows["group"] + (rows["page"] == rows["high_page"])
    is_self_join = rows["low_page"] == rows["high_page"]
    left = np.flatnonzero(rows["page"] == rows["low_page"])
    right = np.where(
        is_self_join, roots + 1, np.searchsorted(side_ids, side_ids, "right")
    )[left]
    tile_ends = np.searchsorted(rows["group"], rows["group"], "right")[left]

    while (has_candidate := right < tile_ends).any():
        left = left[has_candidate]
        right = right[has_candidate]
        tile_ends = tile_ends[has_candidate]
        matches = ring.close(fingerprints[left] ^ fingerprints[right], starts[left])
        src = roots[left[matches]]
        dst = roots[right[matches]]
        if (src != dst).any():
            roots = smallest_connected(len(roots), src, dst)[roots]
        right += 1
    return roots
