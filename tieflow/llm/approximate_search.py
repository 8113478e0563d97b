"""Approximate nearest neighbour search by inner product, using a k-means tree calibrated to a target recall.

Only the top of the tree is fitted on a sample and broadcast. Each vector is assigned to a leaf, and consecutive leaves
form shards of bounded size. Within a shard, a subtree is fitted on all of a leaf's vectors, splitting it into
*subleaves* of bounded size (the ``twig`` column). A query is routed only to the shards of the leaves it probes, and
scans only their highest-scoring subleaves.
"""

import math
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.llm.arrays import lengths_to_offsets, concat_ranges, iter_runs
from tieflow.llm.frames import Batches, broadcast
from tieflow.llm.kmeans_tree import KMeansTree
from tieflow.llm.leaders import TopKTracker, as_matrix
from tieflow.llm.vectors import VectorSearch, select_finite_vectors
from tieflow.plans.checkpoints import checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join
from tieflow.tasks.arrays import flag_run_starts

_SAMPLE_BYTES = 128 << 20
_ROUTING_BATCH_SIZE = 1 << 16

# Candidate fractions of a leaf to scan, evaluated during calibration.
_SUBLEAF_FRACTIONS = 2.0 ** (-np.arange(17) / 2)


class TreeConfig(NamedTuple):
    """The top-level tree is fitted on at most ``sample_rows`` vectors (and 128 MiB), with ``leaf_rows`` per leaf.

    A subleaf holds at most ``leaf_rows`` vectors of the full dataset, unless they are identical.
    """

    sample_rows: int = 32_768
    branching: int = 8
    leaf_rows: int = 64


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ``matches``, and the recall measured probing ``visits`` of the ``leaves`` and ``twig_share`` of each."""

    matches: DataFrame
    leaves: int
    visits: int
    recall: float
    twig_share: float = 1.0


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    calibration_queries: int = 200,
    shape: TreeConfig | None = None,
) -> NeighbourSearchResult:
    """Find each query's ``k`` largest inner products, as ``(query_id, rank, vec_id, score)`` with exact scores.

    A sample of the queries is first searched by brute force. All queries then probe enough leaves and subleaves for the
    sample's recall, minus two standard errors, to reach the target, and more if those contain too few vectors.

    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. A query never matches its own ``vec_id``, and ties are broken by the smaller ``vec_id``.
    Neither vectors nor queries are deduplicated. Other columns are ignored. With fewer than ``k`` candidates all are
    returned, and with none the result is empty.
    """
    stored, valid_queries = (
        select_finite_vectors(df).where("exists(embedding, x -> x <> 0)")
        for df in (vectors, queries)
    )
    search = VectorSearch.prepare(stored, valid_queries, k)
    if not search.stored_rows or not search.queries.rows:
        return NeighbourSearchResult(
            stored.selectExpr(
                "0L AS query_id", "1 AS rank", "vec_id", "0D AS score"
            ).limit(0),
            0,
            0,
            1.0,
        )

    index = _Index(stored, search, shape or TreeConfig())
    nprobe, scan_fraction, recall = index.calibrate(
        search.sample(calibration_queries), target_recall
    )
    matches = index.search(search, nprobe, scan_fraction).select(
        "query_id", "rank", "vec_id", "score"
    )
    return NeighbourSearchResult(
        matches, index.tree.leaves, nprobe, recall, scan_fraction
    )


class _Index:
    """A k-means tree, and every vector with its ``leaf``, ``shard`` and ``twig``. A large leaf spans several shards."""

    def __init__(self, stored: DataFrame, search: VectorSearch, shape: TreeConfig):
        spark = stored.sparkSession
        width = search.width
        self._twig_rows = shape.leaf_rows
        self.tree = KMeansTree(
            _sample_vectors(stored, search, shape.sample_rows),
            shape.branching,
            shape.leaf_rows,
        )
        self._shared_tree = broadcast_tree = broadcast(spark, self.tree)

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    broadcast_tree.value.leaves_of(
                        as_matrix(batch["embedding"], width)
                    ),
                )

        assigned = checkpoint(
            stored.mapInArrow(
                assign_leaves, "vec_id BIGINT, embedding ARRAY<DOUBLE>, leaf BIGINT"
            )
        )
        leaf_counts = assigned.df.groupBy("leaf").count().toArrow()
        leaves = leaf_counts["leaf"].to_numpy()
        self._sizes = np.zeros(self.tree.leaves, np.int64)
        self._sizes[leaves] = leaf_counts["count"].to_numpy()
        layout = checkpoint(
            spark.createDataFrame(
                leaf_counts.append_column(
                    "before", [lengths_to_offsets(self._sizes)[leaves]]
                )
            )
        )
        shard = f"(before + pmod(xxhash64(vec_id, embedding), count)) DIV {search.block_rows} AS shard"
        sharded = skew_join(assigned.df, layout, ["leaf"]).selectExpr(
            "vec_id", "embedding", "leaf", shard, "0L AS twig"
        )
        self._stored = sharded
        if self._sizes.max() > shape.leaf_rows:
            shards = sharded.repartition(shuffle_partitions(spark), "shard").groupBy(
                "shard"
            )
            with_subleaves = shards.applyInArrow(
                lambda table: _assign_subleaves(table, width, shape), sharded.schema
            )
            self._stored = checkpoint(with_subleaves).df

    def search(
        self, search: VectorSearch, nprobe: int, scan_fraction: float
    ) -> DataFrame:
        """For each query, rank the vectors in the best ``scan_fraction`` of each of its top ``nprobe`` leaves.

        Each match includes its ``leaf`` and ``turn``, the fraction of that leaf scanned before the match's subleaf.
        """
        broadcast_tree = self._shared_tree
        leaf_sizes = self._sizes
        width = search.width
        k = search.k
        offsets = lengths_to_offsets(leaf_sizes)
        first_shard = offsets[:-1] // search.block_rows
        shard_counts = ((offsets[1:] - 1) // search.block_rows - first_shard + 1) * (
            leaf_sizes > 0
        )

        def route_queries(batches: Batches) -> Batches:
            for input_batch in batches:
                for batch in pa.table(input_batch).to_batches(
                    _ROUTING_BATCH_SIZE // int(shard_counts.sum()) + 1
                ):
                    queries = as_matrix(batch["query"], width)
                    probe_leaves = [
                        _select_probe_leaves(
                            broadcast_tree.value, query, nprobe, leaf_sizes, k
                        )
                        for query in queries
                    ]
                    yield _probes(batch, probe_leaves, first_shard, shard_counts)

        def match_probes(probes: pa.Table, stored: pa.Table) -> pa.Table:
            return _search_shard(probes, stored, width, k, scan_fraction)

        probe_schema = "query_no BIGINT, query_id BIGINT, query ARRAY<DOUBLE>, shard BIGINT, leaves ARRAY<BIGINT>"
        probes = search.queries.df.mapInArrow(route_queries, probe_schema)
        return search.ranked(
            search.meet(
                self._stored,
                probes,
                match_probes,
                "score DOUBLE, leaf BIGINT, turn DOUBLE",
            )
        )

    def calibrate(
        self, sample: VectorSearch, target_recall: float
    ) -> tuple[int, float, float]:
        """Return ``(nprobe, scan_fraction, recall)`` for the setting that meets the target at the lowest scan cost."""
        locations_agg = F.expr("collect_list(struct(leaf, turn)) AS places")
        ground_truth = (
            self.search(sample, self.tree.leaves, 1.0)
            .groupBy("query_no")
            .agg(locations_agg)
        )
        recalls = []
        for query, locations in (
            ground_truth.join(sample.queries.hinted(), "query_no")
            .select("query", "places")
            .collect()
        ):
            leaves, scan_offsets = map(np.array, zip(*locations, strict=True))
            leaf_ranks = np.argsort(
                list(self.tree.best_bins(np.pad(query, (0, sample.width - len(query)))))
            )[leaves]
            hits = [
                np.bincount(
                    leaf_ranks[scan_offsets < fraction], minlength=self.tree.leaves
                )
                for fraction in _SUBLEAF_FRACTIONS
            ]
            recalls.append(np.cumsum(hits, axis=1) / len(locations))

        candidates = [(math.inf, self.tree.leaves, 1.0, 1.0)]
        if recalls:
            mean_recalls = np.mean(recalls, axis=0)
            meets_target = (
                mean_recalls - 2 * np.std(recalls, axis=0) / math.sqrt(len(recalls))
                >= target_recall
            )
            for fraction, recall, mask in zip(
                _SUBLEAF_FRACTIONS.tolist(), mean_recalls, meets_target, strict=True
            ):
                if mask[idx := int(mask.argmax())]:
                    candidates.append(
                        (
                            (idx + 1) * self._scanned(fraction, sample.k),
                            idx + 1,
                            fraction,
                            float(recall[idx]),
                        )
                    )
        return min(candidates)[1:]

    def _scanned(self, scan_fraction: float, k: int) -> float:
        """Estimate the rows scanned per probed leaf. Subleaves are scanned whole, adding half a subleaf on average."""
        scanned_rows = (
            np.maximum(scan_fraction * self._sizes, 2 * k) + self._twig_rows / 2
        )
        return float(np.minimum(scanned_rows, self._sizes).mean())


def _sample_vectors(
    stored: DataFrame, search: VectorSearch, sample_rows: int
) -> np.ndarray:
    """Collect the vectors with the smallest hashes, prefiltering on a hash threshold to reduce the sort input."""
    sample_size = max(1, min(sample_rows, _SAMPLE_BYTES // (8 * search.width)))
    hashed = stored.withColumn(
        "draw", F.expr("shiftrightunsigned(xxhash64(vec_id, embedding), 1)")
    )
    candidates = hashed.where(
        F.col("draw") <= 2.0**63 * (2 * sample_size + 50) / search.stored_rows
    )
    sample = as_matrix(
        candidates.orderBy("draw").limit(sample_size).toArrow()["embedding"],
        search.width,
    )
    return sample if len(sample) else np.zeros((1, search.width))


def _select_probe_leaves(
    tree: KMeansTree, query: np.ndarray, nprobe: int, leaf_sizes: np.ndarray, k: int
) -> list[int]:
    """Select the top ``nprobe`` leaves, adding more while they might hold fewer than ``k`` non-self matches."""
    ranked_leaves = tree.best_bins(query)
    leaves = list(islice(ranked_leaves, nprobe))
    while leaf_sizes[leaves].sum() <= 2 * k and len(leaves) < tree.leaves:
        leaves.append(next(ranked_leaves))
    return leaves


def _probes(
    queries: pa.RecordBatch,
    probe_leaves: list[list[int]],
    first_shard: np.ndarray,
    shard_counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per query and shard, listing the leaves to probe in that shard."""
    leaves = np.concatenate(probe_leaves)
    fanout = shard_counts[leaves]
    rows = np.repeat(np.arange(len(queries)), list(map(len, probe_leaves))).repeat(
        fanout
    )
    shards = concat_ranges(first_shard[leaves], fanout)
    order = np.lexsort((shards, rows))
    starts = np.flatnonzero(flag_run_starts(rows[order], shards[order]))
    leaf_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)), leaves.repeat(fanout)[order]
    )
    first_idx = order[starts]
    return (
        queries.take(rows[first_idx])
        .append_column("shard", shards[first_idx])
        .append_column("leaves", leaf_lists)
    )


def _assign_subleaves(shard: pa.Table, width: int, shape: TreeConfig) -> pa.Table:
    """Fit a subtree for each oversized leaf in a shard, and assign every vector to a subleaf."""
    shard = shard.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors = as_matrix(shard["embedding"], width)
    subleaves = np.zeros(len(shard), np.int64)
    for _, rows in iter_runs(shard["leaf"].to_numpy()):
        if rows.stop - rows.start > shape.leaf_rows:
            subleaves[rows] = KMeansTree(
                vectors[rows], shape.branching, shape.leaf_rows
            ).leaves_of(vectors[rows])
    return shard.drop("twig").append_column("twig", [subleaves])


def _search_shard(
    probes: pa.Table, stored: pa.Table, width: int, k: int, scan_fraction: float
) -> pa.Table:
    """Score the best subleaves of each leaf in a shard against the queries that probe that leaf."""
    stored = stored.sort_by([("leaf", "ascending"), ("twig", "ascending")])
    leaves = stored["leaf"].to_numpy()
    subleaves = stored["twig"].to_numpy()
    top_k = TopKTracker(probes, stored, width, k)
    leaf_index = {
        leaf: _Subleaves(top_k.vectors, subleaves, rows, k)
        for leaf, rows in iter_runs(leaves)
    }
    probe_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
    order = np.argsort(probe_leaves)
    probe_rows = pc.list_parent_indices(probes["leaves"]).to_numpy()[order]
    for leaf, run in iter_runs(probe_leaves[order]):
        if leaf in leaf_index:
            is_scanned = (
                leaf_index[leaf].turns(top_k.queries[probe_rows[run]]) < scan_fraction
            )
            for subleaf in np.flatnonzero(is_scanned.any(axis=0)):
                top_k.scan(
                    probe_rows[run][is_scanned[:, subleaf]],
                    slice(*leaf_index[leaf].bounds[subleaf : subleaf + 2]),
                )

    matches, rows = top_k.best()
    query_rows = pc.index_in(matches["query_no"], probes["query_no"]).to_numpy()
    scan_offsets = np.zeros(len(rows))
    order = np.argsort(rows)
    for leaf, run in iter_runs(leaves[rows[order]]):
        subleaf = (
            np.searchsorted(leaf_index[leaf].bounds, rows[order[run]], "right") - 1
        )
        unique_query_rows, inverse = np.unique(
            query_rows[order[run]], return_inverse=True
        )
        scan_offsets[order[run]] = leaf_index[leaf].turns(
            top_k.queries[unique_query_rows]
        )[inverse, subleaf]
    return matches.append_column("leaf", [leaves[rows]]).append_column(
        "turn", [scan_offsets]
    )


class _Subleaves:
    """The subleaves of one leaf in a shard. Subleaf ``i`` spans the rows ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, vectors: np.ndarray, subleaves: np.ndarray, rows: slice, k: int):
        starts = np.flatnonzero(flag_run_starts(subleaves[rows]))
        self.bounds = np.append(rows.start + starts, rows.stop)
        self._k = k
        self._sizes = np.diff(self.bounds)
        self._centres = np.add.reduceat(vectors[rows], starts) / self._sizes[:, None]

    def turns(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query and subleaf, the fraction of rows in higher-ranked subleaves.

        The fraction is 0 while those rows might be too few to yield ``k`` matches, so the subleaf is always scanned.
        """
        order = np.argsort(-(queries @ self._centres.T), axis=1, kind="stable")
        preceding_rows = np.empty_like(order)
        np.put_along_axis(
            preceding_rows,
            order,
            self._sizes[order].cumsum(axis=1) - self._sizes[order],
            axis=1,
        )
        return np.where(
            preceding_rows > 2 * self._k, preceding_rows / self._sizes.sum(), 0.0
        )
