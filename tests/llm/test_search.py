"""Tests for exact and approximate vector search against brute-force pairwise dot products."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import collect_rows
from tests.llm.corpora import with_extra_columns
from tieflow.llm.approximate_search import TreeConfig, approximate_neighbours
from tieflow.llm.exact_search import exact_top_k
from tieflow.llm.kmeans_tree import KMeansTree
from tieflow.llm.leaders import TopKTracker
from tieflow.llm.norm_buckets import search_buckets

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]
ZERO_VECTORS = [(10, [0.0, -0.0]), (11, [])]
EDGE_CASE_VECTORS = [
    *((vec_id, [1.0, 2.0]) for vec_id in (1, 2, 3, 3)),
    (-4, [-0.3, -0.1]),
    (5, [2.5]),
    (6, [0.0, 1.0, 7.0]),
]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def make_clustered_vectors(
    count: int, length_spread: float, noise: float = 0.3
) -> list[tuple[int, list[float]]]:
    """Generate vectors clustered around twelve directions. Every tenth vector duplicates the first."""
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(12, 8))[
        rng.integers(12, size=count)
    ] + noise * rng.normal(size=(count, 8))
    vectors *= rng.lognormal(0, length_spread, (count, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::10] = vectors[0]
    return list(enumerate(vectors.tolist()))


def quantize_rows(rows):
    return [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]


def brute_force_top_k(corpus, queries, k):
    matches = []
    for query_id, query in queries:
        scored = []
        for vec_id, vector in corpus:
            score = 0
            for x, y in zip(query, vector, strict=False):
                score += x * y
            scored += [(-score, vec_id)] * (vec_id != query_id)
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(matches)


class CountingTopKTracker(TopKTracker):
    scanned = 0

    def scan(self, query_indices, rows):
        self.scanned += len(query_indices) * (rows.stop - rows.start)
        super().scan(query_indices, rows)


@pytest.mark.usefixtures("any_corpus_size")
@pytest.mark.parametrize("length_spread", [0, 1])
def test_exact_search_matches_brute_force(spark, length_spread):
    rows = make_clustered_vectors(500, length_spread)
    matches = exact_top_k(table(spark, rows), table(spark, rows[::5]), k=7)
    assert sorted(collect_rows(matches)) == brute_force_top_k(
        quantize_rows(rows), quantize_rows(rows[::5]), 7
    )


@pytest.mark.usefixtures("any_corpus_size")
def test_exact_search_with_only_negative_scores(spark):
    rows = [
        (vec_id, [abs(x) for x in vector])
        for vec_id, vector in make_clustered_vectors(300, 1)
    ]
    queries = [(-1, [-1.0] * 8), (-2, [0.0] * 8)]
    matches = exact_top_k(table(spark, rows), table(spark, queries), k=3)
    assert sorted(collect_rows(matches)) == brute_force_top_k(
        quantize_rows(rows), quantize_rows(queries), 3
    )


@pytest.mark.parametrize(
    ("length_spread", "noise"),
    [(1.5, 3.0), (0, 0.02)],
    ids=["by_length", "by_coordinates"],
)
def test_bucket_search_prunes_most_pairs_without_losing_matches(length_spread, noise):
    rows = sorted(
        quantize_rows(make_clustered_vectors(12_000, length_spread, noise)),
        key=lambda row: -math.hypot(*row[1]),
    )
    queries = [row for row in rows if row[0] % 500 == 1]
    corpus_table = pa.table(
        list(zip(*rows, strict=True)), names=["vec_id", "embedding"]
    )
    query_table = pa.table(
        [range(len(queries)), *zip(*queries, strict=True)],
        names=["query_no", "query_id", "query"],
    )
    tracker = CountingTopKTracker(query_table, corpus_table, width=8, k=5)
    search_buckets(tracker)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, queries, 5)
    ]
    assert sorted(
        collect_rows(tracker.best()[0], "query_id", "vec_id", "score")
    ) == sorted(expected)
    assert tracker.scanned < len(rows) * len(queries) / 2


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors(spark, k):
    vectors = with_extra_columns(
        table(spark, EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS),
        "score",
        "shard",
        "leaf",
        "query_id",
        "Vec_Id",
    )
    valid_rows = quantize_rows(EDGE_CASE_VECTORS + ZERO_VECTORS)
    assert sorted(collect_rows(exact_top_k(vectors, vectors, k))) == brute_force_top_k(
        valid_rows, valid_rows, k
    )
    result = approximate_neighbours(
        vectors, vectors, k, target_recall=1.0, shape=TreeConfig(leaf_rows=2)
    )
    assert sorted(collect_rows(result.matches)) == brute_force_top_k(
        EDGE_CASE_VECTORS, EDGE_CASE_VECTORS, k
    )


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rows = [
        (1, [2.0**20, 1 / 1024]),
        (2, [2.0**20, 2 / 1024]),
        (3, [2.0**20, 3 / 1024]),
    ]
    assert collect_rows(
        exact_top_k(table(spark, rows), table(spark, rows[:1]), k=1)
    ) == [(1, 1, 3, 2**60 + 3)]
    overflow_df = table(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        exact_top_k(overflow_df, overflow_df).collect()


def test_large_norm_vectors_are_supported_when_top_k_scores_fit_int64(spark):
    rows = [
        (0, [3e6, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.5, 1.0]),
        (3, [-9e9, 1.0]),
        (4, [0.25, 9e9]),
    ]
    matches = exact_top_k(table(spark, rows), table(spark, rows[:1]), k=3)
    assert sorted(collect_rows(matches)) == brute_force_top_k(
        quantize_rows(rows), quantize_rows(rows[:1]), 3
    )


def test_no_candidates_or_no_queries_returns_no_matches(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, EDGE_CASE_VECTORS[:1])
    for corpus, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert exact_top_k(corpus, queries).isEmpty()
        matches = approximate_neighbours(corpus, queries).matches
        assert matches.isEmpty()
        assert matches.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]


def test_tree_visits_each_leaf_once_and_nearby_leaves_early():
    vectors = np.array([vector for _, vector in make_clustered_vectors(2_000, 0)])
    tree = KMeansTree(vectors, branching=4, leaf_rows=30)
    visit_orders = [list(tree.best_bins(vector)) for vector in vectors[:50]]
    assert tree.leaves > 60 and all(
        sorted(order) == list(range(tree.leaves)) for order in visit_orders
    )
    assert (
        np.mean(
            [
                order.index(leaf)
                for order, leaf in zip(
                    visit_orders, tree.leaves_of(vectors[:50]), strict=True
                )
            ]
        )
        < 3
    )


@pytest.mark.usefixtures("any_corpus_size")
@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_calibrated_search_reaches_target_recall_with_exact_scores(
    spark, length_spread
):
    rows = make_clustered_vectors(1_200, length_spread)
    queries = rows[::7]
    config = TreeConfig(sample_rows=600, branching=4, leaf_rows=12)
    result = approximate_neighbours(
        table(spark, rows),
        table(spark, queries),
        10,
        calibration_queries=60,
        shape=config,
    )
    matches = sorted(collect_rows(result.matches))
    ground_truth = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, queries, 10)
    }
    assert [row[:2] for row in matches] == [
        (query_id, rank) for query_id, _ in queries for rank in range(1, 11)
    ]
    assert matches == sorted(matches, key=lambda row: (row[0], -row[3], row[2]))
    assert sum(
        (query_id, vec_id, score) in ground_truth
        for query_id, _, vec_id, score in matches
    ) >= 0.9 * len(ground_truth)
    assert result.recall >= 0.95 and result.visits < result.leaves / 3


def test_scan_fraction_decreases_as_table_grows_beyond_sample_size(spark):
    scan_fractions = []
    config = TreeConfig(sample_rows=300, branching=4, leaf_rows=16)
    for count in (800, 8_000):
        rows = [row for row in make_clustered_vectors(count, 0) if row[0] % 10]
        queries = rows[:: len(rows) // 40]
        result = approximate_neighbours(
            table(spark, rows), table(spark, queries), k=5, shape=config
        )
        ground_truth = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_top_k(rows, queries, 5)
        }
        assert len(
            ground_truth.intersection(
                collect_rows(result.matches, "query_id", "vec_id")
            )
        ) >= 0.9 * len(ground_truth)
        scan_fractions.append(result.visits / result.leaves * result.twig_share)
    assert scan_fractions[1] < 0.6 * scan_fractions[0]
