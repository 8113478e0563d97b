"""Tests for hard-negative mining against brute-force pairwise dot products."""

import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import with_extra_columns
from tests.llm.test_search import (
    EDGE_CASE_VECTORS,
    INVALID_VECTORS,
    ZERO_VECTORS,
    make_clustered_vectors,
)
from tieflow.llm import threshold_join
from tieflow.llm.hard_negatives import mine_hard_negatives
from tieflow.llm.threshold_join import (
    InvertedIndex,
    Vectors,
    ScoreWindows,
    fill_windows,
)
from tieflow.llm.vector_copies import fill_deduplicated


def table(spark, rows, label_type="INT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<DOUBLE>, label {label_type}"
    )


def brute_force_hard_negatives(
    rows, every, positives=5, negatives=5, percent_range=(80, 100)
):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    (min_pct, max_pct), triplets = percent_range, []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % every == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in quantized
        )
        same_class = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        other_class = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, pos_score in same_class[:positives]:
            hard_negatives = [
                (vec_id, pos_score, score)
                for vec_id, score in other_class
                if min_pct * pos_score <= 100 * score <= max_pct * pos_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(hard_negatives[:negatives], 1)
            ]
    return triplets


def make_vectors(values, labels=None):
    return Vectors.measure(
        np.arange(len(values)),
        np.arange(len(values)) if labels is None else labels,
        values * 1.0,
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10_000),
    st.integers(1, 30),
    st.sampled_from([0.1, 1]),
    st.integers(1, 4),
    st.booleans(),
)
def test_decreasing_thresholds_find_top_k_per_window(seed, dim, density, k, same_label):
    rng = np.random.default_rng(seed)
    values = rng.integers(-4, 5, (40, dim)) * (rng.random((40, dim)) < density)
    labels = rng.integers(2, size=40)
    lower_bounds = rng.integers(0, 30, 12)
    windows = ScoreWindows(
        np.sort(rng.integers(6, size=12)),
        lower_bounds,
        lower_bounds + rng.integers(-2, 60, 12),
    )
    corpus = make_vectors(values, labels)
    expected = []
    for window, (anchor, low, high) in enumerate(zip(*windows, strict=True)):
        candidates = (
            row
            for row in range(40)
            if row != anchor and (labels[row] == labels[anchor]) == same_label
        )
        ranked = sorted((-(values[row] @ values[anchor]), row) for row in candidates)
        expected += [
            (window, row, -negated_score)
            for negated_score, row in ranked
            if low <= -negated_score <= high
        ][:k]
    batches = fill_windows(corpus, corpus, windows, k, same_label, depths=(0.1, 0.5, 1))
    assert sorted(
        row for columns in batches for row in zip(*columns, strict=True)
    ) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10_000),
    st.integers(1, 3),
    st.integers(1, 4),
    st.sampled_from([3, 1_000]),
    st.booleans(),
)
def test_deduplication_preserves_results(seed, dim, k, num_ids, same_label):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2, (120, dim)) * 1.0
    labels = rng.integers(2, size=120)
    vectors = Vectors.measure(rng.integers(num_ids, size=120), labels, values)
    anchors = vectors.take(np.arange(20))
    corpus = vectors.take(np.arange(10, 120))
    lower_bounds = rng.integers(0, 3, 50)
    windows = ScoreWindows(
        np.sort(rng.integers(20, size=50)),
        lower_bounds,
        lower_bounds + rng.integers(-1, 3, 50),
    )
    fill = partial(fill_windows, k=k, same_label=same_label, depths=(0.5, 1))
    expected = sorted(
        row
        for columns in fill(anchors, corpus, windows)
        for row in zip(*columns, strict=True)
    )
    assert (
        sorted(zip(*fill_deduplicated(anchors, corpus, windows, k, fill), strict=True))
        == expected
    )


def test_identical_vectors_are_deduplicated_before_join():
    corpus = make_vectors(np.ones((5_000, 4)), np.zeros(5_000, int))
    windows = ScoreWindows(np.arange(5_000), np.zeros(5_000, int), np.full(5_000, 4))
    fill_spy = Mock(wraps=partial(fill_windows, k=2, same_label=True, depths=[1]))
    _, vec_ids, _ = fill_deduplicated(corpus, corpus, windows, 2, fill_spy)
    assert vec_ids.reshape(-1, 2).tolist() == [[1, 2], [0, 2], *[[0, 1]] * 4_998]
    _, deduped_corpus, deduped_windows = fill_spy.call_args.args
    assert (len(deduped_corpus.ids), len(deduped_windows.anchor)) == (4, 5)


def test_high_threshold_prunes_dimensions_and_candidate_pairs():
    corpus = make_vectors(np.random.default_rng(0).integers(-40, 41, (2_000, 64)))
    anchors = corpus.take(np.arange(20))
    median_norm = np.median(corpus.norms)
    index = InvertedIndex(corpus, ratio=0.6 * median_norm)
    lower_bounds = 0.6 * median_norm * anchors.norms
    assert (
        sum(weights.size for *_, weights in index.postings) < 0.75 * corpus.values.size
    )
    candidates = set(
        zip(*index.candidates(anchors, lower_bounds, np.full(20, np.inf)), strict=True)
    )
    assert (
        set(
            zip(
                *np.nonzero(anchors.values @ corpus.values.T >= lower_bounds[:, None]),
                strict=True,
            )
        )
        <= candidates
    )
    assert 20 <= len(candidates) < 0.02 * 20 * 2_000


def test_full_window_is_not_joined_again(monkeypatch):
    monkeypatch.setattr(
        threshold_join, "InvertedIndex", index_spy := Mock(wraps=InvertedIndex)
    )
    corpus = make_vectors(np.arange(1, 101)[:, None])
    window = ScoreWindows(*np.array([[0], [0], [100]]))
    batches = fill_windows(
        corpus, corpus, window, 20, False, depths=(0.1, 0.25, 0.5, 1)
    )
    assert [score for *_, scores in batches for score in scores] == list(
        range(100, 80, -1)
    )
    assert [call.args[1] for call in index_spy.call_args_list] == [90, 75]


@pytest.mark.usefixtures("any_corpus_size")
def test_mining_matches_brute_force_with_skewed_labels_and_duplicates(spark):
    rows = [
        (vec_id, vector, max(vec_id * 7 % 11 - 4, 0))
        for vec_id, vector in make_clustered_vectors(1_200, 0.3)
    ]
    expected = brute_force_hard_negatives(rows, every=25)
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(table(spark, rows), F.expr("vec_id % 25 = 0")), expected
    )


def test_edge_case_vectors_with_custom_options(spark):
    valid_rows = [
        (vec_id, vector, "ab"[vec_id % 2])
        for vec_id, vector in EDGE_CASE_VECTORS + ZERO_VECTORS
    ]
    rows = [
        *valid_rows,
        *((*row, "a") for row in INVALID_VECTORS),
        (99, [1.0, 2.0], None),
    ]
    vectors = with_extra_columns(
        table(spark, rows, "STRING"), "score", "is_anchor", "tile", "Label"
    )
    options = {"positives": 3, "negatives": 2, "percent_range": (0, 150)}
    assert_same_rows(
        mine_hard_negatives(vectors, F.lit(True), **options),
        brute_force_hard_negatives(valid_rows, 1, **options),
    )


def test_window_bounds_are_exact_beyond_double_precision(spark):
    large, step = 2.0**21, 1 / 256
    rows = [(0, [large, step], 0), (1, [5 * large, 5 * step], 0), (9, [1e30, 0.0], 1)]
    rows += [
        (vec_id, [scale * large, steps * step], 1)
        for vec_id, scale, steps in [(2, 5, 6), (3, 5, 5), (4, 4, 4), (5, 4, 3)]
    ]
    pos_score = 5 * (2**58 + 1)
    expected = [
        (0, 1, 1, 3, pos_score, pos_score),
        (0, 1, 2, 4, pos_score, pos_score // 5 * 4),
    ]
    assert_same_rows(
        mine_hard_negatives(table(spark, rows), F.expr("vec_id = 0")), expected
    )
    with pytest.raises(OverflowError, match="64 bits"):
        mine_hard_negatives(table(spark, [(0, [1e9], 0), (1, [1e9], 0)]), F.lit(True))


def test_empty_input_or_no_anchors_returns_empty_result(spark):
    assert mine_hard_negatives(table(spark, []), F.lit(True)).isEmpty()
    result = mine_hard_negatives(table(spark, [(1, [1.0], 0)]), F.lit(False))
    assert result.isEmpty() and [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
