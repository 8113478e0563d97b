"""Tests that evaluate the models on held-out data."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    HIGHEST,
    EDGE_CASE_ROWS,
    make_edges_df,
    make_simple_network,
    table,
)
from tieflow.learning.edge_scores import predict_edge_betweenness
from tieflow.learning.embedding import distance_embedding, estimate_distances
from tieflow.learning.fakes import classify_fake_members
from tieflow.learning.links import predict_new_links
from tieflow.learning.roles import role_clusters
from tieflow.queries import predictions
from tieflow.sources.tables import read_table


def area_under_roc(pdf, label_col):
    is_positive = pdf[label_col].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (pdf.score.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_predicted_betweenness_beats_mean_baseline_on_held_out_components(
    spark, larger_data_dir
):
    edges = (
        predictions.predict_edge_betweenness(spark, larger_data_dir)
        .toArrow()
        .to_pandas()
    )
    graph = Graph(zip(edges.src, edges.dst, strict=True))
    component_ids = edges.src.map(
        {vertex: component[0] for component in graph.components for vertex in component}
    )
    y_true = np.log(edges.betweenness)

    def compute_macro_mae(y_pred):
        return (
            (y_pred - y_true).abs()[edges.held_out].groupby(component_ids).mean().mean()
        )

    assert (edges.held_out == (component_ids % 4 == 0)).all()
    assert compute_macro_mae(edges.predicted_log) <= 0.5 * compute_macro_mae(
        y_true[~edges.held_out].mean()
    )


def test_predicts_every_edge_when_all_components_are_held_out(spark):
    edges = predict_edge_betweenness(
        make_simple_network(spark, EDGE_CASE_ROWS), held_out=F.lit(True)
    )
    assert_same_rows(
        edges,
        [
            (*edge, True, score, 0)
            for edge, score in Graph(EDGE_CASE_ROWS).scores.items()
        ],
    )


def test_new_contacts_are_ranked_above_other_pairs(spark, larger_data_dir):
    pairs = (
        predictions.predict_new_contacts(spark, larger_data_dir).toArrow().to_pandas()
    )
    assert pairs.score.between(0, 1).all()
    assert area_under_roc(pairs[pairs.held_out], "was_added") >= 0.6


def test_scores_every_candidate_pair_without_positive_examples(spark):
    graph = Graph(EDGE_CASE_ROWS)
    pairs = predict_new_links(
        make_simple_network(spark, EDGE_CASE_ROWS),
        make_edges_df(spark, []),
        F.lit(False),
    )
    expected = [
        (src, dst, path_count, True)
        for src, dst, dist, path_count in graph.reach()
        if dist == 2 and src < dst
    ]
    assert_same_rows(
        pairs.selectExpr("src", "dst", "common_neighbors", "score BETWEEN 0 AND 0.5"),
        expected,
    )


def test_detects_fake_members_without_label_leakage(spark, larger_data_dir):
    accounts = (
        predictions.classify_fake_members(spark, larger_data_dir)
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )
    assert area_under_roc(accounts[accounts.data_split == "test"], "is_fake") >= 0.8

    cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    labels = read_table(spark, larger_data_dir, "member_labels").withColumnRenamed(
        "member_id", "id"
    )
    flipped_labels = labels.withColumn(
        "is_fake", F.col("is_fake") == (F.col("reviewed_at") < cutoff)
    )
    rescored = classify_fake_members(
        read_table(spark, larger_data_dir, "friendships"), flipped_labels, cutoff
    )
    assert rescored.orderBy("id").toArrow()["score"].to_numpy() == pytest.approx(
        accounts.score.to_numpy()
    )


def test_train_test_split_uses_label_timestamp(spark):
    before = datetime(2025, 2, 28, 23, 59, tzinfo=UTC)
    cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        (1, False, before),
        (HIGHEST, True, before),
        (2, True, cutoff),
        (3, None, before),
        (99, True, before),
    ]
    labels = table(spark, rows, "id BIGINT, is_fake BOOLEAN, reviewed_at TIMESTAMP")
    accounts = classify_fake_members(
        make_edges_df(spark, EDGE_CASE_ROWS), labels, cutoff
    )
    splits = {1: "train", HIGHEST: "train", 2: "test"}
    assert_same_rows(
        accounts.selectExpr("id", "data_split", "score BETWEEN 0 AND 1"),
        [
            (vertex, splits.get(vertex, "unlabeled"), True)
            for vertex in Graph(EDGE_CASE_ROWS).ids
        ],
    )


def test_roles_explain_most_of_the_variance(spark, data_dir):
    vertices = predictions.role_clusters(spark, data_dir).toArrow().to_pandas()
    features = (
        vertices[["degree", "betweenness"]]
        .apply(np.log1p)
        .assign(closeness=vertices.closeness)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(vertices.role_id).transform("mean")
    assert set(vertices.role_id) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()


def test_identical_vertices_share_one_role(spark):
    roles = role_clusters(make_simple_network(spark, [(1, 2), (3, 4)]), roles=5)
    assert_same_rows(roles, [(vertex, 1, 0, 1, 0) for vertex in (1, 2, 3, 4)])


def test_embedding_estimates_distances_for_unseen_pairs(spark, data_dir):
    graph = Graph(
        collect_rows(read_table(spark, data_dir, "friendships"), "src", "dst")
    )
    roots = {
        root for (root,) in collect_rows(read_table(spark, data_dir, "roots"), "root")
    }
    non_roots = sorted(set(max(graph.components, key=len)) - roots)
    pairs = [
        (a, b)
        for a, b in np.random.default_rng(0).choice(non_roots, (2_000, 2)).tolist()
        if a != b
    ]
    estimates = collect_rows(
        estimate_distances(
            make_edges_df(spark, pairs), predictions.distance_embedding(spark, data_dir)
        )
    )
    exact = np.array(
        [graph.dist[graph.index[src], graph.index[dst]] for src, dst, _ in estimates]
    )
    errors = np.array([estimate for *_, estimate in estimates]) - exact
    assert np.sqrt((errors**2).mean()) < 0.75 * exact.std()
    assert np.abs(errors / exact).mean() < 0.2


def test_estimates_only_pairs_reachable_from_common_landmark(spark):
    embedding = distance_embedding(
        make_simple_network(spark, EDGE_CASE_ROWS), [1, 1, HIGHEST, 0, 30, 99, None]
    )
    expected = {
        (2, 6): True,
        (-1, 2**53): True,
        (30, 30): True,
        (2, -1): False,
        (20, 21): False,
        (None, 1): False,
    }
    actual = estimate_distances(make_edges_df(spark, list(expected)), embedding)
    assert_same_rows(
        actual.selectExpr("src", "dst", "(estimate BETWEEN 0 AND 9) IS TRUE"),
        [(*pair, has_estimate) for pair, has_estimate in expected.items()],
    )


def test_embedding_uses_every_root_in_large_root_set(spark):
    isolated_edges = [(1_000 + 2 * i, 1_001 + 2 * i) for i in range(300)]
    grid = [
        (v, v + step)
        for v in range(100)
        for step, in_bounds in ((1, v % 10 < 9), (10, v < 90))
        if in_bounds
    ]
    embedding = distance_embedding(
        make_simple_network(spark, isolated_edges + grid),
        [*range(100), *(src for src, _ in isolated_edges)],
    )
    assert embedding.where("position IS NULL").isEmpty()
    grid_pairs = [(a, b) for a in range(0, 100, 7) for b in range(0, 100, 3)]
    estimates_df = estimate_distances(
        make_edges_df(spark, isolated_edges + grid_pairs), embedding
    )
    estimates = {(src, dst): hops for src, dst, hops in collect_rows(estimates_df)}
    assert [estimates[pair] for pair in isolated_edges] == pytest.approx(
        [1] * 300, abs=0.1
    )
    assert (
        np.mean(
            [
                abs(estimates[a, b] - abs(a // 10 - b // 10) - abs(a % 10 - b % 10))
                for a, b in grid_pairs
            ]
        )
        < 0.75
    )


def test_requested_distance_estimates_are_within_tolerance(spark, data_dir):
    graph = Graph(
        collect_rows(read_table(spark, data_dir, "friendships"), "src", "dst")
    )
    estimates = collect_rows(
        predictions.estimated_request_distances(spark, data_dir),
        "src",
        "dst",
        "estimate",
    )
    errors = [
        abs(hops - graph.dist[graph.index[a], graph.index[b]])
        for a, b, hops in estimates
        if hops is not None
    ]
    assert len(estimates) == read_table(spark, data_dir, "path_requests").count()
    assert len(errors) > len(estimates) / 2 and np.mean(errors) < 0.6
