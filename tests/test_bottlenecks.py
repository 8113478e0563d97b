"""Test score ranking, graph cuts, backbone extraction and monitor placement."""

import math

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    clique,
    random_graph,
    make_simple_network,
    table,
)
from tieflow.operators import bottlenecks, cuts
from tieflow.operators.ties import with_tie_level
from tieflow.plans import limits
from tieflow.plans.checkpoints import checkpoint

# Cycles and cliques connected by cut vertices and bridges.
BOTTLENECK_EDGES = [
    *EDGE_CASE_ROWS,
    *clique(4, 50, 51),
    *clique(51, 52, 53),
    (6, 60),
    (60, 61),
    (61, 62),
    (62, 6),
    (61, 63),
]


def test_tied_scores_share_a_level_across_bucket_boundary(spark):
    boundary = math.exp(1_000_000_000.5e-9)
    scores_df = table(
        spark,
        [(boundary * factor,) for factor in (1 - 1e-13, 1 + 1e-13, 1 + 1e-8)],
        "score DOUBLE",
    )
    (_, level_below), (_, level_above), (_, untied_level) = sorted(
        collect_rows(with_tie_level(checkpoint(scores_df), "score"))
    )
    assert level_below == level_above < untied_level


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (cuts.bridges, brute_force.bridges),
        (cuts.cut_vertices, brute_force.cut_vertices),
    ],
)
def test_bridges_and_cut_vertices_match_brute_force(
    spark, any_scale, operator, expected
):
    assert_same_rows(
        operator(make_simple_network(spark, BOTTLENECK_EDGES)),
        expected(Graph(BOTTLENECK_EDGES)),
    )


@pytest.mark.parametrize("component_edges", [100, 4], ids=["in_tasks", "by_joins"])
def test_bridges_and_cut_vertices_match_brute_force_on_sparse_graphs(
    spark, set_limits, component_edges
):
    set_limits({limits.COMPONENT_EDGES: component_edges})
    rows = [
        (100 * seed + a, 100 * seed + b)
        for seed in range(60)
        for a, b in random_graph(seed, 14, 10 + seed % 12)
    ]
    assert_same_rows(
        cuts.cut_vertices(make_simple_network(spark, rows)),
        brute_force.cut_vertices(Graph(rows)),
    )
    assert_same_rows(
        cuts.bridges(make_simple_network(spark, rows)), brute_force.bridges(Graph(rows))
    )


def test_long_path_edges_are_bridges_and_internal_vertices_are_cut_vertices(spark):
    max_id = 100_000
    path_network = make_simple_network(
        spark, [(vertex, vertex + 1) for vertex in range(max_id)]
    )
    assert_same_rows(
        cuts.bridges(path_network),
        [(v, v + 1, v + 1, max_id - v, (v + 1) * (max_id - v)) for v in range(max_id)],
    )
    assert_same_rows(
        cuts.cut_vertices(path_network),
        [(v, 2, max(v, max_id - v), v * (max_id - v)) for v in range(1, max_id)],
    )


def test_backbone_matches_brute_force(spark, any_scale):
    assert_same_rows(
        bottlenecks.backbone(make_simple_network(spark, EDGE_CASE_ROWS)),
        brute_force.backbone(Graph(EDGE_CASE_ROWS)),
    )


def test_attack_curve_matches_brute_force(spark, any_scale):
    curve_df = bottlenecks.attack_curve(
        make_simple_network(spark, EDGE_CASE_ROWS), (0, 10, 50, 100)
    )
    assert_same_rows(
        curve_df, brute_force.attack_curve(Graph(EDGE_CASE_ROWS), (0, 10, 50, 100))
    )


def test_cut_rounds_continue_after_all_edges_are_removed(spark):
    rows = [*clique(1, 2, 3), (3, 4), (4, 4), (5, None)]
    assert_same_rows(
        bottlenecks.cut_rounds(make_simple_network(spark, rows), 3),
        brute_force.girvan_newman_rounds(Graph(rows), 3),
    )


@pytest.mark.parametrize("component_edges", [100, 4], ids=["in_tasks", "by_joins"])
def test_monitor_placement_matches_brute_force(spark, set_limits, component_edges):
    set_limits({limits.COMPONENT_EDGES: component_edges})
    monitors_df = bottlenecks.place_monitors(
        make_simple_network(spark, EDGE_CASE_ROWS), count=2
    )
    assert_same_rows(
        monitors_df, brute_force.select_monitors(Graph(EDGE_CASE_ROWS), count=2)
    )
