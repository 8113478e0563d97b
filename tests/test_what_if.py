"""Tests for edge removal and addition against a brute-force recomputation of each modified graph."""

from itertools import combinations

import numpy as np

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    make_edges_df,
    random_graph,
    make_simple_network,
)
from tieflow.operators.what_if import failure_impact, shortcut_gains
from tieflow.plans import limits
from tieflow.queries import weak_points
from tieflow.sources.tables import read_table

CYCLE_EDGES = [(50 + vertex, 50 + (vertex + 1) % 6) for vertex in range(6)]
RANDOM_EDGES = [
    (100 * seed + a, 100 * seed + b)
    for seed in range(1, 30)
    for a, b in random_graph(seed, 20, 14 + seed)
]


def brute_force_removal_impacts(graph):
    for component in (
        graph.keeping(vertices=vertices) for vertices in graph.components
    ):
        for src, dst in component.edges:
            new_dist = component.keeping((src, dst).__ne__).dist
            dist_increase = (new_dist - component.dist)[np.isfinite(new_dist)]
            detour = new_dist[component.index[src], component.index[dst]]
            counts = (
                np.isinf(new_dist).sum() // 2,
                np.count_nonzero(dist_increase) // 2,
                int(dist_increase.sum()) // 2,
            )
            yield src, dst, int(detour) if np.isfinite(detour) else None, *counts


def brute_force_addition_gains(graph, candidates):
    unique_pairs = {tuple(sorted(pair)) for pair in candidates if None not in pair}
    for component in (
        graph.keeping(vertices=vertices) for vertices in graph.components
    ):
        for src, dst in unique_pairs:
            if {src, dst} <= component.index.keys() and (
                dist := int(component.dist[component.index[src], component.index[dst]])
            ) > 1:
                new_graph = Graph([*component.edges, (src, dst)])
                all_indices = np.arange(len(component.ids))
                betweenness = float(
                    new_graph.shares_through(src, dst, all_indices, all_indices).sum()
                )
                dist_decrease = component.dist - new_graph.dist
                yield src, dst, dist, np.count_nonzero(dist_decrease) // 2, int(
                    dist_decrease.sum()
                ) // 2, betweenness


def test_edge_removal_and_addition_on_four_cycle_with_leaf(spark):
    network = make_simple_network(spark, [(1, 2), (2, 3), (3, 4), (4, 1), (4, 5)])
    expected = [
        (1, 2, 3, 0, 1, 2),
        (2, 3, 3, 0, 1, 2),
        (3, 4, 3, 0, 2, 4),
        (1, 4, 3, 0, 2, 4),
        (4, 5, None, 4, 0, 0),
    ]
    assert_same_rows(failure_impact(network), expected)
    candidates_df = make_edges_df(
        spark, [(5, 2), (2, 5), (1, 2), (3, 3), (1, 9), (None, 1)]
    )
    # Betweenness of the new edge 2-5: 1 from its own endpoints, 1/2 each from pairs 1-5 and 3-5, and 1/3 from 2-4.
    assert_same_rows(shortcut_gains(network, candidates_df), [(2, 5, 3, 1, 2, 7 / 3)])


def test_failure_impact_handles_edge_cases(spark, any_scale):
    assert_same_rows(
        failure_impact(make_simple_network(spark, EDGE_CASE_ROWS + CYCLE_EDGES)),
        brute_force_removal_impacts(Graph(EDGE_CASE_ROWS + CYCLE_EDGES)),
    )


def test_shortcut_gains_handles_edge_cases(spark, any_scale):
    graph = Graph(EDGE_CASE_ROWS + CYCLE_EDGES)
    candidates = list(combinations(graph.ids, 2))
    actual = shortcut_gains(
        make_simple_network(spark, EDGE_CASE_ROWS + CYCLE_EDGES),
        make_edges_df(spark, candidates),
    )
    assert_same_rows(actual, brute_force_addition_gains(graph, candidates))


def test_random_graphs_match_brute_force_when_split_across_tasks(spark, set_limits):
    set_limits({limits.TASK_WORK: 2_000})
    graph = Graph(RANDOM_EDGES)
    network = make_simple_network(spark, RANDOM_EDGES)
    candidates = [
        (vertex, vertex + offset) for vertex in graph.ids for offset in (1, 5)
    ]
    assert_same_rows(failure_impact(network), brute_force_removal_impacts(graph))
    assert_same_rows(
        shortcut_gains(network, make_edges_df(spark, candidates)),
        brute_force_addition_gains(graph, candidates),
    )


def test_empty_network_returns_no_rows(spark):
    network = make_simple_network(spark, [(1, 1)])
    assert (
        failure_impact(network).isEmpty()
        and shortcut_gains(network, make_edges_df(spark, [(1, 2)])).isEmpty()
    )


def test_contacts_dataset_matches_brute_force(spark, data_dir):
    contacts = collect_rows(read_table(spark, data_dir, "contacts"), "src", "dst")
    candidates = collect_rows(
        read_table(spark, data_dir, "path_requests"), "src", "dst"
    )
    assert_same_rows(
        weak_points.edge_failure_impact(spark, data_dir),
        brute_force_removal_impacts(Graph(contacts)),
    )
    assert_same_rows(
        weak_points.introduction_gains(spark, data_dir),
        brute_force_addition_gains(Graph(contacts), candidates),
    )
