"""Tests for connected components, triangles, two-hop metrics, k-cores and neighbour pagination."""

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows
from tests.graphs import EDGE_CASE_ROWS, clique, random_graph, make_simple_network
from tieflow.operators import triangles, two_hops

# Three adjacent hubs with overlapping neighbours, plus some edges between those neighbours.
HUB_EDGES = [
    *clique(100, 101, 102),
    *((100, neighbour) for neighbour in range(-3, 17)),
    *((101, neighbour) for neighbour in range(5, 20)),
    *((neighbour, 102) for neighbour in range(0, 20, 3)),
    *random_graph(2, vertices=24, edges=14),
    *((200, 200), (None, 100), (201, 202)),
]

pytestmark = pytest.mark.usefixtures("any_scale")


def test_connected_components_handle_long_path_and_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, *((vertex, vertex + 1) for vertex in range(100, 200))]
    expected = [
        (vertex, component[0], len(component))
        for component in Graph(rows).components
        for vertex in component
    ]
    assert_same_rows(make_simple_network(spark, rows).components.df, expected)


def test_triangle_corners_returns_one_row_per_triangle_vertex(spark):
    graph = Graph(HUB_EDGES)
    expected = [
        (ego, src, dst)
        for src, dst in graph.edges
        for ego in graph.nbrs[src] & graph.nbrs[dst]
    ]
    assert_same_rows(
        triangles.triangle_corners(make_simple_network(spark, HUB_EDGES)), expected
    )


def test_contact_suggestions_with_hubs_match_brute_force(spark):
    suggestions_df = two_hops.suggest_contacts(
        make_simple_network(spark, HUB_EDGES), count=3
    )
    assert_same_rows(
        suggestions_df, brute_force.suggest_links(Graph(HUB_EDGES), count=3)
    )


def test_ego_betweenness_with_hubs_matches_brute_force(spark):
    scores_df = two_hops.ego_betweenness(make_simple_network(spark, HUB_EDGES))
    assert_same_rows(scores_df, brute_force.ego_betweenness(Graph(HUB_EDGES)))


def test_hubs_beyond_max_hubs_fall_back_to_full_pair_enumeration(spark, monkeypatch):
    monkeypatch.setattr(two_hops, "_MAX_HUBS", 2)
    network = make_simple_network(spark, HUB_EDGES)
    assert_same_rows(
        two_hops.suggest_contacts(network, count=3),
        brute_force.suggest_links(Graph(HUB_EDGES), count=3),
    )
    assert_same_rows(
        two_hops.ego_betweenness(network), brute_force.ego_betweenness(Graph(HUB_EDGES))
    )
