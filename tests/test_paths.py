"""Tests for shortest-path distances, path counts, credits, DAGs and routes."""

import weakref
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    HIGHEST,
    LOWEST,
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    diamond_chain,
    make_edges_df,
    make_simple_network,
    table,
)
from tieflow.operators import landmarks, paths, routes
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.roots import select_roots
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import seed_waves
from tieflow.plans import limits

ROOTS = [5, 5, LOWEST, -1, 30, 40, None]
REQUESTS = [
    (1, HIGHEST),
    (HIGHEST, 1),
    (1, HIGHEST),
    (5, 7),
    (6, LOWEST),
    (-1, 2**53),
    (30, 30),
]
REQUESTS += [(1, 20), (9, 9), (None, 1)]


def test_all_pairs_with_credits(spark, any_scale):
    graph = Graph(EDGE_CASE_ROWS, parallel=True)
    expected = [(*row, graph.traffic(row[0], row[1], row[1])) for row in graph.reach()]
    assert_same_rows(
        paths.all_pairs(
            Network.multigraph(make_edges_df(spark, EDGE_CASE_ROWS)), credits=True
        ),
        expected,
    )


def test_aggregate_all_pairs_releases_each_wave_before_the_next(
    spark, set_limits, monkeypatch
):
    set_limits({limits.COMPONENT_EDGES: 4, limits.WAVE_WORK: 1})
    search_refs = []

    def create_tracked_search(*args):
        assert not any(ref() for ref in search_refs)
        search = LevelSearch(*args)
        search_refs.append(weakref.ref(search))
        return search

    monkeypatch.setattr(paths, "LevelSearch", create_tracked_search)
    rows = [*((vertex, vertex // 10) for vertex in range(40)), (11, 2), (50, 51)]
    graph = Graph(rows)
    actual = paths.aggregate_all_pairs(
        make_simple_network(spark, rows),
        "id",
        {"all": "credit"},
        {"far": "dist"},
        credits=True,
    )
    expected = [
        (
            v,
            sum(graph.traffic(root, v, v) for root in graph.ids),
            max(dist for *_, dist, _ in graph.reach([v])),
        )
        for v in graph.ids
    ]
    assert_same_rows(actual, expected)
    assert len(search_refs) == 3


def test_search_from_each_root_stops_at_farthest_target(spark):
    network = make_simple_network(
        spark, [(vertex, vertex + 1) for vertex in range(500)]
    )
    (seeds,) = seed_waves(network, [0, 100, 200])
    targets = table(
        spark,
        [(0, 0, 1), (0, 1, 99), (0, 1, 103), (0, 2, 200)],
        "batch BIGINT, lane INT, id BIGINT",
    )
    reached = LevelSearch(
        network, seeds, SearchDetail.DISTANCES, targets=targets
    ).pairs()
    assert_same_rows(reached.groupBy("lane").max("dist"), [(0, 1), (1, 3), (2, 0)])


def test_multi_wave_requests_match_task_local_results(spark, set_limits):
    network = make_simple_network(
        spark,
        [(vertex, vertex % 5) for vertex in range(20)]
        + [(v, v % 3) for v in range(20)],
    )
    requests = make_edges_df(
        spark,
        [((7 * vertex + 3) % 20, vertex) for vertex in range(20)] + [(1, 99), (4, 4)],
    )
    expected = collect_rows(routes.requested_paths(network, requests))
    assert_same_rows(
        routes.requested_distances(network, requests), [row[:3] for row in expected]
    )
    set_limits({limits.COMPONENT_EDGES: 4, limits.WAVE_WORK: 1})
    assert_same_rows(routes.requested_paths(network, requests), expected)
    assert_same_rows(
        routes.requested_distances(network, requests), [row[:3] for row in expected]
    )


def test_edge_credits_from_roots(spark, any_scale):
    graph = Graph(EDGE_CASE_ROWS, parallel=True)
    expected = [
        (root, parent, child, multiplicity, flow)
        for root in set(ROOTS) & set(graph.ids)
        for edge, multiplicity in graph.copies.items()
        for parent, child in (edge, edge[::-1])
        if (flow := graph.traffic(root, parent, child))
    ]
    assert_same_rows(
        paths.edge_credits(
            Network.multigraph(make_edges_df(spark, EDGE_CASE_ROWS)), ROOTS
        ),
        expected,
    )


def test_fanout_and_credits_from_single_root(spark):
    network = make_simple_network(spark, SEVEN_VERTEX_EDGES)
    child_counts = [0, 2, 0, 2, 2, 1, 0]
    assert_same_rows(
        paths.dag_fanout(network, [5]),
        [(5, v, n, n == 0) for v, n in enumerate(child_counts, start=1)],
    )
    states = [
        (3, 1, 1),
        (2, 1, 3),
        (3, 1, 1),
        (1, 1, 4.5),
        (0, 1, 7),
        (1, 1, 1.5),
        (2, 2, 1),
    ]
    assert_same_rows(
        paths.vertex_credits(network, [5]),
        [(5, v, *state) for v, state in enumerate(states, start=1)],
    )


def test_hop_distances_when_roots_exceed_batch_size(spark):
    rows = [(vertex, vertex // 10) for vertex in range(70)]
    expected = [row[:3] for row in Graph(rows).reach()]
    assert_same_rows(
        paths.hop_distances(make_simple_network(spark, rows), None), expected
    )


def test_path_counts_do_not_overflow(spark):
    pairs = paths.all_pairs(make_simple_network(spark, diamond_chain(70)))
    assert collect_rows(pairs.where("root = 0 AND id = 210")) == [
        (0, 210, 140, 2.0**70)
    ]


def test_weighted_distances_prefer_fewer_hops_at_equal_cost(spark, any_scale):
    int_max = 2**31 - 1
    rows = [
        (1, 2, 1),
        (2, 3, 1),
        (1, 3, 2),
        (3, 4, 1),
        (1, 4, 9),
        (4, 5, int_max),
        (5, 6, int_max),
        (7, 8, 1),
    ]
    assert_same_rows(
        paths.weighted_distances(
            Network.weighted(make_edges_df(spark, rows, "days INT"), "days"), [1]
        ),
        [
            (1, 1, 0, 0),
            (1, 2, 1, 1),
            (1, 3, 2, 1),
            (1, 4, 3, 2),
            (1, 5, 3 + int_max, 3),
            (1, 6, 3 + 2 * int_max, 4),
        ],
    )


def test_hop_distances_rejects_directed_network(spark):
    with pytest.raises(ValueError, match="undirected"):
        paths.hop_distances(
            Network.directed(make_edges_df(spark, SEVEN_VERTEX_EDGES)), [1]
        )


def test_select_roots_defaults_to_all_and_accepts_predicate_or_list(spark):
    vertices = spark.range(3)
    assert_same_rows(select_roots(vertices), [(0, 1), (1, 1), (2, 1)])
    assert_same_rows(select_roots(vertices, F.col("id") > 1), [(2, 1)])
    assert_same_rows(select_roots(vertices, [1, 1, None, 8]), [(1, 2)])


def test_requested_paths_returns_lexicographically_smallest_shortest_path(
    spark, any_scale
):
    forward = [1, 2, 4, 7, HIGHEST]
    reverse = [HIGHEST, 7, 4, 2, 1]
    expected = [
        (4, 1, forward),
        (4, 1, reverse),
        (4, 1, forward),
        (2, 3, [5, LOWEST, 7]),
        (2, 2, [6, 5, LOWEST]),
    ]
    expected += [(2, 1, [-1, 0, 2**53]), (0, 1, [30]), *[(None, None, None)] * 3]
    assert_same_rows(
        routes.requested_paths(
            make_simple_network(spark, EDGE_CASE_ROWS), make_edges_df(spark, REQUESTS)
        ),
        [
            (*request, *result)
            for request, result in zip(REQUESTS, expected, strict=True)
        ],
    )


def test_requested_edge_load_matches_brute_force(spark, any_scale):
    edges = Graph(EDGE_CASE_ROWS).edges
    paths_by_pair = brute_force.all_shortest_paths([(*edge, 1) for edge in edges])
    request_counts, edge_loads = Counter(), Counter()
    for shortest_paths in (paths_by_pair.get(request, []) for request in REQUESTS):
        path_counts = Counter(
            edge_index for path in shortest_paths for edge_index in path
        )
        request_counts.update(path_counts.keys())
        edge_loads.update(
            {
                edge_index: count / len(shortest_paths)
                for edge_index, count in path_counts.items()
            }
        )
    assert_same_rows(
        routes.requested_edge_load(
            make_simple_network(spark, EDGE_CASE_ROWS), make_edges_df(spark, REQUESTS)
        ),
        [
            (*edges[edge_index], count, edge_loads[edge_index])
            for edge_index, count in request_counts.items()
        ],
    )


def test_landmark_distance_bounds_and_nearest_root(spark, any_scale):
    distances = table(
        spark,
        [row[:3] for row in Graph(SEVEN_VERTEX_EDGES).reach([2, 6])],
        "root BIGINT, id BIGINT, dist INT",
    )
    assert_same_rows(
        landmarks.distance_bounds(
            make_edges_df(spark, [(1, 7), (5, 5), (1, 9), (None, 1)]), distances
        ),
        [
            (1, 7, 2, 2, 3),
            (5, 5, 2, 0, 2),
            (1, 9, 0, None, None),
            (None, 1, 0, None, None),
        ],
    )
    nearest = landmarks.nearest_root(
        table(spark, [(4,), (6,), (9,)], "id BIGINT"), distances
    )
    assert_same_rows(nearest, [(4, 2, 1, 2), (6, 6, 0, 1), (9, None, None, 0)])
