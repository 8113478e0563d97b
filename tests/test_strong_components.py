"""Tests for strongly connected components and bow-tie zones, checked against a BFS from every vertex."""

from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    HIGHEST,
    LOWEST,
    EDGE_CASE_ROWS,
    chain,
    make_edges_df,
    random_graph,
)
from tests.traffic import shuffled
from tieflow.operators.network import Network
from tieflow.operators.strong_components import bow_tie
from tieflow.plans import limits
from tieflow.queries import communities
from tieflow.sources.tables import read_table


def brute_force_zones(rows):
    successors, reachable = defaultdict(set), {}
    for src, dst in (row for row in rows if None not in row):
        successors[src].add(dst)
        successors[dst].add(dst)
    for root in successors:
        reachable[root], queue = {root}, [root]
        for vertex in queue:
            queue.extend(successors[vertex] - reachable[root])
            reachable[root] |= successors[vertex]
    scc_by_vertex = {
        vertex: {target for target in targets if vertex in reachable[target]}
        for vertex, targets in reachable.items()
    }
    core_id = min(
        scc_by_vertex,
        key=lambda vertex: (-len(scc_by_vertex[vertex]), vertex),
        default=None,
    )
    zones = {
        (True, True): "core",
        (True, False): "in",
        (False, True): "out",
        (False, False): "other",
    }
    return [
        (v, min(scc), len(scc), zones[core_id in reachable[v], v in reachable[core_id]])
        for v, scc in scc_by_vertex.items()
    ]


def run_bow_tie(spark, rows):
    return bow_tie(Network.directed(make_edges_df(spark, rows)))


def test_core_selection_breaks_size_ties_by_smallest_component_id(spark, any_scale):
    rows = [
        (LOWEST, HIGHEST),
        (HIGHEST, LOWEST),
        (1, 2),
        (2, 1),
        (2, HIGHEST),
        (LOWEST, 3),
        (1, 4),
        (4, 3),
        (5, 5),
    ]
    expected = [
        (LOWEST, LOWEST, 2, "core"),
        (HIGHEST, LOWEST, 2, "core"),
        (1, 1, 2, "in"),
        (2, 1, 2, "in"),
    ]
    expected += [(3, 3, 1, "out"), (4, 4, 1, "other"), (5, 5, 1, "other")]
    assert_same_rows(run_bow_tie(spark, [*rows, *rows, (6, None)]), expected)


@pytest.mark.parametrize("component_edges", [250_000, 6])
def test_bow_tie_matches_brute_force_on_random_graphs(
    spark, set_limits, component_edges
):
    set_limits({limits.COMPONENT_EDGES: component_edges})
    rows = [
        (100 * seed + a, 100 * seed + b)
        for seed in range(1, 9)
        for a, b in random_graph(seed, 60, 60 + 4 * seed)
    ]
    assert_same_rows(
        run_bow_tie(spark, rows + EDGE_CASE_ROWS),
        brute_force_zones(rows + EDGE_CASE_ROWS),
    )


def test_bow_tie_handles_long_cycle_with_long_outgoing_path(spark):
    rows = [(9_999, 0), *((vertex, vertex + 1) for vertex in range(20_000))]
    zone_sizes_df = run_bow_tie(spark, rows).groupBy("zone", "component_size").count()
    assert_same_rows(zone_sizes_df, [("core", 10_000, 10_000), ("out", 1, 10_001)])


def star(hub, size):
    return [
        edge for leaf in range(hub + 1, hub + size) for edge in chain(hub, leaf, hub)
    ]


def test_longer_cycle_through_large_core_does_not_reshuffle_core(spark, set_limits):
    set_limits({limits.COMPONENT_EDGES: 100})
    metrics_per_run = []
    for length in (6, 18):
        rows = star(1_000, 300) + chain(1_001, *range(2_000, 2_000 + length), 1_002)
        with shuffled(spark) as shuffle_metrics:
            assert_same_rows(run_bow_tie(spark, rows), brute_force_zones(rows))
        metrics_per_run.append(shuffle_metrics)
    assert metrics_per_run[1]["rows"] - metrics_per_run[0]["rows"] < 300
    assert metrics_per_run[1]["stages"] - metrics_per_run[0]["stages"] < 18 - 6


@pytest.mark.parametrize("component_edges", [100, 4])
def test_bow_tie_handles_two_large_components_with_cycles_and_edge_cases(
    spark, set_limits, component_edges
):
    set_limits({limits.COMPONENT_EDGES: component_edges})
    rows = (
        star(1_000, 150)
        + star(2_000, 160)
        + chain(1_001, *range(100, 107), 1_002)
        + chain(2_001, 110, 111, 2_002)
    )
    rows += (
        chain(1_003, 120, 121, 122, 123, 121)
        + chain(130, 131, 132, 130, 133, 2_003)
        + chain(1_004, 140, 2_004)
    )
    rows += [*rows[:20], (103, 103), (104, None), *EDGE_CASE_ROWS]
    assert_same_rows(run_bow_tie(spark, rows), brute_force_zones(rows))


def test_bow_tie_returns_no_rows_for_empty_input(spark):
    assert run_bow_tie(spark, []).isEmpty()


def test_bow_tie_matches_brute_force_on_friendships_dataset(spark, data_dir):
    rows = collect_rows(read_table(spark, data_dir, "friendships"), "src", "dst")
    assert_same_rows(
        communities.bow_tie_structure(spark, data_dir), brute_force_zones(rows)
    )
