"""Tests for join-based BFS with large frontiers and very large shortest-path counts."""

from fractions import Fraction

import numpy as np
import pytest

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    chain,
    diamond_chain,
    make_edges_df,
    random_graph,
    make_simple_network,
)
from tieflow.operators import paths
from tieflow.operators.betweenness import edge_betweenness
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import seed_waves
from tieflow.plans import limits
from tieflow.tasks import searches

DENSE_EDGES = [
    *random_graph(0, vertices=70, edges=420),
    *chain(5, 100, 101),
    (200, 201),
    (300, 300),
]

# Both routes from 0 to 22 take 21 hops. The first has over 2 ** 1024 paths, the second only one.
LARGE_MULTIPLICITY = 2**62
SKEWED_EDGES = [(a, b, LARGE_MULTIPLICITY) for a, b in chain(*range(20))] + [
    (19, 20, 3),
    (19, 21, 1),
    (20, 22, 1),
    (21, 22, 1),
]
SKEWED_EDGES += [(min(pair), max(pair), 1) for pair in chain(0, *range(101, 121), 22)]


def test_pull_traversal_finds_same_distances_with_fewer_arcs(spark, set_limits):
    set_limits({limits.WIDE_LEVEL_ROWS: 1})
    network = make_simple_network(spark, DENSE_EDGES)
    assert_same_rows(
        paths.hop_distances(network, None),
        [row[:3] for row in Graph(DENSE_EDGES).reach()],
    )
    widest_step = (
        paths.search_steps(network, [1, 2, 101, 200])
        .orderBy("frontier_arcs")
        .tail(1)[0]
    )
    assert (
        0 < widest_step.pulled_arcs
        and widest_step.pushed_arcs + widest_step.pulled_arcs
        < widest_step.frontier_arcs / 2
    )


def test_pull_traversal_finds_same_path_counts_and_credits(
    spark, set_limits, any_scale
):
    set_limits({limits.WIDE_LEVEL_ROWS: 1})
    graph = Graph(DENSE_EDGES, parallel=True)
    network = Network.multigraph(make_edges_df(spark, DENSE_EDGES))
    (seeds,) = seed_waves(network, [*range(16), 101, 200, 300])
    search = LevelSearch(network, seeds, SearchDetail.CREDITS)
    expected = [
        (*row, graph.traffic(row[0], row[1], row[1]))
        for row in graph.reach([*range(16), 101, 200, 300])
    ]
    assert_same_rows(
        seeds.with_root(search.pairs()).select("root", "id", "dist", "paths", "credit"),
        expected,
    )
    assert search.steps().where("pulled_arcs > 0 AND pushed_arcs > 0").count()


def test_in_task_search_computes_credits_for_long_diamond_chain():
    src, dst = np.array([*diamond_chain(1_100), (0, 0)]).T
    columns = {
        "group": 0 * src,
        "src": src,
        "dst": dst,
        "copies": 0 * src + 1,
        "is_edge": src != dst,
    }
    (result,) = searches.pairs(columns, credits=True)
    ids = result["id"].to_numpy()
    assert result["credit"].to_numpy() == pytest.approx(
        np.where(ids % 3, 1 + (3_298 - ids // 3 * 3) / 2, 3_301 - ids)
    )
    assert result["paths"].to_numpy()[[3 * 1_023, 3 * 1_024]].tolist() == [
        2.0**1_023,
        np.inf,
    ]


def exact_flows(edges, root):
    """Run BFS with arbitrary-precision arithmetic. Return path counts and credits by vertex, and flows by arc."""
    arcs = [*edges, *((dst, src, copies) for src, dst, copies in edges)]
    path_counts, levels = {root: 1}, []
    while frontier_arcs := [
        (src, dst, copies)
        for src, dst, copies in arcs
        if src in path_counts and dst not in path_counts
    ]:
        levels.append(frontier_arcs)
        for src, dst, copies in frontier_arcs:
            path_counts[dst] = path_counts.get(dst, 0) + path_counts[src] * copies
    credits = dict.fromkeys(path_counts, Fraction(1))
    flows = {}
    for src, dst, copies in (arc for level in reversed(levels) for arc in level):
        flows[src, dst] = credits[dst] * path_counts[src] / path_counts[dst]
        credits[src] += copies * flows[src, dst]
    return path_counts, credits, flows


def test_join_search_computes_credits_and_flows_when_path_counts_overflow(spark):
    network, (path_counts, credits, flows) = Network(
        make_edges_df(spark, SKEWED_EDGES, "copies BIGINT")
    ), exact_flows(SKEWED_EDGES, 0)
    (seeds,) = seed_waves(network, [0])
    search = LevelSearch(network, seeds, SearchDetail.CREDITS)
    expected = [
        (
            v,
            float(path_counts[v]) if path_counts[v] < 2**1_024 else np.inf,
            float(credits[v]),
        )
        for v in path_counts
    ]
    assert_same_rows(search.pairs().select("id", "paths", "credit"), expected)
    expected = [(*arc, float(flow)) for arc, flow in flows.items()]
    assert_same_rows(search.dag().select("parent", "child", "flow"), expected)


def test_in_task_edge_betweenness_handles_path_count_overflow(spark):
    flows_per_root = [
        exact_flows(SKEWED_EDGES, root)[2] for root in Graph(SKEWED_EDGES).ids
    ]
    expected = [
        (a, b, float(sum(flows.get((a, b), 0) for flows in flows_per_root)))
        for a, b, _ in SKEWED_EDGES
    ]
    assert_same_rows(
        edge_betweenness(Network(make_edges_df(spark, SKEWED_EDGES, "copies BIGINT"))),
        expected,
    )


def test_path_count_overflow_raises_unless_magnitudes_are_requested(spark):
    network = Network(
        make_edges_df(
            spark, [(a, b, 3 * 2**60) for a, b in chain(*range(18))], "copies BIGINT"
        )
    )
    farthest_df = paths.path_count_magnitudes(network, [0]).where("id = 17")
    assert collect_rows(farthest_df, "mantissa", "exponent") == [
        (3**17 / 2**26, 17 * 60 + 26)
    ]
    with pytest.raises(OverflowError):
        paths.shortest_path_counts(network, [0])
