"""Tests for searching high-diameter networks using chain contraction and the block tree."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests.brute_force import Graph
from tests.compare import assert_same_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    chain,
    diamond_chain,
    make_edges_df,
    disjoint_random_graphs,
    make_simple_network,
)
from tests.test_search_plans import SKEWED_EDGES, exact_flows
from tests.traffic import shuffled
from tieflow.operators import paths
from tieflow.operators.betweenness import edge_betweenness_from_roots
from tieflow.operators.block_tree import BlockTree
from tieflow.operators.chains import Chains
from tieflow.operators.network import Network
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import seed_waves
from tieflow.operators.shortcuts import Shortcut, search_waves
from tieflow.plans import checkpoints, limits

# From 50, the chain to 54 is as long as a path through junction vertices, while the chain to 59 is longer than one.
CYCLIC_EDGES = [
    *chain(50, 51, 52, 53, 54),
    *chain(50, 55, 56, 57, 54),
    (55, 58),
    (56, 59),
    (57, 60),
    (52, 53),
    (59, 61),
]
CYCLIC_EDGES += [
    *chain(50, *range(62, 70), 59),
    *chain(*range(70, 78), 70),
    *EDGE_CASE_ROWS,
    *disjoint_random_graphs(4, 14, 14),
]


@pytest.fixture
def steps(monkeypatch):
    """Return a mock that is called once per checkpoint."""
    monkeypatch.setattr(
        checkpoints,
        "Observation",
        observation_spy := Mock(wraps=checkpoints.Observation),
    )
    return observation_spy


def test_chain_listing_includes_loops_and_excludes_isolated_cycles(spark, any_scale):
    rows = [
        *chain(1, 10, 11, 12, 2),
        *chain(1, 13, 2),
        (1, 2),
        *chain(2, 21, 20, 2),
        *chain(30, 31, 32, 30),
        (1, 40),
    ]
    assert_same_rows(
        Chains.of(make_simple_network(spark, rows)).listed(),
        [(10, 1, 2, 4), (13, 1, 2, 2), (20, 2, 2, 3)],
    )


def test_block_entry_is_vertex_closest_to_root(spark):
    network = make_simple_network(spark, [*SEVEN_VERTEX_EDGES, (20, 21)])
    (seeds,) = seed_waves(network, [1, 4, 6, 21])
    entries_df = seeds.with_root(BlockTree(network).entries(seeds)).select(
        "root", "block_src", "via"
    )
    expected = {
        1: {1: 1, 2: 2, 4: 4},
        4: {1: 2, 2: 4, 4: 4},
        6: {1: 2, 2: 4, 4: 6},
        21: {20: 21},
    }
    assert_same_rows(
        entries_df,
        [
            (root, *entry)
            for root, entry_by_block in expected.items()
            for entry in entry_by_block.items()
        ],
    )


@pytest.mark.parametrize("shortcut", Shortcut)
def test_shortcut_path_counts_credits_and_flows_match_reference(
    spark, any_scale, shortcut
):
    graph = Graph(CYCLIC_EDGES, parallel=True)
    network = Network.multigraph(make_edges_df(spark, CYCLIC_EDGES))
    roots = [50, 52, 58, 61, 70, 1, 20, 30, 101, 202, 303, *range(402, 411), None]
    (search,) = search_waves(network, roots, SearchDetail.CREDITS, shortcut)
    expected = [
        (*row, graph.traffic(row[0], row[1], row[1])) for row in graph.reach(roots)
    ]
    assert_same_rows(
        search.seeds.with_root(search.pairs()).select(
            "root", "id", "dist", "paths", "credit"
        ),
        expected,
    )

    links = [tuple(link) for link in network.links.collect()]
    expected = [
        (root, *arc, float(flow))
        for root in roots
        for arc, flow in exact_flows(links, root)[2].items()
    ]
    assert_same_rows(
        search.seeds.with_root(search.dag()).select("root", "parent", "child", "flow"),
        expected,
    )


@pytest.mark.parametrize("shortcut", Shortcut)
def test_shortcut_handles_multiple_waves_and_empty_roots(spark, set_limits, shortcut):
    set_limits({limits.WAVE_WORK: 1})
    rows = [*SEVEN_VERTEX_EDGES, *chain(7, *range(10, 22))]
    network = make_simple_network(spark, rows)
    assert_same_rows(
        paths.shortest_path_counts(network, None, shortcut), Graph(rows).reach()
    )
    assert paths.hop_distances(network, [], shortcut).isEmpty()


def test_long_chain_search_uses_few_checkpoints(spark, steps):
    result_df = paths.shortest_path_counts(
        make_simple_network(spark, chain(*range(10_001))), [7]
    )
    assert_same_rows(
        result_df, [(7, vertex, abs(vertex - 7), 1) for vertex in range(10_001)]
    )
    assert steps.call_count < 50


def test_long_cycle_betweenness_uses_few_checkpoints(spark, steps):
    scores_df = edge_betweenness_from_roots(
        make_simple_network(spark, chain(*range(10_000), 0)), [0]
    )
    flows = {(vertex, vertex + 1): abs(4_999.5 - vertex) for vertex in range(9_999)} | {
        (0, 9_999): 4_999.5
    }
    assert_same_rows(scores_df, [(*edge, flow / 2) for edge, flow in flows.items()])
    assert steps.call_count < 60


def test_join_search_computes_credits_for_long_diamond_chain(spark, set_limits, steps):
    set_limits({limits.DEEP_LEVELS: 2})
    result_df = paths.vertex_credits(
        make_simple_network(spark, diamond_chain(1_100)), [0]
    )
    path_counts = [
        2.0 ** (vertex // 3) if vertex < 3 * 1_024 else np.inf
        for vertex in range(3_301)
    ]
    credits = [
        1 + (3_298 - vertex // 3 * 3) / 2 if vertex % 3 else 3_301 - vertex
        for vertex in range(3_301)
    ]
    assert_same_rows(
        result_df,
        [
            (0, v, v // 3 * 2 + (v % 3 > 0), path_counts[v], credits[v])
            for v in range(3_301)
        ],
    )
    assert steps.call_count < 100


def test_deep_search_falls_back_to_level_search_when_no_shortcut_applies(
    spark, set_limits, monkeypatch
):
    set_limits({limits.DEEP_LEVELS: 2})
    monkeypatch.delattr(Chains, "reach")
    monkeypatch.delattr(BlockTree, "reach")
    ladder_edges = [
        *chain(*range(7)),
        *chain(*range(10, 17)),
        *((vertex, vertex + 10) for vertex in range(7)),
    ]
    assert_same_rows(
        paths.shortest_path_counts(make_simple_network(spark, ladder_edges), [0]),
        Graph(ladder_edges).reach([0]),
    )


def test_chain_contraction_falls_back_to_scaled_path_counts_on_overflow(
    spark, set_limits
):
    set_limits({limits.DEEP_LEVELS: 1})
    result_df = paths.vertex_credits(
        Network(make_edges_df(spark, SKEWED_EDGES, "copies BIGINT")), [0]
    ).select("id", "credit")
    assert_same_rows(
        result_df,
        [
            (vertex, float(credit))
            for vertex, credit in exact_flows(SKEWED_EDGES, 0)[1].items()
        ],
    )


@pytest.mark.parametrize("shortcut", Shortcut)
def test_unscaled_path_count_overflow_raises(spark, shortcut):
    network = Network(
        make_edges_df(
            spark, [(a, b, 2**62) for a, b in chain(*range(18))], "copies BIGINT"
        )
    )
    with pytest.raises(OverflowError):
        paths.shortest_path_counts(network, [0], shortcut)


def test_batching_roots_limits_shuffled_rows_in_chain_search(spark, set_limits):
    set_limits({limits.SCRATCH_BYTES: 5_000})
    rows = [*((0, leaf) for leaf in range(1, 300)), *chain(0, 300, 301, 302, 0)]
    network = make_simple_network(spark, rows)
    shuffled_row_counts = []
    for roots in ([1], range(1, 9)):
        with shuffled(spark) as shuffle_metrics:
            actual = (
                paths.edge_credits(network, roots, Shortcut.CHAINS)
                .drop("copies")
                .collect()
            )
        shuffled_row_counts.append(shuffle_metrics["rows"])
    links = [(a, b, 1) for a, b in rows]
    assert_same_rows(
        actual,
        [
            (r, *arc, float(flow))
            for r in roots
            for arc, flow in exact_flows(links, r)[2].items()
        ],
    )
    assert shuffled_row_counts[1] < 2 * shuffled_row_counts[0]


def test_chain_contraction_groups_equidistant_roots_into_one_row(spark):
    network = make_simple_network(
        spark, [*((0, leaf) for leaf in range(1, 9)), *chain(0, 20, 21, 22)]
    )
    (search,) = search_waves(network, range(1, 9), SearchDetail.PATHS, Shortcut.CHAINS)
    chain_arrivals_df = (
        search.arrivals().where("id >= 20").select("id", "dist", "roots")
    )
    assert_same_rows(chain_arrivals_df, [(20, 2, 8), (21, 3, 8), (22, 4, 8)])
