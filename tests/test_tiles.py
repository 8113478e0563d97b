"""Tests for the results and shuffle volume of iterative algorithms on a graph partitioned into tiles."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    HIGHEST,
    EDGE_CASE_ROWS,
    chain,
    clique,
    make_edges_df,
    random_graph,
    make_simple_network,
    table,
)
from tests.test_property_graph import spread_smallest
from tests.traffic import shuffled
from tieflow.jobs.root_deliveries import RootScores
from tieflow.jobs.stored_network import store_network
from tieflow.operators import (
    betweenness,
    blocks,
    cuts,
    groups,
    messages,
    paths,
    spreading,
)
from tieflow.operators.network import Network
from tieflow.operators.property_graph import build_graph
from tieflow.operators.shortcuts import Shortcut
from tieflow.plans import limits

# A dense core linked to a triangle by a chain, plus small components with duplicate edges, self-loops and extreme ids.
CORE_EDGES = [(a + 200, b + 200) for a, b in random_graph(0, vertices=120, edges=6_000)]
ROWS = [*CORE_EDGES, *chain(200, 400, 401), *clique(401, 402, 403), *EDGE_CASE_ROWS]
SIMPLE = Graph(ROWS)
PARALLEL = Graph(ROWS, parallel=True)
ROOTS = [1, 30, 200, 250, 400, HIGHEST]


@pytest.fixture
def in_tiles(spark, set_limits):
    """Return a context manager that forces large-graph plans and asserts shuffled rows per edge are below ``times``."""

    @contextmanager
    def assert_shuffle_limit(times):
        size_keys = (
            limits.BROADCAST_BYTES,
            limits.SCRATCH_BYTES,
            limits.TASK_ROWS,
            limits.COMPONENT_EDGES,
        )
        set_limits(dict.fromkeys((*size_keys, limits.TILE_EDGES), 1_500))
        with shuffled(spark) as metrics:
            yield
        assert metrics["rows"] / len(SIMPLE.edges) < times

    return assert_shuffle_limit


def reference_credits(graph, roots):
    return [(*row, graph.traffic(row[0], row[1], row[1])) for row in graph.reach(roots)]


def reference_flows(graph, root):
    """Map each directed edge on the root's shortest paths to its flow per parallel edge."""
    vertex_stats = {
        vertex: values for _, vertex, *values in reference_credits(graph, [root])
    }
    arcs = (
        arc
        for edge in graph.edges
        if edge[0] in vertex_stats
        for arc in (edge, edge[::-1])
    )
    return {
        (a, b): vertex_stats[a][1] * vertex_stats[b][2] / vertex_stats[b][1]
        for a, b in arcs
        if vertex_stats[a][0] < vertex_stats[b][0]
    }


def reference_scores(graph, roots):
    scores = dict.fromkeys(graph.edges, 0.0)
    for arc, flow in (
        item for root in roots for item in reference_flows(graph, root).items()
    ):
        scores[min(arc), max(arc)] += flow / 2
    return scores


def test_credits_by_block_avoid_reshuffling_largest_block(spark, in_tiles):
    network = make_simple_network(spark, ROWS)
    with in_tiles(times=12):
        assert_same_rows(
            paths.vertex_credits(network, ROOTS, Shortcut.BLOCKS),
            reference_credits(SIMPLE, ROOTS),
        )


def test_betweenness_from_roots_shuffles_edges_once(spark, in_tiles):
    network = make_simple_network(spark, ROWS)
    expected = [
        (*edge, score) for edge, score in reference_scores(SIMPLE, ROOTS).items()
    ]
    with in_tiles(times=1.5):
        assert_same_rows(
            betweenness.edge_betweenness_from_roots(network, ROOTS), expected
        )


def test_path_counts_near_double_overflow_fall_back_to_scaling(spark, set_limits):
    set_limits({limits.TILE_EDGES: 10})
    network = Network(
        make_edges_df(
            spark, [(a, b, 2**62) for a, b in chain(*range(15))], "copies BIGINT"
        )
    )
    assert_same_rows(
        paths.path_count_magnitudes(network, [0]),
        [(0, n, n, 1.0, 62 * n) for n in range(15)],
    )


def test_message_passing_shuffles_edges_once(spark, in_tiles):
    with in_tiles(times=2.5):
        actual = spread_smallest(spark, ROWS, direction="out", max_rounds=4)
        assert_same_rows(
            actual, brute_force.propagate_min_label(ROWS, "out", max_rounds=4)
        )


def test_skips_tiling_when_duplicate_edges_form_hot_key(spark, set_limits):
    set_limits({limits.TILE_EDGES: 10, limits.HOT_KEY_ROWS: 50})
    assert (
        build_graph(make_edges_df(spark, EDGE_CASE_ROWS + [(1, 2)] * 100)).tiles()
        is None
    )


@pytest.mark.parametrize(("lists", "times"), [(3, 2.5), (10, 10)])
def test_root_lists_share_score_aggregation_shuffle(
    spark, in_tiles, tmp_path, lists, times
):
    roots = [*ROOTS, 201, 202, 203, 204]
    root_counts = Counter(
        (min(arc), max(arc)) for root in roots for arc in reference_flows(SIMPLE, root)
    )
    expected = [
        (*edge, root_counts[edge], score)
        for edge, score in reference_scores(SIMPLE, roots).items()
        if score
    ]
    root_lists_df = table(
        spark,
        [(root, str(n % lists)) for n, root in enumerate(roots)],
        "root BIGINT, list_name STRING",
    )
    root_scores = RootScores(make_simple_network(spark, ROWS), str(tmp_path))
    with in_tiles(times):
        root_scores.merge(root_lists_df)
        assert_same_rows(root_scores.scores(), expected)
    assert root_scores.store.steps == lists


def test_block_decomposition_avoids_repeated_edge_joins(spark, in_tiles):
    network = make_simple_network(spark, ROWS)
    with in_tiles(times=8):
        assert_same_rows(
            blocks.split_into_blocks(network).vertices(),
            brute_force.block_vertices(SIMPLE),
        )


def test_group_pair_flow_counts_unreachable_edges(spark, in_tiles):
    network = make_simple_network(spark, ROWS)
    groups_df = table(spark, [(20, "a"), (21, "b")], "id BIGINT, name STRING")
    expected = [
        ("a", "b", 1, 0.0),
        (
            "c",
            "c",
            len(SIMPLE.edges) - 1,
            sum(reference_scores(SIMPLE, [200]).values()),
        ),
    ]
    with in_tiles(times=1.5):
        scores = betweenness.edge_betweenness_from_roots(network, [200])
        assert_same_rows(groups.group_pair_flow(scores, groups_df, "c"), expected)


def test_scoring_stored_network_shuffles_edges_once(spark, in_tiles, tmp_path):
    stored_network = store_network(
        make_simple_network(spark, ROWS), str(tmp_path / "network")
    )
    expected = [
        (*edge, score) for edge, score in reference_scores(SIMPLE, ROOTS).items()
    ]
    with in_tiles(times=1.5):
        assert_same_rows(
            betweenness.edge_betweenness_from_roots(stored_network, ROOTS), expected
        )


def test_tiled_search_traverses_chains_for_batched_roots(spark, in_tiles):
    network, roots = Network.multigraph(make_edges_df(spark, ROWS)), [
        *ROOTS[:4],
        HIGHEST,
        403,
        *range(201, 214),
    ]
    with in_tiles(times=2):
        assert_same_rows(
            paths.shortest_path_counts(network, roots, Shortcut.CHAINS),
            PARALLEL.reach(roots),
        )
    roots += range(214, 280)
    assert_same_rows(
        paths.hop_distances(network, roots, Shortcut.CHAINS),
        [row[:3] for row in PARALLEL.reach(roots)],
    )


def test_tiled_betweenness_is_split_across_parallel_edges(spark, in_tiles):
    scores = reference_scores(PARALLEL, ROOTS)
    pairs = [(min(row), max(row)) for row in ROWS if None not in row]
    with in_tiles(times=5.5):
        actual = betweenness.edge_betweenness_per_row(make_edges_df(spark, ROWS), ROOTS)
        assert_same_rows(actual, [(*pair, scores.get(pair, 0.0)) for pair in pairs])


def test_multi_batch_edge_credits_avoid_joins(spark, in_tiles):
    network = Network.multigraph(make_edges_df(spark, ROWS))
    roots = [*ROOTS, *range(201, 214)]
    flows = (
        (root, arc, flow)
        for root in roots
        for arc, flow in reference_flows(PARALLEL, root).items()
    )
    expected = [
        (root, *arc, PARALLEL.copies[min(arc), max(arc)], flow)
        for root, arc, flow in flows
    ]
    with in_tiles(times=1.5):
        assert_same_rows(paths.edge_credits(network, roots), expected)


def test_tiling_preserves_edge_attributes_and_nulls(spark, in_tiles):
    rows = [
        (*row, datetime(2020, 1, 1 + n % 28, tzinfo=UTC) if n % 50 else None)
        for n, row in enumerate(ROWS)
    ]

    def compute_earliest_arrivals():
        send_condition = "(src = 200 OR src_heard <= made) AND (dst_heard IS NULL OR made < dst_heard)"
        return messages.propagate(
            build_graph(make_edges_df(spark, rows, "made TIMESTAMP")),
            initial_message=F.expr("timestamp(NULL)"),
            to_dst=F.expr(f"IF({send_condition}, made, NULL)"),
            merge=F.min("message"),
            update={"heard": F.col("message")},
        ).vertices

    expected = collect_rows(compute_earliest_arrivals())
    # Duplicate edges are retained here, so a second edge shuffle alone would reach this limit.
    with in_tiles(times=2 * len(CORE_EDGES) / len(SIMPLE.edges)):
        assert_same_rows(compute_earliest_arrivals(), expected)


@pytest.mark.parametrize("is_directed", [True, False])
def test_pagerank_avoids_per_iteration_shuffles(spark, in_tiles, is_directed):
    adjacency = np.zeros((len(SIMPLE.ids),) * 2)
    scores = np.ones(len(SIMPLE.ids))
    for src, dst in (row for row in ROWS if None not in row and row[0] != row[1]):
        adjacency[SIMPLE.index[src], SIMPLE.index[dst]] = 1
    adjacency = adjacency if is_directed else np.maximum(adjacency, adjacency.T)
    for _ in range(10):
        dangling_share = scores[adjacency.sum(1) == 0].sum() / len(scores)
        scores = 0.15 + 0.85 * (
            scores / np.maximum(adjacency.sum(1), 1) @ adjacency + dangling_share
        )
    network = (Network.directed if is_directed else Network.simple)(
        make_edges_df(spark, ROWS)
    )
    with in_tiles(times=1.5):
        assert_same_rows(
            spreading.pagerank(network, rounds=10),
            zip(SIMPLE.ids, scores.tolist(), strict=True),
        )


def test_vertex_credits_shuffle_edges_once(spark, in_tiles):
    network = Network.multigraph(make_edges_df(spark, ROWS))
    with in_tiles(times=1.5):
        assert_same_rows(
            paths.vertex_credits(network, ROOTS), reference_credits(PARALLEL, ROOTS)
        )


def test_bridge_detection_avoids_repeated_edge_joins(spark, in_tiles):
    network = make_simple_network(spark, ROWS)
    with in_tiles(times=6):
        assert_same_rows(cuts.bridges(network), brute_force.bridges(SIMPLE))
