"""Tests for twin classes against a brute-force pairwise check, and for scoring with one search per class."""

from collections import Counter
from unittest.mock import Mock

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    chain,
    clique,
    make_edges_df,
    disjoint_random_graphs,
    make_simple_network,
)
from tieflow.operators import block_scores
from tieflow.operators.block_scores import score_blocks
from tieflow.operators.blocks import split_into_blocks
from tieflow.operators.network import Network
from tieflow.operators.twins import Twins, twin_classes
from tieflow.plans import limits

BIPARTITE_EDGES = [(hub, spoke) for hub in (50, 51) for spoke in range(52, 72)]

# Vertex 52 has a leaf and vertex 53 has a parallel edge, so neither is a twin of the other spokes.
MIXED_EDGES = [
    *EDGE_CASE_ROWS,
    *BIPARTITE_EDGES,
    (52, 80),
    (50, 53),
    *clique(51, 90, 91, 92),
    *disjoint_random_graphs(12, vertices=6, edges=5),
]


def brute_force_twin_classes(rows):
    edges = [frozenset(row) for row in rows if None not in row and row[0] != row[1]]
    ids = sorted(set().union(*edges))
    edge_counts = Counter(edges)

    def are_twins(a, b):
        return all(
            edge_counts[frozenset((a, c))] == edge_counts[frozenset((b, c))]
            for c in ids
            if c not in (a, b)
        )

    return {a: [b for b in ids if are_twins(a, b)] for a in ids}


def test_twin_classes_match_brute_force(spark, any_scale):
    expected = [
        (vertex, twins[0], len(twins))
        for vertex, twins in brute_force_twin_classes(MIXED_EDGES).items()
    ]
    assert {(54, 54, 18), (53, 53, 1), (92, 90, 3)} <= set(expected)
    assert_same_rows(
        twin_classes(Network.multigraph(make_edges_df(spark, MIXED_EDGES))), expected
    )


def test_hash_collisions_do_not_produce_false_twins(spark, monkeypatch):
    monkeypatch.setattr(Twins, "_digest", lambda *_: "0L")
    actual = collect_rows(
        twin_classes(Network.multigraph(make_edges_df(spark, MIXED_EDGES)))
    )
    expected_classes = brute_force_twin_classes(MIXED_EDGES)
    leaders = {vertex: leader for vertex, leader, _ in actual}
    assert leaders.keys() == expected_classes.keys()
    assert all(
        leader in expected_classes[vertex] and leaders[leader] == leader
        for vertex, leader in leaders.items()
    )


def test_twin_classes_handles_empty_network_and_rejects_directed(spark):
    assert twin_classes(make_simple_network(spark, [(1, 1), (2, None)])).isEmpty()
    with pytest.raises(ValueError, match="undirected"):
        twin_classes(Network.directed(make_edges_df(spark, BIPARTITE_EDGES)))


@pytest.mark.parametrize(
    "settings", [{}, {limits.BROADCAST_BYTES: 200, limits.HOT_KEY_ROWS: 3}]
)
def test_one_search_per_class_gives_exact_scores(spark, set_limits, settings):
    blocks = split_into_blocks(Network.multigraph(make_edges_df(spark, MIXED_EDGES)))
    set_limits(settings | {limits.TWIN_EDGES: 5})
    expected = [
        (*edge, score)
        for edge, score in Graph(MIXED_EDGES, parallel=True).scores.items()
    ]
    assert_same_rows(score_blocks(blocks).df, expected)


def test_twins_require_matching_edge_weights(spark):
    rows = [
        (hub, spoke, 1 + (hub == 0 and spoke > 4))
        for hub in (0, 1)
        for spoke in range(2, 7)
    ]
    network = Network.weighted(make_edges_df(spark, rows, "cost INT"), "cost")
    assert dict(collect_rows(twin_classes(network), "id", "leader")) == {
        0: 0,
        1: 1,
        2: 2,
        3: 2,
        4: 2,
        5: 5,
        6: 5,
    }
    expected = [
        (*row[:2], float(score))
        for row, score in zip(rows, brute_force.compute_edge_scores(rows), strict=True)
    ]
    assert_same_rows(
        score_blocks(split_into_blocks(network), twin_edges=2).df, expected
    )


def test_oversized_block_is_searched_only_from_class_leaders(
    spark, set_limits, monkeypatch
):
    rows = BIPARTITE_EDGES + chain(52, 80, 81)
    blocks = split_into_blocks(make_simple_network(spark, rows))
    set_limits({limits.COMPONENT_EDGES: 4, limits.TWIN_EDGES: 4})
    monkeypatch.setattr(
        block_scores,
        "flows_by_joins",
        flows_spy := Mock(wraps=block_scores.flows_by_joins),
    )
    assert_same_rows(
        score_blocks(blocks).df,
        [(*edge, score) for edge, score in Graph(rows).scores.items()],
    )
    assert [call.args[1].count() for call in flows_spy.call_args_list] == [3]
