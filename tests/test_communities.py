"""Test divisive and overlapping community detection."""

from collections import defaultdict
from itertools import product

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import EDGE_CASE_ROWS, clique, random_graph, make_simple_network
from tieflow.operators import division
from tieflow.operators.division import divisive_communities
from tieflow.operators.overlapping import overlapping_communities
from tieflow.plans import limits


def test_divisive_communities_match_brute_force_on_random_graphs(spark):
    rows = [
        (100 * seed + a, 100 * seed + b)
        for seed in range(1, 80)
        for a, b in random_graph(seed, 14, 8 + seed % 25)
    ]
    rows += EDGE_CASE_ROWS
    communities_df = divisive_communities(make_simple_network(spark, rows))
    assert_same_rows(communities_df, brute_force.divisive_communities(Graph(rows)))


def test_division_handles_components_exceeding_task_limit(spark, set_limits):
    set_limits({limits.TASK_WORK: 60})
    rows = [
        (100 * seed + a, 100 * seed + b)
        for seed in range(1, 12)
        for a, b in random_graph(seed, 16, 17)
    ]
    communities_df = divisive_communities(make_simple_network(spark, rows))
    assert_same_rows(communities_df, brute_force.divisive_communities(Graph(rows)))


def test_division_resumes_after_task_exhausts_work_budget(
    spark, set_limits, monkeypatch
):
    set_limits({limits.TASK_WORK: 500})
    monkeypatch.setattr(division, "_SCORINGS_PER_TASK", 2)
    rows = [
        (100 * seed + a, 100 * seed + b)
        for seed in range(1, 60)
        for a, b in random_graph(seed, 14, 8 + seed % 25)
    ]
    network = make_simple_network(spark, rows)
    assert len(division._compute_generations(network)) >= 3
    assert_same_rows(
        divisive_communities(network), brute_force.divisive_communities(Graph(rows))
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*clique(*range(8)), *clique(0, *range(11, 18)), (1, 11)],
        [*clique(*range(8)), *clique(0, *range(11, 18)), (5, 14)],
        [*product((0, 1, 2), (3, 4, 5)), *product((0, 11, 12), (13, 14, 15))],
    ],
    ids=[
        "cliques_linked_at_their_smallest",
        "cliques_linked_elsewhere",
        "bipartite_blocks",
    ],
)
def test_vertex_connecting_two_clusters_belongs_to_both_communities(spark, rows):
    members_by_community = defaultdict(set)
    for vertex, community in collect_rows(
        overlapping_communities(make_simple_network(spark, rows)), "id", "community"
    ):
        members_by_community[community].add(vertex)
    ids = Graph(rows).ids
    assert sorted(members_by_community.values(), key=max) == [
        {v for v in ids if v < 10},
        {0, *(v for v in ids if v > 10)},
    ]


def test_shared_vertex_is_split_and_bridge_is_removed(spark):
    circles = [{1, 2, 3, 4, 5}, {5, 6, 7, 8, 9}, {10, 11, 12, 13, 14}]
    rows = [
        *(edge for circle in circles for edge in clique(*circle)),
        (9, 10),
        (10, 9),
        (20, 20),
        (None, 1),
    ]
    memberships = collect_rows(
        overlapping_communities(make_simple_network(spark, rows))
    )
    members_by_community = defaultdict(set)
    for vertex, component, community, share, count in memberships:
        members_by_community[community].add(vertex)
        assert (component, share, count) == {5: (1, 0.5, 2), 20: (20, 1, 1)}.get(
            vertex, (1, 1, 1)
        )
    assert sorted(members_by_community.values(), key=min) == [*circles, {20}]
