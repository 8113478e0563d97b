"""Test splitting graphs into blocks (biconnected components) at cut vertices and scoring each block separately."""

from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    make_edges_df,
    disjoint_random_graphs,
    make_simple_network,
)
from tieflow.operators import block_scores
from tieflow.operators.betweenness import edge_betweenness
from tieflow.operators.block_scores import score_blocks, score_deltas_from_removals
from tieflow.operators.blocks import Blocks, split_into_blocks
from tieflow.operators.network import Network
from tieflow.plans import checkpoints, limits
from tieflow.plans.checkpoints import checkpoint
from tieflow.queries import layouts
from tieflow.queries import sql_parts as sql
from tieflow.tasks import blocks as in_task
from tieflow.tasks.sweep import PackedGraphs

MIXED_EDGES = EDGE_CASE_ROWS + disjoint_random_graphs(8, vertices=10, edges=9)


def exact_scores(rows):
    return [(*edge, score) for edge, score in Graph(rows, parallel=True).scores.items()]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), max_size=13))
def test_weighted_block_scores_match_brute_force(rows):
    full_graph = Graph([(0, 1), *rows])
    graph = full_graph.keeping(vertices=full_graph.components[0])
    src, dst = np.array(graph.edges).T
    zeros = np.zeros_like(src)
    blocks = in_task.find_blocks(
        PackedGraphs(zeros, src, dst, zeros == 0), np.array([0]), zeros == 0
    )
    block_keys = (blocks["block_src"], blocks["block_dst"])
    sizes = blocks["block_edges"]
    vertices = set(zip(*block_keys, src, sizes, blocks["src_weight"], strict=True))
    vertices |= set(zip(*block_keys, dst, sizes, blocks["dst_weight"], strict=True))
    assert vertices == set(brute_force.block_vertices(graph))

    edges = {
        "group": 9 * blocks["block_src"] + blocks["block_dst"],
        "src": src,
        "dst": dst,
        "copies": zeros + 1,
    }
    (flows,) = in_task.loads(edges | blocks | {"slices": zeros + 1, "slice": zeros})
    assert flows["flow"].to_numpy() / 2 == pytest.approx(
        brute_force.compute_edge_scores([(*edge, 1) for edge in graph.edges])
    )


def test_two_clusters_joined_by_bridge_form_three_blocks(spark):
    blocks = split_into_blocks(
        make_simple_network(spark, [*SEVEN_VERTEX_EDGES, (9, 9)])
    )
    weights_by_block = {
        (1, 2, 3): {1: 1, 2: 5, 3: 1},
        (2, 4, 1): {2: 3, 4: 4},
        (4, 5, 5): {4: 4, 5: 1, 6: 1, 7: 1},
    }
    expected = [
        (a, b, vertex, size, w)
        for (a, b, size), weights in weights_by_block.items()
        for vertex, w in weights.items()
    ]
    assert_same_rows(blocks.vertices(), expected)
    assert_same_rows(
        blocks.summary(),
        [(1, 2, 3, 3, 1, 11), (2, 4, 1, 2, 2, 12), (4, 5, 5, 4, 1, 15)],
    )


def test_blocks_and_scores_match_brute_force_on_edge_cases_and_random_graphs(
    spark, any_scale
):
    blocks = Blocks(
        checkpoint(
            split_into_blocks(
                Network.multigraph(make_edges_df(spark, MIXED_EDGES))
            ).links
        ).df
    )
    assert_same_rows(blocks.vertices(), brute_force.block_vertices(Graph(MIXED_EDGES)))
    assert_same_rows(score_blocks(blocks).df, exact_scores(MIXED_EDGES))


def test_tree_is_scored_without_shortest_path_search(spark, monkeypatch):
    monkeypatch.delattr(block_scores, "map_whole_groups")
    monkeypatch.delattr(block_scores, "flows_by_joins")
    num_vertices = 2**15 - 1
    scores_df = edge_betweenness(
        Network.simple(
            spark.range(2, num_vertices + 1).selectExpr("id DIV 2 AS src", "id AS dst")
        )
    )
    subtree_sizes = {depth: 2 ** (15 - depth) - 1 for depth in range(1, 15)}
    expected = [
        (size * (num_vertices - size), 2**depth)
        for depth, size in subtree_sizes.items()
    ]
    assert_same_rows(scores_df.groupBy("betweenness").count(), expected)


def test_deep_oversized_component_splits_in_far_fewer_steps_than_its_depth(
    spark, set_limits, monkeypatch
):
    triangles_df = spark.range(0, 1_000, 2).selectExpr(
        "stack(3, id, id + 1, id, id + 2, id + 1, id + 2) AS (src, dst)"
    )
    network = Network.simple(
        triangles_df.union(
            make_edges_df(spark, [(-a, -b) for a, b in SEVEN_VERTEX_EDGES])
        )
    )
    expected = collect_rows(split_into_blocks(network).links)
    set_limits({limits.COMPONENT_EDGES: 4, limits.DEEP_LEVELS: 2})
    monkeypatch.setattr(
        checkpoints,
        "Observation",
        observation_spy := Mock(wraps=checkpoints.Observation),
    )
    assert_same_rows(split_into_blocks(network).links, expected)
    assert observation_spy.call_count < 100


def test_work_scales_with_block_size_not_component_size(spark, monkeypatch):
    monkeypatch.setattr(
        block_scores,
        "work_per_task",
        work_per_task_spy := Mock(wraps=block_scores.work_per_task),
    )
    num_triangles = 5_000
    edges_df = spark.range(1, num_triangles + 1).selectExpr(
        "stack(3, 0L, id, 0L, -id, -id, id) AS (src, dst)"
    )
    scores_df = edge_betweenness(Network.simple(edges_df))
    assert_same_rows(
        scores_df.groupBy("betweenness").count(),
        [(1, num_triangles), (2 * num_triangles - 1, 2 * num_triangles)],
    )
    assert work_per_task_spy.call_args.args[1] == num_triangles * 3 * 3


@pytest.mark.parametrize(
    "values",
    [{limits.TASK_WORK: 200}, {limits.COMPONENT_EDGES: 4}],
    ids=["slices", "joins"],
)
def test_edge_removal_changes_scores_only_in_affected_blocks(spark, set_limits, values):
    links_df = split_into_blocks(make_simple_network(spark, MIXED_EDGES)).links.where(
        "block_edges > 1"
    )
    flagged_df = checkpoint(
        links_df.withColumn("is_gone", F.expr("src = block_src AND dst = block_dst"))
    ).df
    set_limits(values)
    deltas = {
        (src, dst): delta
        for src, dst, delta in score_deltas_from_removals(Blocks(flagged_df)).collect()
    }
    before = Graph(MIXED_EDGES)
    after = Graph(
        set(before.edges)
        - {(row.src, row.dst) for row in flagged_df.where("is_gone").collect()}
    )
    updated_scores = {
        edge: score + deltas.get(edge, 0) for edge, score in before.scores.items()
    }
    assert updated_scores == pytest.approx(
        dict.fromkeys(before.edges, 0) | after.scores
    )


def test_friendships_dataset_blocks_match_reference_sql(spark, data_dir):
    query = sql.build_query(
        sql.graph("friendships"),
        sql.COMPONENTS,
        sql.BLOCK_VERTICES,
        "FROM block_vertices",
    )
    assert_matches_sql(layouts.split_into_blocks(spark, data_dir), query, data_dir)
