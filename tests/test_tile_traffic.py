"""Tests that tiled graphs limit shuffle volume and repeated scans without changing results."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.graphs import chain, clique, make_edges_df, make_simple_network
from tests.test_tiles import (
    PARALLEL,
    ROOTS,
    ROWS,
    SIMPLE,
    reference_credits,
    reference_scores,
)
from tests.traffic import shuffled
from tieflow.jobs.stored_network import store_network
from tieflow.operators import betweenness, bottlenecks, groups, messages, paths
from tieflow.operators.network import Network
from tieflow.operators.property_graph import PropertyGraph
from tieflow.plans import limits
from tieflow.plans.checkpoints import Checkpoint


@pytest.fixture(autouse=True)
def small_tiles(set_limits):
    """Lower the tile size so that the test graph is processed as a large graph."""
    set_limits({limits.TILE_EDGES: 1_500})


def test_group_pair_flow_shuffles_edges_to_tiles_in_batches(spark):
    network = make_simple_network(spark, ROWS)
    scores = reference_scores(SIMPLE, ROOTS)
    vertex_groups_df = spark.range(200, 260).select("id", F.lit("a").alias("name"))
    expected = {}
    for edge, score in scores.items():
        group_pair = tuple(
            sorted("a" if 200 <= vertex < 260 else "b" for vertex in edge)
        )
        edge_count, total_score = expected.get(group_pair, (0, 0.0))
        expected[group_pair] = edge_count + 1, total_score + score
    with shuffled(spark) as shuffle_metrics:
        flow_df = groups.group_pair_flow(
            betweenness.edge_betweenness_from_roots(network, ROOTS),
            vertex_groups_df,
            "b",
        )
        assert_same_rows(
            flow_df, [(*group_pair, *totals) for group_pair, totals in expected.items()]
        )
    assert shuffle_metrics["rows"] < len(SIMPLE.edges) / 4


def test_stored_network_betweenness_avoids_shuffling_one_row_per_edge(spark, tmp_path):
    stored = store_network(make_simple_network(spark, ROWS), str(tmp_path / "network"))
    expected = [
        (*edge, score) for edge, score in reference_scores(SIMPLE, ROOTS).items()
    ]
    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            betweenness.edge_betweenness_from_roots(stored, ROOTS), expected
        )
    assert shuffle_metrics["rows"] < len(SIMPLE.edges) / 4


def scored_rows(roots):
    scores = reference_scores(PARALLEL, roots)
    edges = (tuple(sorted(row[:2])) for row in ROWS if None not in row[:2])
    return [(*edge, scores.get(edge, 0.0)) for edge in edges]


def test_edges_without_attributes_are_scored_without_join(spark, set_limits):
    set_limits({limits.BROADCAST_BYTES: 1_500})
    edges_df = make_edges_df(spark, ROWS).select("src", "dst")
    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            betweenness.edge_betweenness_per_row(edges_df, ROOTS), scored_rows(ROOTS)
        )
    assert shuffle_metrics["rows"] < 1.25 * len(ROWS)


@pytest.mark.parametrize(
    ("roots", "hot_rows"),
    [([], 1_000), (ROOTS, 2), (range(200, 218), 1_000)],
    ids=["no_root", "hot_pair", "batches"],
)
def test_scoring_edges_without_attributes_preserves_duplicates_and_self_loops(
    spark, set_limits, roots, hot_rows
):
    set_limits({limits.HOT_KEY_ROWS: hot_rows})
    edges_df = make_edges_df(spark, ROWS).select("dst", "src")
    assert_same_rows(
        betweenness.edge_betweenness_per_row(edges_df, roots), scored_rows(roots)
    )


def test_edge_credits_avoid_computing_all_vertex_degrees(spark):
    rows = [(hub, leaf) for hub in (1, 2) for leaf in range(10, 4_010)]
    network = Network.multigraph(make_edges_df(spark, rows))
    expected = [(1, *arc, 1, flow) for arc, flow in star_flows(range(10, 4_010))]
    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            paths.edge_credits(network, spark.createDataFrame([(1,)], "root BIGINT")),
            expected,
        )
    assert shuffle_metrics["rows"] < 2_000


def star_flows(leaves):
    """Return the expected (arc, flow) pairs for a search from hub 1, which shares all its leaves with hub 2."""
    path_fraction = 1 / len(leaves)
    return [
        arc_flow
        for leaf in leaves
        for arc_flow in (((1, leaf), 1 + path_fraction), ((leaf, 2), path_fraction))
    ]


def test_propagation_round_with_few_active_vertices_scans_edges_once(spark, set_limits):
    set_limits({limits.BROADCAST_BYTES: 1_500, limits.TILE_EDGES: 10_000})
    rows = chain(*range(200))
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    def count_edge_scans(rounds):
        initial_count = scanned_rows.value
        edges_df = (
            make_edges_df(spark, rows)
            .select("src", "dst")
            .mapInArrow(count_scanned_rows, "src BIGINT, dst BIGINT")
        )
        graph = PropertyGraph(
            spark.range(200).selectExpr("id", "id = 0 AS knows"), edges_df
        )
        rules = {
            "merge": F.max("message"),
            "update": {"knows": F.expr("knows OR message")},
            "max_rounds": rounds,
        }
        result = messages.propagate(
            graph,
            F.lit(False),
            to_dst=F.expr("IF(src_knows > dst_knows, true, NULL)"),
            **rules,
        )
        assert_same_rows(
            result.vertices, [(vertex, vertex <= rounds) for vertex in range(200)]
        )
        return (scanned_rows.value - initial_count) / len(rows)

    assert count_edge_scans(4) - count_edge_scans(2) == 2


def test_vertex_credits_avoid_shuffling_one_row_per_edge(spark):
    network = Network.multigraph(make_edges_df(spark, ROWS))
    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            paths.vertex_credits(network, ROOTS), reference_credits(PARALLEL, ROOTS)
        )
    assert shuffle_metrics["rows"] < len(PARALLEL.edges) / 4


def test_cut_rounds_does_not_broadcast_removed_edges_for_large_graph(
    spark, set_limits, monkeypatch
):
    set_limits({limits.TASK_ROWS: 12})
    rows = [*clique(1, 2, 3, 4, 5), *chain(*range(5, 12))]
    original_hinted = Checkpoint.hinted
    broadcast_columns = set()

    def record_broadcast_columns(checkpoint):
        broadcast_columns.update(checkpoint.df.columns if checkpoint.is_small else ())
        return original_hinted(checkpoint)

    monkeypatch.setattr(Checkpoint, "hinted", record_broadcast_columns)
    cuts_df = bottlenecks.cut_rounds(make_simple_network(spark, rows), 2)
    assert_same_rows(
        cuts_df, brute_force.girvan_newman_rounds(brute_force.Graph(rows), 2)
    )
    assert "round_no" not in broadcast_columns
