"""Test exact edge betweenness centrality."""

from datetime import UTC, date, datetime

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    make_edges_df,
    random_graph,
    make_simple_network,
)
from tieflow.operators.betweenness import (
    betweenness_history,
    edge_betweenness,
    edge_betweenness_from_roots,
    edge_betweenness_per_graph,
    edge_betweenness_per_row,
)
from tieflow.operators.network import Network
from tieflow.plans import limits

KNOWN_SCORE_CASES = {
    "edge": ([(1, 2)], [1]),
    "path": ([(-1, 0), (0, 1), (1, 2)], [3, 4, 3]),
    "triangle": ([(1, 2), (1, 3), (2, 3)], [1, 1, 1]),
    "diamond": ([(1, 2), (1, 3), (2, 4), (3, 4)], [2, 2, 2, 2]),
    "star": ([(1, 2), (1, 3), (1, 4), (1, 5)], [4, 4, 4, 4]),
    "uneven": (
        [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 6), (5, 6)],
        [8 / 3, 4, 4, 11 / 3, 4, 4, 8 / 3],
    ),
    "seven": (SEVEN_VERTEX_EDGES, [5, 1, 5, 12, 4.5, 4, 4.5, 1.5, 1.5]),
    "split": ([(1, 2), (2, 3), (10, 11)], [2, 2, 1]),
    "loops": ([(1, 1), (1, 2), (3, 3)], [0, 1, 0]),
    "repeats": ([(1, 2), (1, 2), (2, 3), (2, 3)], [1, 1, 1, 1]),
}


def append_scores(rows, scores):
    return [(*row, score) for row, score in zip(rows, scores, strict=True)]


def test_graphs_with_shared_vertex_ids_are_scored_independently(spark):
    rows = [
        (*edge, name)
        for name, (edges, _) in KNOWN_SCORE_CASES.items()
        for edge in edges
    ]
    expected = [
        (name, *row)
        for name, graph in KNOWN_SCORE_CASES.items()
        for row in append_scores(*graph)
    ]
    assert_same_rows(
        edge_betweenness_per_graph(make_edges_df(spark, rows, "name STRING"), ["name"]),
        expected,
    )


def test_each_row_is_scored_as_a_separate_edge(spark, any_scale):
    rows = [tuple(sorted(row)) for row in EDGE_CASE_ROWS if None not in row]
    expected = append_scores(
        rows, brute_force.compute_edge_scores([(*row, 1) for row in rows])
    )
    assert_same_rows(
        edge_betweenness_per_row(make_edges_df(spark, EDGE_CASE_ROWS)), expected
    )


@pytest.mark.parametrize(
    "values",
    [{limits.TASK_WORK: 500}, {limits.COMPONENT_EDGES: 1, limits.WAVE_WORK: 1}],
    ids=["slices", "waves"],
)
def test_scores_summed_across_root_batches_match_brute_force(spark, set_limits, values):
    set_limits(values)
    rows = random_graph(1, vertices=22, edges=110)
    expected = [
        (*edge, score) for edge, score in Graph(rows, parallel=True).scores.items()
    ]
    assert_same_rows(
        edge_betweenness(Network.multigraph(make_edges_df(spark, rows))), expected
    )


def test_scores_from_root_subset_are_not_rescaled(spark):
    network = make_simple_network(spark, [*SEVEN_VERTEX_EDGES, (8, 9)])
    scores_df = edge_betweenness_from_roots(network, [1, 2, 3, 4, 5, 5, None, 99])
    assert_same_rows(
        scores_df,
        append_scores(
            [*SEVEN_VERTEX_EDGES, (8, 9)],
            [4, 1, 4, 9, 17 / 4, 2, 9 / 4, 3 / 4, 1 / 4, 0],
        ),
    )


def test_scores_skewed_graph_with_high_degree_hub(spark):
    num_spokes = 30_000
    edges_df = spark.range(1, num_spokes + 1).selectExpr(
        "stack(3, 0L, id, id, -id, -id, -1000000 - id) AS (src, dst)"
    )
    scores_df = edge_betweenness_from_roots(Network.simple(edges_df), [0])
    assert_same_rows(
        scores_df.groupBy("betweenness").count(),
        [(1.5, num_spokes), (1, num_spokes), (0.5, num_spokes)],
    )


def test_max_hops_excludes_distant_pairs(spark, any_scale):
    edges = Graph(EDGE_CASE_ROWS).edges
    expected = append_scores(
        edges,
        brute_force.compute_edge_scores([(*edge, 1) for edge in edges], max_hops=2),
    )
    assert_same_rows(
        edge_betweenness(make_simple_network(spark, EDGE_CASE_ROWS), max_hops=2),
        expected,
    )


def test_directed_paths_follow_edge_direction(spark, any_scale):
    edges = sorted(
        {row for row in EDGE_CASE_ROWS if None not in row and row[0] != row[1]}
    )
    expected = append_scores(
        edges,
        brute_force.compute_edge_scores([(*edge, 1) for edge in edges], directed=True),
    )
    assert_same_rows(
        edge_betweenness(Network.directed(make_edges_df(spark, EDGE_CASE_ROWS))),
        expected,
    )


def test_equal_cost_paths_are_counted_regardless_of_hop_count(spark, any_scale):
    rows = [
        (1, 2, None),
        (2, 3, 0),
        (3, 1, 2),
        (1, 3, 7),
        (1, 3, -1),
        (3, 4, 2),
        (2, 4, 3),
        (1, 4, 365),
        (5, 5, 1),
    ]
    edges = [(1, 2, 1), (2, 3, 1), (1, 3, 2), (3, 4, 2), (2, 4, 3), (1, 4, 365)]
    network = Network.weighted(make_edges_df(spark, rows, "days INT"), "days")
    assert_same_rows(
        edge_betweenness(network),
        append_scores(edges, brute_force.compute_edge_scores(edges)),
    )


def test_history_has_one_snapshot_per_utc_quarter_with_data(spark):
    q1, q3, q4 = (date(2024, month, 1) for month in (1, 7, 10))
    rows = [
        (1, 2, datetime(2024, 3, 31, 23, 59, tzinfo=UTC)),
        (3, 2, datetime(2024, 7, 1, tzinfo=UTC)),
        (2, 1, datetime(2024, 10, 1, tzinfo=UTC)),
        (5, 5, datetime(2024, 5, 1, tzinfo=UTC)),
        (3, 4, None),
    ]
    older_edge_rows = [(q1, 1, 2, 1, None), (q3, 1, 2, 2, 1), (q4, 1, 2, 2, 2)]
    newer_edge_rows = [(q3, 2, 3, 2, None), (q4, 2, 3, 2, 2)]
    history_df = betweenness_history(
        make_edges_df(spark, rows, "made TIMESTAMP"), "made", "quarter"
    )
    assert_same_rows(history_df, older_edge_rows + newer_edge_rows)
