"""Tests for property graph attributes and message passing."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.graphs import EDGE_CASE_ROWS, make_edges_df, table
from tieflow.operators import messages
from tieflow.operators.edges import canonical_edges
from tieflow.operators.property_graph import PropertyGraph, build_graph
from tieflow.plans import joins, limits


@pytest.fixture
def graph(spark):
    vertices = table(
        spark, [(1, 10), (2, None), (3, 30), (4, 40)], "id BIGINT, age INT"
    )
    return PropertyGraph(
        vertices, make_edges_df(spark, [(1, 2), (1, 2), (3, 3), (9, 1)])
    )


def test_null_endpoint_does_not_create_self_loop(spark):
    assert_same_rows(
        canonical_edges(make_edges_df(spark, [(2, -1), (1, None), (None, 1)])),
        [(-1, 2)],
    )


def test_only_missing_profiles_get_defaults(graph):
    assert_same_rows(
        build_graph(graph.edges, graph.vertices, {"age": -1}).vertices,
        [
            (1, 10, True, True),
            (2, None, True, True),
            (3, 30, True, True),
            (4, 40, True, False),
            (9, -1, False, True),
        ],
    )


def test_triplets_keep_every_edge(graph, any_scale):
    age_gaps = graph.map_triplets(gap=F.expr("src_age - dst_age")).edges
    assert_same_rows(age_gaps, [(1, 2, None), (1, 2, None), (3, 3, 0), (9, 1, None)])


def test_null_update_overwrites_existing_value(spark, graph):
    updated = graph.update_vertices(
        table(spark, [(1, None), (2, 20), (8, 80)], "id BIGINT, age INT")
    )
    assert_same_rows(updated.vertices, [(1, None), (2, 20), (3, 30), (4, 40)])


def test_attributes_cannot_change_the_topology(graph):
    with pytest.raises(ValueError, match="dst"):
        graph.map_edges(dst=F.lit(0))


def test_messages_keep_duplicates_and_drop_nulls(graph):
    received = messages.collect_neighbors(
        graph.triplets(), to_src=F.col("dst_age"), to_dst=F.col("src_age")
    )
    assert_same_rows(received, [(2, [10, 10]), (3, [30, 30]), (9, [10])])
    assert_same_rows(
        messages.aggregate_neighbors(graph, F.sum("message"), to_dst=F.col("src_age")),
        [(2, 20), (3, 30)],
    )


def test_active_edges_defaults_to_either_endpoint(spark, graph):
    active = table(spark, [(2,), (2,), (3,), (None,)], "id BIGINT")
    assert_same_rows(
        messages.active_edges(graph.edges, active),
        [("either", 1, 2), ("either", 1, 2), ("either", 3, 3)],
    )


def spread_smallest(spark, rows, **options):
    return messages.propagate(
        build_graph(make_edges_df(spark, rows)),
        initial_message=F.col("id"),
        to_src=F.expr("IF(dst_label < src_label, dst_label, NULL)"),
        to_dst=F.expr("IF(src_label < dst_label, src_label, NULL)"),
        merge=F.min("message"),
        update={"label": F.col("message"), "last_round": F.col("round_no")},
        **options,
    ).vertices


def test_propagation_runs_until_convergence_by_default(spark, any_scale):
    assert_same_rows(
        spread_smallest(spark, EDGE_CASE_ROWS),
        brute_force.propagate_min_label(EDGE_CASE_ROWS, "either", max_rounds=99),
    )


@pytest.mark.parametrize("direction", messages.DIRECTIONS)
def test_propagation_without_broadcast_samples_hot_keys_once_per_endpoint(
    spark, set_limits, monkeypatch, direction
):
    set_limits({limits.BROADCAST_BYTES: 0, limits.HOT_KEY_ROWS: 3})
    salts_spy = Mock(wraps=joins._salts_per_key)
    monkeypatch.setattr(joins, "_salts_per_key", salts_spy)
    actual = spread_smallest(spark, EDGE_CASE_ROWS, direction=direction, max_rounds=3)
    assert_same_rows(
        actual, brute_force.propagate_min_label(EDGE_CASE_ROWS, direction, max_rounds=3)
    )
    assert salts_spy.call_count == 2
