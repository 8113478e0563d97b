"""Tests that incremental updates to a stored propagation match a full recomputation."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Graph
from tests.compare import assert_same_rows
from tests.graphs import EDGE_CASE_ROWS, make_edges_df, random_graph
from tieflow.jobs.stored_propagation import StoredPropagation
from tieflow.operators.messages import PropagationRules
from tieflow.operators.property_graph import build_graph
from tieflow.plans.checkpoints import checkpoint


def make_min_label_propagation(spark, path):
    rules = PropagationRules(
        initial_message=F.col("id"),
        merge=F.min("message"),
        update={"label": F.col("message")},
        to_src=F.expr("IF(dst_label < src_label, dst_label, NULL)"),
        to_dst=F.expr("IF(src_label < dst_label, src_label, NULL)"),
    )
    return StoredPropagation(
        spark, str(path), rules, "id BIGINT, label BIGINT", "src BIGINT, dst BIGINT"
    )


def make_graph(spark, rows, extra_columns=""):
    return build_graph(make_edges_df(spark, rows, extra_columns))


def test_each_incremental_update_matches_full_recomputation(spark, tmp_path):
    accumulated_rows, previous_labels = [], set()
    for rows in (
        EDGE_CASE_ROWS,
        [],
        random_graph(1, vertices=30, edges=14),
        EDGE_CASE_ROWS,
    ):
        accumulated_rows += rows
        changed_df = make_min_label_propagation(spark, tmp_path).extend(
            make_graph(spark, rows)
        )
        expected = {
            (vertex, min(component))
            for component in Graph(accumulated_rows).components
            for vertex in component
        }
        assert_same_rows(
            make_min_label_propagation(spark, tmp_path).read().vertices, expected
        )
        assert_same_rows(changed_df, expected - previous_labels)
        previous_labels = expected


def test_adding_cheaper_edge_lowers_only_downstream_costs(spark, tmp_path):
    rules = PropagationRules(
        initial_message=F.expr("IF(id = 0, 0L, NULL)"),
        merge=F.min("message"),
        update={"total": F.col("message")},
        to_dst=F.expr(
            "IF(dst_total IS NULL OR src_total + cost < dst_total, src_total + cost, NULL)"
        ),
        direction="out",
    )
    schemas = "id BIGINT, total BIGINT", "src BIGINT, dst BIGINT, cost INT"
    propagation = StoredPropagation(spark, str(tmp_path), rules, *schemas)
    propagation.extend(
        make_graph(spark, [(0, 1, 5), (1, 2, 5), (2, 3, 1), (9, 2, 1)], "cost INT")
    )
    assert_same_rows(
        propagation.extend(make_graph(spark, [(0, 2, 2)], "cost INT")), [(2, 2), (3, 3)]
    )
    assert_same_rows(
        propagation.read().vertices, [(0, 0), (1, 5), (2, 2), (3, 3), (9, None)]
    )
