"""Tests that compare each built-in query with an exact result to its SQL or brute-force reference."""

import pytest

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tieflow.operators.messages import DIRECTIONS
from tieflow.queries import (
    attributes,
    communities,
    distances,
    files,
    layouts,
    traffic,
    weak_points,
)
from tieflow.sources.tables import read_table

SQL_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (
        attributes,
        communities,
        distances,
        files,
        layouts,
        traffic,
        weak_points,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]

BRUTE_FORCE_CASES = [
    (
        weak_points.bottleneck_cut_rounds,
        "contacts",
        lambda graph: brute_force.girvan_newman_rounds(graph, 3),
    ),
    (
        weak_points.edge_attack_curve,
        "contacts",
        lambda graph: brute_force.attack_curve(graph, (0, 1, 2, 5, 10, 20)),
    ),
    (weak_points.betweenness_backbone, "contacts", brute_force.backbone),
    (
        weak_points.monitor_placement,
        "contacts",
        lambda graph: brute_force.select_monitors(graph, 3),
    ),
    (weak_points.bridges, "friendships", brute_force.bridges),
    (weak_points.cut_vertices, "contacts", brute_force.cut_vertices),
    (communities.divisive_communities, "contacts", brute_force.divisive_communities),
]


@pytest.mark.parametrize(("query", "sql"), SQL_CASES)
def test_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "table", "expected"),
    BRUTE_FORCE_CASES,
    ids=[query.__name__ for query, *_ in BRUTE_FORCE_CASES],
)
def test_matches_brute_force(spark, data_dir, query, table, expected):
    graph = Graph(collect_rows(read_table(spark, data_dir, table), "src", "dst"))
    assert_same_rows(query(spark, data_dir), expected(graph))


def test_propagate_matches_brute_force(spark, data_dir):
    rows = collect_rows(read_table(spark, data_dir, "friendships"), "src", "dst")
    expected = [
        (direction, *row)
        for direction in DIRECTIONS
        for row in brute_force.propagate_min_label(rows, direction, 4)
    ]
    assert_same_rows(attributes.propagate(spark, data_dir), expected)


def test_exported_strengths_round_trip_exactly(spark, data_dir):
    rows = collect_rows(
        read_table(spark, data_dir, "friendships").dropna(subset=["src", "dst"]),
        "src",
        "dst",
        "strength",
    )
    fields = [
        line.split(" ")
        for (line,) in collect_rows(files.write_edge_scores(spark, data_dir))
    ]
    assert sorted(
        (int(src), int(dst), float(score)) for src, dst, score in fields
    ) == sorted(
        (min(src, dst), max(src, dst), strength or 0.0) for src, dst, strength in rows
    )
