"""Tests for incrementally adding edges to a stored network, compared with a full rebuild."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows, shuffled_sources
from tests.graphs import (
    LOWEST,
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    make_edges_df,
    make_simple_network,
)
from tieflow.cli import main
from tieflow.jobs import stored_network
from tieflow.jobs.stored_network import StoredNetwork, extend_network, store_network
from tieflow.operators import paths
from tieflow.operators.network import Network
from tieflow.plans import limits

# Covers existing edges, cross-component edges, an edge to an isolated vertex, new vertices and a null endpoint.
ADDED_EDGES = [
    (2, 1),
    (5, 4),
    (4, 5),
    (20, 0),
    (0, LOWEST),
    (30, 31),
    (60, 60),
    (70, 71),
    (71, 70),
    (None, 80),
]


@pytest.mark.parametrize(
    "build",
    [Network.multigraph, Network.directed, partial(Network.weighted, cost="days")],
)
def test_extended_network_matches_full_rebuild(spark, tmp_path, build):
    old_df = make_edges_df(spark, [(*row, 2) for row in EDGE_CASE_ROWS], "days INT")
    new_df = make_edges_df(
        spark, [(*row, 3 - i % 3) for i, row in enumerate(ADDED_EDGES)], "days INT"
    )
    stored = store_network(build(old_df), str(tmp_path / "old"), buckets=3)
    rebuilt = build(old_df.union(new_df))
    extended = extend_network(
        stored,
        build(new_df),
        str(tmp_path / "new"),
        parallel=build == Network.multigraph,
    )
    assert_same_rows(
        extended.links.select(*rebuilt.links.columns), collect_rows(rebuilt.links)
    )
    assert_same_rows(
        extended.with_component(extended.degrees.df),
        collect_rows(rebuilt.with_component(rebuilt.degrees.df)),
    )


def test_stored_arcs_are_not_shuffled_when_vertex_becomes_hub(
    spark, tmp_path, set_limits, monkeypatch
):
    set_limits({limits.HOT_KEY_ROWS: 10})
    rows = [(0, leaf) for leaf in range(1, 200)]
    stored = store_network(
        make_simple_network(spark, rows[:9]), str(tmp_path / "old"), buckets=5
    )
    monkeypatch.setattr(
        stored_network,
        "write_bucketed",
        write_spy := Mock(wraps=stored_network.write_bucketed),
    )
    extended = extend_network(
        stored, make_simple_network(spark, rows[7:]), str(tmp_path / "new")
    )
    assert set().union(*shuffled_sources(write_spy.call_args.args[0])) == {
        "Scan ExistingRDD"
    }
    assert (
        extended.arcs.where("id = 0").select(F.input_file_name()).distinct().count()
        >= 5
    )
    set_limits({limits.BROADCAST_BYTES: 0})
    assert_same_rows(paths.shortest_path_counts(extended, [3]), Graph(rows).reach([3]))


def test_extend_accepts_empty_input_but_rejects_existing_path_and_direction_mismatch(
    spark, tmp_path
):
    stored = store_network(
        make_simple_network(spark, SEVEN_VERTEX_EDGES), str(tmp_path / "old")
    )
    empty = make_simple_network(spark, [])
    with pytest.raises(FileExistsError):
        extend_network(stored, empty, str(tmp_path / "old"))
    with pytest.raises(ValueError, match="directed"):
        extend_network(
            stored,
            Network.directed(make_edges_df(spark, SEVEN_VERTEX_EDGES)),
            str(tmp_path / "new"),
        )
    assert_same_rows(
        extend_network(stored, empty, str(tmp_path / "new")).links,
        [(*row, 1) for row in SEVEN_VERTEX_EDGES],
    )


def test_cli_extends_index_and_finds_twin_vertices(spark, tmp_path):
    (tmp_path / "monday.txt").write_text("1 2\n1 3\n1 4\n")
    (tmp_path / "tuesday.txt").write_text("4 1\n1 5\n")
    old_path, new_path, twins_path = (
        str(tmp_path / name) for name in ("old", "new", "twins")
    )
    main(["index", str(tmp_path / "monday.txt"), old_path])
    main(["extend", str(tmp_path / "tuesday.txt"), new_path, "--stored", old_path])
    main(["twins", new_path, twins_path])
    assert_same_rows(
        spark.read.parquet(twins_path),
        [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 2, 3)],
    )
    assert StoredNetwork(spark, old_path).links.count() == 3
