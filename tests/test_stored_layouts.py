"""Tests for graph and vertex table storage layouts that reduce shuffles and reads in downstream jobs."""

import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows, shuffled_columns
from tests.graphs import (
    LOWEST,
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    clique,
    make_edges_df,
    make_simple_network,
    table,
)
from tieflow.cli import main
from tieflow.jobs.stored_network import StoredNetwork, store_network
from tieflow.jobs.stored_shards import StoredShards, store_shards
from tieflow.jobs.vertex_table import VertexTable
from tieflow.operators import paths
from tieflow.operators.betweenness import edge_betweenness, edge_betweenness_from_roots
from tieflow.operators.network import Network
from tieflow.operators.property_graph import PropertyGraph
from tieflow.operators.sharded_graph import ShardedGraph
from tieflow.operators.sharding import (
    clustered_shards,
    grid_shards,
    routing_table,
    shard_summary,
)
from tieflow.plans import limits
from tieflow.plans.checkpoints import checkpoint
from tieflow.queries import layouts
from tieflow.sources import keyed_buckets
from tieflow.sources.score_files import read_edge_scores
from tieflow.sources.tables import read_table

UPDATE_SCHEMA = "id BIGINT, city STRING, update_id BIGINT, changed_at TIMESTAMP"
NOW = datetime(2025, 1, 1, tzinfo=UTC)


def test_stored_network_round_trips_without_catalog_tables(spark, tmp_path, any_scale):
    graph = Graph(EDGE_CASE_ROWS, parallel=True)
    path = str(tmp_path / "it's stored")
    store_network(
        Network.multigraph(make_edges_df(spark, EDGE_CASE_ROWS)), path, buckets=3
    )
    assert not spark.catalog.listTables()
    stored = StoredNetwork(spark, path)
    assert_same_rows(
        paths.shortest_path_counts(stored, [1, LOWEST, 30]),
        graph.reach([1, LOWEST, 30]),
    )
    expected = [
        (a, b, (graph.traffic(5, a, b) + graph.traffic(5, b, a)) / 2)
        for a, b in graph.edges
    ]
    assert_same_rows(edge_betweenness_from_roots(stored, [5]), expected)


def test_stored_network_preserves_edge_weights_and_directions(spark, tmp_path):
    edges_df = make_edges_df(
        spark,
        [(*row, sum(row) % 3) for row in [*SEVEN_VERTEX_EDGES, (7, 1), (8, 8)]],
        "days INT",
    )
    for name, network in (
        ("weighted", Network.weighted(edges_df, "days")),
        ("directed", Network.directed(edges_df)),
    ):
        stored = store_network(network, str(tmp_path / name))
        assert_same_rows(
            edge_betweenness(stored), collect_rows(edge_betweenness(network))
        )


def test_search_step_does_not_shuffle_stored_arcs_and_hub_is_salted_across_buckets(
    spark, tmp_path, set_limits
):
    set_limits({limits.BROADCAST_BYTES: 0, limits.HOT_KEY_ROWS: 10})
    stored = store_network(
        make_simple_network(spark, [(0, leaf) for leaf in range(1, 200)]),
        str(tmp_path),
        buckets=5,
    )
    with stored.adjacency() as adjacency:
        joined_df = adjacency.join(checkpoint(spark.range(3)))
        assert (
            shuffled_columns(joined_df) == [{"id", "_salt"}]
            and joined_df.count() == 201
        )
    assert (
        stored.arcs.where("id = 0").select(F.input_file_name()).distinct().count() == 5
    )


def test_store_network_accepts_empty_network_and_refuses_to_overwrite(spark, tmp_path):
    assert paths.hop_distances(
        store_network(make_simple_network(spark, []), str(tmp_path)), [1]
    ).isEmpty()
    with pytest.raises(FileExistsError):
        store_network(make_simple_network(spark, SEVEN_VERTEX_EDGES), str(tmp_path))


def test_cli_commands_reuse_one_index(spark, tmp_path):
    (tmp_path / "in.txt").write_text(
        "".join(f"{src} {dst}\n" for src, dst in SEVEN_VERTEX_EDGES)
    )
    index_path, distances_path, blocks_path, scores_path, shards_path = (
        str(tmp_path / f"out{number}") for number in range(5)
    )
    main(["index", str(tmp_path / "in.txt"), index_path])
    main(["distances", index_path, distances_path, "--roots", "1"])
    assert_same_rows(
        spark.read.parquet(distances_path), Graph(SEVEN_VERTEX_EDGES).reach([1])
    )
    main(["split", index_path, blocks_path])
    main(["score-blocks", blocks_path, scores_path, "--sizes", "1", "3"])
    assert_same_rows(
        read_edge_scores(spark, scores_path),
        [(1, 2, 5), (1, 3, 1), (2, 3, 5), (2, 4, 12)],
    )
    main(["shard", index_path, shards_path, "--shards", "3"])
    assert_same_rows(
        StoredShards(spark, shards_path).edges.groupBy("shard").count(),
        [(0, 3), (1, 3), (2, 3)],
    )


@pytest.mark.parametrize("shards", [1, 7, 36])
def test_grid_sharding_is_balanced_and_bounds_hub_replication(spark, shards):
    edges_df = spark.range(20_000).selectExpr(
        "IF(id % 50 = 0, 0, id) AS src", "IF(id % 50 = 1, 0, -id) AS dst"
    )
    sharded_df = grid_shards(edges_df, shards)
    shard_sizes = dict(collect_rows(sharded_df.groupBy("shard").count()))
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) < 1.3 * 20_000 / shards
    )
    assert routing_table(sharded_df).where("id = 0").count() < 2 * math.ceil(
        math.sqrt(shards)
    )


def test_sharded_graph_triplets_shuffle_only_vertex_attributes(spark):
    edges_df = make_edges_df(
        spark,
        [
            (*row, row_no)
            for row_no, row in enumerate(EDGE_CASE_ROWS)
            if None not in row
        ],
        "row_no INT",
    )
    vertices_df = table(
        spark,
        [(1, "a"), (2, None), (4, "d"), (LOWEST, "z"), (99, "-")],
        "id BIGINT, name STRING",
    )
    unsharded = PropertyGraph(vertices_df, edges_df)
    with ShardedGraph.on_grid(unsharded, shards=5) as sharded:
        for graph, expected in (
            (sharded, unsharded),
            (g.map_vertices(name=F.upper("name")) for g in (sharded, unsharded)),
        ):
            triplets_df = graph.triplets()
            assert all(
                columns <= {"id", "name", "_shard"}
                for columns in shuffled_columns(triplets_df)
            )
            assert_same_rows(
                triplets_df.select(expected.triplets().columns),
                collect_rows(expected.triplets()),
            )
        assert (
            replace(sharded, vertices=unsharded.vertices.limit(0)).triplets().count()
            == edges_df.count()
        )
    assert not sharded.edges.storageLevel.useMemory


def test_shards_colocate_communities_and_can_be_read_independently(spark, tmp_path):
    rows = [
        edge
        for first_id in range(0, 40, 5)
        for edge in clique(*range(first_id, first_id + 5))
    ]
    stored = store_shards(
        make_simple_network(spark, [*rows, (50, 50), (1, None)]),
        str(tmp_path),
        shards=4,
    )
    assert_same_rows(
        shard_summary(stored.edges, stored.routes),
        [(shard, 20, 10, 0) for shard in range(4)],
    )
    assert spark.read.parquet(str(tmp_path / "edges/shard=2")).count() == 20
    incident_edges_df = stored.edges_at(
        table(spark, [(7,), (7,), (50,), (None,)], "id BIGINT")
    )
    assert_same_rows(
        incident_edges_df.select("src", "dst"), [edge for edge in rows if 7 in edge]
    )
    with stored.graph(spark.range(40).selectExpr("id", "-id AS mark")) as graph:
        assert_same_rows(
            graph.triplets().select("src_mark", "dst_mark"), [(-a, -b) for a, b in rows]
        )


def test_shard_assignment_is_independent_of_execution_plan(spark, set_limits):
    expected = collect_rows(
        clustered_shards(make_simple_network(spark, EDGE_CASE_ROWS), 3)
    )
    set_limits({limits.BROADCAST_BYTES: 0, limits.TASK_ROWS: 5})
    assert_same_rows(
        clustered_shards(
            Network.simple(make_edges_df(spark, EDGE_CASE_ROWS[::-1]).repartition(5)), 3
        ),
        expected,
    )


def test_sharded_friendships_dataset_has_low_vertex_replication(spark, larger_data_dir):
    sharded_edges = collect_rows(layouts.shard_graph(spark, larger_data_dir))
    graph = Graph(
        collect_rows(read_table(spark, larger_data_dir, "friendships"), "src", "dst")
    )
    assert sorted(row[:2] for row in sharded_edges) == graph.edges
    assert max(Counter(shard for *_, shard in sharded_edges).values()) == math.ceil(
        len(sharded_edges) / 7
    )
    extra_replicas = len(
        {(vertex, shard) for *endpoints, shard in sharded_edges for vertex in endpoints}
    ) - sum(map(bool, graph.nbrs.values()))
    assert extra_replicas < 0.4 * sum(
        6 - 7 * (6 / 7) ** len(nbrs) for nbrs in graph.nbrs.values() if nbrs
    )


@pytest.fixture
def members(spark, tmp_path):
    vertex_table = VertexTable(spark, str(tmp_path), "city STRING")
    vertex_table.initialize(
        spark.range(200).selectExpr("id", "'old' AS city"), buckets=10
    )
    return vertex_table


def test_small_merge_reads_and_rewrites_only_affected_bucket(spark, tmp_path, members):
    (target_file,) = members.look_up(
        table(spark, [(5,), (5,), (None,)], "id INT")
    ).inputFiles()
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name not in target_file
    }
    for path in other_files:
        path.write_text("made unreadable for the test")
    changes_df = members.merge(table(spark, [(5, "new", 1, NOW)], UPDATE_SCHEMA))
    assert collect_rows(
        changes_df.selectExpr("id", "before.city AS old", "after.city")
    ) == [(5, "old", "new")]
    assert len(other_files) == 9 and len(list(tmp_path.rglob("*.parquet"))) == 11

    for path, content in other_files.items():
        path.write_bytes(content)
    assert_same_rows(
        members.read().select("id", "city"),
        [(v, "new" if v == 5 else "old") for v in range(200)],
    )


def test_merge_failure_before_commit_marker_leaves_table_unchanged(
    spark, members, monkeypatch
):
    updates_df = table(
        spark,
        [(vertex, "new", vertex, NOW) for vertex in range(0, 300, 2)],
        UPDATE_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(keyed_buckets, "create_marker")
        members.merge(updates_df)
    assert_same_rows(members.read().groupBy("city").count(), [("old", 200)])
    members.merge(updates_df)
    assert_same_rows(
        members.read().groupBy("city").count(), [("old", 100), ("new", 100)]
    )


def test_bucket_split_is_metadata_only_and_later_merges_rewrite_fewer_rows(
    spark, tmp_path, members
):
    original_files = set(tmp_path.rglob("*.parquet"))
    (file_before,) = members.look_up(spark.range(5, 6)).inputFiles()
    members.store.split(3)
    assert set(tmp_path.rglob("*.parquet")) == original_files
    members.merge(table(spark, [(5, "new", 1, NOW)], UPDATE_SCHEMA))
    (file_after,) = members.look_up(spark.range(5, 6)).inputFiles()
    assert set(collect_rows(spark.read.parquet(file_after), "id")) < set(
        collect_rows(spark.read.parquet(file_before), "id")
    )

    members.store.split(2)
    members.merge(table(spark, [(6, "new", 2, NOW)], UPDATE_SCHEMA))
    assert_same_rows(
        members.read().select("id", "city"),
        [(v, "new" if v in (5, 6) else "old") for v in range(200)],
    )


def test_buckets_are_split_as_vertices_are_added(spark, members, set_limits):
    set_limits({limits.ROWS_PER_BUCKET: 50})
    rows = [
        *((vertex, "new") for vertex in range(150, 1_200)),
        (300, "other"),
        (None, "new"),
    ]
    incoming_df = table(spark, rows, "id INT, city STRING")
    assert members.add(incoming_df).count() == 1_000
    assert len(members.store.buckets_of(members.read())) == 30
    steps_before = members.store.steps
    assert (
        members.add(incoming_df).isEmpty()
        and members.add(incoming_df.limit(0)).isEmpty()
        and members.store.steps == steps_before
    )
    assert_same_rows(
        members.read().select("id", "city"),
        [(v, "old" if v < 200 else "new") for v in range(1_200)],
    )


def test_emptied_bucket_stays_empty_after_splits(spark, members):
    members.store.split(2)
    assert members.remove(spark.range(3, 300)).count() == 197
    members.store.split(2)
    assert members.remove(spark.range(3, 300)).isEmpty()
    members.add(spark.range(7, 8))
    assert_same_rows(
        members.read().select("id", "city"),
        [(0, "old"), (1, "old"), (2, "old"), (7, None)],
    )
