"""Tests for the batch jobs and their CLI. All malformed lines are synthetic test data."""

from datetime import UTC, datetime

import pytest

from tests.brute_force import Graph
from tests.compare import assert_same_rows
from tests.graphs import (
    EDGE_CASE_ROWS,
    SEVEN_VERTEX_EDGES,
    make_edges_df,
    make_simple_network,
    table,
)
from tieflow.cli import main
from tieflow.jobs.live_scores import LiveScores
from tieflow.jobs.resumable import ResumableScoring
from tieflow.jobs.root_deliveries import RootScores
from tieflow.jobs.scoring import score_each_file
from tieflow.jobs.vertex_table import VertexTable
from tieflow.sources.score_files import read_edge_scores

EVENT_COLUMNS = "event_id BIGINT, kind STRING, event_time TIMESTAMP"


def utc_day(day):
    return datetime(2025, 1, day, tzinfo=UTC)


def exact_scores(rows):
    return [(*edge, score) for edge, score in Graph(rows).scores.items()]


@pytest.fixture
def edge_lists(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "clean.txt").write_text("# two ties\n2 1\n2\t3 extra\n3 3\n")
    (input_dir / "faulty.txt").write_text("3 4\nfrom to\n")
    return str(input_dir)


def test_scoring_fails_on_malformed_line_and_preserves_previous_output(
    spark, edge_lists, tmp_path
):
    output = str(tmp_path / "out")
    main(
        [
            "score",
            edge_lists,
            output,
            "--quarantine",
            str(tmp_path / "bad"),
            "--single-file",
        ]
    )
    with pytest.raises(Exception, match="faulty.txt: 'from to'"):
        main(["score", edge_lists, output])
    assert_same_rows(
        read_edge_scores(spark, output), [(1, 2, 3), (2, 3, 4), (3, 3, 0), (3, 4, 3)]
    )


def test_rejects_overlapping_input_and_output_paths(edge_lists):
    with pytest.raises(ValueError, match="overlap"):
        main(["score", edge_lists, f"{edge_lists}/out"])


def test_loaded_graph_can_be_scored_from_roots(spark, edge_lists, tmp_path):
    main(
        [
            "load",
            edge_lists,
            str(tmp_path / "graph"),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "graph/vertices")), [(1,), (2,), (3,), (4,)]
    )
    main(
        [
            "score-table",
            str(tmp_path / "graph/edges"),
            str(tmp_path / "out"),
            "--roots",
            "2",
            "-7",
        ]
    )
    assert_same_rows(
        read_edge_scores(spark, str(tmp_path / "out")),
        [(1, 2, 0.5), (2, 3, 1), (3, 3, 0), (3, 4, 0.5)],
    )


def test_validation_reports_and_quarantines(spark, edge_lists, tmp_path):
    main(["validate", edge_lists, str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/report")),
        [
            ("clean.txt", 4, 0, 1, 0, 3, 1, 0, None, None),
            ("faulty.txt", 2, 0, 0, 1, 1, 0, 0, 2, "from to"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/malformed")),
        [("faulty.txt", 2, "from to")],
    )


def test_writes_one_partition_per_accepted_file_regardless_of_name(
    spark, edge_lists, tmp_path
):
    scores_dir = tmp_path / "out/scores"
    rejected_dir = tmp_path / "out/rejected"
    main(["score-each", edge_lists, str(tmp_path / "out")])
    assert [partition_dir.name for partition_dir in scores_dir.glob("file_name=*")] == [
        "file_name=clean.txt"
    ]
    assert_same_rows(
        spark.read.parquet(str(rejected_dir)), [("faulty.txt", 1, "from to")]
    )

    names = ["007", "a/b c%.txt", ""]
    lines = table(
        spark, [(name, "1 2") for name in names], "file_name STRING, line STRING"
    )
    assert_same_rows(
        score_each_file(lines, str(scores_dir), str(rejected_dir)),
        [(name, 1, 2, 1) for name in names],
    )
    assert score_each_file(
        lines.selectExpr("file_name", "'1' AS line"), str(scores_dir), str(rejected_dir)
    ).isEmpty()


def test_stopped_run_resumes_with_unfinished_roots(spark, tmp_path):
    network = make_simple_network(spark, EDGE_CASE_ROWS)
    path = str(tmp_path)
    stopped = ResumableScoring(network, path)
    assert stopped.run(batches=3, stop_after=1) is None
    assert (
        0
        < stopped.store.read("finished_roots").count()
        < len(Graph(EDGE_CASE_ROWS).ids)
    )
    assert not stopped.store.has("scores")

    resumed = ResumableScoring(network, path)
    assert_same_rows(resumed.run(batches=2), exact_scores(EDGE_CASE_ROWS))
    assert_same_rows(
        resumed.store.read("finished_roots").select("root"),
        [(root,) for root in Graph(EDGE_CASE_ROWS).ids],
    )
    steps = resumed.store.steps
    assert_same_rows(resumed.run(batches=2), exact_scores(EDGE_CASE_ROWS))
    assert resumed.store.steps == steps
    with pytest.raises(ValueError, match="different graph"):
        ResumableScoring(make_simple_network(spark, SEVEN_VERTEX_EDGES), path).run(
            batches=2
        )


def test_resume_command_writes_scores_only_on_completion(spark, tmp_path):
    make_edges_df(spark, SEVEN_VERTEX_EDGES).write.parquet(str(tmp_path / "edges"))
    command = [
        "resume",
        str(tmp_path / "edges"),
        str(tmp_path / "run"),
        "--batches",
        "2",
        "--stop-after",
        "1",
    ]
    main(command)
    assert not (tmp_path / "run/scores").exists()
    main(command)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "run/scores")),
        exact_scores(SEVEN_VERTEX_EDGES),
    )


def test_roots_are_deduplicated_within_and_across_batches(spark, tmp_path):
    scores = RootScores(
        make_simple_network(spark, [(1, 2), (2, 3), (1, 3), (3, 4), (8, 9)]),
        str(tmp_path),
    )
    first_batch = table(
        spark,
        [(1, "a"), (1, None), (None, "a"), (77, "b")],
        "root BIGINT, list_name STRING",
    )
    scores.merge(first_batch)
    assert_same_rows(scores.scores(), [(1, 2, 1, 0.5), (1, 3, 1, 1), (3, 4, 1, 0.5)])
    scores.merge(table(spark, [(1, "c"), (3, None)], "root BIGINT, list_name STRING"))
    scores.merge(first_batch)
    assert_same_rows(
        scores.scores(), [(1, 2, 1, 0.5), (1, 3, 2, 1.5), (2, 3, 1, 0.5), (3, 4, 2, 1)]
    )
    assert scores.store.steps == 2


def test_live_scores_handle_component_splits_and_merges_and_ignore_stale_events(
    spark, tmp_path
):
    live = LiveScores(spark, str(tmp_path))
    live.initialize(
        make_edges_df(spark, [*SEVEN_VERTEX_EDGES, (10, 11), (20, 21), (30, 31)])
    )
    rows = [
        (4, 2, 1, "remove"),
        (7, 10, 2, "add"),
        (20, 21, 3, "remove"),
        (1, 2, 4, "add"),
    ]
    events = make_edges_df(spark, [(*row, utc_day(2)) for row in rows], EVENT_COLUMNS)
    live.apply(events)
    live.apply(events)
    live.apply(
        make_edges_df(
            spark,
            [(2, 4, 5, "add", utc_day(1)), (1, 2, 6, "remove", utc_day(1))],
            EVENT_COLUMNS,
        )
    )
    assert live.store.steps == 2
    assert_same_rows(
        live.scores(),
        exact_scores(
            [*(set(SEVEN_VERTEX_EDGES) - {(2, 4)}), (7, 10), (10, 11), (30, 31)]
        ),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/step-0000000001-*/scores")
        .where("src = 30")
        .isEmpty()
    )


def test_merge_applies_only_newer_updates_to_existing_vertices(spark, tmp_path):
    vertices = VertexTable(spark, str(tmp_path), "city STRING")
    vertices.initialize(
        table(spark, [(1, "a"), (2, "b"), (3, "c")], "id BIGINT, city STRING")
    )
    schema = "id BIGINT, city STRING, update_id BIGINT, changed_at TIMESTAMP"
    updates = table(
        spark,
        [
            (1, None, 5, utc_day(2)),
            (1, "x", 6, None),
            (2, "y", -1, None),
            (9, "z", 8, utc_day(1)),
        ],
        schema,
    )
    for batch in (updates, updates, table(spark, [(1, "late", 9, utc_day(1))], schema)):
        vertices.merge(batch)
    assert_same_rows(
        vertices.read().drop("changed_at"), [(1, None, 5), (2, "y", -1), (3, "c", None)]
    )
    assert vertices.store.steps == 2
