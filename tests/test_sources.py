"""Tests for edge-list files, score files and stored tables. All malformed lines are synthetic test data."""

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.graphs import HIGHEST, LOWEST, make_edges_df, table
from tieflow.functions.scores import format_score
from tieflow.sources.edge_lists import (
    classify_lines,
    read_edge_list,
    read_lines,
    read_numbered_lines,
)
from tieflow.sources.score_files import read_edge_scores, write_edge_scores

EDGE_LINES = {
    "2 1": (1, 2),
    " \t3\t\t4 0.7 x\r": (3, 4),
    "5\r6": (5, 6),
    "+7 007": (7, 7),
    "-0 0000000000000000000000012": (0, 12),
    f"{HIGHEST} {LOWEST} # note": (LOWEST, HIGHEST),
}
MALFORMED_LINES = [
    "1",
    "a b",
    "1,2",
    "1.5 2",
    "1 2.0",
    "1e3 2",
    "1 2",
    "1 2#",
    "+ 1",
    "١ 2",
    f"1 {2**63}",
    "\f",
]


def test_lines_are_classified(spark):
    expected = [
        *((line, "edge", *ids) for line, ids in EDGE_LINES.items()),
        *((line, "malformed", None, None) for line in MALFORMED_LINES),
        *((line, "blank", None, None) for line in ("", " \t\r")),
        *((line, "comment", None, None) for line in ("#1 2", "  #" + "x" * 20_000)),
    ]
    assert_same_rows(
        classify_lines(table(spark, [row[:1] for row in expected], "line STRING")),
        expected,
    )


def test_malformed_line_raises_or_is_quarantined(spark, tmp_path):
    input_path = tmp_path / "ties.txt"
    input_path.write_bytes(b"# c\n\n2 1\r\n3\r4\n1,2\n")
    with pytest.raises(Exception, match="malformed edge line in ties.txt: '1,2'"):
        read_edge_list(spark, str(input_path)).count()
    assert_same_rows(
        read_edge_list(spark, str(input_path), str(tmp_path / "bad")), [(1, 2), (3, 4)]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "bad")), [("ties.txt", "1,2")])


def test_file_names_are_relative_to_input_directory(spark, tmp_path):
    names = ["ties.txt", "old/ties.txt", "a b+c%.txt"]
    (tmp_path / "old").mkdir()
    for name in names:
        (tmp_path / name).write_text("1 2\n")
    assert_same_rows(
        read_lines(spark, f"{tmp_path}/"), [(name, "1 2") for name in names]
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    (tmp_path / "ties.txt").write_text("".join(f"{n} {n}\n" for n in range(1, 301)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_numbered_lines(session, str(tmp_path))
    assert_same_rows(lines_df, [("ties.txt", n, f"{n} {n}") for n in range(1, 301)])


def test_format_score_uses_shortest_round_trip_representation(spark):
    expected = {
        12.0: "12.0",
        -0.5: "-0.5",
        0.0: "0.0",
        0.001: "0.001",
        5e-4: "5.0E-4",
        1e7: "1.0E7",
        2e23: "2.0E23",
    }
    expected |= {math.inf: "Infinity", -math.inf: "-Infinity", math.nan: "NaN"}
    random_scores = [
        value
        for (value,) in struct.iter_unpack("d", random.Random(0).randbytes(40_000))
        if math.isfinite(value)
    ]
    scores_df = table(
        spark, [(value,) for value in [*expected, *random_scores]], "score DOUBLE"
    )
    formatted = [
        text for (text,) in collect_rows(scores_df.select(format_score(F.col("score"))))
    ]
    assert formatted[: len(expected)] == list(expected.values())
    assert list(map(Decimal, formatted[len(expected) :])) == [
        Decimal(repr(value)) for value in random_scores
    ]


def test_write_edge_scores_overwrites_previous_output(spark, tmp_path):
    path = tmp_path / "scores"
    rows = [(1, 2, 12.0), (LOWEST, 3, 12_500_000.0)]
    write_edge_scores(
        make_edges_df(spark, [(8, 9, 1.0)] * 4, "betweenness DOUBLE"), str(path)
    )
    write_edge_scores(
        make_edges_df(spark, rows, "betweenness DOUBLE"), str(path), single_file=True
    )
    (part_file,) = path.glob("part-*")
    assert sorted(part_file.read_bytes().splitlines(keepends=True)) == [
        b"%d 3 1.25E7\r\n" % LOWEST,
        b"1 2 12.0\r\n",
    ]
    assert_same_rows(read_edge_scores(spark, str(path)), rows)


def test_write_edge_scores_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_edge_scores(make_edges_df(spark, [], "betweenness DOUBLE"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["_b.txt", "sub/.b.txt", "_sub/b.txt"])
def test_read_raises_on_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    for path in ("a.txt", "_SUCCESS", "_temporary/_x", "sub/c.txt"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("1 2\n")
    assert read_edge_list(spark, str(tmp_path)).count() == 2
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("3 4\n")
    with pytest.raises(ValueError, match=name.removesuffix("/b.txt")):
        read_edge_list(spark, str(tmp_path))
