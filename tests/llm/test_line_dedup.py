"""Tests for line deduplication against hand-written cases and an in-memory reference implementation."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_docs_df, lower_ascii, with_extra_columns
from tieflow.llm.line_dedup import (
    drop_repeated_lines,
    index_lines,
    without_repeated_lines,
)
from tieflow.llm.perfect_hash import PerfectHash


def run_line_dedup(docs):
    return drop_repeated_lines(docs, index_lines(docs))


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes <= 100 + 0.55 * count


@pytest.mark.usefixtures("any_corpus_size")
def test_edge_case_rows(spark):
    nine_chars = "é" * 9
    cases = [
        (
            1,
            "Shared footer\nshort one\nShared footer",
            "Shared footer\nshort one\nShared footer",
            3,
            0,
        ),
        (2, " SHARED FOOTER\t\r\nshort one\nshared footer\n", "short one\n", 4, 2),
        (3, "shared footer", "", 1, 1),
        (3, "shared footer", "", 1, 1),
        (4, f"{nine_chars}\n{nine_chars}é", f"{nine_chars}\n{nine_chars}é", 2, 0),
        (5, f"{nine_chars}\n{nine_chars}é", nine_chars, 2, 1),
        (
            10,
            f"{nine_chars}É\n\u00a0shared footer",
            f"{nine_chars}É\n\u00a0shared footer",
            2,
            0,
        ),
        (6, "only under one id", "only under one id", 1, 0),
        (6, "only under one id", "only under one id", 1, 0),
        (7, "also without an id", "also without an id", 1, 0),
        (None, "also without an id\nnever with an id", "never with an id", 2, 1),
        (None, "never with an id", "never with an id", 1, 0),
        (8, None, None, 1, 0),
        (9, "", "", 1, 0),
    ]
    result = run_line_dedup(
        with_extra_columns(
            make_docs_df(spark, [case[:2] for case in cases]),
            "n_lines",
            "shard",
            "payload",
        )
    )
    assert result.columns == [
        "doc_id",
        "text",
        "shard",
        "payload",
        "odd.name",
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        result,
        [
            (doc_id, expected_text, *["clutter"] * 3, *counts)
            for doc_id, _, expected_text, *counts in cases
        ],
    )


@pytest.mark.usefixtures("any_corpus_size")
def test_matches_brute_force_with_skewed_lines_and_long_text(spark):
    rng = random.Random(0)
    lines_by_doc = {
        doc_id: [f"Line number {int(rng.paretovariate(0.4))}" for _ in range(12)]
        for doc_id in range(-20, 130)
    }
    lines_by_doc[500] = [f"line number {i}" for i in range(40_000)]
    min_doc_id = {
        lower_ascii(line): doc_id
        for doc_id in sorted(lines_by_doc, reverse=True)
        for line in lines_by_doc[doc_id]
    }
    deduped = {
        doc_id: [line for line in lines if min_doc_id[lower_ascii(line)] == doc_id]
        for doc_id, lines in lines_by_doc.items()
    }
    assert_same_rows(
        run_line_dedup(
            make_docs_df(
                spark,
                [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()],
            )
        ),
        [
            (
                doc_id,
                "\n".join(deduped[doc_id]),
                len(lines),
                len(lines) - len(deduped[doc_id]),
            )
            for doc_id, lines in lines_by_doc.items()
        ],
    )


def test_index_is_reusable_for_new_documents_and_higher_thresholds(spark):
    in_two_docs = "in two texts"
    in_three_docs = "in three texts"
    new_line = "quite new here"
    index = index_lines(
        make_docs_df(
            spark,
            [
                (1, f"{in_three_docs}\n{in_two_docs}"),
                (2, f"{in_three_docs}\n{in_two_docs}\n{in_two_docs}"),
                (3, in_three_docs),
            ],
        )
    )
    new_docs = make_docs_df(spark, [(9, f"{in_two_docs}\n{in_three_docs}\n{new_line}")])
    assert collect_rows(
        drop_repeated_lines(new_docs, index, min_documents=3), "text"
    ) == [(f"{in_two_docs}\n{new_line}",)]
    assert collect_rows(
        without_repeated_lines(with_extra_columns(new_docs, "n_lines"), index)
    ) == [(9, new_line, "clutter", "clutter")]


def test_small_index_lookup_avoids_shuffle(spark):
    plan = run_line_dedup(
        make_docs_df(spark, [(1, "a repeated line"), (2, "a repeated line")])
    )._jdf.queryExecution()
    assert "Exchange" not in plan.executedPlan().toString()


def test_empty_input_returns_empty_result(spark):
    assert run_line_dedup(make_docs_df(spark, [])).isEmpty()
