"""Tests for the corpus pipeline, stage by stage on synthetic cases and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_extra_columns,
)

FIELDS = ("lang STRING", "source STRING", "n_chars BIGINT")
FOOTER = generate_text("south", 60, "footer")


def run_stages(spark, docs, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    texts = {doc_id: generate_text("south", 600, doc_id) for doc_id in range(20)}
    dirty_texts = {
        20: "1234 5678",
        21: f"{generate_text('south', 300, 21)}\n{FOOTER}",
        22: f"{FOOTER}\n{generate_text('south', 300, 22)}",
        23: texts[3] + " la",
    }
    rows = [
        (doc_id, text, "south", "ab"[doc_id % 5 == 0], len(text))
        for doc_id, text in (texts | dirty_texts).items()
    ]
    results = run_stages(spark, make_docs_df(spark, rows, *FIELDS), tmp_path)

    expected = texts | dirty_texts
    del expected[20]
    assert dict(collect_rows(results["language_id"], "doc_id", "text")) == expected
    expected[22] = generate_text("south", 300, 22)
    assert dict(collect_rows(results["line_dedup"], "doc_id", "text")) == expected
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(results["line_dedup"], "text", "n_chars")
    )
    del expected[23]
    assert sorted(
        collect_rows(results["simhash_near_dedup"], "doc_id", "text")
    ) == sorted(expected.items())

    copies = Counter(
        doc_id for (doc_id,) in collect_rows(results["source_mixing"], "doc_id")
    )
    assert {doc_id for doc_id in copies if copies[doc_id] == 3} == {
        0,
        5,
        10,
        15,
    } and 4 < len(copies) < len(expected)
    token_counts = Counter()
    for doc_id, length in collect_rows(results["packing"], "doc_id", "length"):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: num_copies * len(ids_of(expected[doc_id]))
        for doc_id, num_copies in copies.items()
    }


@pytest.mark.parametrize("texts", [EDGE_CASE_DOCS, []], ids=["odd_rows", "no_rows"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, tmp_path, texts):
    rows = [
        (*row, [None, "en", "en"][i % 3], [None, "web"][i % 2], None)
        for i, row in enumerate(texts)
    ]
    docs = with_extra_columns(
        make_docs_df(spark, rows, *FIELDS),
        "score",
        "n_lines",
        "fingerprint",
        "draw",
        "ids",
    )
    *filtered, packed = run_stages(spark, docs, tmp_path).values()
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert packed.isEmpty() == (not rows)


def test_run_achieves_high_packing_efficiency(spark, data_dir):
    segments = collect_rows(
        corpus_pipeline.run(spark, data_dir), "sequence_id", "length", "ids"
    )
    assert all(len(ids) == 4 * length for _, length, ids in segments)
    assert sum(length for _, length, _ in segments) > 0.98 * 1024 * len(
        {sequence_id for sequence_id, _, _ in segments}
    )
