"""Tests for source mixing against hand-computed targets and a sort-based reference selection."""

import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    with_extra_columns,
    split_words,
)
from tieflow.llm.mixing import cycling_weights, named_weights, plan_mix


def make_corpus(spark, rows):
    return make_docs_df(spark, rows, "source STRING")


def make_corpus_with_sizes(spark, sizes: dict):
    """Build a corpus of ten-word documents with the given total word count per source."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    return make_corpus(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )


def totals(ledger):
    return ledger.groupBy("source", "source_size", "target").sum("taken")


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The weights are 1, 2, 3 and 1. Capping "é" at 30 raises "a" from 285.7 to 485, above its own cap of 300.
    mix = plan_mix(
        make_corpus_with_sizes(spark, {"a": 100, None: 490, "é": 10, "Z": 400}),
        cycling_weights(1, 2, 3),
    )
    expected = [
        ("Z", 400, 335.0, 340),
        ("a", 100, 300.0, 300),
        ("é", 10, 30.0, 30),
        (None, 490, 335.0, 340),
    ]
    assert_same_rows(totals(mix.ledger()), expected)


def test_unweighted_sources_are_excluded_and_epoch_cap_overrides_budget(spark):
    mix = plan_mix(
        make_corpus_with_sizes(spark, {"a": 20, "b": 500, None: 10}),
        named_weights({"a": 1, None: 5}),
        max_epochs=2,
    )
    assert_same_rows(
        totals(mix.ledger()),
        [("a", 20, 40.0, 40), ("b", 500, 0.0, 0), (None, 10, 20.0, 20)],
    )


@pytest.mark.usefixtures("any_corpus_size")
def test_threshold_selection_matches_sort_and_is_nested_across_budgets(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3_000 + [f"source {rng.randrange(20)}" for _ in range(600)]
    docs = make_corpus(
        spark,
        [
            (doc_id, "w " * rng.randrange(1, 40), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = plan_mix(docs, cycling_weights(1, 2, 3), budgets=(0.1, 0.5, 1.0))
    previous_copies = Counter()
    sampling_order = sorted(collect_rows(mix.sizes.df, "draw", "doc_id"))
    for budget in mix.budgets:
        ledger, cumulative_size = {
            row.doc_id: row for row in mix.ledger(budget).collect()
        }, defaultdict(int)
        for row in (ledger[doc_id] for _, doc_id in sampling_order):
            epochs, remainder = divmod(row.target, row.source_size)
            assert (
                row.copies
                == epochs + (cumulative_size[row.source] + row.size / 2 <= remainder)
                >= previous_copies[row.doc_id]
            )
            cumulative_size[row.source] += row.size
            previous_copies[row.doc_id] = row.copies
        targets = {row.source: row.target for row in ledger.values()}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(cumulative_size.values())
        )


@pytest.mark.usefixtures("any_corpus_size")
def test_short_documents_bring_totals_within_tolerance(spark):
    doc_sizes = [
        (f"source {source}", num_words)
        for source in range(8)
        for num_words in [900] * 3 + [9] * 120
    ]
    rows = [
        (doc_id, "w " * num_words, source)
        for doc_id, (source, num_words) in enumerate(doc_sizes)
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows + rows[::10]), "extra", "copies", "gap"
    )
    baseline_mix, adjusted_mix = (
        plan_mix(docs, cycling_weights(1, 2, 3), tolerance=tolerance)
        for tolerance in (None, 0.01)
    )
    before, after = (
        [sampled / target for *_, target, sampled in collect_rows(totals(mix.ledger()))]
        for mix in (baseline_mix, adjusted_mix)
    )
    assert (
        min(before) < 0.95
        and max(before) > 1.05
        and after == pytest.approx([1] * 8, abs=0.01)
    )

    copies = collect_rows(adjusted_mix.ledger(), "doc_id", "copies")
    assert all(0 <= num_copies <= 3 for _, num_copies in copies) and len(
        set(copies)
    ) == len(rows)
    assert_same_rows(
        adjusted_mix.apply(docs).select("doc_id"),
        [(doc_id,) for doc_id, num_copies in copies for _ in range(num_copies)],
    )


def test_target_gap_remains_when_no_document_fits(spark):
    mix = plan_mix(
        make_corpus_with_sizes(spark, {"a": 30, "b": 10}),
        cycling_weights(1, 2),
        tolerance=0,
    )
    assert_same_rows(
        totals(mix.ledger()), [("a", 30, 40 / 3, 10), ("b", 10, 80 / 3, 30)]
    )


def test_edge_case_rows_match_ledger_sizes_and_copy_counts(spark):
    rows = [
        (doc_id, text, [None, ""][len(text) % 2] if split_words(text) else "wordless")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows), "size", "draw", "source_key", "epochs", "Source"
    )
    mix = plan_mix(docs, cycling_weights(1, 2, 3))
    ledger = mix.ledger()
    assert_same_rows(
        ledger.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )
    assert_same_rows(
        plan_mix(docs.repartition(5), cycling_weights(1, 2, 3)).ledger(),
        collect_rows(ledger),
    )

    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(docs)
    )
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in ledger.collect() for _ in range(row.copies)],
    )


def test_apply_avoids_sort_shuffle_and_python_udfs(spark, tmp_path):
    make_corpus_with_sizes(spark, {"a": 100, "b": 50}).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plan = (
        plan_mix(docs, cycling_weights(1))
        .apply(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan
        for operator in ("Sort ", "hashpartitioning", "Python", "Arrow")
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(make_corpus(spark, []), cycling_weights(1, 2))
    assert mix.ledger().isEmpty() and mix.apply(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="planned for"):
        mix.ledger(0.5)
