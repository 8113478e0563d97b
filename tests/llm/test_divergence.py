"""Test the source divergence audit against a brute-force sum over all terms."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    lower_ascii,
    generate_text,
    with_extra_columns,
)
from tieflow.llm.divergence import SCALE, SourceAudit, audit_sources
from tieflow.llm.run_lengths import RunLengthColumns, compute_chi_squares
from tieflow.plans.checkpoints import checkpoint


def make_corpus(spark, rows):
    return make_docs_df(spark, rows, "lang STRING", "source STRING")


def smoothed_probabilities(counts, vocab):
    total = sum(counts[term] + 1 for term in vocab)
    return {term: 1 + SCALE * (counts[term] + 1) // total for term in vocab}


def reference_report(rows, min_docs, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    report = []
    for lang, sources in counts.items():
        vocab = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= min_docs
        ]
        probs = {
            source: smoothed_probabilities(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        q = smoothed_probabilities(sum(sources.values(), Counter()), vocab)
        for source, p in probs.items():
            pairs = {
                name: sum((p[t] - other[t]) ** 2 // other[t] for t in vocab)
                for name, other in probs.items()
            }
            del pairs[source]
            terms = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return report


@settings(max_examples=150, deadline=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.integers(0, 2),
    )
)
def test_encoded_runs_are_maximal_and_chi_squares_match_dense(matrix):
    encoded = RunLengthColumns.encode(
        *matrix.nonzero(), matrix[matrix > 0], matrix.shape
    )
    for column, (start, stop) in enumerate(pairwise(encoded.bounds)):
        values = encoded.values[start:stop]
        assert (
            np.repeat(values, np.diff(encoded.ends[start:stop], prepend=0)).tolist()
            == matrix[:, column].tolist()
        )
        assert np.diff(values).all()

    probs = encoded._replace(values=7 * encoded.values + 2)
    dense = 7 * matrix + 2
    forward, reverse = compute_chi_squares(
        probs.between(0, 1), probs.between(1, matrix.shape[1])
    )
    squared_diffs = (dense[:, :1] - dense[:, 1:]) ** 2
    assert forward.tolist() == (squared_diffs // dense[:, 1:]).sum(axis=0).tolist()
    assert reverse.tolist() == (squared_diffs // dense[:, :1]).sum(axis=0).tolist()


@pytest.mark.usefixtures("any_corpus_size")
def test_report_matches_brute_force(spark):
    sources = ["web", "web", "web", "books", "É", "😀", "￮", None, ""]
    rows = [
        (n, generate_text(lang, 40, n), lang, sources[n % 9])
        for lang in ("south", "east")
        for n in range(27)
    ]
    rows += [
        (*doc, [None, ""][n % 2], sources[n % 5])
        for n, doc in enumerate(EDGE_CASE_DOCS * 2)
    ]
    rows += [
        (1, "12 + 3", "south", "no terms"),
        (2, "rare words", "few", "a"),
        (3, None, "few", "b"),
    ]
    rows += [(4, "it's_A-b1c é", "alone", "only source")] * 3
    docs = with_extra_columns(
        make_corpus(spark, rows), "term", "count", "source_no", "LANG"
    )
    assert_same_rows(
        audit_sources(docs).report(top_terms=6), reference_report(rows, 3, 6)
    )


def test_sorted_vocabulary_yields_one_run_per_count_pattern(spark):
    words = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    rows = [
        (1, " ".join(words[::2]), "x", "even"),
        (2, " ".join(words[1::2]), "x", "odd"),
    ]
    runs_df = (
        audit_sources(make_corpus(spark, rows), min_docs=1)
        .run_columns()
        .where("page <> ''")
    )
    assert sorted(collect_rows(runs_df, "ends", "counts")) == [
        ([50, 100], [0, 1]),
        ([50, 100], [1, 0]),
    ]


def test_divergence_is_exact_for_counts_in_the_trillions(spark):
    large_count = 7 * 10**12 + 1
    vocab_df = spark.createDataFrame(
        [
            ("x", "a", large_count, [(0, large_count)]),
            ("x", "b", large_count + 3, [(0, 3), (1, large_count)]),
        ],
        "lang STRING, term STRING, total BIGINT, profile ARRAY<STRUCT<source_no INT, count BIGINT>>",
    )
    groups_df = spark.createDataFrame(
        [
            ("x", "one", 0, 2, large_count + 5, 2 * large_count + 5),
            ("x", "two", 1, 2, large_count + 2, 2 * large_count + 5),
        ],
        "lang STRING, source STRING, source_no INT, sources BIGINT, mass BIGINT, lang_mass BIGINT",
    )
    p = smoothed_probabilities({"a": large_count, "b": 3}, "ab")
    q = smoothed_probabilities({"a": 0, "b": large_count}, "ab")
    actual = (
        SourceAudit(checkpoint(vocab_df), checkpoint(groups_df))
        .pair_divergences()
        .where("source = 'one'")
    )
    assert collect_rows(actual, "value") == [
        (sum((p[term] - q[term]) ** 2 // q[term] for term in "ab"),)
    ]


def test_empty_input_returns_empty_report(spark):
    report = audit_sources(make_corpus(spark, [])).report()
    assert report.isEmpty() and report.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]
