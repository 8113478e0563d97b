"""Tests for language identification: parsing against brute force, and predictions on held-out texts."""

import math
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpora import SYLLABLES, make_docs_df, generate_text, with_extra_columns
from tieflow.llm.automaton import Lanes, SuffixAutomaton
from tieflow.llm.language import (
    SampleLimits,
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)

REPETITIVE_TEXT = st.lists(
    st.tuples(st.text("abcé", min_size=1, max_size=6), st.integers(1, 150)), max_size=8
).map(lambda parts: "".join(part * repeats for part, repeats in parts).encode())


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@pytest.fixture(scope="module")
def profiles(spark):
    valid_rows = [
        (doc_id, generate_text(lang, 150, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    invalid_rows = [
        (None, None, "north"),
        (50, "", "silent"),
        (51, "1234", "numeric"),
        (52, "no label here", None),
    ]
    return fit_language_profiles(
        with_extra_columns(
            make_docs_df(
                spark, valid_rows + invalid_rows + valid_rows[:2], "lang STRING"
            ),
            "draw",
        )
    )


@settings(max_examples=60, deadline=None)
@given(sample=REPETITIVE_TEXT, texts=st.lists(REPETITIVE_TEXT, min_size=1, max_size=4))
def test_phrase_counts_match_brute_force_greedy_parse(sample, texts):
    counts = SuffixAutomaton(sample).count_phrases(Lanes(texts))
    assert counts.tolist() == [brute_force_phrase_count(text, sample) for text in texts]


def test_profiles_require_labelled_text_with_letters(profiles):
    assert list(profiles) == sorted(SYLLABLES)


def test_predicts_language_of_held_out_texts(spark, profiles):
    held_out = [
        (doc_id, generate_text(lang, 6, -doc_id).upper(), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30, 1)
    ]
    predictions = identify_languages(
        make_docs_df(spark, held_out, "truth STRING"), profiles
    )
    actual = collect_rows(predictions, "truth", "lang_pred", "score")
    assert all(
        label == predicted and 0.5 < score <= 1 for label, predicted, score in actual
    )


def test_long_text_is_scored_without_truncation(spark, profiles):
    text = generate_text("north", 5_000, 1) + " " + generate_text("south", 60_000, 2)
    assert collect_rows(
        identify_languages(make_docs_df(spark, [(1, text)]), profiles), "lang_pred"
    ) == [("south",)]


def test_texts_without_letters_are_undetermined_and_conflicting_columns_are_replaced(
    spark, profiles
):
    docs = with_extra_columns(
        make_docs_df(
            spark, [(1, None), (None, ""), (3, "12 + 3 😀"), (3, "12 + 3 😀")]
        ),
        "Score",
    )
    predictions = identify_languages(docs, profiles)
    assert predictions.columns == [
        "doc_id",
        "text",
        "odd.name",
        "lang_pred",
        "score",
        "phrase_bytes",
    ]
    assert (
        collect_rows(predictions, "odd.name", "lang_pred", "score")
        == [("clutter", "und", 0.0)] * 4
    )


def test_ties_are_broken_alphabetically(spark):
    duplicate_docs = make_docs_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], "lang STRING"
    )
    assert (
        collect_rows(
            identify_languages(duplicate_docs, fit_language_profiles(duplicate_docs)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_sample_limits_drop_texts_instead_of_truncating(spark):
    texts = [
        generate_text("north", 400, seed).encode("ascii", "ignore")[:999].decode()
        for seed in range(30)
    ]
    rows = [
        *((doc_id, text, "north") for doc_id, text in enumerate(texts)),
        (30, "long " * 9_000, "north"),
    ]
    docs = make_docs_df(spark, rows, "lang STRING")
    for limits, num_sampled in (
        (SampleLimits(4, 5_000), 4),
        (SampleLimits(text_bytes=3_500), 3),
        (SampleLimits(total_bytes=10), 1),
    ):
        assert (
            fit_language_profiles(docs, limits)["north"].text_bytes
            == 1_000 * num_sampled - 1
        )


def test_fits_profiles_from_texts_with_embedded_digits(spark):
    digits = "1234567890" * 300
    rows = [
        (
            n,
            f"{generate_text(lang, 60, n)} {digits} {generate_text(lang, 60, -n)}",
            lang,
        )
        for n, lang in enumerate(SYLLABLES)
    ]
    held_out = make_docs_df(
        spark,
        [(9, generate_text(lang, 40, "new"), lang) for lang in SYLLABLES],
        "lang STRING",
    )
    predictions = identify_languages(
        held_out, fit_language_profiles(make_docs_df(spark, rows, "lang STRING"))
    )
    assert all(
        lang == predicted
        for lang, predicted in collect_rows(predictions, "lang", "lang_pred")
    )


def test_fits_profiles_for_over_a_thousand_labels(spark):
    rows = [
        (doc_id, generate_text("south", 12, doc_id), f"dialect {doc_id}")
        for doc_id in range(1_001)
    ]
    fitted_profiles = fit_language_profiles(make_docs_df(spark, rows, "lang STRING"))
    assert len(fitted_profiles) == len(rows)
    assert (
        identify_languages(make_docs_df(spark, [rows[777][:2]]), fitted_profiles)
        .first()
        .lang_pred
        == "dialect 777"
    )


def test_predictions_and_scores_match_brute_force(spark):
    samples = {
        lang: generate_text(lang, 80, "sample").lower() for lang in sorted(SYLLABLES)
    }
    fitted_profiles = fit_language_profiles(
        make_docs_df(
            spark, [(1, text, lang) for lang, text in samples.items()], "lang STRING"
        )
    )
    texts = [
        f"{generate_text('north', n, n)} {generate_text('south', 12 - n, n)} {generate_text('east', n % 5, n)}".lower()
        for n in range(12)
    ]
    for row in identify_languages(
        make_docs_df(spark, enumerate(texts)), fitted_profiles
    ).collect():
        text, encoded = row.text.encode(), {
            lang: sample.encode() for lang, sample in samples.items()
        }
        bits = {
            lang: brute_force_phrase_count(text, reference)
            * (8 + math.log2(len(reference)))
            for lang, reference in encoded.items()
        }
        likelihoods = [2 ** (-cost / len(text)) for cost in bits.values()]
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.score == pytest.approx(max(likelihoods) / sum(likelihoods))


def test_long_single_byte_run_is_parsed_in_few_passes(monkeypatch):
    automaton = SuffixAutomaton(b"0000000 x")
    monkeypatch.setattr(automaton, "_read", read_spy := Mock(wraps=automaton._read))
    assert automaton.count_phrases(Lanes([b"0" * 1_400_000, b"x"])).tolist() == [
        200_000,
        1,
    ]
    assert read_spy.call_count <= 4


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, profiles):
    rows = [
        (1, generate_text("east", 40, "new")),
        (2, "これは日本語の文章です"),
        (3, "$$$ 42"),
        (4, None),
    ]
    docs = with_extra_columns(make_docs_df(spark, rows), "score")
    assert collect_rows(filter_known_languages(docs, profiles)) == [
        (*rows[0], "clutter", "clutter")
    ]


def test_unknown_language_in_known_script_is_rejected_only_for_long_texts(
    spark, profiles
):
    reversed_text = generate_text("south", 400, "new")[::-1]
    known_rows = [
        (n, generate_text(lang, 10**n, "new")) for n in range(4) for lang in SYLLABLES
    ]
    docs = make_docs_df(
        spark, [*known_rows, (10, reversed_text[:40]), (11, reversed_text)]
    )
    assert (
        filter_known_languages(
            docs, profiles, min_phrase_bytes=0, tolerance=100
        ).count()
        == docs.count()
    )
    assert collect_rows(filter_known_languages(docs, profiles, min_phrase_bytes=0)) == [
        *known_rows,
        (10, reversed_text[:40]),
    ]


def test_near_duplicates_in_sample_do_not_cause_false_rejections(spark):
    near_duplicates = [
        (
            doc_id,
            f"{generate_text('south', 150, 'copied')} {generate_text('south', 2, doc_id)}",
            "south",
        )
        for doc_id in range(60)
    ]
    fitted_profiles = fit_language_profiles(
        make_docs_df(spark, near_duplicates, "lang STRING")
    )
    assert (
        filter_known_languages(
            make_docs_df(spark, [(1, generate_text("south", 2_000, "new"))]),
            fitted_profiles,
        ).count()
        == 1
    )


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    empty_df = make_docs_df(spark, [], "lang STRING")
    docs = make_docs_df(spark, [(1, "words"), (2, "42")])
    assert fit_language_profiles(empty_df) == {}
    assert identify_languages(empty_df, profiles).isEmpty()
    assert collect_rows(identify_languages(docs, {}), "lang_pred") == [("und",)] * 2
    assert collect_rows(filter_known_languages(docs, {})) == [(1, "words")]
