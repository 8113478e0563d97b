"""Tests for the n-gram model against exact counts, and for the quality classifier on held-out texts."""

import base64
import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows, shuffled_sources
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tieflow.llm.bloom import build_filter, estimate_counts
from tieflow.llm.limits import MODEL_BYTES
from tieflow.llm.ngram_model import (
    Smoothing,
    fit_smoothing,
    score_documents,
    train_ngram_model,
)
from tieflow.llm.quality import sample_texts, score_quality, train_quality_model
from tieflow.llm.signals import TextSignals
from tieflow.llm.weak_labels import LabelModel

END_TOKEN = " "
TRAINING_DOCS = [
    *EDGE_CASE_DOCS,
    *((100 + seed, generate_text("south", 200, seed)) for seed in range(30)),
]


def reference_tokenize(text):
    return [*split_words(text), END_TOKEN]


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic prose and corrupt it in one of four ways."""
    words = generate_text("south", 90, seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(words[1:2] * 90),
    ][seed // 4 % 4]


def generate_machine_output(seed: int) -> str:
    """Generate a hex dump, base64 data, a numeric table, a server log or HTML markup."""
    rng = random.Random(seed)
    line_generators = [
        lambda: rng.randbytes(16).hex(" "),
        lambda: base64.b64encode(rng.randbytes(57)).decode(),
        lambda: ", ".join(f"{rng.random():.3f}" for _ in range(6)),
        lambda: f"10.0.0.{rng.randrange(256)} - GET /item/{rng.randrange(999)} 200 {rng.randrange(9_999)}",
        lambda: f'<li class="row"> <a href="/{rng.randrange(99)}"> more </a> </li>',
    ]
    return "\n".join(
        line_generators[seed // 4 % 5]() for _ in range(rng.randrange(12, 40))
    )


def test_bloom_filter_estimates_counts_with_few_false_positives():
    rng = np.random.default_rng(0)
    inserted_keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.7, len(inserted_keys))
    bloom_filter = build_filter(inserted_keys, counts)
    ratios = estimate_counts(bloom_filter, inserted_keys) / counts
    assert ratios.min() >= 0.75 and np.mean(ratios <= 1.25) > 0.99
    assert np.mean(estimate_counts(bloom_filter, absent_keys) > 0) < 0.01
    assert bloom_filter.nbytes < 5 * len(inserted_keys)


@pytest.mark.usefixtures("any_corpus_size")
def test_baseline_is_exact_and_model_scores_approximate_reference(spark):
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in reference_tokenize(text)
    )
    bigram_counts = Counter(
        bigram
        for _, text in TRAINING_DOCS
        for bigram in pairwise([END_TOKEN, *reference_tokenize(text)])
    )
    total, vocab_size, (max_weight, half_count) = (
        counts.total(),
        len(counts),
        Smoothing(),
    )

    def compute_exact_score(text):
        score = 0.0
        for context, token in pairwise([END_TOKEN, *reference_tokenize(text)]):
            weight = max_weight * counts[context] / (counts[context] + half_count)
            unigram_prob = (counts[token] + 0.5) / (total + vocab_size + 1)
            score += math.log10(
                weight * bigram_counts[context, token] / max(counts[context], 1)
                + (1 - weight) * unigram_prob
            )
        return score

    def compute_baseline(doc_id, text):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (vocab_size + 1)))
            for count in token_counts
        )
        return doc_id, len(token_counts), np.count_nonzero(token_counts), score

    model = train_ngram_model(
        make_docs_df(spark, TRAINING_DOCS), shard_text_bytes=50_000
    )
    assert (model.tokens, model.vocabulary) == (total, vocab_size)
    rows = [
        *TRAINING_DOCS,
        (200, generate_text("south", 300, "unseen")),
        (201, generate_text("north", 300, "unseen")),
    ]
    scored = score_documents(
        with_extra_columns(make_docs_df(spark, rows), "score", "slice_no"), model
    ).toArrow()
    assert_same_rows(
        collect_rows(scored, "doc_id", "n_tokens", "n_known", "base_score"),
        [compute_baseline(*row) for row in rows],
    )
    for text, score, perplexity, passthrough in collect_rows(
        scored, "text", "score", "perplexity", "slice_no"
    ):
        assert score == pytest.approx(
            compute_exact_score(text), abs=0.15 * len(reference_tokenize(text))
        )
        assert (perplexity, passthrough) == (
            pytest.approx(10 ** (-score / len(reference_tokenize(text)))),
            "clutter",
        )


def test_model_too_large_to_broadcast_gives_same_scores_without_shuffling_text(
    spark, set_limits
):
    docs = make_docs_df(spark, TRAINING_DOCS)
    model = train_ngram_model(docs, shard_text_bytes=50_000)
    expected = collect_rows(score_documents(docs, model))
    set_limits({MODEL_BYTES: 0})
    scored = score_documents(docs, model)
    # The texts are read from Parquet. Only the model and the hashes and lookup results computed by tasks are shuffled.
    assert set().union(*shuffled_sources(scored)) == {"Scan ExistingRDD", "MapInArrow"}
    assert_same_rows(scored, expected)


def test_each_ngram_order_adds_one_word_of_context(spark):
    train_docs = make_docs_df(spark, [(1, "red mid one"), (2, "blue mid two")] * 50)
    eval_docs = make_docs_df(
        spark, [(1, "red mid one"), (2, "red mid two"), (3, "one mid red")]
    )
    models = [train_ngram_model(train_docs, order) for order in (1, 2, 3)]
    scores = [
        [row.score for row in score_documents(eval_docs, model).collect()]
        for model in models
    ]
    assert scores[0] == pytest.approx([scores[0][0]] * 3)
    assert scores[1][0] == pytest.approx(scores[1][1]) and scores[1][1] > scores[1][2]
    assert scores[2][0] > scores[2][1] > scores[2][2]


def test_fitted_smoothing_gives_high_weight_only_to_predictive_contexts(spark):
    rng = random.Random(0)
    sequential_texts = [
        " ".join(f"w{(start + step) % 300}" for step in range(40))
        for start in range(200)
    ]
    random_texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(200)
    ]
    for texts, expected_weight in ((sequential_texts, 0.95), (random_texts, 0.2)):
        train_docs = make_docs_df(spark, enumerate(texts[1:]))
        held_out = make_docs_df(spark, [(0, texts[0])])
        model = train_ngram_model(train_docs)
        smoothing = fit_smoothing(train_docs, model)
        assert smoothing.trust == expected_weight
        assert (
            score_documents(held_out, model, smoothing).first().score
            > score_documents(held_out, model).first().score
        )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_ngram_model(make_docs_df(spark, []))
    assert score_documents(make_docs_df(spark, []), model).isEmpty()
    assert fit_smoothing(make_docs_df(spark, []), model) == Smoothing()
    scored = score_documents(make_docs_df(spark, [(1, "new")]), model)
    assert collect_rows(scored, "n_tokens", "n_known", "base_score") == [(2, 0, 0.0)]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.55])
    accuracy_on_bad = np.full(5, 0.65)
    is_good = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    assert np.mean((model.posterior(votes) > 0.5) == is_good[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    )


def generate_synthetic_votes(count, accuracy_on_good, accuracy_on_bad):
    rng = np.random.default_rng(1)
    is_good = rng.random((count, 1)) < 0.7
    is_correct = rng.random((count, len(accuracy_on_good))) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    return np.where(is_correct == is_good, 1, -1) * (rng.random(is_correct.shape) < 0.8)


def test_label_model_recovers_wide_range_of_accuracies():
    accuracy_on_good = [0.55, 0.65, 0.75, 0.85, 0.95, 0.99]
    accuracy_on_bad = [0.95, 0.85, 0.75, 0.65, 0.55, 0.2]
    model = LabelModel.fit(
        *np.unique(
            generate_synthetic_votes(200_000, accuracy_on_good, accuracy_on_bad),
            axis=0,
            return_counts=True,
        )
    )
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_label_model_matches_row_by_row_expectation_maximisation():
    votes = generate_synthetic_votes(150, [0.95, 0.9, 0.8, 0.9], [0.9, 0.8, 0.9, 0.4])
    class_prior, accuracies, accuracy_priors = (
        0.5,
        {1: [0.99] * 4, -1: [0.6] * 4},
        {1: 0.99, -1: 0.6},
    )

    def likelihood(row, label):
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies[label], strict=True)
            if vote
        )

    for _ in range(300):
        posteriors = [
            1
            / (
                1
                + (1 - class_prior)
                * likelihood(row, -1)
                / (class_prior * likelihood(row, 1))
            )
            for row in votes.tolist()
        ]
        class_prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        for label, weights in (
            (1, np.array(posteriors)),
            (-1, 1 - np.array(posteriors)),
        ):
            correct_votes, total_votes = (
                [weights[column].sum() for column in mask.T]
                for mask in (votes == label, votes != 0)
            )
            accuracies[label] = [
                (correct + 2 * accuracy_priors[label]) / (total + 2)
                for correct, total in zip(correct_votes, total_votes, strict=True)
            ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies[1], *accuracies[-1]], abs=1e-6
    )
    assert model.posterior(votes) == pytest.approx(posteriors, abs=1e-6)


def test_computes_signals_for_short_text():
    signals = TextSignals(pa.array(["", "Go go\tgo | go go 42.", "go"])).signals
    assert not any(values[0] for values in signals.values())
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "words": 7,
            "word_length": 2,
            "symbols": 1 / 14,
            "capitals": 1 / 14,
            "digits": 2 / 14,
            "plain_words": 5 / 7,
            "short_words": 5 / 7,
            "sentence_ends": 1 / 7,
            "top_word": 4 / 7,
            "variety": 4 / math.sqrt(7),
            "stutters": 2 / 7,
            "repeated_pairs": 1 / 7,
        }
    )


def test_classifier_keeps_held_out_prose_and_drops_corrupted_text(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_text("south", rng.randrange(30, 300), seed)
            if seed % 4
            else generate_corrupted_text(seed)
        )
        for seed in range(300)
    ]
    model = train_quality_model(
        with_extra_columns(
            make_docs_df(spark, [*enumerate(texts[:240]), *EDGE_CASE_DOCS]), "votes"
        )
    )
    assert model.labels.good_share == pytest.approx(0.73, abs=0.05)

    held_out = [(seed, texts[seed], seed % 4 > 0) for seed in range(240, 300)]
    held_out += [
        (None, None, False),
        (1, "", False),
        (2, " \n", False),
        (3, generate_text("south", 3_000, 0), True),
        held_out[1],
    ]
    scored = score_quality(
        with_extra_columns(make_docs_df(spark, held_out, "truth BOOLEAN"), "keep"),
        model,
    )
    assert scored.columns == [
        "doc_id",
        "text",
        "truth",
        "odd.name",
        "quality_score",
        "keep",
    ]
    predictions = collect_rows(scored, "truth", "keep", "quality_score")
    assert len(predictions) == len(held_out) and all(
        label == keep and 0 <= score <= 1 for label, keep, score in predictions
    )


def test_classifier_drops_machine_output_not_targeted_by_labelling_functions(spark):
    texts = [
        (
            generate_machine_output(seed)
            if seed % 4 == 0
            else generate_text("north", 40 + seed, seed)
        )
        for seed in range(300)
    ]
    model = train_quality_model(make_docs_df(spark, enumerate(texts[:200])))
    predictions = collect_rows(
        score_quality(make_docs_df(spark, enumerate(texts[200:])), model),
        "doc_id",
        "keep",
        "quality_score",
    )
    assert all(keep == (doc_id % 4 > 0) for doc_id, keep, _ in predictions)

    for doc_id, _, score in predictions:
        log_odds = model.bias
        for _, columns, values in TextSignals(pa.array([texts[200 + doc_id]])).features(
            bits=16
        ):
            log_odds += sum(
                model.weights[column] * value
                for column, value in zip(columns, values, strict=True)
            )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_classifier_keeps_all_documents_in_clean_corpus(spark):
    docs = make_docs_df(
        spark,
        [(seed, generate_text("north", 20 + 5 * seed, seed)) for seed in range(60)],
    )
    assert (
        score_quality(docs, train_quality_model(docs, sample_rows=30))
        .where("NOT keep")
        .isEmpty()
    )


def test_classifier_trained_on_empty_input_returns_neutral_score(spark):
    model = train_quality_model(make_docs_df(spark, []))
    assert score_quality(make_docs_df(spark, []), model).isEmpty()
    scored = score_quality(make_docs_df(spark, [(1, "words"), (2, None)]), model)
    assert collect_rows(scored, "quality_score") == [(0.5,), (0.0,)]


def test_training_sample_deduplicates_rows(spark):
    rows = (
        [(None, "a text without an id")] * 500
        + [(1, "a repeated row")] * 500
        + [(2, "a repeated row"), (3, None)]
    )
    sample = Counter(
        text
        for (text,) in collect_rows(
            sample_texts(make_docs_df(spark, rows), len(rows), len(rows))
        )
    )
    assert sample == {"a text without an id": 1, "a repeated row": 2, None: 1}
