"""A document quality classifier trained with weak supervision, so it needs no labelled data.

Heuristic labellers vote on every document, and a label model estimates their accuracies from the vote pattern counts.
Its posteriors are the soft labels for a linear classifier over hashed features, which also generalises to documents
on which the heuristics abstain or disagree.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tieflow.llm.arrays import as_binary
from tieflow.llm.frames import (
    Batches,
    broadcast,
    map_slices,
    select_exact_columns,
    protect_passthrough_columns,
    with_fields,
)
from tieflow.llm.signals import TextSignals
from tieflow.llm.text import extract_texts
from tieflow.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, logistic
from tieflow.plans.checkpoints import checkpoint

# Bounds the number of vote patterns collected to the driver: at most 3**n for n labellers.
_MAX_LABELLERS = 13

# Clip soft labels away from 0 and 1 so that both classes always have weight in the fit.
_LABEL_EPSILON = 1e-3

# Features outnumber examples, so the L1 part of the penalty zeroes out those that only fit noise.
_FIT_PARAMS = {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 40, "tol": 1e-4}

# Non-zero features per training task. Each task sends a full gradient per iteration, so smaller tasks do not pay off.
_TASK_CELLS = 8_000_000


class Labeller(NamedTuple):
    """A labelling function that votes good if a signal is within ``good`` and bad if it is outside ``tolerated``.

    It abstains otherwise, and on texts with fewer than ``min_words`` words, whose ratios are unreliable.
    """

    signal: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 1


# Typical signal ranges for prose in languages that separate words with spaces.
PROSE_LABELLERS = (
    Labeller("words", good=(50, math.inf), tolerated=(5, math.inf), min_words=0),
    Labeller("word_length", good=(3.5, 8), tolerated=(3, 12), min_words=10),
    Labeller("symbols", good=(0, 0.02), tolerated=(0, 0.1)),
    Labeller("capitals", good=(0, 0.1), tolerated=(0, 0.4), min_words=2),
    Labeller("digits", good=(0, 0.05), tolerated=(0, 0.3)),
    Labeller("plain_words", good=(0.9, 1), tolerated=(0.7, 1)),
    Labeller("short_words", good=(0.15, 0.7), tolerated=(0.05, 0.9), min_words=20),
    Labeller("sentence_ends", good=(0.02, 0.2), tolerated=(0.005, 0.5), min_words=20),
    Labeller("top_word", good=(0, 0.15), tolerated=(0, 0.35), min_words=15),
    Labeller("variety", good=(4, math.inf), tolerated=(2, math.inf), min_words=20),
    Labeller("stutters", good=(0, 0.05), tolerated=(0, 0.3), min_words=5),
    Labeller("repeated_pairs", good=(0, 0.25), tolerated=(0, 0.6), min_words=5),
)


class QualityModel(NamedTuple):
    """A linear classifier and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = PROSE_LABELLERS,
    sample_rows: int = 10_000,
    feature_bits: int = 16,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a hash-based sample of about ``sample_rows`` rows.

    Reads only ``doc_id``, which may be null or duplicated, and ``text``. Null text is treated as empty. Duplicate rows
    all count towards the label model but are deduplicated in the sample. Empty input yields a model that scores 0.5
    for every text that has words.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"between 1 and {_MAX_LABELLERS} labellers are needed")
    docs = select_exact_columns(docs, "doc_id", "text")

    def apply_labellers(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        votes = compute_label_matrix(TextSignals(extract_texts(batch)), labellers)
        return {
            "votes": as_binary(
                votes.ravel(), np.arange(len(votes) + 1) * len(labellers)
            )
        }

    patterns = sorted(
        with_fields(docs.select("text"), "votes BINARY", apply_labellers)
        .groupBy("votes")
        .count()
        .collect()
    )
    counts = np.array([count for _, count in patterns], np.int64)
    votes = np.frombuffer(
        b"".join(pattern for pattern, _ in patterns), np.int8
    ).reshape(-1, len(labellers))
    label_model = LabelModel.fit(votes, counts)

    sample_df = sample_texts(docs, sample_rows, int(counts.sum()))
    return QualityModel(
        label_model, *_fit_scorer(sample_df, labellers, label_model, feature_bits)
    )


def sample_texts(docs: DataFrame, sample_rows: int, total_rows: int) -> DataFrame:
    """Sample up to about ``sample_rows`` texts by hash. Duplicate rows share a hash, so the sample is deduplicated."""
    sample_df = docs.where(
        f"pmod(xxhash64(doc_id, text), {max(total_rows, 1)}) < {sample_rows}"
    )
    return sample_df.select("doc_id", "text").distinct().select("text")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is good, and ``keep``, true if it meets ``threshold``.

    Null texts and texts without words score 0. Duplicate rows get identical results. Existing columns with these two
    names are replaced, and all others pass through.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        _, weights, log_odds = broadcast_model.value
        stats = TextSignals(extract_texts(batch))
        for rows, columns, values in stats.features(len(weights).bit_length() - 1):
            log_odds = log_odds + np.bincount(
                rows, weights[columns] * values, len(batch)
            )
        scores = logistic(log_odds) * (stats.signals["words"] > 0)
        return {"quality_score": scores, "keep": scores >= threshold}

    texts_df, restore = protect_passthrough_columns(docs, "text")
    return restore(
        with_fields(texts_df, "quality_score DOUBLE, keep BOOLEAN", score_batch),
        "quality_score",
        "keep",
    )


def compute_label_matrix(
    stats: TextSignals, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return a matrix of votes with one row per text and one column per labeller."""
    votes = np.empty((len(stats.signals["words"]), len(labellers)), np.int8)
    for column, (signal, good, tolerated, min_words) in enumerate(labellers):
        values = stats.signals[signal]
        cases = [
            stats.signals["words"] < min_words,
            values == values.clip(*good),
            values != values.clip(*tolerated),
        ]
        votes[:, column] = np.select(cases, [ABSTAIN, GOOD, BAD], ABSTAIN)
    return votes


def _fit_scorer(
    sample_df: DataFrame,
    labellers: Sequence[Labeller],
    label_model: LabelModel,
    feature_bits: int,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with each text as both a positive and a negative example, weighted by its posterior."""

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            stats = TextSignals(extract_texts(batch))
            posterior = label_model.posterior(
                compute_label_matrix(stats, labellers)
            ).clip(_LABEL_EPSILON, 1 - _LABEL_EPSILON)
            features = _build_sparse_vectors(stats, len(batch), feature_bits)
            nonzero_counts = features.field("indices").value_lengths()
            yield pa.record_batch(
                {"features": features, "posterior": posterior, "cells": nonzero_counts}
            )

    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("posterior", DoubleType())
        .add("cells", IntegerType())
    )
    featurized = checkpoint(
        map_slices(sample_df, featurize, schema), cells="sum(cells)"
    )
    if not featurized.rows:
        return np.zeros(1 << feature_bits), 0.0
    train_df = featurized.df.selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    num_partitions = math.ceil(featurized.totals["cells"] / _TASK_CELLS)
    model = LogisticRegression(weightCol="weight", **_FIT_PARAMS).fit(
        train_df.coalesce(num_partitions)
    )
    return model.coefficients.toArray(), model.intercept


def _build_sparse_vectors(
    stats: TextSignals, num_texts: int, feature_bits: int
) -> pa.StructArray:
    """Sum the hashed features into one vector per text, using Spark ML's sparse vector struct layout."""
    rows, columns, values = map(
        np.concatenate, zip(*stats.features(feature_bits), strict=True)
    )
    flat_indices, inverse = np.unique(
        rows << feature_bits | columns, return_inverse=True
    )
    offsets = np.searchsorted(flat_indices >> feature_bits, np.arange(num_texts + 1))
    fields = {
        "type": np.zeros(num_texts, np.int8),
        "size": np.full(num_texts, 1 << feature_bits, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, (flat_indices % (1 << feature_bits)).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, np.bincount(inverse, values)),
    }
    return pa.record_batch(fields).to_struct_array()
