"""Score documents with a word n-gram model stored in log-frequency Bloom filters.

Every training n-gram is counted, with no frequency cut-off, and takes about two bytes in the model. N-grams are
identified by 64-bit hashes. Tasks pre-aggregate their counts and send one packed row to each shard, so frequent words
do not cause skew.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice, product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieflow.llm.arrays import (
    as_binary,
    from_binary,
    concat_ranges,
    hash_to_bucket,
    splitmix64,
    segment_sums,
)
from tieflow.llm.bloom import build_filter, estimate_counts
from tieflow.llm.frames import (
    Batches,
    map_slices,
    select_exact_columns,
    protect_passthrough_columns,
)
from tieflow.llm.lookups import Shard, ShardedTable, pack_arrays
from tieflow.llm.text import Words, extract_texts
from tieflow.plans.checkpoints import checkpoint, shuffle_partitions
from tieflow.tasks.arrays import flag_run_starts

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN = 0

_SLICES_PER_AGGREGATION = 4

# Additive smoothing constant for the unigram baseline.
_BASE_PSEUDOCOUNT = 0.1


class Smoothing(NamedTuple):
    """Jelinek-Mercer interpolation. A context seen c times gets the weight ``trust * c / (c + half_trust_count)``."""

    trust: float = 0.4
    half_trust_count: float = 20.0


# Parameter grid searched by ``fit_smoothing``.
_SMOOTHING_CANDIDATES = tuple(
    Smoothing(*pair)
    for pair in product((0.4, 0.2, 0.6, 0.8, 0.95), (20.0, 1.0, 4.0, 100.0))
)


@dataclass(frozen=True)
class NgramModel:
    """Quantised counts of all n-grams up to ``order``, plus exact unigram counts for the baseline."""

    table: ShardedTable
    order: int
    tokens: int
    vocabulary: int


def train_ngram_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = 32 << 20
) -> NgramModel:
    """Count the n-grams of each full text, tokenised as ASCII-lowercased words followed by one end token.

    One filter is built per ``shard_text_bytes`` of text and per order. Changing this value changes which false
    positives occur but not their rate, so scores differ by at most a few percent. The baseline is always exact.

    A null or empty text yields only the end token, and duplicate rows are all counted. Only ``text`` is read. Empty
    input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_exact_columns(docs, "text")
    text_bytes = (
        texts.selectExpr("sum(coalesce(octet_length(text), 0) + 1)").first()[0] or 1
    )
    num_shards = math.ceil(order * text_bytes / shard_text_bytes)

    def count_ngrams(slices: Batches) -> Batches:
        while key_arrays := [
            _Ngrams(batch, order).keys
            for batch in islice(slices, _SLICES_PER_AGGREGATION)
        ]:
            keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
            shard_ids = hash_to_bucket(keys, num_shards)
            bounds = np.append(np.flatnonzero(flag_run_starts(shard_ids)), len(keys))
            packed = {
                "keys": as_binary(keys, bounds),
                "counts": as_binary(counts.astype(np.uint32), bounds),
            }
            yield pa.record_batch(
                {"shard": shard_ids[bounds[:-1]].astype(np.int32), **packed}
            )

    shards = checkpoint(
        map_slices(texts, count_ngrams, "shard INT, keys BINARY, counts BINARY")
        .repartitionById(
            min(num_shards, shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            _build_shard, "shard INT, payload BINARY, tokens BIGINT, vocabulary BIGINT"
        ),
        tokens="coalesce(sum(tokens), 0)",
        vocabulary="coalesce(sum(vocabulary), 0)",
    )
    table = ShardedTable(
        shards, num_shards, _lookup_counts, key_width=1, answer_width=2
    )
    return NgramModel(
        table, order, shards.totals["tokens"], shards.totals["vocabulary"]
    )


def fit_smoothing(
    docs: DataFrame, model: NgramModel, validation_percent: int = 10
) -> Smoothing:
    """Select the smoothing parameters that maximise the leave-one-out likelihood of the model's training ``docs``.

    Each token is predicted with its own occurrence excluded from the counts. The validation split is a hash-based
    sample of ``validation_percent`` of the texts; if it is empty, the default is returned. Only ``text`` is read.
    """
    validation_df = select_exact_columns(docs, "text").where(
        f"pmod(xxhash64(text), 100) < {validation_percent}"
    )
    parse = partial(
        _SmoothingEvaluator,
        order=model.order,
        tokens=model.tokens,
        vocabulary=model.vocabulary,
    )
    scored_df = model.table.extend(validation_df, "scores ARRAY<DOUBLE>", parse)
    totals = scored_df.selectExpr(
        *(f"coalesce(sum(scores[{i}]), 0)" for i in range(len(_SMOOTHING_CANDIDATES)))
    ).first()
    return _SMOOTHING_CANDIDATES[np.argmax(totals)]


def score_documents(
    docs: DataFrame, model: NgramModel, smoothing: Smoothing | None = None
) -> DataFrame:
    """Score each row's full text, adding ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the text. ``base_score`` uses exact unigram counts c instead, smoothed
    as (c + 0.1) / (N + 0.1 (V + 1)) for N training tokens and vocabulary size V. ``n_known`` counts tokens with c > 0.
    A null or empty text yields only the end token, and duplicate rows get identical results. Other columns pass
    through, except that any with the same name as an output column are overwritten.
    """
    df, restore = protect_passthrough_columns(docs, "text")
    smoothing = smoothing or Smoothing()
    parse = partial(
        _NgramScorer,
        order=model.order,
        tokens=model.tokens,
        vocabulary=model.vocabulary,
        smoothing=smoothing,
    )
    fields = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"
    return restore(
        model.table.extend(df, fields, parse),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "perplexity",
    )


class _Ngrams:
    """The n-gram keys of a slice of documents, grouped by order. Only unigram keys are odd."""

    def __init__(self, batch: pa.RecordBatch, order: int):
        words = Words(pc.ascii_lower(extract_texts(batch)))
        tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN) | 1
        self.bounds = words.bounds + np.arange(len(words.bounds))
        positions = concat_ranges(np.zeros(len(batch), np.int64), np.diff(self.bounds))
        hashes = [tokens]
        for _ in range(1, order):
            hashes.append(splitmix64(splitmix64(np.roll(hashes[-1], 1)) ^ tokens) << 1)
        self.fits = [positions >= length - 2 for length in range(1, order + 1)]
        self.keys = np.concatenate(
            [ngrams[mask] for ngrams, mask in zip(hashes, self.fits, strict=True)]
        )[:, None]

    def probabilities(
        self, estimates: np.ndarray, normaliser: int, smoothing: Smoothing
    ) -> np.ndarray:
        """Compute token probabilities from key counts. ``normaliser`` is training token count plus vocabulary size."""
        counts, *higher_order_counts = np.split(
            estimates, np.cumsum([mask.sum() for mask in self.fits])[:-1]
        )
        # Witten-Bell smoothing towards an open vocabulary, with as many unseen tokens as seen ones.
        probability = (counts + 0.5) / (normaliser + 1)
        for mask, order_counts in zip(self.fits[1:], higher_order_counts, strict=True):
            context_counts = np.roll(counts, 1) * mask
            ngram_counts = np.zeros_like(counts)
            ngram_counts[mask] = order_counts
            # An n-gram cannot be more frequent than its prefix or suffix, which removes some filter false positives.
            counts = np.minimum(ngram_counts, np.minimum(context_counts, counts))
            denominator = np.maximum(context_counts, 1)
            weight = (
                smoothing.trust
                * context_counts
                / (denominator + smoothing.half_trust_count)
            )
            probability += weight * (counts / denominator - probability)
        return probability


class _NgramScorer(_Ngrams):
    def __init__(
        self,
        batch: pa.RecordBatch,
        order: int,
        tokens: int,
        vocabulary: int,
        smoothing: Smoothing,
    ):
        super().__init__(batch, order)
        self._tokens = tokens
        self._vocabulary = vocabulary
        self._smoothing = smoothing

    def finish(self, results: np.ndarray) -> dict[str, Any]:
        n_tokens = np.diff(self.bounds)
        exact_counts = results[: self.bounds[-1], 1]
        base_probs = (exact_counts + _BASE_PSEUDOCOUNT) / (
            self._tokens + _BASE_PSEUDOCOUNT * (self._vocabulary + 1)
        )
        model_probs = self.probabilities(
            results[:, 0], self._tokens + self._vocabulary, self._smoothing
        )
        score = segment_sums(np.log10(model_probs), self.bounds)
        return {
            "n_tokens": n_tokens,
            "n_known": segment_sums(exact_counts > 0, self.bounds),
            "base_score": segment_sums(np.log10(base_probs), self.bounds),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }


class _SmoothingEvaluator(_Ngrams):
    def __init__(self, batch: pa.RecordBatch, order: int, tokens: int, vocabulary: int):
        super().__init__(batch, order)
        self._mass = tokens + vocabulary

    def finish(self, results: np.ndarray) -> dict[str, Any]:
        leave_one_out_counts = (results[:, 0] - 1).clip(min=0)
        log_probs = (
            np.log10(self.probabilities(leave_one_out_counts, self._mass, smoothing))
            for smoothing in _SMOOTHING_CANDIDATES
        )
        return {
            "scores": list(
                np.column_stack(
                    [segment_sums(values, self.bounds) for values in log_probs]
                )
            )
        }


def _build_shard(tallies: pa.Table) -> pa.Table:
    keys, _ = from_binary(tallies["keys"].combine_chunks(), "u8")
    counts, _ = from_binary(tallies["counts"].combine_chunks(), "u4")
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    counts = counts[sort_indices]
    starts = np.flatnonzero(flag_run_starts(keys))
    keys = keys[starts]
    counts = np.add.reduceat(counts, starts, dtype=np.int64)

    is_unigram = keys & 1 == 1
    token_counts = counts[is_unigram]
    arrays = {
        "filter": build_filter(keys, counts),
        "tokens": keys[is_unigram],
        "token_counts": token_counts.astype(
            np.min_scalar_type(token_counts.max(initial=0))
        ),
    }
    totals = {"tokens": [int(token_counts.sum())], "vocabulary": [len(token_counts)]}
    return pa.table(
        {"shard": tallies["shard"][:1], "payload": [pack_arrays(arrays)], **totals}
    )


def _lookup_counts(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """Return each key's estimated count from the Bloom filter and, for unigrams, its exact count."""
    keys, exact_counts = keys[:, 0], np.zeros(len(keys), np.int64)
    if len(shard["tokens"]):
        unigram_idx = np.flatnonzero(keys & 1)
        positions = np.searchsorted(shard["tokens"][:-1], keys[unigram_idx])
        exact_counts[unigram_idx] = shard["token_counts"][positions] * (
            shard["tokens"][positions] == keys[unigram_idx]
        )
    return np.column_stack([estimate_counts(shard["filter"], keys), exact_counts])
