"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases found in each language's labelled sample. Encoding a pointer to a phrase in
an n-byte sample takes log2(n) bits, and the predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieflow.llm.arrays import to_python_list
from tieflow.llm.automaton import Lanes, SuffixAutomaton
from tieflow.llm.frames import (
    broadcast,
    select_exact_columns,
    protect_passthrough_columns,
    with_fields,
)
from tieflow.llm.text import extract_texts
from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import top_n_per_large_group

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Map control characters to spaces and all digits to zero.
_NORMALISATION_TABLE = bytes.maketrans(
    bytes(range(32)) + b"123456789", b" " * 32 + b"0" * 9
)

# A text whose mean phrase length exceeds this is treated as a near-duplicate rather than an unseen text.
_COPY_PHRASE_BYTES = 32

# Extra phrases allowed per text for names, codes and similar noise, so short texts are not rejected because of them.
_SPARE_PHRASES = 32


class LanguageProfile(SuffixAutomaton):
    """A suffix automaton built from one language's training texts.

    ``usual_rate`` is the 90th percentile of phrases per byte for unseen texts in the language, estimated by parsing a
    held-out half of the texts against the other half. With fewer than two distinct texts it defaults to 1, the maximum
    possible rate.
    """

    def __init__(self, texts: Sequence[bytes]):
        super().__init__(b" ".join(texts))
        self.usual_rate = 1.0
        if len(texts) > 1:
            held_out = Lanes(texts[1::2])
            rates = (
                SuffixAutomaton(b" ".join(texts[::2])).count_phrases(held_out)
                / held_out.lengths
            )
            if (is_unseen := rates * _COPY_PHRASE_BYTES > 1).any():
                self.usual_rate = float(np.quantile(rates[is_unseen], 0.9))


LanguageProfiles = Mapping[str, LanguageProfile]


class SampleLimits(NamedTuple):
    """Limits on the training sample, which also bound the model size at about 20 bytes per byte of text.

    Each language is limited to ``rows`` texts, with a combined size of at most ``text_bytes`` or an equal share of
    ``total_bytes``, whichever is smaller. At least one text is always sampled, and texts are never truncated.
    """

    rows: int = 250
    text_bytes: int = 256 << 10
    total_bytes: int = 8 << 20


def fit_language_profiles(
    docs: DataFrame, limits: SampleLimits | None = None
) -> LanguageProfiles:
    """Build a suffix automaton for each ``lang`` value from the full texts of a bounded sample of its rows.

    Rows are sampled by hash. A text that exceeds the language's byte budget on its own is used only if there is no
    shorter one. Rows with no label or no letters are ignored, texts are deduplicated, and empty input gives a model
    with no languages.
    """
    labelled = select_exact_columns(docs, "doc_id", "lang", "text").where(
        "lang IS NOT NULL"
    )
    hashed_docs = labelled.selectExpr(
        "string(lang) AS lang", "xxhash64(doc_id, text) AS draw", "text"
    )
    sample_keys = _sample_rows(hashed_docs, limits or SampleLimits())
    sample = (
        skew_join(hashed_docs, sample_keys, ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )
    by_language = sample.repartition(
        shuffle_partitions(docs.sparkSession), "lang"
    ).groupBy("lang")
    automata = by_language.applyInArrow(
        _build_automaton, "lang STRING, automaton BINARY"
    )
    return {
        lang: cloudpickle.loads(automaton)
        for lang, automaton in sorted(automata.collect())
    }


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``phrase_bytes`` columns, computed solely from each row's full text.

    ``score`` is the predicted language's per-byte likelihood, normalised across languages to between 0 and 1.
    ``phrase_bytes`` is the mean phrase length in that language, about 1 for an unseen script. Ties are broken by
    ascending language name. Texts that are null, empty or have no letters get ``und`` and zeros, as do all texts if
    ``profiles`` is empty. Duplicate rows get identical results. Existing columns with the output names are
    overwritten, and all others pass through.
    """
    profiles_bc = broadcast(docs.sparkSession, dict(sorted(profiles.items())))
    df, restore = protect_passthrough_columns(docs, "text")
    schema = "lang_pred STRING, score DOUBLE, phrase_bytes DOUBLE"
    predictions = with_fields(
        df,
        schema,
        lambda batch: _identify_batch(extract_texts(batch), profiles_bc.value),
    )
    return restore(predictions, "lang_pred", "score", "phrase_bytes")


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_phrase_bytes: float = 2.0,
    tolerance: float = 2.0,
) -> DataFrame:
    """Drop documents whose language is undetermined or that are a poor match for their predicted language.

    A mean phrase length below ``min_phrase_bytes`` indicates an unknown script. A phrase count above ``tolerance``
    times the usual count for the predicted language indicates an unknown language in a known script; texts of a
    sentence or two are too short for this check and are kept. Retained rows are unchanged. If ``profiles`` is empty,
    only texts with no letters are dropped.
    """
    df, restore = protect_passthrough_columns(docs, "text")
    if not profiles:
        return restore(df.where(F.col("text").rlike(_LETTER)))
    rates = F.map_from_arrays(
        F.lit(list(profiles)),
        F.lit([profile.usual_rate for profile in profiles.values()]),
    )
    max_phrases = (
        tolerance * rates[F.col("lang_pred")] * F.octet_length("text") + _SPARE_PHRASES
    )
    is_within_tolerance = F.octet_length("text") <= max_phrases * F.col("phrase_bytes")
    known_script_docs = identify_languages(df, profiles).where(
        f"score > 0 AND phrase_bytes >= {min_phrase_bytes}"
    )
    return restore(known_script_docs.where(is_within_tolerance))


def _sample_rows(docs: DataFrame, limits: SampleLimits) -> Checkpoint:
    """Select the ``(lang, draw)`` keys of the training sample without shuffling any text."""
    max_bytes = min(
        limits.text_bytes,
        limits.total_bytes // max(docs.select("lang").distinct().count(), 1),
    )
    text_sizes = docs.where(F.col("text").rlike(_LETTER)).selectExpr(
        "lang", "draw", "octet_length(text) AS size"
    )
    ranked = top_n_per_large_group(
        text_sizes,
        ["lang"],
        [F.greatest("size", F.lit(max_bytes)), "draw"],
        limits.rows,
    )
    running_totals = ranked.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("lang").orderBy("rank_no"))
    )
    return checkpoint(
        running_totals.where(f"rank_no = 1 OR so_far <= {max_bytes}").select(
            "lang", "draw"
        )
    )


def _normalise_texts(texts: pa.StringArray) -> list[bytes]:
    return [
        text.translate(_NORMALISATION_TABLE)
        for text in to_python_list(pc.utf8_lower(texts).cast(pa.binary()))
    ]


def _build_automaton(sample: pa.Table) -> pa.Table:
    automaton = LanguageProfile(sorted(set(_normalise_texts(extract_texts(sample)))))
    return pa.table(
        {"lang": sample["lang"][:1], "automaton": [cloudpickle.dumps(automaton)]}
    )


def _identify_batch(
    texts: pa.StringArray, profiles: LanguageProfiles
) -> dict[str, Any]:
    predictions = np.full(len(texts), UNDETERMINED, dtype=object)
    scores, phrase_bytes = np.zeros((2, len(texts)))
    valid_rows = pc.indices_nonzero(pc.match_substring_regex(texts, _LETTER)).to_numpy()
    if profiles and len(valid_rows):
        lanes = Lanes(_normalise_texts(texts.take(valid_rows)))
        phrase_counts = np.column_stack(
            [automaton.count_phrases(lanes) for automaton in profiles.values()]
        )
        # Add 8 bits for the byte that ends each phrase, so tiny samples are not favoured for their shorter pointers.
        phrase_bits = 8 + np.log2(
            [automaton.text_bytes for automaton in profiles.values()]
        )
        likelihoods = np.exp2(-phrase_counts * phrase_bits / lanes.lengths[:, None])
        best_lang_idx = likelihoods.argmax(axis=1)
        predictions[valid_rows] = np.array(list(profiles), dtype=object)[best_lang_idx]
        scores[valid_rows] = likelihoods.max(axis=1) / likelihoods.sum(axis=1)
        phrase_bytes[valid_rows] = (
            lanes.lengths / phrase_counts[np.arange(len(best_lang_idx)), best_lang_idx]
        )
    return {"lang_pred": predictions, "score": scores, "phrase_bytes": phrase_bytes}
