"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) of word shingles.

Texts are fingerprinted map-side, so only fingerprints are shuffled. Fingerprints are deduplicated before any
comparison, so a large group of exact duplicates costs no more than one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.llm.arrays import concat_ranges
from tieflow.llm.frames import (
    select_exact_columns,
    protect_passthrough_columns,
    with_fields,
)
from tieflow.llm.pigeonring import link_fingerprints
from tieflow.llm.text import Words, extract_texts
from tieflow.operators.components import connected_components
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join

_SEED = 42

# Composite key that identifies rows even with null or duplicate ids. Both parts are non-null, so are safe join keys.
_ROW_KEY_EXPRS = {
    "row_id": "coalesce(CAST(doc_id AS BIGINT), 0)",
    "row_hash": "xxhash64(doc_id IS NULL, text)",
}


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign every row to a near-duplicate group, returning ``(doc_id, fingerprint, component_id)``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. A group is a connected component of
    matches, identified by its smallest ``doc_id``. Texts are ASCII-lowercased and never truncated. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts without words get fingerprint 0, which is
    matched like any other. Duplicate rows are all returned. Rows with a null ``doc_id`` are grouped too, but a group
    of only such rows has a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_duplicate_groups(
        select_exact_columns(docs, "doc_id", "text"), shingle_words, max_distance
    )
    groups = members.groupBy("component").agg(
        F.expr("min(doc_id) AS name"), F.expr("count(1) AS members")
    )
    labelled_df = skew_join(
        members,
        checkpoint(groups.where("members > 1").drop("members")),
        ["component"],
        "left",
    )
    return labelled_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(name, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id``, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are deduplicated to one.
    """
    df, restore = protect_passthrough_columns(docs, "doc_id", "text")
    df = df.withColumns({name: F.expr(sql) for name, sql in _ROW_KEY_EXPRS.items()})
    key_cols = list(_ROW_KEY_EXPRS)
    members = _assign_duplicate_groups(
        df.select("doc_id", "text", *key_cols), shingle_words, max_distance
    )
    ranked_df = members.withColumn(
        "place", F.expr("struct(doc_id IS NULL AS is_last, row_id, row_hash)")
    )
    canonical = ranked_df.groupBy("component").agg(
        F.expr("min(place) AS place"), F.expr("count(1) AS members")
    )
    canonical = canonical.where("members > 1").selectExpr(
        "component", "place.row_id AS id", "place.row_hash AS hash"
    )
    duplicate_keys = checkpoint(
        skew_join(members, checkpoint(canonical), ["component"])
        .groupBy(*key_cols, F.expr("row_id = id AND row_hash = hash").alias("stays"))
        .count()
        .where("NOT stays OR count > 1"),
        repeated="count_if(stays)",
    )

    deduped_df = restore(
        skew_join(df, duplicate_keys.select(*key_cols), key_cols, "anti")
    )
    if duplicate_keys.totals["repeated"]:
        tied_keys = duplicate_keys.where(
            "stays", duplicate_keys.totals["repeated"]
        ).select(*key_cols)
        return deduped_df.union(
            restore(skew_join(df, tied_keys, key_cols, "semi").dropDuplicates(key_cols))
        )
    return deduped_df


def compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = Words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    stops = starts + np.repeat(np.minimum(word_counts, shingle_words), n_shingles)
    spans = map(
        slice, memoryview(words.offsets[starts]), memoryview(words.offsets[stops] - 1)
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")

    # Building a histogram for each of the eight bytes is cheaper than counting 64 bits individually.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _assign_duplicate_groups(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and a ``component`` that identifies its near-duplicate group."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            "fingerprint": compute_fingerprints(extract_texts(batch), shingle_words)
        }

    fingerprints_df = checkpoint(
        with_fields(df, "fingerprint BIGINT", fingerprint_batch).drop("text")
    ).df
    components = _cluster_fingerprints(
        checkpoint(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    labelled_df = skew_join(fingerprints_df, components, ["fingerprint"], "left")
    return labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _cluster_fingerprints(fingerprints: Checkpoint, max_distance: int) -> Checkpoint:
    edges = checkpoint(link_fingerprints(fingerprints, max_distance))
    return connected_components(edges).select("id AS fingerprint", "component")
