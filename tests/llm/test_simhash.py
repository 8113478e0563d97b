"""Test SimHash grouping against bit-by-bit reference fingerprints and a brute-force pairwise comparison."""

import random
from collections.abc import Iterable
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tieflow.llm.limits import PAGE_FINGERPRINTS
from tieflow.llm.pigeonring import SegmentRing, link_fingerprints
from tieflow.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from tieflow.operators.components import connected_components
from tieflow.plans.checkpoints import checkpoint

NEAR_DUPLICATE_DOCS = [
    (100 + i, f"{generate_text('north', 400, i % 3)} edit{i // 2}") for i in range(45)
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force_clusters(
    fingerprints: Iterable[int], max_distance: int
) -> list[set[int]]:
    groups = []
    for value in set(fingerprints):
        matches = [
            group
            for group in groups
            if any(
                ((value ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        ]
        groups = [group for group in groups if group not in matches] + [
            {value}.union(*matches)
        ]
    return groups


def random_bit_mask(rng: random.Random, num_bits: int) -> int:
    return reduce(xor, (1 << bit for bit in rng.sample(range(64), num_bits)), 0)


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_simhash(size):
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    assert compute_fingerprints(pa.array(texts), size).tolist() == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_pairs_within_distance_share_a_probe_key_and_pass_chain_filter(distance):
    ring = SegmentRing(distance)
    rng = random.Random(distance)
    differences = np.array(
        [
            random_bit_mask(rng, rng.randint(distance // 2, distance))
            for _ in range(3_000)
        ],
        np.uint64,
    )
    for length in range(1, min(ring.size, 5) + 1):
        is_found = np.zeros(len(differences), bool)
        for start, mask in ring.probes(length):
            candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
            is_found[
                candidates[
                    ring.close(differences[candidates], np.full(len(candidates), start))
                ]
            ] = True
        assert is_found.all()


def test_pair_pruned_by_chain_threshold_is_found_from_another_start():
    two_bits_in_second_segment = np.array([0b11 << 14] * 2, np.uint64)
    assert SegmentRing(4).close(
        two_bits_in_second_segment, starts=np.array([0, 2])
    ).tolist() == [1]


@pytest.mark.parametrize(("distance", "page"), [(4, 1_024), (4, 8), (9, 4)])
def test_linked_components_match_brute_force_clusters(
    spark, set_limits, distance, page
):
    set_limits({PAGE_FINGERPRINTS: page})
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = {
        to_signed_int64(
            rng.choice(centres) ^ random_bit_mask(rng, rng.randint(2, distance + 1))
        )
        for _ in range(400)
    }
    fingerprints = checkpoint(
        spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT")
    )
    components_df = connected_components(
        checkpoint(link_fingerprints(fingerprints, distance))
    ).df.select("id", "component")
    expected = [
        (value, min(group))
        for group in brute_force_clusters(values, distance)
        if len(group) > 1
        for value in group
    ]
    assert 20 < len(expected) < len(values)
    assert_same_rows(components_df, expected)


@pytest.mark.usefixtures("any_corpus_size")
def test_grouping_and_deduplication_match_brute_force(spark):
    rows = [
        (doc_id, text, reference_simhash(text))
        for doc_id, text in EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS
    ]
    group_by_hash = {
        value: frozenset(group)
        for group in brute_force_clusters((row[2] for row in rows), 4)
        for value in group
    }
    min_id_by_group = {
        group: min(
            (
                doc_id
                for doc_id, _, value in rows
                if value in group and doc_id is not None
            ),
            default=None,
        )
        for group in group_by_hash.values()
    }
    assert max(map(len, min_id_by_group)) > 4
    docs_df = with_extra_columns(
        make_docs_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS),
        "fingerprint",
        "component",
        "row_id",
        "Doc_Id",
    )
    expected = [
        (doc_id, value, min_id_by_group[group_by_hash[value]])
        for doc_id, _, value in rows
    ]
    assert_same_rows(near_duplicate_groups(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    retained = [
        (group_by_hash[reference_simhash(text)], doc_id)
        for doc_id, text in collect_rows(deduplicated_df, "doc_id", "text")
    ]
    assert len(retained) == len(min_id_by_group) and dict(retained) == min_id_by_group


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
