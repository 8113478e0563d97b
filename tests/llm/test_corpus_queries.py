"""Test the built-in queries on the supplied tables against SQL, brute-force references and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import split_words
from tests.llm.test_simhash import reference_simhash, brute_force_clusters
from tieflow.llm import queries
from tieflow.sources.tables import read_table


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(spark, larger_data_dir):
    return {
        row.doc_id: row
        for row in read_table(spark, larger_data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    }


def test_packed_pieces(spark, larger_data_dir, docs, ids_of):
    token_ids = {doc_id: ids_of(doc.text) for doc_id, doc in docs.items()}
    pieces = queries.packed_pieces(spark, larger_data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert (
            piece.doc_tokens == len(token_ids[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_stored_token_ids(spark, larger_data_dir, docs, ids_of):
    expected, offset = [], 0
    for doc_id, doc in docs.items():
        token_ids = ids_of(doc.text)
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, larger_data_dir), expected)


def test_document_languages(spark, larger_data_dir, docs):
    actual = queries.document_languages(spark, larger_data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in docs
    }
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id].lang for row in actual if row.held_out]
        )
        > 0.98
    )


def test_near_duplicate_documents(spark, data_dir):
    hashes = {
        doc.doc_id: reference_simhash(doc.text)
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    clusters = [
        [doc_id for doc_id in hashes if hashes[doc_id] in cluster]
        for cluster in brute_force_clusters(hashes.values(), 4)
    ]
    expected = [
        (doc_id, f"{hashes[doc_id] % 2**64:016x}", min(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)


def test_document_quality_matches_held_out_labels(spark, larger_data_dir):
    labels_df = read_table(spark, larger_data_dir, "labels")
    predictions_df = queries.document_quality(spark, larger_data_dir).join(
        labels_df, "doc_id"
    )
    confusion = Counter(collect_rows(predictions_df, "quality", "keep"))
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_source_mix(spark, larger_data_dir, docs):
    actual = queries.source_mix(spark, larger_data_dir).collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(split_words(doc.text)) for doc_id, doc in docs.items()
    }
    for source in {doc.source for doc in docs.values()}:
        source_rows = [row for row in actual if docs[row.doc_id].source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_nearest_embeddings(spark, larger_data_dir):
    rows = collect_rows(
        read_table(spark, larger_data_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows, strict=True))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], ids[nbr])
        for row in np.flatnonzero(ids % 20 == 0)
        for nbr in np.argsort(-scores[row])[:20]
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, larger_data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_deduplicated_lines(spark, larger_data_dir):
    actual = queries.deduplicated_lines(spark, larger_data_dir)
    assert_matches_sql(actual, queries.DEDUPLICATED_LINES_SQL, larger_data_dir)


def test_top_inner_products(spark, larger_data_dir):
    actual = queries.top_inner_products(spark, larger_data_dir)
    assert_matches_sql(actual, queries.TOP_INNER_PRODUCTS_SQL, larger_data_dir)


def test_document_likelihoods_beat_baseline_on_held_out_docs(
    spark, larger_data_dir, docs
):
    actual = queries.document_likelihoods(spark, larger_data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 10) == 0 for doc_id in docs
    }
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert (
        np.mean([row.base_score < row.score < 0 for row in actual if row.held_out])
        > 0.9
    )


def test_source_divergences(spark, larger_data_dir):
    actual = queries.source_divergences(spark, larger_data_dir)
    assert_matches_sql(actual, queries.SOURCE_DIVERGENCES_SQL, larger_data_dir)
