"""Test tokenization, sequence packing and the token store against the tokenizer library's per-text output."""

import json
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_extra_columns,
)
from tieflow.llm import text, tokenizing
from tieflow.llm.grammar import MIN_PAIR_COUNT, Grammar
from tieflow.llm.packing import (
    AttentionCost,
    Piece,
    assign_pieces,
    pack_sequences,
    explode_pieces,
)
from tieflow.llm.token_store import read_documents, read_span, write_token_store
from tieflow.llm.tokenizing import Encoder

SPACES = [" ", "  ", "\n", "\t", "\r", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c"]
FRAGMENTS = st.sampled_from(
    [*SPACES, "'s", "'", ".", ",", "<|endoftext|>", "the", "Z", "7", "é"]
)
TEXTS = st.lists(st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join))
PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 200)),
    min_size=1,
)
CORPUS = [
    *EDGE_CASE_DOCS,
    *((100 + i, generate_text("south", 5 + 7 * i, i)) for i in range(40)),
]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(Path(tokenizer_path).read_text(), end_id=0)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode(encoder, texts) == list(map(ids_of, texts))


def test_word_cache_eviction_does_not_change_token_ids(
    tokenizer_path, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    small_cache_encoder = Encoder(Path(tokenizer_path).read_text(), end_id=0)
    for seed in range(5):
        assert encode(small_cache_encoder, [generate_text("east", 200, seed)]) == [
            ids_of(generate_text("east", 200, seed))
        ]


def test_other_tokenizer_configs_fall_back_to_full_text_encoding(tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode("One,\ntwo.", add_special_tokens=False)
        .ids
    )
    assert encode(Encoder(json.dumps(config), end_id=9), ["One,\ntwo."]) == [
        [*expected, 9]
    ]


def test_slice_batches_keeps_all_documents_intact(monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 10)
    texts = [None, "abcd", "x" * 50, "", "efgh", "ijkl", "mnop", None]
    slices = list(text.slice_batches([pa.record_batch({"text": texts})]))
    assert len(slices) > 1 and all(map(len, slices))
    assert [value for batch in slices for value in batch["text"].to_pylist()] == texts


def test_invalid_utf8_bytes_are_replaced():
    # Synthetic test data with deliberately invalid UTF-8.
    malformed = pa.array([b"ok", b"a\xffb", None]).view(pa.string())
    assert text.extract_texts(pa.record_batch({"text": malformed})).to_pylist() == [
        "ok",
        "a�b",
        "",
    ]


def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity():
    # The 2-token document goes to the fuller sequence, which has the lower cost (3^2 + 3^2 < 5^2).
    # So does the 1-token document, since a cost of 22 is still below 25.
    pieces = assign_pieces(
        [3, 5, 2, 3, 1], capacity=10, cost=AttentionCost(linear=0, quadratic=1)
    )
    assert [(piece.document, piece.sequence, piece.offset) for piece in pieces] == [
        (1, 0, 0),
        (0, 1, 0),
        (3, 1, 3),
        (2, 1, 6),
        (4, 1, 8),
    ]


def test_splits_document_that_fits_no_sequence():
    assert list(assign_pieces([3, 3, 2], 4, AttentionCost()))[2:] == [
        Piece(0, 3, 2, 0, 1),
        Piece(1, 3, 2, 1, 1),
    ]


def test_packing_balances_costs_better_than_concatenation():
    cost = AttentionCost(1, 0.01)
    lengths = np.random.default_rng(0).lognormal(4, 1, 3_000).astype(int).clip(1, 400)
    packed_costs = Counter()
    for piece in assign_pieces(lengths.tolist(), 1024, cost):
        packed_costs[piece.sequence] += cost.of(piece.length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 1024))
    concat_costs = np.bincount(boundaries[:-1] // 1024, cost.of(np.diff(boundaries)))
    assert len(packed_costs) == len(concat_costs)
    assert np.std(list(packed_costs.values())) < np.std(concat_costs) / 3
    assert max(packed_costs.values()) < 0.8 * concat_costs.max()


@pytest.mark.parametrize("capacity", [7, 1024])
def test_packing_includes_every_token_exactly_once(
    spark, tokenizer_path, ids_of, capacity
):
    docs_df = with_extra_columns(
        make_docs_df(spark, CORPUS), "sequence_id", "pieces", "ids", "Text"
    )
    sequences_df = pack_sequences(docs_df, tokenizer_path, capacity, pad_id=5)
    rows = collect_rows(sequences_df, "sequence_id", "input_ids", "n_tokens", "pieces")
    assert len({sequence_id for sequence_id, *_ in rows}) == len(rows)
    assert (
        sum(capacity - num_tokens for _, _, num_tokens, _ in rows)
        < capacity * docs_df.rdd.getNumPartitions()
    )
    for _, packed, num_tokens, pieces in rows:
        assert unpack_token_ids(packed)[num_tokens:] == [5] * (capacity - num_tokens)
        assert [*(piece["offset"] for piece in pieces), num_tokens] == [
            0,
            *np.cumsum([piece["length"] for piece in pieces]),
        ]

    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        explode_pieces(sequences_df).collect(), key=lambda piece: piece.start
    ):
        ids = tokens_by_doc[piece.doc_no, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(ids)
        ids.extend(unpack_token_ids(piece.ids))
    actual = Counter(
        (doc_id, count, tuple(ids)) for (_, doc_id, count), ids in tokens_by_doc.items()
    )
    assert actual == Counter(
        (doc_id, len(ids_of(text)), tuple(ids_of(text))) for doc_id, text in CORPUS
    )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_path):
    equal_length_docs = [(doc_id, "equally long") for doc_id in range(30)]
    input_dfs = (
        make_docs_df(spark, rows).coalesce(1)
        for rows in (equal_length_docs, equal_length_docs[::-1])
    )
    forward, backward = (
        collect_rows(pack_sequences(df, tokenizer_path, 16)) for df in input_dfs
    )
    assert forward == backward


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert explode_pieces(
        pack_sequences(make_docs_df(spark, []), tokenizer_path)
    ).isEmpty()


@settings(max_examples=150, deadline=None)
@given(PHRASES, st.data())
def test_grammar_decodes_any_span_after_round_trip(phrases, data):
    ids = np.array(
        [value for phrase, repeats in phrases for value in phrase * repeats], np.uint32
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_nests_rules_and_tracks_expanded_lengths():
    grammar = Grammar.compress(np.array([7, 9] * 80, np.uint32))
    assert grammar.rules.tolist() == [[0, 1], [2, 2], [3, 3], [4, 4], [5, 5]]
    assert grammar.lengths.tolist() == [1, 1, 2, 4, 8, 16, 32]
    assert grammar.symbols.tolist() == [6] * 5


def test_grammar_round_trips_alphabet_exceeding_16_bits():
    ids = np.tile(np.random.default_rng(0).permutation(200_000)[:70_000], 6).astype(
        np.uint32
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert len(grammar.symbols) < len(ids)
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


def reference_re_pair(ids):
    """Run sequential Re-Pair, replacing the most frequent pair at each step. Return the symbol and rule counts."""
    text, num_rules = "".join(map(chr, ids)), 0
    while True:
        pair = max(
            sorted({text[i : i + 2] for i in range(len(text) - 1)}), key=text.count
        )
        if text.count(pair) < MIN_PAIR_COUNT:
            return len(text), num_rules
        text, num_rules = text.replace(pair, chr(0x10000 + num_rules)), num_rules + 1


def test_grammar_size_is_close_to_reference_re_pair(ids_of):
    ids = (
        ids_of(generate_text("south", 1_500, 0))
        + ids_of(generate_text("north", 60, 0)) * 7
    )
    grammar, (num_symbols, num_rules) = Grammar.compress(
        np.array(ids, np.uint32)
    ), reference_re_pair(ids)
    assert len(grammar.symbols) + 4 * len(grammar.rules) <= 1.06 * (
        num_symbols + 4 * num_rules
    )


@settings(max_examples=150, deadline=None)
@given(PHRASES)
def test_pairs_remaining_after_compression_are_below_min_pair_count(phrases):
    ids = np.array(
        [value for phrase, repeats in phrases for value in phrase * repeats], np.uint32
    )
    compressed = "".join(map(chr, Grammar.compress(ids).symbols))
    assert all(
        compressed.count(compressed[i : i + 2]) < MIN_PAIR_COUNT
        for i in range(len(compressed) - 1)
    )


@pytest.mark.parametrize(("length", "symbol_bytes"), [(30_000, 2), (90_000, 4)])
def test_repeated_long_block_compresses_to_few_symbols_of_expected_width(
    length, symbol_bytes
):
    ids = np.tile(np.random.default_rng(0).integers(0, 20_000, length), 16).astype(
        np.uint32
    )
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    assert len(grammar.symbols) < 64 and grammar.symbols.itemsize == symbol_bytes
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=30), st.integers(1, 32))
def test_assign_pieces_matches_greedy_reference(lengths, capacity):
    cost = AttentionCost()
    expected = []
    remaining = dict(enumerate(lengths))
    free_slots = [capacity] * -(-sum(lengths) // capacity)
    sequence_costs = [0.0] * len(free_slots)
    while remaining[
        document := max(
            remaining, key=lambda document: (remaining[document], -document)
        )
    ]:
        candidates = [
            sequence
            for sequence, free in enumerate(free_slots)
            if free >= min(remaining[document], capacity)
        ]
        sequence = (
            min(candidates, key=sequence_costs.__getitem__)
            if candidates
            else free_slots.index(max(free_slots))
        )
        start = lengths[document] - remaining[document]
        length = min(remaining[document], free_slots[sequence])
        expected.append(
            Piece(sequence, capacity - free_slots[sequence], document, start, length)
        )
        free_slots[sequence], remaining[document] = (
            free_slots[sequence] - length,
            remaining[document] - length,
        )
        sequence_costs[sequence] += cost.of(length)
    assert list(assign_pieces(lengths, capacity, cost)) == expected


def test_store_supports_ordered_reads_and_random_access(
    spark, tmp_path, tokenizer_path, ids_of, monkeypatch
):
    monkeypatch.setattr(text, "SLICE_BYTES", 4_000)
    shuffled_docs = random.Random(0).sample(CORPUS, len(CORPUS))
    store_path = str(tmp_path / "store")
    write_session = spark.newSession()
    write_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_session.conf.set("spark.sql.shuffle.partitions", 4)
    write_token_store(
        with_extra_columns(
            make_docs_df(write_session, shuffled_docs), "part", "text_hash", "TEXT"
        ),
        store_path,
        tokenizer_path,
    )
    assert (
        spark.read.parquet(f"{store_path}/shards").count()
        > spark.read.parquet(f"{store_path}/parts").count()
        == 4
    )

    rows = sorted(
        read_documents(spark, store_path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in CORPUS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    stored_docs = Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in rows
    )
    assert stored_docs == Counter(
        (doc_id, tuple(ids_of(text))) for doc_id, text in CORPUS
    )

    filtered_rows = read_documents(spark, store_path, [8, 120, 9_999]).collect()
    assert sorted(filtered_rows, key=lambda row: row.start) == [
        row for row in rows if row.doc_id in (8, 120)
    ]
    assert read_documents(spark, store_path, []).isEmpty()
    stream = b"".join(row.ids for row in rows)
    for start, stop in [
        (0, 1),
        (5_000, 5_017),
        (len(stream) // 4 - 9_000, len(stream)),
        (40, 40),
    ]:
        chunks = sorted(collect_rows(read_span(spark, store_path, start, stop)))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_store_is_smaller_than_16_bit_ids_and_rejects_overwrite(
    spark, tmp_path, tokenizer_path
):
    docs_df = make_docs_df(
        spark, [(i, generate_text("north", 500, i)) for i in range(60)]
    )
    store_path = tmp_path / "store"
    write_token_store(docs_df, str(store_path), tokenizer_path)
    num_tokens = sum(
        count
        for (count,) in collect_rows(read_documents(spark, str(store_path)), "n_tokens")
    )
    assert sum(map(os.path.getsize, store_path.rglob("*.parquet"))) < 1.2 * num_tokens
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, str(store_path), tokenizer_path)


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer_path):
    write_token_store(make_docs_df(spark, []), str(tmp_path / "store"), tokenizer_path)
    assert read_documents(spark, str(tmp_path / "store")).isEmpty()
    assert read_span(spark, str(tmp_path / "store"), 0, 10).isEmpty()
