"""Cost-balanced packing of documents into fixed-length training sequences.

Attention cost is quadratic in document length, so equally full sequences can take very different times, and a training
step waits for the slowest one. Assigning documents longest-first to the least-loaded sequence balances the cost.
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tieflow.llm.arrays import as_binary, lengths_to_offsets, segment_sums
from tieflow.llm.frames import Batches, map_slices, select_exact_columns
from tieflow.llm.text import extract_texts
from tieflow.llm.tokenizing import ID_TYPE, broadcast_encoder

_SEQUENCE_SCHEMA = """
    sequence_id BIGINT, input_ids BINARY, n_tokens BIGINT, cost DOUBLE,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, doc_no: BIGINT, doc_tokens: BIGINT, start: BIGINT, length: BIGINT, offset: BIGINT
    >>
"""


class AttentionCost(NamedTuple):
    """Cost model for a piece of ``n`` tokens. Defaults to a layer of width d = 1024: 24 n d^2 + 4 n^2 d, rescaled."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, tokens: int | np.ndarray) -> float | np.ndarray:
        """Estimate the cost of one piece, or of each piece in an array."""
        return tokens * (self.linear + self.quadratic * tokens)


class Piece(NamedTuple):
    """A span of a document and its position in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    pad_id: int = 0,
    cost: AttentionCost | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning ``(sequence_id, input_ids, n_tokens, cost, pieces)``.

    ``input_ids`` holds ``capacity`` little-endian 32-bit ids: ``n_tokens`` tokens followed by padding. ``pieces`` lists
    the document spans and their offsets in order. Each task packs its own documents in batches of a few megabytes, so
    there is no shuffle and each batch has less than one sequence of padding. Sequence ids are unique and stable across
    task retries, but not consecutive.

    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as needed. Every row is packed,
    even if its ``doc_id`` is null or duplicated; ``doc_no`` distinguishes such rows. Ties in length are broken by
    ascending ``doc_id``. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder, cost = (
        broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id),
        cost or AttentionCost(),
    )

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = next_doc_no = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, bounds = encoder.value.encode(extract_texts(batch))
            doc_tokens = np.diff(bounds)
            plan = sorted(assign_pieces(doc_tokens.tolist(), capacity, cost))
            input_ids = np.full((plan[-1].sequence + 1, capacity), pad_id, ID_TYPE)
            for piece in plan:
                token_start = bounds[piece.document] + piece.start
                input_ids[
                    piece.sequence, piece.offset : piece.offset + piece.length
                ] = ids[token_start:][: piece.length]

            sequence, offset, document, start, length = np.array(plan).T
            piece_bounds = lengths_to_offsets(np.bincount(sequence))
            pieces = {
                "doc_id": batch["doc_id"].take(document),
                "doc_no": next_doc_no + document,
                "doc_tokens": doc_tokens[document],
                "start": start,
                "length": length,
                "offset": offset,
            }
            yield pa.record_batch(
                {
                    "sequence_id": next_sequence_id + np.arange(len(input_ids)),
                    "input_ids": as_binary(
                        input_ids.ravel(), np.arange(len(input_ids) + 1) * capacity
                    ),
                    "n_tokens": segment_sums(length, piece_bounds),
                    "cost": segment_sums(cost.of(length.astype(float)), piece_bounds),
                    "pieces": pa.ListArray.from_arrays(
                        piece_bounds, pa.record_batch(pieces).to_struct_array()
                    ),
                }
            )
            next_sequence_id = next_sequence_id + len(input_ids)
            next_doc_no = next_doc_no + len(batch)

    df = select_exact_columns(docs, "doc_id", "text").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )
    return map_slices(
        df.sortWithinPartitions("doc_id", "text"), pack_partition, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of token ``ids``."""
    pieces = sequences.selectExpr("sequence_id", "input_ids", "inline(pieces)")
    return pieces.selectExpr(
        "* EXCEPT (input_ids)",
        "substring(input_ids, 4 * `offset` + 1, 4 * length) AS ids",
    )


def assign_pieces(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Piece]:
    """Pack into the fewest sequences, assigning the longest remaining document to the least-loaded one it fits in.

    If it fits in none, it is split to fill the sequence with the most free space and the remainder is requeued.
    """
    num_sequences = -(-sum(lengths) // capacity)
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending)
    free_space = [capacity] * num_sequences
    load = [0.0] * num_sequences
    load_heap = [(0.0, sequence) for sequence in range(num_sequences)]
    deferred_heap: list[tuple[int, int]] = []

    while pending:
        neg_remaining, document, start = heapq.heappop(pending)
        required_space = min(-neg_remaining, capacity)
        while (
            deferred_heap
            and free_space[sequence := deferred_heap[0][1]] >= required_space
        ):
            heapq.heappop(deferred_heap)
            heapq.heappush(load_heap, (load[sequence], sequence))
        while load_heap and free_space[sequence := load_heap[0][1]] < required_space:
            heapq.heappop(load_heap)
            heapq.heappush(deferred_heap, (-free_space[sequence], sequence))

        _, sequence = heapq.heappop(load_heap or deferred_heap)
        length = min(required_space, free_space[sequence])
        yield Piece(sequence, capacity - free_space[sequence], document, start, length)
        free_space[sequence] -= length
        load[sequence] += cost.of(length)
        if free_space[sequence]:
            heapq.heappush(load_heap, (load[sequence], sequence))
        if neg_remaining + length:
            heapq.heappush(pending, (neg_remaining + length, document, start + length))
