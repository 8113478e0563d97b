"""On-disk storage for a tokenised corpus, with per-shard Re-Pair compression and random access.

A store is a directory with two Parquet tables. ``shards`` has one row per few megabytes of text, holding the document
metadata and the fields of a ``Grammar``. ``parts`` has one row per write task, holding the corpus offset of its first
token. ``parts`` is written last, so its presence marks the store as complete.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.llm.arrays import as_binary, lengths_to_offsets
from tieflow.llm.frames import Batches, map_slices, select_exact_columns
from tieflow.llm.grammar import Grammar
from tieflow.llm.text import extract_texts
from tieflow.llm.tokenizing import broadcast_encoder
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.ordering import with_running_total

_SHARD_SCHEMA = """
    part BIGINT, start_in_part BIGINT, n_tokens BIGINT, min_doc_id BIGINT, max_doc_id BIGINT,
    doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>,
    alphabet BINARY, rules BINARY, lengths BINARY, symbols BINARY, marks BINARY
"""
_PART_SCHEMA = "part BIGINT, part_start BIGINT, part_stop BIGINT"

# Rows are large, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenise documents, append ``end_id`` to each and write them to a new ``path`` in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``, and a document is never split across shards. Rows are not
    deduplicated: rows with the same ``doc_id`` are ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_shards(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in batches:
            ids, offsets = encoder.value.encode(extract_texts(batch))
            shard = {
                "part": [TaskContext.get().partitionId()],
                "start_in_part": [tokens_written],
                "n_tokens": [len(ids)],
                "min_doc_id": pa.repeat(pc.min(batch["doc_id"]), 1),
                "max_doc_id": pa.repeat(pc.max(batch["doc_id"]), 1),
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_tokens": [np.diff(offsets)],
            }
            yield pa.record_batch(
                shard
                | {
                    name: [field]
                    for name, field in Grammar.compress(ids).to_bytes().items()
                }
            )
            tokens_written += len(ids)

    rows = select_exact_columns(docs, "doc_id", "text").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    shards = map_slices(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        encode_shards,
        _SHARD_SCHEMA,
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = checkpoint(
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts = with_running_total(part_sizes, [], ["part"], F.col("n_tokens"), "part_stop")
    parts.selectExpr(
        "part", "part_stop - n_tokens AS part_start", "part_stop"
    ).write.parquet(f"{path}/parts")


def read_documents(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Decode all documents in a store, or only those in ``doc_ids``, as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit integers.
    """
    requested_ids = None if doc_ids is None else sorted(doc_ids)

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_doc_ids = shard["doc_ids"].values
            lengths = shard["doc_tokens"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            starts = shard["start"].as_py() + offsets[:-1]
            doc_metadata = pa.record_batch(
                {"doc_id": shard_doc_ids, "start": starts, "n_tokens": lengths}
            )
            if requested_ids is None:
                yield doc_metadata.append_column(
                    "ids", as_binary(grammar.decode(0, offsets[-1]), offsets)
                )
            else:
                matched_rows = pc.indices_nonzero(
                    pc.is_in(shard_doc_ids, pa.array(requested_ids, pa.int64()))
                )
                ids = [
                    grammar.decode(offsets[row], offsets[row + 1]).tobytes()
                    for row in matched_rows.to_pylist()
                ]
                yield doc_metadata.take(matched_rows).append_column(
                    "ids", pa.array(ids, pa.binary())
                )

    shards = _read_shards(spark, path)
    if requested_ids is not None:
        range_filter = (
            f"max_doc_id >= {requested_ids[0]} AND min_doc_id <= {requested_ids[-1]}"
            if requested_ids
            else "false"
        )
        shards = shards.where(range_filter).where(
            F.arrays_overlap("doc_ids", F.lit(requested_ids).cast("ARRAY<BIGINT>"))
        )
    shards_with_offsets = _placed(shards, checkpoint(_read_parts(spark, path)))
    return shards_with_offsets.mapInArrow(
        decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Decode the token range ``start:stop`` of the corpus, as one ``(start, ids)`` row per overlapping shard."""

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["start"].as_py()
            local_start = max(start - shard_start, 0)
            local_stop = min(stop - shard_start, shard["n_tokens"].as_py())
            yield pa.record_batch(
                {
                    "start": [shard_start + local_start],
                    "ids": [grammar.decode(local_start, local_stop).tobytes()],
                }
            )

    overlapping_parts = _read_parts(spark, path).where(
        f"greatest(part_start, {start}) < least(part_stop, {stop})"
    )
    parts = checkpoint(overlapping_parts, first="min(part)", last="max(part)")
    shards = _read_shards(spark, path).where(
        F.col("part").between(parts.totals["first"], parts.totals["last"])
    )
    overlapping_shards = _placed(shards, parts).where(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    return overlapping_shards.mapInArrow(decode, "start BIGINT, ids BINARY")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")


def _placed(shards: DataFrame, parts: Checkpoint) -> DataFrame:
    return shards.join(parts.hinted(), "part").withColumn(
        "start", F.expr("part_start + start_in_part")
    )


def _iter_shard_grammars(batches: Batches) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(
                *(shard[name].as_py() for name in Grammar._fields)
            )
