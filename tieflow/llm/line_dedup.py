"""Cross-document line deduplication, for removing boilerplate such as menus, footers and licence notices.

Only line hashes are shuffled and counted. Duplicated hashes are indexed by a sharded minimal perfect hash, whose slots
point into arrays of fingerprints, counts and owners. Documents then probe those arrays, which avoids a join on lines.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.llm.arrays import (
    to_python_list,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from tieflow.llm.frames import (
    Batches,
    map_slices,
    select_exact_columns,
    protect_passthrough_columns,
)
from tieflow.llm.limits import SHARD_LINES
from tieflow.llm.lookups import Shard, ShardedTable, pack_arrays
from tieflow.llm.perfect_hash import PerfectHash
from tieflow.llm.text import extract_texts
from tieflow.plans.checkpoints import checkpoint


@dataclass(frozen=True)
class LineIndex:
    """An index of a corpus's duplicated line keys of at least ``min_chars`` code points, at about 20 bytes per key."""

    table: ShardedTable
    min_chars: int


def index_lines(docs: DataFrame, min_chars: int = 10) -> LineIndex:
    """Index line keys that occur under two or more ``doc_id`` values, recording the smallest as the key's owner.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Keys are identified by a
    128-bit hash, half of which is stored as the fingerprint. A key's count is the number of rows that contain it. Each
    row with a null ``doc_id`` counts as a separate document and sorts last; a key found only in such rows has no owner
    and is not indexed.
    """

    def extract_line_keys(batches: Batches) -> Batches:
        for batch in batches:
            lines = _LineBatch(batch, min_chars)
            address, fingerprint = lines.keys.view(np.int64).T
            keys = pa.table(
                {"address": address, "fingerprint": fingerprint, "row": lines.key_rows}
            )
            keys = keys.group_by(keys.column_names, use_threads=False).aggregate([])
            yield from keys.append_column(
                "doc_id", pc.take(batch["doc_id"], keys["row"])
            ).drop("row").to_batches()

    df = select_exact_columns(docs, "doc_id", "text").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )
    dup_keys = checkpoint(
        map_slices(
            df, extract_line_keys, "address BIGINT, fingerprint BIGINT, doc_id BIGINT"
        )
        .groupBy("address", "fingerprint")
        .agg(
            F.expr("count(1) AS count"),
            F.expr("min(doc_id) AS owner"),
            F.expr(
                "min(doc_id) < max(doc_id) OR count(doc_id) BETWEEN 1 AND count(1) - 1 AS is_repeated"
            ),
        )
        .where("is_repeated")
        .drop("is_repeated")
    )
    num_shards = max(1, math.ceil(dup_keys.rows / SHARD_LINES.of(docs.sparkSession)))
    sharded = dup_keys.df.withColumn(
        "shard",
        F.expr(f"shiftright(shiftrightunsigned(address, 32) * {num_shards}, 32)"),
    )
    shards = checkpoint(
        sharded.groupBy("shard").applyInArrow(
            _build_shard, "shard BIGINT, payload BINARY"
        )
    )
    return LineIndex(
        ShardedTable(shards, num_shards, _probe_shard, key_width=2, answer_width=2),
        min_chars,
    )


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 2
) -> DataFrame:
    """Remove lines with an indexed count of at least ``min_documents`` from ``text``, except in the owner document.

    Texts of any length are split on line feeds. Adds or overwrites ``n_lines`` (the original line count) and
    ``n_dropped``; all other columns pass through. No row is dropped, even if all its lines are removed. A null or empty
    text counts as one empty line and is left unchanged. All rows with the owner's ``doc_id`` keep the line.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    df, restore = protect_passthrough_columns(docs, "doc_id", "text")
    parse_batch = partial(
        _LineBatch, min_chars=index.min_chars, min_documents=min_documents
    )
    deduplicated = index.table.extend(
        df, "text STRING, n_lines BIGINT, n_dropped BIGINT", parse_batch
    )
    return restore(deduplicated, "n_lines", "n_dropped")


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Apply ``drop_repeated_lines`` without adding or overwriting ``n_lines`` and ``n_dropped``."""
    df, restore = protect_passthrough_columns(docs, "doc_id", "text")
    return restore(drop_repeated_lines(df, index))


class _LineBatch:
    """A batch of documents split into lines, with hashes for the line keys of at least ``min_chars`` code points."""

    def __init__(self, batch: pa.RecordBatch, min_chars: int, min_documents: int = 2):
        self._batch = batch
        self._min_documents = min_documents
        doc_lines = pc.split_pattern(extract_texts(batch), "\n")
        self._lines = doc_lines.flatten()
        self._bounds = doc_lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self._keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                to_python_list(keys.take(self._keyed).cast(pa.binary())),
            )
        )
        self.keys = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.key_rows = segment_ids(self._bounds)[self._keyed]

    def finish(self, lookup_results: np.ndarray) -> dict[str, Any]:
        counts, owner_ids = lookup_results.T
        is_owner = pc.equal(
            self._batch["doc_id"].take(self.key_rows), pa.array(owner_ids)
        ).fill_null(False)
        is_kept = np.ones(len(self._lines), bool)
        is_kept[self._keyed] = (counts < self._min_documents) | is_owner.to_numpy(
            zero_copy_only=False
        )
        n_kept = segment_sums(is_kept, self._bounds)
        n_lines = np.diff(self._bounds)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_kept), self._lines.filter(is_kept)
            ),
            "\n",
        )
        return {
            "text": pc.if_else(n_kept < n_lines, texts, self._batch["text"]),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        }


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.column_stack(
        [lines["address"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = lines["count"].to_numpy()[slot_order]
    arrays = {
        "fingerprints": keys[slot_order, 1],
        "counts": counts.astype(np.min_scalar_type(counts.max())),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "payload": [pack_arrays(arrays | perfect_hash._asdict())],
        }
    )


def _probe_shard(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """Look up ``(count, owner)`` for each key, returning a count of 0 for keys that are not in the shard."""
    slots = PerfectHash(*(shard[name] for name in PerfectHash._fields)).slots(keys)
    is_indexed = (slots >= 0) & (shard["fingerprints"][slots] == keys[:, 1])
    return np.column_stack(
        [shard["counts"][slots].astype(np.int64) * is_indexed, shard["owners"][slots]]
    )
