"""Hash-sharded lookup tables of compact arrays, used to enrich documents without a join.

A table is broadcast if its measured size is small enough. Otherwise each slice of documents is spilled without a
shuffle, its distinct keys are sent to their shards, and the results are routed back. Neither strategy shuffles text,
and a hot key costs only one lookup per slice.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.llm.arrays import iter_runs, hash_to_bucket
from tieflow.llm.frames import Batches, SchemaExtension, map_slices, with_fields
from tieflow.llm.limits import MODEL_BYTES
from tieflow.plans.checkpoints import Checkpoint, new_shared_path, shuffle_partitions
from tieflow.sources.bucketed import cap_bucket_count, read_bucketed, write_bucketed
from tieflow.tasks.arrays import flag_run_starts

Shard = Mapping[str, np.ndarray]
Probe = Callable[[Shard, np.ndarray], np.ndarray]

_MESSAGE_SCHEMA = "slice_no BIGINT, shard BIGINT, payload BINARY"

# Sixteen consecutive slices share a page, and therefore a file. Responses are routed by page.
_PAGE_EXPR = "slice_no DIV 16"


class ParsedSlice(Protocol):
    """An operator's parsed representation of one slice of documents."""

    keys: np.ndarray
    """One row of unsigned 64-bit hashes per lookup. The first column is the shard key."""

    def finish(self, results: np.ndarray) -> Mapping[str, Any]:
        """Compute the new columns from the lookup results, which have one row per key."""


@dataclass(frozen=True)
class ShardedTable:
    """A table of ``(shard, payload)`` rows and its lookup function. Each payload holds named arrays.

    ``probe`` maps each key of ``key_width`` hashes to ``answer_width`` integers. A missing shard returns zeros.
    """

    shards: Checkpoint
    count: int
    probe: Probe
    key_width: int
    answer_width: int

    def extend(
        self,
        docs: DataFrame,
        fields: str,
        parse: Callable[[pa.RecordBatch], ParsedSlice],
    ) -> DataFrame:
        """Add ``fields`` to the documents by looking up the keys that ``parse`` extracts from them."""
        if self.shards.bytes * _workers_per_executor(
            docs.sparkSession
        ) <= MODEL_BYTES.of(docs.sparkSession):
            return self._extend_in_place(docs, fields, parse)
        return self._extend_by_messages(docs, fields, parse)

    @cached_property
    def _copies(self) -> dict[int, Broadcast]:
        rows = self.shards.df.select("shard", "payload").toLocalIterator(
            prefetchPartitions=True
        )
        return {
            shard: self.shards.spark.sparkContext.broadcast(_unpack_arrays(payload))
            for shard, payload in rows
        }

    def _extend_in_place(
        self,
        docs: DataFrame,
        fields: str,
        parse: Callable[[pa.RecordBatch], ParsedSlice],
    ) -> DataFrame:
        broadcasts = self._copies
        num_shards = self.count
        lookup = self._answering()

        def compute_fields(batch: pa.RecordBatch) -> Mapping[str, Any]:
            parsed = parse(batch)
            keys, inverse = _distinct(parsed.keys)
            results = lookup(None, keys)
            for shard, run in iter_runs(hash_to_bucket(keys[:, 0], num_shards)):
                if shard in broadcasts:
                    results[run] = lookup(broadcasts[shard].value, keys[run])
            return parsed.finish(results.take(inverse, axis=0))

        return with_fields(docs, fields, compute_fields)

    def _extend_by_messages(
        self,
        docs: DataFrame,
        fields: str,
        parse: Callable[[pa.RecordBatch], ParsedSlice],
    ) -> DataFrame:
        num_shards = self.count
        key_width = self.key_width
        lookup = self._answering()
        extension = SchemaExtension(docs, fields)

        def build_requests(batches: Batches) -> Batches:
            for slice_no, _, payload in _iter_messages(batches):
                keys, _ = _distinct(parse(_unpack_batch(payload)).keys)
                runs = iter_runs(hash_to_bucket(keys[:, 0], num_shards))
                yield _message_batch(
                    [(slice_no, shard, keys[run].tobytes()) for shard, run in runs]
                )

        def serve_requests(batches: Batches) -> Batches:
            shard_cache: dict[int, Shard] = {}
            for batch in batches:
                responses = []
                for slice_no, shard, payload in _iter_messages([batch]):
                    if slice_no is None:
                        shard_cache = {shard: _unpack_arrays(payload)}
                    else:
                        keys = np.frombuffer(payload, np.uint64).reshape(-1, key_width)
                        responses.append(
                            (
                                slice_no,
                                shard,
                                _pack_answers(lookup(shard_cache.get(shard), keys)),
                            )
                        )
                yield _message_batch(responses)

        def apply_responses(messages: pa.Table) -> pa.Table:
            *responses, slice_payload = messages.sort_by("shard")["payload"].to_pylist()
            batch = _unpack_batch(slice_payload)
            parsed = parse(batch)
            results = np.concatenate(
                [
                    lookup(None, []),
                    *(np.load(io.BytesIO(response)) for response in responses),
                ]
            )
            return pa.table(
                extension.apply(
                    batch, parsed.finish(results[_distinct(parsed.keys)[1]])
                )
            )

        num_reducers = cap_bucket_count(
            docs.sparkSession, shuffle_partitions(docs.sparkSession)
        )
        slices = _spill_slices(docs, num_reducers).selectExpr(
            "slice_no", "bigint(NULL) AS shard", "payload", "page AS address"
        )

        # With few shards, replicate each across several salt values (``lane``) to keep most reducers busy.
        num_salts = max(1, num_reducers // num_shards)
        requests = slices.mapInArrow(build_requests, _MESSAGE_SCHEMA).withColumn(
            "lane", F.expr(f"pmod(xxhash64(slice_no), {num_salts})")
        )
        replicas = self.shards.df.selectExpr(
            "bigint(NULL) AS slice_no",
            "shard",
            "payload",
            f"explode(sequence(0L, {num_salts - 1})) AS lane",
        )
        responses = (
            replicas.unionByName(requests)
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", F.asc_nulls_first("slice_no"))
            .mapInArrow(serve_requests, _MESSAGE_SCHEMA)
            .withColumn("address", F.expr(_PAGE_EXPR))
            .repartition(num_reducers, "address")
        )
        # Both sides are co-partitioned and the union preserves that, so the slices are not shuffled.
        return (
            slices.unionByName(responses)
            .groupBy("address", "slice_no")
            .applyInArrow(apply_responses, extension.schema)
        )

    def _answering(self) -> Callable[[Shard | None, np.ndarray], np.ndarray]:
        probe, width = self.probe, self.answer_width
        return lambda shard, keys: (
            np.zeros((len(keys), width), np.int64)
            if shard is None
            else probe(shard, keys)
        )


def pack_arrays(arrays: Shard) -> bytes:
    """Serialise the arrays of a shard as its payload."""
    np.savez(sink := io.BytesIO(), **arrays)
    return sink.getvalue()


def _workers_per_executor(spark: SparkSession) -> int:
    """Return the task slots per executor, assuming equally sized executors if ``spark.executor.cores`` is unset."""
    if cores := spark.conf.get("spark.executor.cores", None):
        return max(1, int(cores) // int(spark.conf.get("spark.task.cpus", "1")))
    context = spark.sparkContext._jsc.sc()
    slots = context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )
    num_executors = context.getExecutorMemoryStatus().size() - 1
    return max(1, math.ceil(slots / max(1, num_executors)))


def _unpack_arrays(payload: bytes) -> Shard:
    return dict(np.load(io.BytesIO(payload)))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys by shard and deduplicate them. Also return the inverse indices that reconstruct the input."""
    order = np.argsort(keys[:, 0])
    sorted_keys = keys.take(order, axis=0)
    is_run_start = flag_run_starts(*sorted_keys.T)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start, axis=0), inverse


def _spill_slices(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Write compressed slices to a bucketed table of ``(slice_no, payload, page)`` without a shuffle."""
    spark = docs.sparkSession
    path = new_shared_path(docs.sparkSession, "slices")
    packed = map_slices(docs, _pack_slices, "payload BINARY")
    numbered = packed.selectExpr("monotonically_increasing_id() AS slice_no", "payload")
    write_bucketed(
        numbered.withColumn("page", F.expr(_PAGE_EXPR)),
        path,
        ["page"],
        num_buckets,
        order=["slice_no"],
    )
    return read_bucketed(
        spark,
        path,
        "slice_no BIGINT, payload BINARY, page BIGINT",
        ["page"],
        num_buckets,
    )


def _pack_answers(results: np.ndarray) -> bytes:
    """Serialise results in column-major order, as int32 if they fit, to improve shuffle compression."""
    downcast = results.astype(np.int32)
    np.save(
        sink := io.BytesIO(),
        np.asfortranarray(downcast if np.array_equal(downcast, results) else results),
    )
    return sink.getvalue()


def _pack_slices(slices: Batches) -> Batches:
    for batch in slices:
        sink = io.BytesIO()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"payload": [sink.getvalue()]})


def _unpack_batch(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _iter_messages(batches: Batches) -> Iterator[tuple[int | None, int | None, bytes]]:
    for batch in batches:
        for message in zip(
            batch["slice_no"], batch["shard"], batch["payload"], strict=True
        ):
            yield tuple(field.as_py() for field in message)


def _message_batch(messages: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    fields = pa.struct(
        {"slice_no": pa.int64(), "shard": pa.int64(), "payload": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(messages, fields))
