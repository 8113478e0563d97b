"""Split a large edge table into tiles pinned to their partitions, so iterations shuffle values but not edges.

Vertices are hash-partitioned into tiles, and each edge is co-located with its lower-degree endpoint (Xie et al., 2014).
A hub's edges are thus distributed across all tiles, and its value is sent to each tile once. A step is one shuffle of
*messages*, which are rows of ``(tile, batch, channel, payload, to, figure)``; see ``tasks.tiles``.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import join_endpoints
from tieflow.plans.limits import TILE_EDGES
from tieflow.plans.steps import planned_once
from tieflow.tasks import tiles as in_task
from tieflow.tasks.tiles import COLUMNS, VERTICES, WIRING, Inbox, Message, Tile

SINGLE_BATCH = range(1)

_MESSAGE_SCHEMA = "channel INT, payload BINARY, to INT, figure DOUBLE"
_INBOX_COLUMNS = ("tile", "batch", "channel", "payload")

# Only vertices above this multiple of the mean degree are ranked by degree. There are few, so the join is cheap.
_HUB_DEGREE_THRESHOLD = 3

# Sample one in this many edges to detect hubs. Hubs only affect which endpoint an edge is co-located with.
_EDGES_PER_PROBE = 8

# Maximum number of rows per Arrow record batch emitted by a task.
_ROWS_PER_CHUNK = 20_000


class TiledGraph:
    """A graph partitioned into tiles, built from ``edges`` with non-null 64-bit endpoint ids.

    Steps preserve tile partitioning if they run under ``planned_once(spark, always=True)`` and are saved ``in_place``.
    Otherwise Spark shuffles the tiles, with the same result. The ``columns`` messages hold the other edge columns.
    """

    def __init__(self, edges: Checkpoint, counts_copies: bool = False):
        self.spark = edges.spark
        self._edge_columns = edges.df.dtypes
        cores = self.spark.sparkContext.defaultParallelism
        self._partitions = cores * max(
            1, math.ceil(edges.rows / TILE_EDGES.of(self.spark) / cores)
        )
        # Choose tile keys that hash to different partitions, so that no task gets two tiles.
        candidates = self.spark.range(20 * self._partitions).groupBy(
            F.pmod(F.hash("id"), F.lit(self._partitions))
        )
        tile_keys = sorted(key for _, key in candidates.min("id").collect())
        self._count = len(tile_keys)
        self._names = F.expr(f"array({', '.join(f'{key}L' for key in tile_keys)})")

        def announce_vertices(
            group_key: tuple[pa.Scalar], messages: pa.Table
        ) -> pa.Table:
            inbox = in_task.build_inbox(messages["channel"], messages["payload"])
            return in_task.announce_remote_vertices(
                tile_keys.index(group_key[0].as_py()),
                in_task.deserialize_table(inbox[VERTICES]),
            )

        @F.arrow_udf(f"ARRAY<STRUCT<{_MESSAGE_SCHEMA}>>")
        def build_tile_udf(
            tile: pa.Array, channels: pa.Array, payloads: pa.Array
        ) -> pa.Scalar:
            inbox = in_task.build_inbox(channels, payloads)
            return in_task.messages_to_scalar(
                in_task.build_tile(
                    tile_keys.index(tile[0].as_py()), inbox, counts_copies
                )
            )

        edge_messages = self.delivered(self._packed(self._placed(edges), order="_peer"))
        announcements = edge_messages.groupBy("tile").applyInArrow(
            announce_vertices, _MESSAGE_SCHEMA
        )
        delivered_messages = self.delivered(
            announcements.selectExpr("*", "0L AS batch")
        )
        with planned_once(self.spark, always=True):
            self._layout = checkpoint(
                _aggregate_messages(
                    delivered_messages, build_tile_udf("tile", "channel", "payload")
                ),
                in_place=True,
            ).df
        self.columns = self._layout.where(f"channel = {COLUMNS}")

    def handed(self, df: DataFrame) -> DataFrame:
        """Serialize rows as tables on the ``VERTICES`` channel, addressed to the tile that owns each ``id``.

        Messages default to batch 0 unless ``df`` has a ``_batch`` column.
        """
        batch = F.col("_batch") if "_batch" in df.columns else F.lit(0)
        assigned_df = df.withColumns(
            {
                "_number": self._number_of(F.expr("bigint(id)")),
                "_batch": batch.cast("bigint"),
            }
        )
        return self._packed(assigned_df, order="id")

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages to their destination tiles, dropping those without a destination."""
        addressed_messages = messages.where("to IS NOT NULL").withColumn(
            "tile", self._names[F.col("to")]
        )
        return addressed_messages.select(*_INBOX_COLUMNS).repartition(
            self._partitions, "tile"
        )

    def step(
        self,
        tile_fn: Callable[[Tile, Inbox], list[Message]],
        message_dfs: Sequence[DataFrame],
        batches: range = SINGLE_BATCH,
    ) -> DataFrame:
        """Apply ``tile_fn`` to each tile's local and delivered messages, per batch, and return the new messages."""

        # Unlike other Python UDFs, an aggregate UDF lets Spark know that partitioning is preserved.
        @F.arrow_udf(f"ARRAY<STRUCT<{_MESSAGE_SCHEMA}>>")
        def process_tile_udf(channels: pa.Array, payloads: pa.Array) -> pa.Scalar:
            inbox = in_task.build_inbox(channels, payloads)
            return in_task.messages_to_scalar(
                tile_fn(Tile(inbox[WIRING]), inbox) if WIRING in inbox else []
            )

        input_dfs = (
            df.select(*_INBOX_COLUMNS) for df in (self._wirings(batches), *message_dfs)
        )
        return _aggregate_messages(
            union_all(input_dfs), process_tile_udf("channel", "payload")
        )

    def read(
        self,
        tile_fn: Callable[[Tile, Mapping[int, Inbox]], Iterable[dict]],
        schema: str,
        message_dfs: Sequence[DataFrame],
        batches: range = SINGLE_BATCH,
    ) -> DataFrame:
        """Return the columns ``tile_fn`` produces from each tile and its inboxes, one per DataFrame in ``message_dfs``.

        If ``schema`` has a ``_batch`` column, it is populated with the batch number.
        """
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_tile(
            group_key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            inboxes = defaultdict(dict)
            for row in (
                row
                for record_batch in record_batches
                for row in record_batch.to_pylist()
            ):
                inbox = inboxes[row["inbox"]]
                inbox[row["channel"]] = inbox.get(row["channel"], b"") + row["payload"]
            for output_columns in (
                tile_fn(Tile(inboxes[-1][WIRING]), inboxes) if -1 in inboxes else ()
            ):
                table = pa.table(output_columns)
                table = table.append_column(
                    "_batch", pa.array(np.full(table.num_rows, group_key[1].as_py()))
                )
                yield from table.select(output_schema.names).cast(
                    output_schema
                ).to_batches(_ROWS_PER_CHUNK)

        indexed_dfs = enumerate((self._wirings(batches), *message_dfs), -1)
        tagged_messages = union_all(
            df.selectExpr(*_INBOX_COLUMNS, f"{index} AS inbox")
            for index, df in indexed_dfs
        )
        return tagged_messages.groupBy("tile", "batch").applyInArrow(read_tile, schema)

    def with_ends(self, vertices: Checkpoint, touching: str | None = None) -> DataFrame:
        """Perform the equivalent of an inner ``join_endpoints``, for unique vertices that pass ``is_arrow_compatible``.

        If ``touching`` names a boolean vertex column, return only the edges where it is true for either endpoint.
        """
        vertex_messages = self.delivered(self.handed(vertices.df))
        message_dfs = [
            self.columns,
            vertex_messages,
            self.delivered(self.step(in_task.lend, [vertex_messages])),
        ]
        attributes = [
            (name, dtype) for name, dtype in vertices.df.dtypes if name != "id"
        ]
        endpoint_columns = (
            (f"{endpoint}_{name}", dtype)
            for endpoint in ("src", "dst")
            for name, dtype in attributes
        )
        return self.read(
            partial(in_task.with_ends, touching=touching),
            to_ddl_schema([*self._edge_columns, *endpoint_columns]),
            message_dfs,
        )

    def _placed(self, edges: Checkpoint) -> DataFrame:
        """Add the tile index of each edge's local endpoint as ``_number``, and of its other endpoint as ``_peer``."""
        rank_exprs = (
            f"(nvl({endpoint}__degree, 0), xxhash64({endpoint}, src, dst))"
            for endpoint in ("src", "dst")
        )
        edges_with_degrees = join_endpoints(
            edges.df, _find_hubs(edges).select("id", "degree AS _degree"), "left"
        )
        return (
            edges_with_degrees.select(
                *(f"`{name}`" for name in edges.df.columns),
                F.expr(" <= ".join(rank_exprs)).alias("_near_is_src"),
            )
            .withColumn(
                "_number", self._number_of(F.expr("IF(_near_is_src, src, dst)"))
            )
            .withColumn("_peer", self._number_of(F.expr("IF(_near_is_src, dst, src)")))
            .withColumn("_batch", F.expr("0L"))
        )

    def _packed(self, assigned_df: DataFrame, order: str) -> DataFrame:
        """Serialize rows into columnar payloads per tile ``_number``, which shuffles far less data than single rows."""
        serialize_fn = partial(
            in_task.hand_out, rows_at_once=TILE_EDGES.of(self.spark), order=order
        )
        return assigned_df.mapInArrow(serialize_fn, f"{_MESSAGE_SCHEMA}, batch BIGINT")

    def _wirings(self, batches: range) -> DataFrame:
        return replicate_per_batch(self._layout.where(f"channel = {WIRING}"), batches)

    def _number_of(self, vertex_id: Column) -> Column:
        return F.pmod(F.xxhash64(vertex_id), F.lit(self._count)).cast("int")


def replicate_per_batch(messages: DataFrame, batches: range) -> DataFrame:
    """Replicate each message once per batch in ``batches``."""
    return messages.withColumn(
        "batch", F.expr(f"explode(sequence({batches[0]}L, {batches[-1]}L))")
    )


def is_arrow_compatible(df: DataFrame, *id_cols: str) -> bool:
    """Return whether ``id_cols`` are 64-bit integers and all columns round-trip through Arrow unchanged."""
    supported_types = (
        StringType(),
        BinaryType(),
        BooleanType(),
        DateType(),
        TimestampType(),
        TimestampNTZType(),
    )
    all_supported = all(
        isinstance(field.dataType, NumericType) or field.dataType in supported_types
        for field in df.schema
    )
    return all_supported and all(
        df.schema[name].dataType == LongType() for name in id_cols
    )


def to_ddl_schema(columns: Iterable[tuple[str, str]]) -> str:
    """Format ``(name, type)`` pairs as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def _find_hubs(edges: Checkpoint) -> Checkpoint:
    """Find high-degree vertices in an edge sample. The sampled ``degree`` is roughly proportional to the true one."""
    sampled_edges = edges.df.where(f"pmod(xxhash64(dst, src), {_EDGES_PER_PROBE}) = 0")
    endpoints = sampled_edges.selectExpr("explode(array(src, dst)) AS id")
    degrees = checkpoint(
        endpoints.groupBy("id").agg(F.expr("count(1) AS degree")),
        mean="coalesce(avg(degree), 0)",
    )
    return checkpoint(
        degrees.df.where(
            F.col("degree") > _HUB_DEGREE_THRESHOLD * degrees.totals["mean"]
        )
    )


def _aggregate_messages(messages: DataFrame, agg_expr: Column) -> DataFrame:
    return (
        messages.groupBy("tile", "batch")
        .agg(agg_expr.alias("notes"))
        .selectExpr("tile", "batch", "inline(notes)")
    )
