"""Format conversation turns as training text with a loss mask, and validate the output by parsing it back."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieflow.llm.arrays import lengths_to_offsets
from tieflow.llm.byte_assembly import EscapedColumn, Marker, assemble_strings
from tieflow.llm.chat_template import ESCAPE, ChatTemplate, unescape
from tieflow.llm.frames import Batches, map_batches, select_exact_columns
from tieflow.llm.text import extract_texts
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import with_running_total

_FORMATTED_SCHEMA = "conv_id BIGINT, part BIGINT, n_turns BIGINT, formatted STRING, loss_starts ARRAY<BIGINT>, loss_stops ARRAY<BIGINT>"
_DIGEST_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"

_DIGESTS_PER_BATCH = 4_096


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_turn_end: bool = False,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)`` as one ``formatted`` text per conversation.

    Returns ``(conv_id, part, n_turns, formatted, loss_starts, loss_stops, is_whole)``. The loss mask consists of the
    code point spans ``formatted[start:stop]``. They cover the text of each turn whose role is in ``loss_roles``, plus
    its end marker if ``loss_on_turn_end`` is set. Conversations larger than ``part_bytes`` have ``is_whole`` set to
    false and are split at turn boundaries into parts of about that size, which are formatted by separate tasks.
    Concatenate them in ascending ``part`` order to get the full text.

    Null texts and roles are treated as empty strings, and a single turn is never split. Duplicate rows are kept as
    separate turns. Ties on ``turn`` are broken deterministically by role and text, and a null ``turn`` sorts last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input gives an empty result.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be at least 1")
    template = template or ChatTemplate()
    turn_struct = F.struct("turn", "role", "text")
    render = partial(
        _format_batches,
        template=template,
        loss_roles=list(loss_roles),
        loss_on_turn_end=loss_on_turn_end,
    )

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        keyed_turns = F.transform(
            F.collect_list(turn_struct),
            lambda x: F.struct(_turn_sort_key(x), x.alias("said")),
        )
        parts = df.groupBy("conv_id", "part").agg(
            F.sort_array(keyed_turns).alias("turns")
        )
        turn_arrays = parts.selectExpr(
            "conv_id", "part", "turns.said.role AS roles", "turns.said.text AS texts"
        )
        return map_batches(turn_arrays, render, _FORMATTED_SCHEMA).withColumn(
            "is_whole", F.lit(is_whole)
        )

    marker_bytes = len(template.turn_start + template.text_start + template.turn_end)
    sized_turns = (
        select_exact_columns(turns, "conv_id", "turn", "role", "text")
        .selectExpr(
            "bigint(conv_id) AS conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .withColumn("conv_key", F.expr("coalesce(string(conv_id), '')"))
        .withColumn(
            "size", F.expr(f"{marker_bytes}L + octet_length(role) + octet_length(text)")
        )
    )
    conv_sizes = sized_turns.groupBy("conv_key").agg(F.sum("size").alias("size"))
    large_keys = checkpoint(
        conv_sizes.where(F.col("size") > part_bytes).select("conv_key")
    )
    small_conv_turns = (
        skew_join(sized_turns, large_keys, ["conv_key"], "left_anti")
        if large_keys.rows
        else sized_turns
    )
    unsplit = format_parts(
        small_conv_turns.withColumn("part", F.expr("0L")), is_whole=True
    )
    if not large_keys.rows:
        return unsplit

    large_conv_turns = checkpoint(
        skew_join(sized_turns, large_keys, ["conv_key"], "left_semi")
    )
    totals = with_running_total(
        large_conv_turns,
        ["conv_key"],
        [_turn_sort_key(turn_struct)],
        F.col("size"),
        "so_far",
    )
    return unsplit.union(
        format_parts(
            totals.withColumn("part", F.expr(f"(so_far - size) DIV {part_bytes}")),
            False,
        )
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute checksums to verify its turns and loss mask.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. ``turns_sha256`` hashes
    every role and text, each followed by a newline, and ``loss_sha256`` hashes the unescaped text in the loss spans.
    Unsplit conversations are hashed without a shuffle. SHA-256 is sequential, so the parts of a split conversation
    are streamed through a single task, one at a time.
    """
    template, arrow_schema = template or ChatTemplate(), to_arrow_schema(
        StructType.fromDDL(_DIGEST_SCHEMA)
    )
    cols = ("conv_id", "part", "formatted", "loss_starts", "loss_stops")

    def compute_digests(batches: Batches) -> Batches:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    df = select_exact_columns(formatted, *cols, "is_whole")
    split_parts = (
        df.where("NOT is_whole")
        .select(*cols)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(
        df.where("is_whole").select(*cols).union(split_parts),
        compute_digests,
        _DIGEST_SCHEMA,
    )


def _turn_sort_key(turn_struct: Column) -> Column:
    """Build a turn's sort key. Its size is bounded because range boundaries are computed on the driver."""
    turn = turn_struct["turn"]
    role = turn_struct["role"]
    text = turn_struct["text"]
    return F.struct(
        turn.isNull(),
        turn,
        role.substr(1, 32),
        text.substr(1, 32),
        F.xxhash64(role, text),
    )


def _format_batches(
    batches: Batches,
    template: ChatTemplate,
    loss_roles: list[str],
    loss_on_turn_end: bool,
) -> Batches:
    for batch in filter(len, batches):
        turn_offsets = lengths_to_offsets(batch["texts"].value_lengths().to_numpy())
        roles, texts = (
            extract_texts(pa.record_batch({"text": batch[name].flatten()}))
            for name in ("roles", "texts")
        )
        role_segment, text_segment = (
            EscapedColumn(strings, template.controls, ESCAPE)
            for strings in (roles, texts)
        )
        header = Marker(template.turn_start), role_segment, Marker(template.text_start)
        strings, positions = assemble_strings(
            [*header, text_segment, Marker(template.turn_end)], turn_offsets
        )

        loss_turns = (
            pc.indices_nonzero(pc.is_in(roles, pa.array(loss_roles, pa.string())))
            .to_numpy()
            .astype(np.int64)
        )
        starts = positions[loss_turns, len(header)]
        stops = positions[loss_turns, len(header) + 1 + loss_on_turn_end]
        span_offsets = np.searchsorted(loss_turns, turn_offsets)
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "n_turns": np.diff(turn_offsets),
                "formatted": strings,
                "loss_starts": pa.ListArray.from_arrays(span_offsets, starts),
                "loss_stops": pa.ListArray.from_arrays(span_offsets, stops),
            }
        )


def _digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in _masked_texts(part):
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _masked_texts(part: dict) -> Iterator[str]:
    for start, stop in zip(part["loss_starts"], part["loss_stops"], strict=True):
        yield unescape(part["formatted"][start:stop])
