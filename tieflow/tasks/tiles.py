"""One tile of a large graph, and the notes that it exchanges with the others.

A tile owns some vertices and the edges whose *near* end is one of them. Each distinct *far* end is a *port*, which has
a counterpart in the tile that owns that vertex. The ports between two tiles form a *channel*, in the same order on both
sides, so a note carries values without any ids. Even channels lead to the owners of far ends and odd ones back.
"""

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Negative channels hold what is the tile's own: its arrays, its edges' other columns, and rows of its vertices.
WIRING, COLUMNS, VERTICES = -1, -2, -3

Inbox = Mapping[int, bytes]


class Message(NamedTuple):
    """Bytes for a ``channel`` of the tile ``to``, or to keep. ``figure`` is a number for the job to aggregate."""

    channel: int
    payload: bytes
    to: int | None = None
    figure: float | None = None


class Tile:
    """The sorted ``ids`` of a tile's vertices, and the *wires* that join a ``vertex`` to a ``port``.

    The first wires are the edges. The others join each vertex to the ports by which other tiles know it.
    """

    def __init__(self, wiring: bytes):
        arrays = np.load(io.BytesIO(wiring))
        self.number = int(arrays["number"])
        self.ids = arrays["ids"]
        self.far_ids = arrays["far_ids"]
        self.vertex = arrays["vertex"].astype(np.intp)
        self.port = arrays["port"].astype(np.intp)
        self.copies = arrays["copies"]
        self.near_is_src = arrays["near_is_src"]
        bounds = arrays["bounds"].tolist()
        self.channels = list(
            zip(arrays["channels"].tolist(), bounds[:-1], bounds[1:], strict=True)
        )
        self.edges = len(self.near_is_src)
        self.ports = bounds[-1]
        self.near, self.far = self.vertex[: self.edges], self.port[: self.edges]

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``src`` and ``dst`` of the edges."""
        near = self.ids[self.near]
        far = self.far_ids[self.far]
        return np.where(self.near_is_src, near, far), np.where(
            self.near_is_src, far, near
        )

    def note(self, channel: int, payload: bytes) -> Message:
        """Address a payload to the other side of a channel."""
        return Message(2 * self.number + 1 - channel % 2, payload, to=channel // 2)


def announce_remote_vertices(number: int, edges: pa.Table) -> pa.Table:
    """Pack the edges of one tile, and tell every tile which of its vertices are far ends here."""
    src, dst, peer, near_is_src = (
        edges[name].to_numpy() for name in ("src", "dst", "_peer", "_near_is_src")
    )
    near = np.where(near_is_src, src, dst)
    far = np.where(near_is_src, dst, src)
    order = np.lexsort((far, peer))
    near = near[order]
    far = far[order]
    peer = peer[order]
    near_is_src = near_is_src[order]
    opens_port = np.r_[True, far[1:] != far[:-1]]
    far_ids, (peers, sizes) = far[opens_port], np.unique(
        peer[opens_port], return_counts=True
    )
    near_ids, near = np.unique(near, return_inverse=True)
    own = {
        "near_ids": near_ids,
        "near": downcast_unsigned(near),
        "opens_port": opens_port,
        "near_is_src": near_is_src,
    }
    own |= {"far_gaps": np.diff(far_ids, prepend=0), "peers": peers, "sizes": sizes}
    others = edges.drop_columns(["_peer", "_near_is_src", "src", "dst"])
    notes = [
        Message(WIRING, _serialize_arrays(own, np.savez_compressed), number),
        Message(COLUMNS, serialize_table(others.take(order)), number),
    ]
    for to, ids in zip(
        peers.tolist(), np.split(far_ids, np.cumsum(sizes)[:-1]), strict=True
    ):
        notes.append(Message(2 * number + 1, byte_shuffle(np.diff(ids, prepend=0)), to))
    return messages_to_table(notes)


def build_tile(number: int, inbox: Inbox, counts_copies: bool) -> list[Message]:
    """Make the arrays of a ``Tile`` from what was announced to it, and keep its edges' other columns."""
    nothing = np.empty(0, np.int64)
    own = dict.fromkeys(
        ("near_ids", "near", "opens_port", "near_is_src", "far_gaps", "peers", "sizes"),
        nothing,
    )
    own |= np.load(io.BytesIO(inbox[WIRING])) if WIRING in inbox else {}
    asked = {
        channel: np.cumsum(from_bytes(inbox[channel], np.int64))
        for channel in sorted(inbox)
        if channel >= 0
    }
    ids, places = np.unique(
        np.concatenate([own["near_ids"], *asked.values()]), return_inverse=True
    )
    lent = places[len(own["near_ids"]) :]
    edges = len(own["near"])
    copies = np.ones(edges + len(lent), np.int64)
    if counts_copies and edges:
        copies[:edges] = deserialize_table(inbox[COLUMNS])["copies"].to_numpy()
    arrays = {
        "number": number,
        "ids": ids,
        "far_ids": np.cumsum(own["far_gaps"]),
        "vertex": downcast_unsigned(np.r_[places[own["near"]], lent]),
        "port": downcast_unsigned(
            np.r_[
                np.cumsum(own["opens_port"]) - 1,
                len(own["far_gaps"]) + np.arange(len(lent)),
            ]
        ),
        "copies": downcast_unsigned(copies),
        "near_is_src": own["near_is_src"].astype(bool),
        "channels": np.array([*(2 * own["peers"]), *asked]),
        "bounds": np.cumsum([0, *own["sizes"], *map(len, asked.values())]),
    }
    return [
        Message(WIRING, _serialize_arrays(arrays)),
        *([Message(COLUMNS, inbox[COLUMNS])] if edges else []),
    ]


def hand_out(
    parts: Iterable[pa.RecordBatch], rows_at_once: int, order: str
) -> Iterator[pa.RecordBatch]:
    """Pack rows, sorted by ``order``, into notes for the tile of their ``_number`` and for their ``_batch``."""
    for rows in _iter_table_chunks(parts, rows_at_once):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("_batch", "_number", order)]
        )
        batch, number = rows["_batch"].to_numpy(), rows["_number"].to_numpy()
        firsts = np.flatnonzero(
            np.r_[True, (batch[1:] != batch[:-1]) | (number[1:] != number[:-1])]
        )
        rows, bounds = rows.drop_columns(["_batch", "_number"]), pairwise(
            [*firsts.tolist(), len(batch)]
        )
        notes = messages_to_table(
            [
                Message(VERTICES, serialize_table(rows[first:stop]), int(number[first]))
                for first, stop in bounds
            ]
        )
        yield from notes.append_column("batch", pa.array(batch[firsts])).to_batches()


def get_vertex_rows(tile: Tile, inbox: Inbox) -> tuple[np.ndarray, pa.Table]:
    """Return the row that was handed in for each vertex, or -1, and those rows without their ``id``."""
    row_of = np.full(len(tile.ids), -1)
    if VERTICES not in inbox:
        return row_of, pa.table({})
    rows = deserialize_table(inbox[VERTICES])
    rows = rows.filter(rows["id"].is_valid())
    _, vertices, found = np.intersect1d(
        tile.ids, rows["id"].to_numpy(), return_indices=True
    )
    row_of[vertices] = found
    return row_of, rows.drop_columns("id")


def lend(tile: Tile, inbox: Inbox) -> list[Message]:
    """Send the rows of the tile's vertices to the tiles where they are far ends, after a bit per port that has one."""
    (row_of, rows), notes = get_vertex_rows(tile, inbox), []
    row_at_port = np.r_[
        np.full(len(tile.far_ids), -1), row_of[tile.vertex[tile.edges :]]
    ]
    for channel, first, stop in tile.channels:
        wanted = row_at_port[first:stop]
        if (known := wanted >= 0).any():
            notes.append(
                tile.note(
                    channel,
                    np.packbits(known).tobytes()
                    + serialize_table(rows.take(wanted[known])),
                )
            )
    return notes


def with_ends(
    tile: Tile, inboxes: Mapping[int, Inbox], touching: str | None = None
) -> Iterator[dict]:
    """List the edges whose ends both have a row. The inboxes hold their columns, the own rows and those lent."""
    (near_row, own), known, lent = (
        get_vertex_rows(tile, inboxes[1]),
        np.zeros(tile.ports, bool),
        [],
    )
    for channel, first, stop in tile.channels:
        if payload := inboxes[2].get(channel):
            bits = np.frombuffer(payload, np.uint8, (stop - first + 7) // 8)
            known[first:stop] = np.unpackbits(bits, count=stop - first)
            lent.append(deserialize_table(payload[len(bits) :]))
    edges = np.flatnonzero((near_row[tile.near] >= 0) & known[tile.far])
    if not len(edges):
        return
    rows, others, (src, dst) = (
        pa.concat_tables([*lent, own]),
        deserialize_table(inboxes[0][COLUMNS]),
        tile.ends(),
    )
    near, far = (
        near_row[tile.near[edges]] + known.sum(),
        np.cumsum(known)[tile.far[edges]] - 1,
    )
    if touching:
        flags = rows[touching].fill_null(False).to_numpy()
        touched = flags[near] | flags[far]
        edges, near, far = edges[touched], near[touched], far[touched]
    columns = {
        "src": src[edges],
        "dst": dst[edges],
        **{name: others[name].take(edges) for name in others.column_names},
    }
    for end, is_near in (
        ("src", tile.near_is_src[edges]),
        ("dst", ~tile.near_is_src[edges]),
    ):
        columns |= {
            f"{end}_{name}": rows[name].take(np.where(is_near, near, far))
            for name in rows.column_names
        }
    yield columns


def build_inbox(channels: pa.Array, payloads: pa.Array) -> Inbox:
    """Join the payloads of each channel."""
    parts = defaultdict(list)
    for channel, payload in zip(
        channels.to_pylist(), payloads.to_pylist(), strict=True
    ):
        parts[channel].append(payload)
    return {channel: b"".join(joined) for channel, joined in parts.items()}


def downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Return numbers in the smallest unsigned type of up to 32 bits that holds them exactly, if there is one."""
    largest = numbers.max(initial=0)
    if not 0 <= numbers.min(initial=0) <= largest < 2**32:
        return numbers
    whole = numbers.astype(np.min_scalar_type(int(largest)))
    return whole if (whole == numbers).all() else numbers


def byte_shuffle(numbers: np.ndarray) -> bytes:
    """Put the first bytes of all numbers first, then the second and so on, which the shuffle compresses far better."""
    return (
        np.ascontiguousarray(numbers)
        .view(np.uint8)
        .reshape(-1, numbers.itemsize)
        .T.tobytes()
    )


def from_bytes(payload: bytes, kind: np.typing.DTypeLike) -> np.ndarray:
    """Undo ``by_byte``."""
    planes = np.frombuffer(payload, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.flatten().view(kind)


def serialize_table(table: pa.Table) -> bytes:
    """Serialise a table of any columns."""
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue()


def deserialize_table(payload: bytes) -> pa.Table:
    """Undo ``packed``, for one table or several in a row."""
    source, tables = pa.BufferReader(payload), []
    while source.tell() < len(payload):
        tables.append(
            pa.ipc.open_stream(
                source, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_all()
        )
    return pa.concat_tables(tables)


def messages_to_table(notes: list[Message]) -> pa.Table:
    """List notes as ``(channel, payload, to, figure)``."""
    kinds = (pa.int32(), pa.binary(), pa.int32(), pa.float64())
    return pa.Table.from_pylist(
        [note._asdict() for note in notes],
        pa.schema(zip(Message._fields, kinds, strict=True)),
    )


def messages_to_scalar(notes: list[Message]) -> pa.Scalar:
    """Make one value, an array of structs, of some notes."""
    return pa.scalar(notes, pa.list_(pa.struct(messages_to_table([]).schema)))


def _iter_table_chunks(
    parts: Iterable[pa.RecordBatch], rows_at_once: int
) -> Iterator[pa.Table]:
    held, rows = [], 0
    for part in parts:
        held, rows = [*held, part], rows + part.num_rows
        if rows >= rows_at_once:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _serialize_arrays(
    arrays: Mapping[str, np.typing.ArrayLike], save: Callable = np.savez
) -> bytes:
    sink = io.BytesIO()
    save(sink, **arrays)
    return sink.getvalue()
