"""Per-tile supersteps of a breadth-first search from a batch of roots, tracked in bitmask lanes."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np

from tieflow.tasks.tiles import (
    VERTICES,
    Inbox,
    Message,
    Tile,
    byte_shuffle,
    from_bytes,
    downcast_unsigned,
    get_vertex_rows,
    deserialize_table,
)

# State channels: visited lanes per vertex, a level's path counts and per-path flows, the path counts received in the
# forward pass, the per-path flows received in the backward pass, and vertex weights.
SEEN, PATHS, PULLS, HEARD, REPLIES, WEIGHTS = range(-4, -10, -1)

# A tile's stored state, keyed by distance.
StateByLevel = Mapping[int, Inbox]


class LaneValues(NamedTuple):
    """A lane bitmask per vertex or port, with an optional value per set bit, ordered by index and then by lane."""

    masks: np.ndarray
    values: np.ndarray | None

    def offsets(self) -> np.ndarray:
        """Return the start offset into ``values`` for each vertex or port, followed by the final end offset."""
        return np.r_[0, np.cumsum(np.bitwise_count(self.masks), dtype=np.intp)]

    def in_lane(
        self, lane: int, offsets: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the positions in ``values`` of ``lane`` at the given ``indices``, which must have that lane set."""
        return offsets[indices] + np.bitwise_count(
            self.masks[indices] & ((1 << lane) - 1)
        )


def start(tile: Tile, inbox: Inbox, width: int, counts: bool) -> list[Message]:
    """Seed and send the initial frontier from the roots in the inbox, given as vertex rows with a ``lane``."""
    if VERTICES not in inbox:
        return []
    roots = deserialize_table(inbox[VERTICES])
    masks = np.zeros(len(tile.ids), get_mask_dtype(width))
    lane_bits = 1 << roots["lane"].to_numpy().astype(masks.dtype)
    np.bitwise_or.at(
        masks, np.searchsorted(tile.ids, roots["id"].to_numpy()), lane_bits
    )
    frontier = LaneValues(
        masks, np.ones(np.bitwise_count(masks).sum()) if counts else None
    )
    return [
        Message(SEEN, encode_lane_values(masks)),
        *_build_level_messages(tile, frontier, ~np.zeros(tile.ports, masks.dtype)),
    ]


def advance(
    tile: Tile, inbox: Inbox, width: int, counts: bool, returns: bool
) -> list[Message]:
    """Compute and send the next frontier from the received port values.

    If ``returns`` is set, also store the ports' contributions for the backward pass.
    """
    visited = decode_lane_values(inbox.get(SEEN), len(tile.ids), width).masks
    received = receive_port_values(tile, inbox, width, counts)
    frontier = _sum_along_links(received, tile.port, tile.vertex, tile.copies, ~visited)
    messages = [Message(SEEN, encode_lane_values(visited | frontier.masks))]
    if not frontier.masks.any():
        return messages
    num_remote = len(tile.far_ids)
    if returns:
        parent_masks = _sum_along_links(
            LaneValues(frontier.masks, None),
            tile.vertex,
            tile.port,
            tile.copies,
            received.masks,
        ).masks
        identity = np.arange(num_remote)
        messages.append(
            Message(
                HEARD,
                encode_lane_values(
                    parent_masks,
                    _sum_along_links(
                        received, identity, identity, np.ones(num_remote), parent_masks
                    ).values,
                ),
            )
        )
    # A remote endpoint that just sent in a lane is already visited in that lane, so skip sending back to it.
    received.masks[num_remote:] = 0
    return messages + _build_level_messages(tile, frontier, ~received.masks)


def retreat(tile: Tile, inbox: Inbox, demand: float, width: int) -> list[Message]:
    """Accumulate a level's per-path flows, and send them back only through the ports its paths arrived on."""
    if PATHS not in inbox:
        return []
    frontier = decode_lane_values(inbox[PATHS], len(tile.ids), width)
    received = receive_port_values(tile, inbox, width, True)
    if WEIGHTS in inbox:
        demand = demand * np.repeat(
            np.frombuffer(inbox[WEIGHTS]), np.bitwise_count(frontier.masks)
        )
    downstream = _sum_along_links(
        received, tile.port, tile.vertex, tile.copies, frontier.masks, fills=True
    )
    flow_per_path = LaneValues(
        frontier.masks, demand / frontier.values + downstream.values
    )
    num_remote = len(tile.far_ids)
    remote_payload = encode_lane_values(
        received.masks[:num_remote], received.values[: received.offsets()[num_remote]]
    )
    parent_masks = decode_lane_values(inbox.get(HEARD), tile.ports, width).masks
    outgoing = send_port_values(
        tile,
        _sum_along_links(
            flow_per_path, tile.vertex, tile.port, tile.copies, parent_masks
        ),
    )
    return [
        Message(PULLS, encode_lane_values(*flow_per_path)),
        Message(REPLIES, remote_payload),
        *outgoing,
    ]


def weigh(tile: Tile, inbox: Inbox, width: int) -> list[Message]:
    """Store the ``weight`` supplied in the inbox for each of the tile's vertices."""
    row_idx, rows = get_vertex_rows(tile, inbox)
    return [
        Message(
            WEIGHTS, rows["weight"].take(row_idx).to_numpy().astype(float).tobytes()
        )
    ]


def seen_vertices(tile: Tile, kept: StateByLevel) -> Iterator[dict]:
    """Yield the ``id`` of the vertices visited by a single-lane search."""
    yield {
        "id": tile.ids[decode_lane_values(kept[0][SEEN], len(tile.ids), 1).masks != 0]
    }


def unseen_edges(tile: Tile, kept: StateByLevel) -> Iterator[dict]:
    """Yield the ``src`` and ``dst`` of the edges not visited by a completed single-lane search."""
    (src, dst), unvisited = (
        tile.ends(),
        decode_lane_values(kept[0][SEEN], len(tile.ids), 1).masks[tile.near] == 0,
    )
    yield {"src": src[unvisited], "dst": dst[unvisited]}


def states(
    tile: Tile,
    kept: StateByLevel,
    levels: int,
    width: int,
    measures: Sequence[tuple[str, int]],
) -> Iterator[dict]:
    """Yield each level as ``(id, dist, lanes)``, plus a column per lane for each ``(name, channel)`` measure."""
    for dist in _reached_levels(kept, levels):
        masks = decode_lane_values(kept[dist][PATHS], len(tile.ids), width).masks
        indices = np.flatnonzero(masks)
        lanes = masks[indices].astype(np.int64)
        columns = {
            "id": tile.ids[indices],
            "dist": np.full(len(indices), dist, np.int32),
            "lanes": lanes,
        }
        for name, channel in measures:
            values = np.zeros((width, len(indices)))
            is_set = (lanes[:, None] >> np.arange(width) & 1).astype(bool)
            values.T[is_set] = decode_lane_values(
                kept[dist][channel], len(tile.ids), width
            ).values
            columns |= {f"{name}{lane}": values[lane] for lane in range(width)}
        yield columns


def named_states(
    tile: Tile, kept: StateByLevel, levels: int, **shape: Any
) -> Iterator[dict]:
    """Inner-join the output of ``states`` with the vertex rows stored in ``kept[levels]``."""
    row_idx, rows = get_vertex_rows(tile, kept[levels])
    for columns in states(tile, kept, levels, **shape):
        join_idx = row_idx[np.searchsorted(tile.ids, columns["id"])]
        if (has_match := join_idx >= 0).any():
            vertex_cols = {
                name: rows[name].take(join_idx[has_match]) for name in rows.column_names
            }
            yield {
                name: column[has_match] for name, column in columns.items()
            } | vertex_cols


def flows(
    tile: Tile, kept: StateByLevel, levels: int, width: int, times_distance: bool
) -> Iterator[dict]:
    """Yield the total flow and the number of contributing roots for each edge, in both directions."""
    sums = np.zeros(2 * tile.edges)
    root_counts = np.zeros(2 * tile.edges, np.int64)
    for dist, _, edges, is_forward, flow in _iter_shortest_path_arcs(
        tile, kept, levels, width
    ):
        arc_idx = 2 * edges + is_forward
        sums[arc_idx] += flow * (dist - 0.5) if times_distance else flow
        root_counts[arc_idx] += 1
    src, dst = tile.ends()
    forward = {"forth": sums[1::2], "forth_users": root_counts[1::2]}
    backward = {"back": sums[::2], "back_users": root_counts[::2]}
    yield {
        "src": src,
        "dst": dst,
        "copies": tile.copies[: tile.edges].astype(np.int64),
        **forward,
        **backward,
    }


def dag(tile: Tile, kept: StateByLevel, levels: int, width: int) -> Iterator[dict]:
    """Yield the edges of each root's shortest-path DAG, with the flow on a single copy of each edge."""
    all_src, all_dst = tile.ends()
    for dist, lane, edges, is_forward, flow in _iter_shortest_path_arcs(
        tile, kept, levels, width
    ):
        src, dst = all_src[edges], all_dst[edges]
        yield {
            "lane": np.full(len(edges), lane, np.int32),
            "src": src,
            "dst": dst,
            "copies": tile.copies[edges].astype(np.int64),
            "parent": np.where(is_forward, src, dst),
            "child": np.where(is_forward, dst, src),
            "dist": np.full(len(edges), dist, np.int32),
            "flow": flow,
        }


def _iter_shortest_path_arcs(
    tile: Tile, kept: StateByLevel, levels: int, width: int
) -> Iterator[tuple]:
    """Yield tuples of (child distance, lane, edge indices, whether each parent is ``src``, edge flows)."""
    for dist in _reached_levels(kept, levels):
        path_counts, flow_per_path = (
            decode_lane_values(kept[dist][channel], len(tile.ids), width)
            for channel in (PATHS, PULLS)
        )
        remote_counts = decode_lane_values(kept[dist].get(HEARD), tile.ports, width)
        remote_flows = decode_lane_values(kept[dist][REPLIES], len(tile.far_ids), width)
        inbound = (
            dist,
            remote_counts,
            tile.far,
            flow_per_path,
            tile.near,
            ~tile.near_is_src,
        )
        outbound = (
            dist + 1,
            path_counts,
            tile.near,
            remote_flows,
            tile.far,
            tile.near_is_src,
        )
        for child_dist, parent_counts, parent, child_flows, child, is_forward in (
            inbound,
            outbound,
        ):
            parent_offsets = parent_counts.offsets()
            child_offsets = child_flows.offsets()
            for lane, edges in iter_lanes(
                parent_counts.masks[parent] & child_flows.masks[child]
            ):
                flow = parent_counts.values[
                    parent_counts.in_lane(lane, parent_offsets, parent[edges])
                ]
                flow *= child_flows.values[
                    child_flows.in_lane(lane, child_offsets, child[edges])
                ]
                yield child_dist, lane, edges, is_forward[edges], flow


def _sum_along_links(
    source: LaneValues,
    tails: np.ndarray,
    heads: np.ndarray,
    multiplicity: np.ndarray,
    head_masks: np.ndarray,
    fills: bool = False,
) -> LaneValues:
    """Sum values along the links into their heads, restricted to the lanes set in ``head_masks``.

    If ``fills`` is set, every lane in ``head_masks`` gets a sum, defaulting to zero.
    """
    link_masks = source.masks[tails] & head_masks[heads]
    active = np.flatnonzero(link_masks != 0)
    link_masks = link_masks[active]
    tails = tails[active]
    heads = heads[active]
    multiplicity = multiplicity[active]
    masks = head_masks if fills else np.zeros_like(head_masks)
    if not fills:
        np.bitwise_or.at(masks, heads, link_masks)
    if source.values is None:
        return LaneValues(masks, None)
    sums = LaneValues(masks, np.zeros(np.bitwise_count(masks).sum()))
    src_offsets = source.offsets()
    dst_offsets = sums.offsets()
    for lane, links in iter_lanes(link_masks):
        values = (
            source.values[source.in_lane(lane, src_offsets, tails[links])]
            * multiplicity[links]
        )
        np.add.at(sums.values, sums.in_lane(lane, dst_offsets, heads[links]), values)
    return sums


def iter_lanes(masks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each active lane with the indices of the masks that have it set."""
    active_lanes = int(np.bitwise_or.reduce(masks))
    for lane in range(active_lanes.bit_length()):
        if active_lanes >> lane & 1:
            yield lane, np.flatnonzero(masks & (1 << lane) != 0)


def _build_level_messages(
    tile: Tile, frontier: LaneValues, port_masks: np.ndarray
) -> list[Message]:
    max_path_count = 0.0 if frontier.values is None else float(frontier.values.max())
    outgoing = send_port_values(
        tile,
        _sum_along_links(frontier, tile.vertex, tile.port, tile.copies, port_masks),
    )
    return [
        Message(PATHS, encode_lane_values(*frontier), figure=max_path_count),
        *outgoing,
    ]


def send_port_values(tile: Tile, port_values: LaneValues) -> Iterator[Message]:
    """Yield one message per non-empty channel, sending its port values to the peer ports."""
    offsets = port_values.offsets()
    for channel, first, stop in tile.channels:
        if offsets[first] < offsets[stop]:
            values = (
                None
                if port_values.values is None
                else port_values.values[offsets[first] : offsets[stop]]
            )
            yield tile.note(
                channel, encode_lane_values(port_values.masks[first:stop], values)
            )


def receive_port_values(
    tile: Tile, inbox: Inbox, width: int, counts: bool
) -> LaneValues:
    """Decode the lane masks received on the tile's ports, including their values if ``counts`` is set."""
    parts = [
        decode_lane_values(inbox.get(channel), stop - first, width)
        for channel, first, stop in tile.channels
    ]
    masks, values = map(np.concatenate, zip(*parts, strict=True))
    return LaneValues(masks, values if counts else None)


def encode_lane_values(masks: np.ndarray, values: np.ndarray | None = None) -> bytes:
    """Serialize lane values as a dtype code, a presence bitmap, the non-zero masks, and the values."""
    is_present = masks != 0
    values = downcast_unsigned(np.empty(0) if values is None else values)
    # Byte-shuffle only integers: counts mostly share their high bytes, while floats tend to repeat as whole values.
    value_bytes = values.tobytes() if values.dtype == float else byte_shuffle(values)
    return b"".join(
        (
            values.dtype.char.encode(),
            np.packbits(is_present).tobytes(),
            masks[is_present].tobytes(),
            value_bytes,
        )
    )


def decode_lane_values(payload: bytes | None, size: int, width: int) -> LaneValues:
    """Deserialize the output of ``encode_lane_values``. A missing payload produces all-zero masks."""
    masks = np.zeros(size, get_mask_dtype(width))
    if payload is None:
        return LaneValues(masks, np.empty(0))
    dtype = chr(payload[0])
    bitmap = np.frombuffer(payload, np.uint8, (size + 7) // 8, 1)
    indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    masks[indices] = np.frombuffer(payload, masks.dtype, len(indices), 1 + len(bitmap))
    value_bytes = payload[1 + len(bitmap) + len(indices) * masks.itemsize :]
    return LaneValues(
        masks,
        (
            np.frombuffer(value_bytes)
            if dtype == "d"
            else from_bytes(value_bytes, dtype).astype(float)
        ),
    )


def _reached_levels(kept: StateByLevel, levels: int) -> list[int]:
    return [dist for dist in range(levels) if PATHS in kept[dist]]


def get_mask_dtype(width: int) -> np.dtype:
    """Return the smallest unsigned integer dtype with one bit per lane."""
    return np.min_scalar_type((1 << width) - 1)
