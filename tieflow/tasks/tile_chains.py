"""Per-tile search over chains contracted into edges, each with a length (``hops``) and a path count (``ways``)."""

from collections.abc import Iterator

import numpy as np

from tieflow.tasks.tile_search import (
    StateByLevel,
    LaneValues,
    send_port_values,
    iter_lanes,
    decode_lane_values,
    encode_lane_values,
    get_mask_dtype,
    receive_port_values,
)
from tieflow.tasks.tiles import (
    COLUMNS,
    VERTICES,
    Inbox,
    Message,
    Tile,
    deserialize_table,
)

# Per-step state channels: the minimum distances so far, and the distances and counts of the propagated paths.
NEAREST, DISTANCES, COUNTS = range(-4, -7, -1)

# Size of the length prefix. A payload contains the byte length of the distances, the distances, then the counts.
_LENGTH_BYTES = 4


def cross(tile: Tile, inbox: Inbox, width: int, counts: bool) -> list[Message]:
    """Propagate incoming paths unless shorter ones are known. Each root in the inbox starts with a single path."""
    min_dist = _to_dense(
        decode_lane_values(inbox.get(NEAREST), len(tile.ids), width), width, np.inf
    )
    size = len(tile.ids)
    hops = np.zeros(len(tile.vertex))
    multiplicity = np.ones(len(tile.vertex))
    if tile.edges:
        columns = deserialize_table(inbox[COLUMNS])
        hops[: tile.edges], multiplicity[: tile.edges] = (
            columns["hops"].to_numpy(),
            columns["ways"].to_numpy(),
        )
    if VERTICES in inbox:
        roots = deserialize_table(inbox[VERTICES])
        dist = np.full((width, size), np.inf)
        paths = np.ones((width, size))
        dist[
            roots["lane"].to_numpy(), np.searchsorted(tile.ids, roots["id"].to_numpy())
        ] = 0
    else:
        incoming = _relax_links(
            *_receive_distances_and_paths(tile, inbox, width),
            tile.port,
            tile.vertex,
            hops,
            multiplicity,
            size,
        )
        dist = _to_dense(incoming[0], width, np.inf)
        paths = _to_dense(incoming[1], width, 0)
    is_active = np.isfinite(dist) & (dist <= min_dist)
    min_dist = np.minimum(min_dist, dist)
    messages = [
        Message(
            NEAREST, encode_lane_values(*_to_sparse(min_dist, np.isfinite(min_dist)))
        )
    ]
    if not is_active.any():
        return messages
    dist = _to_sparse(dist, is_active)
    paths = _to_sparse(paths if counts else np.ones_like(paths), is_active)
    messages += [
        Message(DISTANCES, encode_lane_values(*dist), figure=float(len(dist.values))),
        Message(COUNTS, encode_lane_values(*paths)),
    ]
    outgoing = _relax_links(
        dist, paths, tile.vertex, tile.port, hops, multiplicity, tile.ports
    )
    for dist_msg, count_msg in zip(
        *(send_port_values(tile, port_values) for port_values in outgoing), strict=True
    ):
        length_prefix = len(dist_msg.payload).to_bytes(_LENGTH_BYTES)
        messages.append(
            dist_msg._replace(
                payload=length_prefix + dist_msg.payload + count_msg.payload
            )
        )
    return messages


def junctions(tile: Tile, steps: StateByLevel, last: int, width: int) -> Iterator[dict]:
    """Sum path counts across steps and yield ``(id, dist, lanes, paths0, ...)``.

    Only paths that are still shortest after step ``last`` are counted.
    """

    def load_state(step: int, channel: int, fill_value: float) -> np.ndarray:
        return _to_dense(
            decode_lane_values(steps[step].get(channel), len(tile.ids), width),
            width,
            fill_value,
        )

    min_dist = load_state(last, NEAREST, np.inf)
    paths = sum(
        np.where(load_state(i, DISTANCES, -1) == min_dist, load_state(i, COUNTS, 0), 0)
        for i in range(last + 1)
    )
    while len(indices := np.flatnonzero(np.isfinite(dist := min_dist.min(axis=0)))):
        is_min = min_dist == dist
        lanes = _to_sparse(min_dist[:, indices], is_min[:, indices]).masks.astype(
            np.int64
        )
        path_cols = {
            f"paths{lane}": np.where(is_min[lane, indices], paths[lane, indices], 0)
            for lane in range(width)
        }
        yield {
            "id": tile.ids[indices],
            "dist": dist[indices].astype(np.int32),
            "lanes": lanes,
            **path_cols,
        }
        min_dist[is_min] = np.inf


def _relax_links(
    dist: LaneValues,
    paths: LaneValues,
    tails: np.ndarray,
    heads: np.ndarray,
    hops: np.ndarray,
    multiplicity: np.ndarray,
    size: int,
) -> tuple[LaneValues, LaneValues]:
    """Extend paths along the links, and return the minimum distance and its path count for each head and lane."""
    active = np.flatnonzero(dist.masks[tails] != 0)
    masks = np.zeros(size, dist.masks.dtype)
    tails = tails[active]
    heads = heads[active]
    hops = hops[active]
    multiplicity = multiplicity[active]
    np.bitwise_or.at(masks, heads, dist.masks[tails])
    min_dist = LaneValues(masks, np.full(np.bitwise_count(masks).sum(), np.inf))
    sums = np.zeros(len(min_dist.values))
    src_offsets = dist.offsets()
    dst_offsets = min_dist.offsets()
    for lane, links in iter_lanes(dist.masks[tails]):
        src = dist.in_lane(lane, src_offsets, tails[links])
        dst = min_dist.in_lane(lane, dst_offsets, heads[links])
        new_dist = dist.values[src] + hops[links]
        np.minimum.at(min_dist.values, dst, new_dist)
        with np.errstate(over="ignore"):
            np.add.at(
                sums,
                dst,
                np.where(
                    new_dist == min_dist.values[dst],
                    paths.values[src] * multiplicity[links],
                    0,
                ),
            )
    return min_dist, LaneValues(masks, sums)


def _receive_distances_and_paths(
    tile: Tile, inbox: Inbox, width: int
) -> tuple[LaneValues, LaneValues]:
    dist_inbox, count_inbox = {}, {}
    for channel in (channel for channel in inbox if channel >= 0):
        dist_end = _LENGTH_BYTES + int.from_bytes(inbox[channel][:_LENGTH_BYTES])
        dist_inbox[channel], count_inbox[channel] = (
            inbox[channel][_LENGTH_BYTES:dist_end],
            inbox[channel][dist_end:],
        )
    return receive_port_values(tile, dist_inbox, width, True), receive_port_values(
        tile, count_inbox, width, True
    )


def _to_dense(sparse: LaneValues, width: int, fill_value: float) -> np.ndarray:
    """Convert sparse lane values to a dense matrix with one row per lane and one column per vertex or port."""
    dense = np.full((len(sparse.masks), width), fill_value, float)
    dense[
        sparse.masks[:, None] >> np.arange(width, dtype=sparse.masks.dtype) & 1 == 1
    ] = sparse.values
    return dense.T


def _to_sparse(dense: np.ndarray, is_set: np.ndarray) -> LaneValues:
    masks = np.zeros(dense.shape[1], get_mask_dtype(len(dense)))
    for lane, row in enumerate(is_set):
        masks |= row.astype(masks.dtype) << lane
    return LaneValues(masks, dense.T[is_set.T])
