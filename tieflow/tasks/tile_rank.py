"""Per-tile computations for PageRank iterations."""

from collections.abc import Iterator, Mapping

import numpy as np

from tieflow.tasks.tile_search import LaneValues, send_port_values, receive_port_values
from tieflow.tasks.tiles import Inbox, Message, Tile

# State channels: vertex scores, vertex out-degrees, and flags for the ports that lead to outgoing arcs.
SCORES, OUT_ARCS, ASKING = range(-4, -7, -1)


def count_arcs(tile: Tile, inbox: Inbox, is_directed: bool) -> list[Message]:
    """Send each remote endpoint's out-degree within this tile to the tile that owns the vertex."""
    _, inbound = _arcs(tile, is_directed)
    return _build_rank_messages(
        tile, np.bincount(tile.far[inbound], minlength=tile.ports)
    )


def rank(
    tile: Tile, inbox: Inbox, is_directed: bool, base: float, damping: float
) -> list[Message]:
    """Compute the scores for one PageRank iteration and send their contributions along outgoing arcs.

    The first iteration after ``count_arcs`` sets every score to ``base``. The ``figure`` of the ``SCORES`` message is
    the total score of dangling vertices (those with no outgoing arcs).
    """
    (outbound, inbound), size = _arcs(tile, is_directed), len(tile.ids)
    mirrored_vertices = tile.vertex[tile.edges :]
    mirror_ports = tile.port[tile.edges :]
    port_values = receive_port_values(tile, inbox, 1, True)
    received = np.zeros(tile.ports)
    received[port_values.masks != 0] = port_values.values
    remote_sums = np.bincount(mirrored_vertices, received[mirror_ports], size)
    if OUT_ARCS in inbox:
        out_degree = np.frombuffer(inbox[OUT_ARCS])
        has_out_arcs = np.frombuffer(inbox[ASKING], bool)
        scores = base + damping * (
            remote_sums
            + np.bincount(tile.near[inbound], received[tile.far[inbound]], size)
        )
    else:
        out_degree = (
            remote_sums + np.bincount(tile.near[outbound], minlength=size)
        ).astype(float)
        has_out_arcs = received[mirror_ports] > 0
        scores = np.full(size, base)
    contribs = scores / np.maximum(out_degree, 1)
    port_contribs = np.bincount(
        tile.far[outbound], contribs[tile.near[outbound]], tile.ports
    ).astype(float)
    port_contribs[mirror_ports] = contribs[mirrored_vertices] * has_out_arcs
    scores_msg = Message(
        SCORES,
        scores.astype(float).tobytes(),
        figure=float(scores[out_degree == 0].sum()),
    )
    return [
        scores_msg,
        Message(OUT_ARCS, out_degree.tobytes()),
        Message(ASKING, has_out_arcs.tobytes()),
        *_build_rank_messages(tile, port_contribs),
    ]


def scores(tile: Tile, inboxes: Mapping[int, Inbox]) -> Iterator[dict[str, np.ndarray]]:
    """Yield ``(id, score)`` for the tile's vertices."""
    yield {"id": tile.ids, "score": np.frombuffer(inboxes[0][SCORES])}


def _arcs(tile: Tile, is_directed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the edges traversable from their local and from their remote endpoint, excluding self-loops."""
    non_loop = np.not_equal(*tile.ends())
    return (
        (non_loop & tile.near_is_src, non_loop & ~tile.near_is_src)
        if is_directed
        else (non_loop, non_loop)
    )


def _build_rank_messages(tile: Tile, values: np.ndarray) -> list[Message]:
    return list(
        send_port_values(
            tile,
            LaneValues((values != 0).view(np.uint8), values[values != 0].astype(float)),
        )
    )
