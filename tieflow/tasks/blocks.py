"""Find the blocks (biconnected components) of the graphs packed into a task, and score vertex-weighted blocks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns, smallest_connected
from tieflow.tasks.searches import pack_search_inputs
from tieflow.tasks.sweep import (
    PackedGraphs,
    Sweep,
    find_affected_roots,
    compute_edge_loads,
)
from tieflow.tasks.traversals import build_spanning_trees


def make_block_splitter(
    passthrough_cols: Sequence[str],
) -> Callable[[Columns], Iterator[pa.RecordBatch]]:
    """Return a function that emits each edge's ``passthrough_cols`` followed by its block columns."""

    def split_into_blocks(rows: Columns) -> Iterator[pa.RecordBatch]:
        graphs, roots, _ = pack_search_inputs(rows)
        edges = {name: rows[name][rows["is_edge"]] for name in passthrough_cols}
        yield pa.record_batch(edges | find_blocks(graphs, roots, rows["is_edge"]))

    return split_into_blocks


def find_blocks(
    graphs: PackedGraphs, roots: np.ndarray, is_edge: np.ndarray
) -> Columns:
    """Return each edge's block key, block size and endpoint weights. Each graph's rows must be sorted by endpoints."""
    parent, preorder, subtree_size, low, _ = build_spanning_trees(
        graphs, roots, is_edge
    )
    child = np.flatnonzero(parent >= 0)
    # A vertex represents its parent edge, which shares a cycle with the edge above if its subtree links above the parent.
    merged = child[low[child] < preorder[parent[child]]]
    parent_edge_block = smallest_connected(len(parent), merged, parent[merged])
    vertex_weight = subtree_size - np.bincount(
        parent[merged], subtree_size[merged], len(subtree_size)
    ).astype(np.int64)
    non_root_weight = np.bincount(
        parent_edge_block[child], vertex_weight[child], len(subtree_size)
    ).astype(np.int64)

    src = graphs.src[is_edge]
    dst = graphs.dst[is_edge]
    block = parent_edge_block[np.where(preorder[src] > preorder[dst], src, dst)]
    _, first_edge, block_index, edge_counts = np.unique(
        block, return_index=True, return_inverse=True, return_counts=True
    )
    block_root_weight = (graphs.graph_end - graphs.graph_start - non_root_weight)[block]
    return {
        "block_src": graphs.ids[src[first_edge[block_index]]],
        "block_dst": graphs.ids[dst[first_edge[block_index]]],
        "block_edges": edge_counts[block_index],
        "block_vertices": np.bincount(parent_edge_block)[block] + 1,
        "src_weight": np.where(
            parent_edge_block[src] == block, vertex_weight[src], block_root_weight
        ),
        "dst_weight": np.where(
            parent_edge_block[dst] == block, vertex_weight[dst], block_root_weight
        ),
    }


def loads(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Sum the weighted flow per edge from the vertices in each group's ``slice`` of a block, as ``(src, dst, flow)``."""
    graphs = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], np.ones(len(rows["src"]), dtype=bool)
    )
    flow = _compute_weighted_loads(
        rows, graphs, _filter_to_slice(rows, graphs, np.arange(len(graphs.ids)))
    )
    yield pa.record_batch({"src": rows["src"], "dst": rows["dst"], "flow": flow})


def load_changes(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Compute each slice's share of the score deltas, as ``flow``, when the edge flagged ``is_gone`` is removed."""
    edge_arrays = (rows["group"], rows["src"], rows["dst"])
    is_gone = rows["is_gone"]
    before = PackedGraphs(*edge_arrays, np.ones_like(is_gone))
    after = PackedGraphs(*edge_arrays, ~is_gone)
    roots = _filter_to_slice(rows, before, find_affected_roots(before, is_gone))
    delta = _compute_weighted_loads(rows, after, roots) - _compute_weighted_loads(
        rows, before, roots
    )
    yield pa.record_batch({"src": rows["src"], "dst": rows["dst"], "flow": delta})


def gain_loads(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Compute edge flows like ``loads``, but weight each root by its ``gain`` and skip roots with zero gain."""
    graphs = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], np.ones(len(rows["src"]), dtype=bool)
    )
    roots = _filter_to_slice(
        rows, graphs, np.flatnonzero(_by_vertex(rows, graphs, "gain"))
    )
    yield pa.record_batch(
        {
            "src": rows["src"],
            "dst": rows["dst"],
            "flow": _compute_weighted_loads(rows, graphs, roots, "gain"),
        }
    )


def compute_transit_loads(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Sum the flow through each vertex of a block from the other vertices in a ``slice``, as ``passing``.

    Sources are weighted by ``gain`` if the rows include it, and by vertex weight otherwise.
    """
    graphs = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], np.ones(len(rows["src"]), dtype=bool)
    )
    weight = _by_vertex(rows, graphs, "weight")
    multiplicity = rows["copies"].astype(float)
    root_weight = _by_vertex(rows, graphs, "gain") if "src_gain" in rows else weight
    roots = _filter_to_slice(rows, graphs, np.flatnonzero(root_weight))
    transit_load = np.zeros(len(graphs.ids))
    for batch in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[batch])
        path_counts = sweep.count_scaled_paths(multiplicity)
        demand = weight[sweep.vertex] * root_weight[roots[batch]][sweep.search]
        transit_per_path = (
            sweep.pull_back(demand, path_counts, multiplicity) - demand / path_counts
        )
        transit_per_path[sweep.origin] = 0
        np.add.at(transit_load, sweep.vertex, path_counts * transit_per_path)
    yield pa.record_batch(_vertex_key_columns(rows, graphs) | {"passing": transit_load})


def compute_distance_sums(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Aggregate distances from a slice's vertices with ``lift >= 0`` as ``(block_src, block_dst, id, total, farthest)``."""
    graphs = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], np.ones(len(rows["src"]), dtype=bool)
    )
    weight, distance_offset = (
        _by_vertex(rows, graphs, name).astype(np.int64) for name in ("weight", "lift")
    )
    roots = _filter_to_slice(rows, graphs, np.flatnonzero(distance_offset >= 0))
    distance_sum, max_distance = np.zeros((2, len(graphs.ids)), dtype=np.int64)
    for batch in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[batch])
        hops = sweep.hops()
        root = roots[batch][sweep.search]
        np.add.at(distance_sum, sweep.vertex, hops * weight[root])
        np.maximum.at(
            max_distance,
            sweep.vertex,
            np.where(hops > 0, hops + distance_offset[root], 0),
        )
    yield pa.record_batch(
        _vertex_key_columns(rows, graphs)
        | {"total": distance_sum, "farthest": max_distance}
    )


def _vertex_key_columns(rows: Columns, graphs: PackedGraphs) -> Columns:
    return {
        name: rows[name][_incident_row_indices(graphs)]
        for name in ("block_src", "block_dst")
    } | {"id": graphs.ids}


def _filter_to_slice(
    rows: Columns, graphs: PackedGraphs, vertices: np.ndarray
) -> np.ndarray:
    """Assign each block's sorted vertices to slices round-robin, and return those in the group's own slice."""
    row_indices = _incident_row_indices(graphs)
    rank_in_block = np.arange(len(vertices)) - np.searchsorted(
        vertices, graphs.graph_start[vertices]
    )
    return vertices[
        rank_in_block % rows["slices"][row_indices[vertices]]
        == rows["slice"][row_indices[vertices]]
    ]


def _incident_row_indices(graphs: PackedGraphs) -> np.ndarray:
    """Return the row index of one incident edge for each vertex."""
    row_indices = np.empty(len(graphs.ids), dtype=np.intp)
    row_indices[graphs.src] = row_indices[graphs.dst] = np.arange(len(graphs.src))
    return row_indices


def _compute_weighted_loads(
    rows: Columns,
    graphs: PackedGraphs,
    roots: np.ndarray,
    root_weight_attr: str = "weight",
) -> np.ndarray:
    weights = _by_vertex(rows, graphs, "weight"), _by_vertex(
        rows, graphs, root_weight_attr
    )
    return compute_edge_loads(
        graphs, roots, rows["copies"].astype(float), rows.get("length"), weights=weights
    )


def _by_vertex(rows: Columns, graphs: PackedGraphs, attr: str) -> np.ndarray:
    values = np.empty(len(graphs.ids))
    values[graphs.src], values[graphs.dst] = rows[f"src_{attr}"], rows[f"dst_{attr}"]
    return values
