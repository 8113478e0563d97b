"""Per-task shortest-path computations over batches of connected components.

Each function takes the rows of one or more complete groups. A group contains one component's edges (``is_edge``) and a
subset of its search queries, where ``src`` is the root and ``dst`` is the target, if the query has one. Rows within a
group are sorted by ``src``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns
from tieflow.tasks.sweep import PackedGraphs, Sweep, compute_edge_loads


def loads(
    rows: Columns, directed: bool, max_hops: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the total flow on each edge from its group's roots as ``(src, dst, flow)``."""
    graphs, roots, _ = pack_search_inputs(rows, directed)
    flow = compute_edge_loads(
        graphs, roots, rows["copies"].astype(float), rows.get("length"), max_hops
    )
    is_edge = rows["is_edge"]
    yield pa.record_batch(
        {
            "src": rows["src"][is_edge],
            "dst": rows["dst"][is_edge],
            "flow": flow[is_edge],
        }
    )


def pairs(rows: Columns, credits: bool) -> Iterator[pa.RecordBatch]:
    """Yield ``(root, id, dist, paths)``, and optionally ``credit``, for each root and each vertex in its component."""
    graphs, roots, _ = pack_search_inputs(rows)
    multiplicity = rows["copies"].astype(float)
    open_multiplicity = (
        rows["open_copies"].astype(float) if "open_copies" in rows else multiplicity
    )
    for batch in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[batch])
        path_counts = (
            sweep.count_scaled_paths(multiplicity)
            if credits
            else sweep.count_paths(multiplicity)
        )
        columns = {
            "root": graphs.ids[roots[batch]][sweep.search],
            "id": graphs.ids[sweep.vertex],
            "dist": sweep.hops(),
            "paths": sweep.unscaled(path_counts),
        }
        if credits:
            open_counts = (
                path_counts
                if open_multiplicity is multiplicity
                else sweep.count_paths(open_multiplicity)
            )
            downstream_flow = (
                sweep.pull_back(1.0, path_counts, open_multiplicity) - 1 / path_counts
            )
            columns["credit"] = (
                open_counts / path_counts + open_counts * downstream_flow
            )
        yield pa.record_batch(columns)


def distances(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Yield the hop distance from each root to its target as ``(root, id, dist)``."""
    for sweep, target_cells in _sweeps_to_targets(rows):
        ids = sweep.pack.ids[sweep.vertex]
        root_ids = ids[sweep.origin[sweep.search[target_cells]]]
        yield pa.record_batch(
            {
                "root": root_ids,
                "id": ids[target_cells],
                "dist": sweep.hops()[target_cells],
            }
        )


def routes(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Walk from each target to its root, always to the smallest id that is nearer: ``(root, id, paths, route)``."""
    multiplicity = rows["copies"].astype(float)
    for sweep, target_cells in _sweeps_to_targets(rows):
        predecessor = np.full(sweep.cells, sweep.cells)
        for parent, child, _ in sweep.layers:
            np.minimum.at(predecessor, child, parent)

        offsets = np.concatenate([[0], np.cumsum(sweep.hops()[target_cells] + 1)])
        path_vertices = np.empty(offsets[-1], dtype=np.int64)
        write_idx, current = offsets[:-1], target_cells
        while len(current):
            path_vertices[write_idx] = sweep.pack.ids[sweep.vertex[current]]
            has_predecessor = predecessor[current] < sweep.cells
            write_idx = write_idx[has_predecessor] + 1
            current = predecessor[current[has_predecessor]]
        yield pa.record_batch(
            {
                "root": path_vertices[offsets[1:] - 1],
                "id": path_vertices[offsets[:-1]],
                "paths": sweep.count_paths(multiplicity)[target_cells],
                "route": pa.ListArray.from_arrays(offsets, path_vertices),
            }
        )


def pair_flows(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Split a unit flow over each root-target pair's shortest paths and yield ``(root, target, src, dst, flow)``."""
    graphs, roots, targets = pack_search_inputs(rows)
    multiplicity = rows["copies"].astype(float)
    for batch in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[batch])
        demand = np.zeros(sweep.cells)
        demand[sweep.offset + targets[batch]] = 1
        path_counts = sweep.count_paths(multiplicity)
        flow_per_path = sweep.pull_back(demand, path_counts, multiplicity)
        parent, child, row = map(np.concatenate, zip(*sweep.layers, strict=True))
        active_arcs = np.flatnonzero(flow_per_path[child])
        query_idx = batch[sweep.search[child[active_arcs]]]
        yield pa.record_batch(
            {
                "root": graphs.ids[roots[query_idx]],
                "target": graphs.ids[targets[query_idx]],
                "src": rows["src"][row[active_arcs]],
                "dst": rows["dst"][row[active_arcs]],
                "flow": path_counts[parent[active_arcs]]
                * flow_per_path[child[active_arcs]],
            }
        )


def pack_search_inputs(
    rows: Columns, directed: bool = False
) -> tuple[PackedGraphs, np.ndarray, np.ndarray]:
    """Return the groups' packed graphs and the vertex indices of the roots and targets."""
    graphs = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], rows["is_edge"], directed
    )
    return graphs, graphs.src[~rows["is_edge"]], graphs.dst[~rows["is_edge"]]


def _sweeps_to_targets(rows: Columns) -> Iterator[tuple[Sweep, np.ndarray]]:
    """Search once per distinct root, and yield each sweep with the cell indices of its targets."""
    graphs, query_roots, targets = pack_search_inputs(rows)
    roots, root_idx = np.unique(query_roots, return_inverse=True)
    for batch in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[batch])
        query_slice = slice(*np.searchsorted(root_idx, [batch[0], batch[-1] + 1]))
        yield sweep, sweep.offset[root_idx[query_slice] - batch[0]] + targets[
            query_slice
        ]
