"""What-if analysis of removing or adding a single link, for the components packed into a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns, find_sorted_indices, flag_run_starts
from tieflow.tasks.searches import pack_search_inputs
from tieflow.tasks.sweep import PackedGraphs, Sweep, split_by_visit_budget


def failures(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Aggregate each link failure's impact on distances from the roots: ``(src, dst, detour, longer, extra)``.

    Bridges (``separated_pairs > 0``) are excluded. A link's ``detour`` is only reported by the search from its ``src``.
    """
    graphs, roots, _ = pack_search_inputs(rows)
    ones = np.ones(len(graphs.src))
    totals = {
        name: np.zeros(len(graphs.src), dtype=np.int64)
        for name in ("detour", "longer", "extra")
    }
    for block in graphs.blocks(roots):
        sweep = Sweep(graphs, roots[block])
        parent, child, link = map(np.concatenate, zip(*sweep.layers, strict=True))
        hops = sweep.hops().astype(np.int64)
        parent_counts = np.bincount(child, minlength=sweep.cells)
        critical_arcs = np.flatnonzero(
            (parent_counts[child] == 1) & (rows["separated_pairs"][link] == 0)
        )

        # With demand set to degree, the flow through a vertex bounds the arc count of the vertices it dominates.
        path_counts = sweep.count_paths(ones)
        arc_count_bound = path_counts * sweep.pull_back(
            graphs.degree[sweep.vertex], path_counts, ones
        )
        for batch in split_by_visit_budget(arc_count_bound[child[critical_arcs]]):
            failed_links = link[critical_arcs[batch]]
            parent_cells = parent[critical_arcs[batch]]
            dominated = _find_dominated_cells(
                sweep, hops, parent_counts, child[critical_arcs[batch]]
            )
            new_hops = _recompute_distances(sweep, hops, dominated, failed_links)
            failure_index, cell = np.divmod(dominated, sweep.cells)
            is_endpoint_pair = (hops[cell] == 1) & (
                sweep.vertex[parent_cells] == graphs.src[failed_links]
            )[failure_index]
            for name, values in (
                ("detour", new_hops * is_endpoint_pair),
                ("longer", 1),
                ("extra", new_hops - hops[cell]),
            ):
                np.add.at(totals[name], failed_links[failure_index], values)

    columns = {"src": rows["src"], "dst": rows["dst"], **totals}
    yield pa.record_batch(
        {name: column[totals["longer"] > 0] for name, column in columns.items()}
    )


def shortcuts(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Aggregate the gains from adding each candidate link: ``(src, dst, closer_pairs, saved_hops, betweenness)``.

    Each component is split into ``shares`` shards. A group counts pairs whose ``src``-side vertex is in shard ``share``.
    """
    graphs, sources, targets = pack_search_inputs(rows)
    candidate_rows = np.flatnonzero(~rows["is_edge"])
    gains = np.zeros((len(candidate_rows), 3))
    for group in np.split(
        np.arange(len(candidate_rows)),
        np.flatnonzero(flag_run_starts(rows["group"][candidate_rows])),
    )[1:]:
        row = candidate_rows[group[0]]
        vertex = sources[group[0]]
        shard_vertices = np.arange(
            graphs.graph_start[vertex], graphs.graph_end[vertex]
        )[rows["share"][row] :: rows["shares"][row]]
        num_vertices = graphs.graph_end[vertex] - graphs.graph_start[vertex]
        for batch in split_by_visit_budget(np.full(len(group), num_vertices / 4)):
            gains[group[batch]] = _compute_link_gains(
                graphs, sources[group[batch]], targets[group[batch]], shard_vertices
            )

    closer_pairs, saved_hops = gains[:, :2].astype(np.int64).T
    endpoints = {"src": rows["src"][candidate_rows], "dst": rows["dst"][candidate_rows]}
    yield pa.record_batch(
        endpoints
        | {
            "closer_pairs": closer_pairs,
            "saved_hops": saved_hops,
            "betweenness": gains[:, 2],
        }
    )


def _find_dominated_cells(
    sweep: Sweep, hops: np.ndarray, parent_counts: np.ndarray, dominators: np.ndarray
) -> np.ndarray:
    """Return the cells whose shortest paths all pass through ``dominators[i]``, as sorted ``i * cells + cell`` keys."""
    levels = [np.arange(len(dominators)) * sweep.cells + dominators]
    while len(levels[-1]):
        cells = levels[-1] % sweep.cells
        tail, arc = sweep.pack.arcs_from(sweep.vertex[cells])
        step = sweep.pack.arc_step[arc]
        is_next_level = hops[cells[tail] + step] > hops[cells][tail]
        children, dominated_parent_counts = np.unique(
            (levels[-1][tail] + step)[is_next_level], return_counts=True
        )
        levels.append(
            children[dominated_parent_counts == parent_counts[children % sweep.cells]]
        )
    return np.sort(np.concatenate(levels))


def _recompute_distances(
    sweep: Sweep, hops: np.ndarray, dominated: np.ndarray, failed_links: np.ndarray
) -> np.ndarray:
    """Recompute distances to the dominated cells via their unaffected neighbours, excluding the failed link."""
    failure_index, cells = np.divmod(dominated, sweep.cells)
    tail, arc = sweep.pack.arcs_from(sweep.vertex[cells])
    step = sweep.pack.arc_step[arc]
    is_boundary_arc = (find_sorted_indices(dominated, dominated[tail] + step) < 0) & (
        sweep.pack.arc_row[arc] != failed_links[failure_index][tail]
    )
    new_hops = np.full(len(dominated), sweep.cells)
    np.minimum.at(
        new_hops, tail[is_boundary_arc], hops[(cells[tail] + step)[is_boundary_arc]] + 1
    )

    frontier = np.flatnonzero(new_hops < sweep.cells)
    while len(frontier):
        frontier_index, arc = sweep.pack.arcs_from(sweep.vertex[cells[frontier]])
        head = find_sorted_indices(
            dominated, dominated[frontier][frontier_index] + sweep.pack.arc_step[arc]
        )
        candidate_hops = new_hops[frontier][frontier_index] + 1
        is_shorter = (head >= 0) & (candidate_hops < new_hops[head])
        np.minimum.at(new_hops, head[is_shorter], candidate_hops[is_shorter])
        frontier = np.unique(head[is_shorter])
    return new_hops


def _compute_link_gains(
    graphs: PackedGraphs, sources: np.ndarray, targets: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Compare existing shortest paths from ``roots`` with paths that cross each candidate link from source to target.

    All links must belong to the same graph.
    """
    (src_hops, src_path_counts), (dst_hops, dst_path_counts) = _compute_path_matrices(
        graphs, sources
    ), _compute_path_matrices(graphs, targets)
    gains = np.zeros((len(sources), 3))
    for block in graphs.blocks(roots):
        (hops, path_counts), root_offsets = (
            _compute_path_matrices(graphs, roots[block]),
            roots[block] - graphs.graph_start[roots[0]],
        )
        for link in range(len(sources)):
            src_side = np.flatnonzero(
                src_hops[link, root_offsets] < dst_hops[link, root_offsets]
            )
            dst_side = np.flatnonzero(dst_hops[link] < src_hops[link])
            saved_hops = (
                hops[src_side][:, dst_side]
                - src_hops[link, root_offsets[src_side], None]
                - 1
                - dst_hops[link, dst_side]
            )
            tie_rows, tie_cols = np.nonzero(saved_hops == 0)
            old_to_new_ratio = (
                path_counts[src_side[tie_rows], dst_side[tie_cols]]
                / src_path_counts[link, root_offsets[src_side[tie_rows]]]
                / dst_path_counts[link, dst_side[tie_cols]]
            )
            closer_pairs = np.count_nonzero(saved_hops > 0)
            gains[link] += (
                closer_pairs,
                saved_hops[saved_hops > 0].sum(),
                closer_pairs + (1 / (1 + old_to_new_ratio)).sum(),
            )
    return gains


def _compute_path_matrices(
    graphs: PackedGraphs, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of hop distances and shortest-path counts from the roots of one graph to all of its vertices."""
    sweeps = (Sweep(graphs, roots[block]) for block in graphs.blocks(roots))
    block_results = [
        (sweep.hops(), sweep.count_paths(np.broadcast_to(1.0, len(graphs.src))))
        for sweep in sweeps
    ]
    return tuple(
        np.concatenate(parts).reshape(len(roots), -1)
        for parts in zip(*block_results, strict=True)
    )
