"""Vectorized maximum flows between many vertex pairs of the components packed into a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns
from tieflow.tasks.searches import pack_search_inputs
from tieflow.tasks.sweep import PackedGraphs

_UNREACHED, _ORIGIN = -1, -2


def min_cuts(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Find each root-target minimum cut closest to the root, as ``(root, target, near_id, far_id, cut_size, side)``."""
    graphs, roots, targets = pack_search_inputs(rows)
    reverse_arcs = np.empty(len(graphs.arc_row), dtype=np.intp)
    arc_pairs = np.argsort(graphs.arc_row, kind="stable").reshape(-1, 2)
    reverse_arcs[arc_pairs] = arc_pairs[:, ::-1]
    for batch in graphs.blocks(roots):
        solver = _MaxFlowSolver(
            graphs,
            reverse_arcs,
            rows["copies"][graphs.arc_row],
            roots[batch],
            targets[batch],
        )
        search, tail, head = solver.cut_arcs()
        yield pa.record_batch(
            {
                "root": graphs.ids[roots[batch][search]],
                "target": graphs.ids[targets[batch][search]],
                "near_id": graphs.ids[tail],
                "far_id": graphs.ids[head],
                "cut_size": solver.values[search],
                "side": solver.sides()[search],
            }
        )


class _MaxFlowSolver:
    """Batched maximum-flow solver using shortest augmenting paths (Edmonds and Karp, 1972).

    A *cell* is the flat index of a (search, vertex) pair, and a *slot* is the flat index of a (search, arc) pair.
    """

    def __init__(
        self,
        graphs: PackedGraphs,
        reverse_arcs: np.ndarray,
        capacity: np.ndarray,
        roots: np.ndarray,
        targets: np.ndarray,
    ):
        start = graphs.graph_start[roots]
        end = graphs.graph_end[roots]
        arc_counts = graphs.arc_start[end] - graphs.arc_start[start]
        self._pack = graphs
        self._twins = reverse_arcs
        self._capacity = capacity
        self._cell_offset = np.cumsum(end - start) - end
        self._slot_offset = np.cumsum(arc_counts) - graphs.arc_start[end]
        self._search = np.repeat(np.arange(len(roots)), end - start)
        self._origin, self._goal = (
            self._cell_offset + roots,
            self._cell_offset + targets,
        )
        self._flow = np.zeros(arc_counts.sum(), dtype=np.int64)
        self._entered_by = np.empty(len(self._search), dtype=np.intp)
        self.values = np.zeros(len(roots), dtype=np.int64)

        is_active = np.ones(len(roots), dtype=bool)
        while is_active.any():
            self._explore(is_active)
            is_active = self._entered_by[self._goal] != _UNREACHED
            self._augment(np.flatnonzero(is_active))

    def cut_arcs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, tail and head of every arc leaving the source side of a cut."""
        tail, arc = self._arcs_from(np.flatnonzero(self._entered_by != _UNREACHED))
        is_cut = self._entered_by[tail + self._pack.arc_step[arc]] == _UNREACHED
        search = self._search[tail[is_cut]]
        tail_vertex = tail[is_cut] - self._cell_offset[search]
        return search, tail_vertex, tail_vertex + self._pack.arc_step[arc[is_cut]]

    def sides(self) -> np.ndarray:
        """Count the vertices reachable from each root in the residual graph."""
        return np.bincount(self._search[self._entered_by != _UNREACHED])

    def _arcs_from(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tail_index, arc = self._pack.arcs_from(
            cells - self._cell_offset[self._search[cells]]
        )
        return cells[tail_index], arc

    def _room(self, search: np.ndarray, arc: np.ndarray) -> np.ndarray:
        return self._capacity[arc] - self._flow[self._slot_offset[search] + arc]

    def _explore(self, is_active: np.ndarray) -> None:
        """Run BFS on the residual graph of each active search, stopping once its target is reached."""
        self._entered_by[is_active[self._search]] = _UNREACHED
        frontier = self._origin[is_active]
        self._entered_by[frontier] = _ORIGIN
        while len(frontier):
            tail, arc = self._arcs_from(frontier)
            head = tail + self._pack.arc_step[arc]
            candidates = np.flatnonzero(self._entered_by[head] == _UNREACHED)
            candidates = candidates[
                self._room(self._search[tail[candidates]], arc[candidates]) > 0
            ]
            head, arc = head[candidates], arc[candidates]
            self._entered_by[head] = arc
            frontier = head[self._entered_by[head] == arc]
            frontier = frontier[
                self._entered_by[self._goal[self._search[frontier]]] == _UNREACHED
            ]

    def _augment(self, searches: np.ndarray) -> None:
        """Trace each augmenting path back from its target and increase its flow by the bottleneck capacity."""
        bottlenecks = np.full(len(self.values), np.iinfo(np.int64).max)
        path_arcs = []
        cells = self._goal[searches]
        while len(cells):
            search = self._search[cells]
            arc = self._entered_by[cells]
            bottlenecks[search] = np.minimum(
                bottlenecks[search], self._room(search, arc)
            )
            path_arcs.append((search, arc))
            cells = cells - self._pack.arc_step[arc]
            cells = cells[self._entered_by[cells] != _ORIGIN]
        for search, arc in path_arcs:
            self._flow[self._slot_offset[search] + arc] += bottlenecks[search]
            self._flow[self._slot_offset[search] + self._twins[arc]] -= bottlenecks[
                search
            ]
        self.values[searches] += bottlenecks[searches]
