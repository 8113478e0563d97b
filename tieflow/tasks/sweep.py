"""Vectorized shortest-path searches (Brandes, 2001) from multiple roots across many small graphs."""

from collections.abc import Iterator

import numpy as np

from tieflow.tasks.arrays import find_sorted_indices, flag_run_starts

# Arc visits per sweep: enough to amortise NumPy's call overhead, few enough to stay in the CPU cache.
MAX_VISITS_PER_SWEEP = 250_000

# One layer of shortest-path arcs as (parent cells, child cells, edge row indices).
Layer = tuple[np.ndarray, np.ndarray, np.ndarray]


class PackedGraphs:
    """A disjoint union of small graphs, with vertices reindexed from 0 in ``(graph, id)`` order.

    Every row references two vertices; only rows flagged ``is_edge`` are edges.
    """

    def __init__(
        self,
        graph_ids: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        is_edge: np.ndarray,
        directed: bool = False,
    ):
        endpoint_graphs = np.concatenate([graph_ids, graph_ids])
        endpoints = np.concatenate([src, dst])
        order = np.lexsort((endpoints, endpoint_graphs))
        is_first = flag_run_starts(endpoint_graphs[order], endpoints[order])
        vertex_idx = np.empty(len(endpoints), dtype=np.intp)
        vertex_idx[order] = np.cumsum(is_first) - 1
        self.src = vertex_idx[: len(src)]
        self.dst = vertex_idx[len(src) :]
        self.ids = endpoints[order[is_first]]
        vertex_graphs = endpoint_graphs[order[is_first]]
        self.graph_start = np.searchsorted(vertex_graphs, vertex_graphs)
        self.graph_end = np.searchsorted(vertex_graphs, vertex_graphs, side="right")

        row = np.flatnonzero(is_edge)
        tail, head = self.src[row], self.dst[row]
        if not directed:
            row, tail, head = (
                np.tile(row, 2),
                np.concatenate([tail, head]),
                np.concatenate([head, tail]),
            )
        tail_order = np.argsort(tail, kind="stable")
        self.arc_row = row[tail_order]
        self.arc_step = (head - tail)[tail_order]
        self.degree = np.bincount(tail, minlength=len(self.ids))
        self.arc_start = np.concatenate([[0], np.cumsum(self.degree)])

    def blocks(
        self, roots: np.ndarray, max_hops: int | None = None
    ) -> list[np.ndarray]:
        """Split the indices of ``roots`` into contiguous batches, each forming one sweep of bounded size."""
        visits = self.arc_start[self.graph_end] - self.arc_start[self.graph_start]
        if max_hops is not None:
            visits = self._walks(max_hops, visits)
        return split_by_visit_budget(visits[roots])

    def arcs_from(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``vertices`` as (indices into ``vertices``, arc indices)."""
        degree = self.degree[vertices]
        tail_idx = np.repeat(np.arange(len(vertices)), degree)
        return tail_idx, (self.arc_start[vertices + 1] - np.cumsum(degree))[
            tail_idx
        ] + np.arange(len(tail_idx))

    def _walks(self, max_hops: int, max_visits: np.ndarray) -> np.ndarray:
        """Bound the arc visits from each vertex by its walks of up to ``max_hops`` hops, capped at ``max_visits``."""
        tail = np.repeat(np.arange(len(self.ids)), self.degree)
        walks = np.zeros(len(self.ids))
        for _ in range(max_hops):
            walks = np.minimum(
                np.bincount(tail, 1 + walks[tail + self.arc_step], len(walks)),
                max_visits,
            )
            if (walks == max_visits).all():
                break
        return walks


class ShortestPathDags:
    """Shortest-path DAGs for a batch of roots, where each node (cell) is a ``(root, vertex)`` pair.

    ``origin`` holds the root cells. ``layers`` lists the arcs in topological order: all of a cell's incoming arcs
    precede its outgoing arcs. If ``exponents`` is set, each cell's path count is stored divided by ``2 ** exponent``
    and its per-path flow is multiplied by the same factor.
    """

    cells: int
    origin: np.ndarray
    layers: list[Layer]
    exponents: np.ndarray | None = None

    def count_paths(self, multiplicity: np.ndarray) -> np.ndarray:
        """Count the shortest paths to each cell, treating edge row ``i`` as ``multiplicity[i]`` parallel edges."""
        path_counts = np.zeros(self.cells)
        path_counts[self.origin] = 1
        with np.errstate(over="ignore"):
            for parent, child, row in self.layers:
                np.add.at(
                    path_counts,
                    child,
                    self.across(path_counts[parent] * multiplicity[row], parent, child),
                )
        if not np.isfinite(path_counts).all():
            raise OverflowError(
                "a number of shortest paths exceeds the range of a double"
            )
        return path_counts

    def count_scaled_paths(self, multiplicity: np.ndarray) -> np.ndarray:
        """Count shortest paths. If the counts overflow a double, set ``exponents`` and return the mantissas."""
        try:
            return self.count_paths(multiplicity)
        except OverflowError:
            log_counts = np.full(self.cells, -np.inf)
            log_counts[self.origin] = 0
            for parent, child, row in self.layers:
                np.logaddexp2.at(
                    log_counts, child, log_counts[parent] + np.log2(multiplicity[row])
                )
            # Subtract 1 so that no mantissa falls below 1, regardless of rounding errors in the logarithms.
            self.exponents = (log_counts - 1).clip(min=0).astype(np.int64)
            return self.count_paths(multiplicity)

    def unscaled(self, path_counts: np.ndarray) -> np.ndarray:
        """Convert each cell's mantissa to its full path count. Counts that overflow a double become infinite."""
        with np.errstate(over="ignore"):
            return (
                path_counts
                if self.exponents is None
                else np.ldexp(path_counts, self.exponents)
            )

    def across(
        self, values: np.ndarray, parent: np.ndarray, child: np.ndarray
    ) -> np.ndarray:
        """Rescale path counts, per-path flows or their products by the exponent difference across each arc."""
        return (
            values
            if self.exponents is None
            else np.ldexp(values, self.exponents[parent] - self.exponents[child])
        )

    def pull_back(
        self,
        demand: np.ndarray | float,
        path_counts: np.ndarray,
        multiplicity: np.ndarray,
    ) -> np.ndarray:
        """Accumulate per-cell ``demand`` backward and return the flow carried by a single path into each cell."""
        flow_per_path = demand / np.maximum(path_counts, 1)
        for parent, child, row in reversed(self.layers):
            np.add.at(
                flow_per_path,
                parent,
                self.across(flow_per_path[child] * multiplicity[row], parent, child),
            )
        return flow_per_path


class HopLimitedSweep(ShortestPathDags):
    """A breadth-first search of undirected graphs up to ``max_hops``, allocating cells only for visited vertices."""

    def __init__(self, graphs: PackedGraphs, roots: np.ndarray, max_hops: int):
        self.cells = len(roots)
        self.origin = np.arange(len(roots))
        self.layers = []
        previous = frontier = self.origin * len(graphs.ids) + roots
        while len(frontier) and len(self.layers) < max_hops:
            tail, arc = graphs.arcs_from(frontier % len(graphs.ids))
            head = frontier[tail] + graphs.arc_step[arc]
            dag_arcs = np.flatnonzero(
                (find_sorted_indices(frontier, head) < 0)
                & (find_sorted_indices(previous, head) < 0)
            )
            next_frontier, child = np.unique(head[dag_arcs], return_inverse=True)
            parent = self.cells - len(frontier) + tail[dag_arcs]
            self.layers.append(
                (parent, self.cells + child, graphs.arc_row[arc[dag_arcs]])
            )
            previous = frontier
            frontier = next_frontier
            self.cells = self.cells + len(next_frontier)


class Sweep(ShortestPathDags):
    """A full shortest-path search, allocating a cell for each root and every vertex in its graph."""

    def __init__(
        self, graphs: PackedGraphs, roots: np.ndarray, length: np.ndarray | None = None
    ):
        graph_sizes = graphs.graph_end[roots] - graphs.graph_start[roots]
        self.pack = graphs
        self.offset = np.cumsum(graph_sizes) - graphs.graph_end[roots]
        self.origin = self.offset + roots
        self.search = np.repeat(np.arange(len(roots)), graph_sizes)
        self.cells = len(self.search)
        self.vertex = np.arange(self.cells) - self.offset[self.search]
        self._stamp = np.empty(self.cells, dtype=np.intp)
        self.layers = list(
            self._hop_layers() if length is None else self._cheapest_layers(length)
        )

    def hops(self) -> np.ndarray:
        """Return each cell's hop distance in an unweighted sweep, or -1 if it is unreachable from the root."""
        hops = np.full(self.cells, -1, dtype=np.int32)
        hops[self.origin] = 0
        for depth, (_, child, _) in enumerate(self.layers, start=1):
            hops[child] = depth
        return hops

    def _arcs_from(self, cells: np.ndarray) -> Layer:
        tail_idx, arc = self.pack.arcs_from(self.vertex[cells])
        tail = cells[tail_idx]
        return tail, tail + self.pack.arc_step[arc], self.pack.arc_row[arc]

    def _distinct(self, cells: np.ndarray) -> np.ndarray:
        indices = np.arange(len(cells))
        self._stamp[cells] = indices
        return cells[np.flatnonzero(self._stamp[cells] == indices)]

    def _hop_layers(self) -> Iterator[Layer]:
        unvisited = np.ones(self.cells, dtype=bool)
        frontier = self.origin
        while len(frontier):
            unvisited[frontier] = False
            tail, head, row = self._arcs_from(frontier)
            dag_arcs = np.flatnonzero(unvisited[head])
            child = head[dag_arcs]
            yield tail[dag_arcs], child, row[dag_arcs]
            frontier = self._distinct(child)

    def _cheapest_layers(self, length: np.ndarray) -> Iterator[Layer]:
        dist = np.full(self.cells, np.iinfo(np.int64).max // 2)
        dist[self.origin] = 0
        frontier = self.origin
        while len(frontier):
            tail, head, row = self._arcs_from(frontier)
            candidate_dist = dist[tail] + length[row]
            improved = np.flatnonzero(candidate_dist < dist[head])
            np.minimum.at(dist, head[improved], candidate_dist[improved])
            frontier = self._distinct(head[improved])

        def get_shortest_path_arcs(cells: np.ndarray) -> Layer:
            tail, head, row = self._arcs_from(cells)
            dag_arcs = np.flatnonzero(dist[tail] + length[row] == dist[head])
            return tail[dag_arcs], head[dag_arcs], row[dag_arcs]

        in_degree = np.bincount(
            get_shortest_path_arcs(np.arange(self.cells))[1], minlength=self.cells
        )
        frontier = self.origin
        while len(frontier):
            parent, child, row = get_shortest_path_arcs(frontier)
            yield parent, child, row
            np.subtract.at(in_degree, child, 1)
            frontier = self._distinct(child[in_degree[child] == 0])


def split_by_visit_budget(visits: np.ndarray) -> list[np.ndarray]:
    """Split search indices into contiguous batches whose arc ``visits`` total about ``MAX_VISITS_PER_SWEEP``."""
    batch_starts = np.flatnonzero(
        flag_run_starts(np.cumsum(visits) // MAX_VISITS_PER_SWEEP)
    )
    return np.split(np.arange(len(visits)), batch_starts)[1:]


def compute_edge_loads(
    graphs: PackedGraphs,
    roots: np.ndarray,
    multiplicity: np.ndarray,
    length: np.ndarray | None = None,
    max_hops: int | None = None,
    weights: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the flow on one copy of each row's edge when each root sends one unit to every reachable vertex.

    If ``weights`` is given as per-vertex (target weights, root weights), each pair's demand is the product of the two
    instead. ``weights`` cannot be combined with ``max_hops``.
    """
    edge_loads = np.zeros(len(multiplicity))
    for batch in graphs.blocks(roots, max_hops):
        sweep = (
            Sweep(graphs, roots[batch], length)
            if max_hops is None
            else HopLimitedSweep(graphs, roots[batch], max_hops)
        )
        path_counts = sweep.count_scaled_paths(multiplicity)
        demand = (
            1.0
            if weights is None
            else weights[0][sweep.vertex] * weights[1][roots[batch]][sweep.search]
        )
        flow_per_path = sweep.pull_back(demand, path_counts, multiplicity)
        for parent, child, row in sweep.layers:
            np.add.at(
                edge_loads,
                row,
                sweep.across(path_counts[parent] * flow_per_path[child], parent, child),
            )
    return edge_loads


def find_affected_roots(graphs: PackedGraphs, is_gone: np.ndarray) -> np.ndarray:
    """Find roots that cover, exactly once, every pair whose paths change when each graph's flagged edge is removed.

    An affected pair has one vertex closer to each endpoint of the edge, so searching the smaller side is sufficient.
    """
    src_dist, dst_dist = (
        Sweep(graphs, np.sort(endpoint[is_gone])).hops()
        for endpoint in (graphs.src, graphs.dst)
    )
    side = src_dist - dst_dist
    side_balance = np.bincount(graphs.graph_start, side)[graphs.graph_start]
    return np.flatnonzero(side == np.where(side_balance > 0, -1, 1))
