"""Brute-force reference implementations of the operators. None shares an algorithm with the library."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

Edge = tuple[int, int]


def all_shortest_paths(
    rows: list[tuple], directed: bool = False
) -> dict[Edge, list[list[int]]]:
    """Map each ordered vertex pair to its shortest paths, as lists of row indices. Rows are ``(src, dst, length)``."""
    out_edges = defaultdict(list)
    for row_idx, (src, dst, length) in enumerate(rows):
        out_edges[src].append((dst, row_idx, length))
        if not directed:
            out_edges[dst].append((src, row_idx, length))
    paths_by_pair = defaultdict(lambda: defaultdict(list))

    def extend_path(visited: list[int], path: list[int], cost: int) -> None:
        paths_by_pair[visited[0], visited[-1]][cost].append(path)
        for nbr, row_idx, length in out_edges.get(visited[-1], ()):
            if nbr not in visited:
                extend_path([*visited, nbr], [*path, row_idx], cost + length)

    for start in list(out_edges):
        extend_path([start], [], 0)
    return {pair: by_cost[min(by_cost)] for pair, by_cost in paths_by_pair.items()}


def compute_edge_scores(
    rows: list[tuple],
    directed: bool = False,
    roots: Iterable[int] | None = None,
    max_hops: float = math.inf,
) -> list[float]:
    """Compute the edge betweenness of each ``(src, dst, length)`` row by enumerating all shortest paths."""
    scores = [Fraction(0)] * len(rows)
    for (start, _), paths in all_shortest_paths(rows, directed).items():
        if (roots is None or start in roots) and len(paths[0]) <= max_hops:
            for row_idx in (row_idx for path in paths for row_idx in path):
                scores[row_idx] += Fraction(1, len(paths) * (1 if directed else 2))
    return [float(score) for score in scores]


def top_scoring_keys(scores: dict) -> list:
    """Return the sorted keys that tie for the highest score."""
    max_score = max(scores.values())
    return sorted(
        key for key, score in scores.items() if score >= max_score * (1 - 1e-9)
    )


class Graph:
    """An undirected graph backed by adjacency sets and matrices. Rows with a null endpoint are ignored."""

    def __init__(self, rows: Iterable[tuple], parallel: bool = False):
        counts = Counter(
            (min(row[:2]), max(row[:2])) for row in rows if None not in row[:2]
        )
        self.ids = sorted({vertex for pair in counts for vertex in pair})
        self.copies = {
            pair: count if parallel else 1
            for pair, count in sorted(counts.items())
            if pair[0] != pair[1]
        }
        self.edges = list(self.copies)
        self.index = {vertex: idx for idx, vertex in enumerate(self.ids)}
        self.nbrs = {vertex: set() for vertex in self.ids}
        for src, dst in self.edges:
            self.nbrs[src].add(dst)
            self.nbrs[dst].add(src)

    def keeping(
        self,
        edge_filter: Callable[[Edge], bool] = bool,
        vertices: Iterable[int] | None = None,
    ) -> "Graph":
        """Return a subgraph. Selected vertices are retained even if they become isolated."""
        selected = set(self.ids if vertices is None else vertices)
        edges = [
            edge
            for edge in self.edges
            if selected.issuperset(edge) and edge_filter(edge)
        ]
        return Graph([*edges, *((vertex, vertex) for vertex in selected)])

    @cached_property
    def components(self) -> list[list[int]]:
        """The sorted vertices of each connected component."""
        visited, components = set(), []
        for start in self.ids:
            if start not in visited:
                visited.add(start)
                queue = [start]
                for vertex in queue:
                    queue.extend(self.nbrs[vertex] - visited)
                    visited.update(self.nbrs[vertex])
                components.append(sorted(queue))
        return components

    @cached_property
    def _matrices(self) -> tuple[np.ndarray, np.ndarray]:
        adjacency = np.zeros((len(self.ids), len(self.ids)))
        for (src, dst), count in self.copies.items():
            adjacency[self.index[src], self.index[dst]] = adjacency[
                self.index[dst], self.index[src]
            ] = count
        walks = np.eye(len(self.ids))
        paths = np.zeros_like(adjacency)
        dist = np.full_like(adjacency, np.inf)
        for hops in range(len(self.ids)):
            frontier = (walks > 0) & (paths == 0)
            if not frontier.any():
                break
            dist[frontier], paths[frontier] = hops, walks[frontier]
            walks = walks @ adjacency
        return dist, paths

    @property
    def dist(self) -> np.ndarray:
        """Hop distance matrix in ``ids`` order, computed from adjacency matrix powers; infinite if unreachable."""
        return self._matrices[0]

    @property
    def paths(self) -> np.ndarray:
        """Shortest path count matrix in ``ids`` order."""
        return self._matrices[1]

    def reach(
        self, roots: Iterable[int] | None = None
    ) -> list[tuple[int, int, int, float]]:
        """Return ``(root, id, dist, paths)`` for every vertex reachable from each root."""
        root_ids = self.ids if roots is None else set(roots) & set(self.ids)
        return [
            (
                root,
                self.ids[v],
                int(self.dist[self.index[root], v]),
                self.paths[self.index[root], v],
            )
            for root in root_ids
            for v in np.flatnonzero(self.paths[self.index[root]])
        ]

    def shares_through(
        self, src: int, dst: int, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of shortest paths through ``src`` then ``dst``, per source and target index."""
        u = self.index[src]
        v = self.index[dst]
        block = np.ix_(sources, targets)
        on_path = (
            self.dist[sources, u, None] + (u != v) + self.dist[v, targets]
            == self.dist[block]
        )
        return (
            on_path
            * np.outer(self.paths[sources, u], self.paths[v, targets])
            / np.maximum(self.paths[block], 1)
        )

    def traffic(self, root: int, src: int, dst: int) -> float:
        """Sum the fractions of shortest paths from ``root`` through an edge, or through a vertex if ``src == dst``."""
        return float(
            self.shares_through(
                src, dst, np.array([self.index[root]]), np.arange(len(self.ids))
            ).sum()
        )

    @cached_property
    def scores(self) -> dict[Edge, float]:
        """The betweenness of each edge. For parallel edges, this is the score of a single copy."""

        def closer_indices(u: int, v: int) -> np.ndarray:
            return np.flatnonzero(self.dist[self.index[u]] < self.dist[self.index[v]])

        return {
            (a, b): float(
                self.shares_through(
                    a, b, closer_indices(a, b), closer_indices(b, a)
                ).sum()
            )
            for a, b in self.edges
        }

    @cached_property
    def ranking(self) -> list[Edge]:
        """The edges sorted by descending betweenness."""
        return sorted(
            self.edges, key=lambda edge: (-round(math.log(self.scores[edge]), 9), edge)
        )


def girvan_newman_rounds(graph: Graph, rounds: int) -> list[tuple]:
    """Remove each component's highest-betweenness edges, recomputing the scores every round."""
    cuts = {}
    for round_no in range(1, rounds + 1):
        for component in (
            graph.keeping(vertices=members)
            for members in graph.components
            if len(members) > 1
        ):
            cuts |= {
                edge: (round_no, component.scores[edge])
                for edge in top_scoring_keys(component.scores)
            }
        graph = graph.keeping(lambda edge: edge not in cuts)
    return [(*edge, *cut) for edge, cut in cuts.items()]


def attack_curve(graph: Graph, percentages: Iterable[int]) -> list[tuple]:
    """Measure connectivity after removing each percentage of the highest-betweenness edges."""
    curve = []
    for percentage in percentages:
        n_removed = len(graph.edges) * percentage // 100
        sizes = [
            len(members)
            for members in graph.keeping(
                set(graph.ranking[n_removed:]).__contains__
            ).components
        ]
        curve.append(
            (
                percentage,
                n_removed,
                len(sizes),
                max(sizes, default=0),
                sum(math.comb(n, 2) for n in sizes),
            )
        )
    return curve


def backbone(graph: Graph) -> list[tuple]:
    """Build the maximum spanning forest by edge betweenness using Kruskal's algorithm."""
    component_ids = {
        vertex: members[0] for members in graph.components for vertex in members
    }
    trees = {vertex: {vertex} for vertex in graph.ids}
    forest_edges = []
    for src, dst in graph.ranking:
        if dst not in trees[src]:
            merged = trees[src] | trees[dst]
            trees |= dict.fromkeys(merged, merged)
            forest_edges.append((src, dst, component_ids[src], graph.scores[src, dst]))
    return forest_edges


def select_monitors(graph: Graph, count: int) -> list[tuple]:
    """Select monitors greedily, scoring each candidate set by removing it and counting the remaining shortest paths."""

    def compute_coverage(component: Graph, selected: set[int]) -> float:
        subgraph = component.keeping(vertices=set(component.ids) - selected)
        block = np.ix_(*[[component.index[vertex] for vertex in subgraph.ids]] * 2)
        uncovered = (
            (subgraph.dist == component.dist[block])
            * subgraph.paths
            / component.paths[block]
        ).sum() - len(subgraph.ids)
        return math.comb(len(component.ids), 2) - float(uncovered) / 2

    monitors = []
    for component in (graph.keeping(vertices=members) for members in graph.components):
        selected = set()
        for pick_no in range(1, min(count, len(component.ids)) + 1):
            scores = {
                vertex: compute_coverage(component, selected | {vertex})
                for vertex in set(component.ids) - selected
            }
            selected.add(best := top_scoring_keys(scores)[0])
            monitors.append((component.ids[0], pick_no, best, scores[best]))
    return monitors


def bridges(graph: Graph) -> list[tuple]:
    """Find bridges by removing each edge that is not in a triangle and checking if its endpoints are disconnected."""
    rows = []
    for src, dst in graph.edges:
        if not graph.nbrs[src] & graph.nbrs[dst]:
            side = {
                vertex: members
                for members in graph.keeping((src, dst).__ne__).components
                for vertex in members
            }
            if side[src] is not side[dst]:
                rows.append(
                    (
                        src,
                        dst,
                        len(side[src]),
                        len(side[dst]),
                        len(side[src]) * len(side[dst]),
                    )
                )
    return rows


def cut_vertices(graph: Graph) -> list[tuple]:
    """Find articulation points by removing each vertex and counting the resulting components."""
    rows = []
    for component in (graph.keeping(vertices=members) for members in graph.components):
        for vertex in component.ids:
            sizes = [
                len(members)
                for members in component.keeping(
                    vertices=set(component.ids) - {vertex}
                ).components
            ]
            if len(sizes) > 1:
                rows.append(
                    (
                        vertex,
                        len(sizes),
                        max(sizes),
                        sum(a * b for a, b in combinations(sizes, 2)),
                    )
                )
    return rows


def divisive_communities(graph: Graph) -> list[tuple]:
    """Remove all edges of each component one at a time and keep the first partition with the highest modularity."""

    def modularity(component: Graph, partition: list[list[int]]) -> Fraction:
        total_degree = max(2 * len(component.edges), 1)
        internal_degree = sum(
            len(component.nbrs[vertex].intersection(members))
            for members in partition
            for vertex in members
        )
        degrees = (
            sum(len(component.nbrs[vertex]) for vertex in members)
            for members in partition
        )
        return Fraction(internal_degree, total_degree) - Fraction(
            sum(degree**2 for degree in degrees), total_degree**2
        )

    rows = []
    for component in (graph.keeping(vertices=members) for members in graph.components):
        remaining, best_score, best_partition = (
            component,
            Fraction(0),
            component.components,
        )
        while remaining.edges:
            remaining = remaining.keeping(top_scoring_keys(remaining.scores)[0].__ne__)
            if (score := modularity(component, remaining.components)) > best_score:
                best_score, best_partition = score, remaining.components
        rows += [
            (vertex, component.ids[0], members[0], float(best_score))
            for members in best_partition
            for vertex in members
        ]
    return rows


def core_numbers(graph: Graph) -> list[tuple]:
    """Compute the k-core decomposition by repeatedly removing a minimum-degree vertex."""
    degree = {vertex: len(nbrs) for vertex, nbrs in graph.nbrs.items()}
    core = 0
    rows = []
    while degree:
        vertex = min(degree, key=degree.get)
        core = max(core, degree.pop(vertex))
        rows.append((vertex, len(graph.nbrs[vertex]), core))
        for nbr in graph.nbrs[vertex] & degree.keys():
            degree[nbr] -= 1
    return rows


def suggest_links(graph: Graph, count: int) -> list[tuple]:
    """Return the top ``count`` non-adjacent vertices for each vertex, ranked by number of common neighbours."""
    rows = []
    for vertex, nbrs in graph.nbrs.items():
        common_counts = Counter(
            candidate for nbr in nbrs for candidate in graph.nbrs[nbr] - nbrs - {vertex}
        )
        top_candidates = sorted(
            common_counts.items(), key=lambda item: (-item[1], item[0])
        )[:count]
        rows += [
            (vertex, rank_no, *item)
            for rank_no, item in enumerate(top_candidates, start=1)
        ]
    return rows


def ego_betweenness(graph: Graph) -> list[tuple]:
    """Compute each vertex's ego betweenness by enumerating all pairs of its neighbours."""
    rows = []
    for ego, nbrs in graph.nbrs.items():
        common_counts = [
            len(graph.nbrs[a] & graph.nbrs[b] & nbrs)
            for a, b in combinations(nbrs, 2)
            if b not in graph.nbrs[a]
        ]
        rows.append(
            (
                ego,
                len(common_counts),
                float(sum(1 / (1 + count) for count in common_counts)),
            )
        )
    return rows


def propagate_min_label(
    rows: list[tuple], direction: str, max_rounds: int
) -> list[tuple]:
    """Spread the smallest id along the active edges, as ``(id, label, last_round)``."""
    edges = [row for row in rows if None not in row]
    state = {vertex: (vertex, 0) for edge in edges for vertex in edge}
    is_active = {
        "out": lambda flags: flags[0],
        "in": lambda flags: flags[1],
        "either": any,
        "both": all,
    }[direction]
    for round_no in range(1, max_rounds + 1):
        messages = defaultdict(list)
        for edge in edges:
            low, high = sorted(edge, key=state.get)
            if (
                is_active([state[vertex][1] == round_no - 1 for vertex in edge])
                and state[low][0] < state[high][0]
            ):
                messages[high].append(state[low][0])
        state |= {
            vertex: (min(labels), round_no) for vertex, labels in messages.items()
        }
    return [(vertex, *values) for vertex, values in state.items()]


def block_vertices(graph: Graph) -> list[tuple]:
    """Find biconnected components (blocks), weighting each vertex by its component size without the block's edges."""
    signatures = defaultdict(list)
    for removed in graph.ids:
        subgraph = graph.keeping(vertices=set(graph.ids) - {removed})
        component_ids = {
            vertex: members[0] for members in subgraph.components for vertex in members
        }
        for src, dst in graph.edges:
            signatures[src, dst].append(component_ids[dst if src == removed else src])
    blocks, rows = defaultdict(set), []
    for edge in graph.edges:
        blocks[tuple(signatures[edge])].add(edge)
    for edges in blocks.values():
        subgraph = Graph(
            [*(set(graph.edges) - edges), *((vertex, vertex) for vertex in graph.ids)]
        )
        sizes = {
            vertex: len(members)
            for members in subgraph.components
            for vertex in members
        }
        rows += [
            (*min(edges), vertex, len(edges), sizes[vertex])
            for vertex in {v for edge in edges for v in edge}
        ]
    return rows


def min_cut(graph: Graph, src: int | None, dst: int | None) -> list[tuple]:
    """Find a minimum cut by enumerating all source sides. Returns ``(near_id, far_id, cut_size, src_side)`` rows."""
    component = next((members for members in graph.components if src in members), [])
    if src == dst or dst not in component:
        return []
    others = set(component) - {src, dst}
    src_sides = [
        {src, *subset}
        for count in range(len(others) + 1)
        for subset in combinations(others, count)
    ]

    def cut_size(side: set[int]) -> int:
        return sum(
            multiplicity
            for (a, b), multiplicity in graph.copies.items()
            if (a in side) != (b in side)
        )

    best_side = min(src_sides, key=cut_size)
    return [
        (u, v, cut_size(best_side), len(best_side))
        for u in best_side
        for v in graph.nbrs[u] - best_side
    ]
