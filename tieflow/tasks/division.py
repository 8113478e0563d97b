"""The remove-and-rescore loop of divisive clustering (Newman and Girvan, 2004) for subgraphs that fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns, flag_run_starts, smallest_connected
from tieflow.tasks.sweep import PackedGraphs, find_affected_roots, compute_edge_loads

# Rescore a community from scratch once the total magnitude of the terms summed into any score exceeds this multiple of it.
# This keeps rounding error orders of magnitude below the tolerance for tied scores.
MOST_WEAR = 10_000


def removal_sequence(
    rows: Columns, tolerance: float, work_limit: float
) -> Iterator[pa.RecordBatch]:
    """Repeatedly remove the highest-betweenness edge of each group, emitting one row per removal.

    A group is a connected subgraph. Its rows, sorted by ``(src, dst)``, are its original internal edges, and
    ``alive`` flags those not yet removed. ``gain`` is the change in the component's modularity, scaled by four
    times its squared edge count to make it an integer. A group that is a whole component stops early once
    no further split could improve on its best partition so far.

    A group also stops once its rescoring cost (roots times edges) exceeds ``work_limit``. Its intra-community edges
    are then emitted too, flagged ``is_left``, with their community's smallest id and vertex count.
    """
    group = rows["group"]
    alive = rows["alive"].copy()
    scale = 4 * rows["component_edges"]
    part = (
        group.copy()
    )  # Community of each edge; -1 once its endpoints are disconnected
    scores = _IncrementalBetweenness(
        PackedGraphs(group, rows["src"], rows["dst"], alive)
    )
    removal_step, gain = np.zeros((2, len(group)), dtype=np.int64)
    internal_edge_counts = np.bincount(group)
    is_whole_component = internal_edge_counts[group] == rows["component_edges"]
    modularity, best_modularity = np.zeros(
        (2, len(internal_edge_counts)), dtype=np.int64
    )

    is_deferred = np.zeros(len(group), dtype=bool)
    work_done = np.zeros(len(internal_edge_counts))
    community_id = rows["piece"].copy()
    community_size = rows["vertices"].copy()

    active = np.arange(len(group))
    step_no = 0
    while len(candidates := active[alive[active]]):
        step_no += 1
        removed = candidates[
            _argmax_with_tolerance(
                group[candidates], scores.values[candidates], tolerance
            )
        ]
        alive[removed], removal_step[removed] = False, step_no
        affected = active[np.isin(part[active], part[removed])]
        edge_arrays = (part[affected], rows["src"][affected], rows["dst"][affected])
        is_gone = removal_step[affected] == step_no
        before = PackedGraphs(*edge_arrays, alive[affected] | is_gone)
        after = PackedGraphs(*edge_arrays, alive[affected])
        label = smallest_connected(
            len(after.ids), after.src[alive[affected]], after.dst[alive[affected]]
        )
        search_counts = scores.update(
            affected, alive[affected], before, after, is_gone, label
        )
        work_done += np.bincount(group[affected], search_counts, len(work_done))
        degree_product, community_id[affected], community_size[affected] = (
            _update_communities(rows, affected, part, after, label)
        )

        is_cut = part[affected] < 0
        cut_sizes = np.bincount(
            group[affected[is_cut]], minlength=len(internal_edge_counts)
        )
        cut_degree_product = np.zeros_like(internal_edge_counts)
        cut_degree_product[group[affected[is_cut]]] = degree_product[is_cut]
        gain[removed] = (
            2 * cut_degree_product[group[removed]]
            - scale[removed] * cut_sizes[group[removed]]
        )
        internal_edge_counts -= cut_sizes
        modularity[group[removed]] += gain[removed]
        best_modularity = np.maximum(best_modularity, modularity)
        cannot_improve = is_whole_component[active] & (
            scale[active] * internal_edge_counts[group[active]]
            <= best_modularity[group[active]]
        )
        active = active[(part[active] >= 0) & ~cannot_improve]
        is_deferred[active] = work_done[group[active]] > work_limit
        active = active[~is_deferred[active]]

    output = {name: column for name, column in rows.items() if name != "group"}
    output |= {
        "alive": alive,
        "step": removal_step,
        "score": scores.values,
        "gain": gain,
    }
    output |= {
        "is_left": is_deferred,
        "part": community_id,
        "part_vertices": community_size,
    }
    yield pa.record_batch(
        {
            name: column[(removal_step > 0) | is_deferred]
            for name, column in output.items()
        }
    )


def _argmax_with_tolerance(
    group: np.ndarray, score: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the first index in each run of ``group`` whose score is within relative ``tolerance`` of the run's maximum."""
    is_run_start = flag_run_starts(group)
    max_score = np.maximum.reduceat(score, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    tied_indices = np.flatnonzero(score >= max_score * (1 - tolerance))
    return tied_indices[flag_run_starts(group[tied_indices])]


class _IncrementalBetweenness:
    """Edge betweenness per row, updated incrementally as edges are removed. A removed edge keeps its last score."""

    def __init__(self, graphs: PackedGraphs):
        self.values = (
            compute_edge_loads(
                graphs, np.arange(len(graphs.ids)), np.ones(len(graphs.src))
            )
            / 2
        )
        self._wear = np.zeros(len(self.values))

    def update(
        self,
        rows: np.ndarray,
        alive: np.ndarray,
        before: PackedGraphs,
        after: PackedGraphs,
        is_gone: np.ndarray,
        label: np.ndarray,
    ) -> np.ndarray:
        """Apply the affected roots' flow deltas, and return the number of searches run in each row's graph."""
        multiplicity = np.ones(len(rows))
        roots = find_affected_roots(before, is_gone)
        delta = compute_edge_loads(after, roots, multiplicity) - compute_edge_loads(
            before, roots, multiplicity
        )
        self._wear[rows] += self.values[rows] + np.abs(delta)
        self.values[rows[alive]] += delta[alive]

        stale_labels = label[
            after.src[alive & (self._wear[rows] > MOST_WEAR * self.values[rows])]
        ]
        is_stale = np.isin(label, stale_labels)
        if len(stale_labels):
            needs_rescore = alive & is_stale[after.src]
            self.values[rows[needs_rescore]] = (
                compute_edge_loads(after, np.flatnonzero(is_stale), multiplicity)[
                    needs_rescore
                ]
                / 2
            )
            self._wear[rows[needs_rescore]] = 0
        search_roots = np.concatenate(
            [
                before.src[is_gone],
                before.dst[is_gone],
                roots,
                roots,
                np.flatnonzero(is_stale),
            ]
        )
        return np.bincount(after.graph_start[search_roots])[
            after.graph_start[after.src]
        ]


def _update_communities(
    rows: Columns,
    affected: np.ndarray,
    part: np.ndarray,
    graphs: PackedGraphs,
    label: np.ndarray,
) -> tuple:
    """Update ``part`` in place for the affected rows, using the component ``label`` of their endpoints.

    Returns, per row, the product of its endpoints' community degrees, and the smallest id and size of ``src``'s community.
    """
    src_community = label[graphs.src]
    dst_community = label[graphs.dst]
    part[affected] = np.where(
        src_community == dst_community, part.max() + 1 + src_community, -1
    )
    degree, community_degree = np.zeros((2, len(label)), dtype=np.int64)
    degree[graphs.src], degree[graphs.dst] = (
        rows["src_degree"][affected],
        rows["dst_degree"][affected],
    )
    np.add.at(community_degree, label, degree)
    return (
        community_degree[src_community] * community_degree[dst_community],
        graphs.ids[src_community],
        np.bincount(label)[src_community],
    )
