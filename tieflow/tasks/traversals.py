"""Depth-first traversals of the components packed into a task. Time and memory are linear in the number of edges."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns
from tieflow.tasks.searches import pack_search_inputs
from tieflow.tasks.sweep import PackedGraphs


class _Forest(NamedTuple):
    parent: np.ndarray  # -1 for roots and unvisited vertices
    preorder: np.ndarray
    postorder: np.ndarray


class SpanningTrees(NamedTuple):
    """Depth-first trees, with the columns of ``tieflow.operators.trees.spanning_forest``. A root's parent is -1."""

    parent: np.ndarray
    first: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def spanning_trees(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Yield a spanning tree from each group's root, with the columns of ``tieflow.operators.trees.spanning_forest``."""
    graphs, roots, _ = pack_search_inputs(rows)
    trees = build_spanning_trees(graphs, roots, rows["is_edge"])
    parent_ids = pa.array(graphs.ids[trees.parent], mask=trees.parent < 0)
    yield pa.record_batch(
        {"id": graphs.ids, **trees._replace(parent=parent_ids)._asdict()}
    )


def build_spanning_trees(
    graphs: PackedGraphs, roots: np.ndarray, is_edge: np.ndarray
) -> SpanningTrees:
    """Build a depth-first spanning tree of each connected graph, starting from its root."""
    parent, preorder, postorder = _build_dfs_forest(graphs, roots.tolist())
    preorder_index = np.argsort(preorder)
    is_non_tree_edge = (
        is_edge
        & (parent[graphs.src] != graphs.dst)
        & (parent[graphs.dst] != graphs.src)
    )
    endpoints = np.array([graphs.src[is_non_tree_edge], graphs.dst[is_non_tree_edge]])
    low = preorder_index.copy()
    high = preorder_index.copy()
    np.minimum.at(low, endpoints, preorder_index[endpoints[::-1]])
    np.maximum.at(high, endpoints, preorder_index[endpoints[::-1]])

    subtree_size = [1] * len(preorder_index)
    low = low.tolist()
    high = high.tolist()
    children = postorder[parent[postorder] >= 0]
    for child, parent_vertex in zip(
        children.tolist(), parent[children].tolist(), strict=True
    ):
        subtree_size[parent_vertex] += subtree_size[child]
        low[parent_vertex], high[parent_vertex] = min(
            low[parent_vertex], low[child]
        ), max(high[parent_vertex], high[child])
    return SpanningTrees(
        parent, preorder_index, *map(np.array, (subtree_size, low, high))
    )


def strong_components(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Label each vertex with a representative ``member`` of its strongly connected component (Kosaraju; Sharir, 1981)."""
    is_edge = np.ones(len(rows["src"]), dtype=bool)
    forward = PackedGraphs(
        rows["group"], rows["src"], rows["dst"], is_edge, directed=True
    )
    backward = PackedGraphs(
        rows["group"], rows["dst"], rows["src"], is_edge, directed=True
    )
    postorder = _build_dfs_forest(forward, range(len(forward.ids))).postorder
    parent, preorder, _ = _build_dfs_forest(backward, postorder[::-1].tolist())
    is_root = parent[preorder] < 0
    yield pa.record_batch(
        {
            "id": forward.ids[preorder],
            "member": forward.ids[preorder[is_root][np.cumsum(is_root) - 1]],
        }
    )


def reachable(rows: Columns) -> Iterator[pa.RecordBatch]:
    """Yield the ``id`` of each vertex reachable along directed edges from any root of its group."""
    graphs, roots, _ = pack_search_inputs(rows, directed=True)
    yield pa.record_batch(
        {"id": graphs.ids[_build_dfs_forest(graphs, roots.tolist()).preorder]}
    )


def _build_dfs_forest(graphs: PackedGraphs, roots: Iterable[int]) -> _Forest:
    """Run an iterative depth-first search from each of the ``roots``, skipping those already visited."""
    arc_steps = graphs.arc_step.tolist()
    next_arc = graphs.arc_start[:-1].tolist()
    arc_end = graphs.arc_start[1:].tolist()
    parent = [-1] * len(next_arc)
    visited = [False] * len(next_arc)
    preorder = []
    postorder = []
    for root in roots:
        vertex = -1 if visited[root] else root
        while vertex >= 0:
            if not visited[vertex]:
                visited[vertex] = True
                preorder.append(vertex)
            if next_arc[vertex] == arc_end[vertex]:
                postorder.append(vertex)
                vertex = parent[vertex]
                continue
            head = vertex + arc_steps[next_arc[vertex]]
            next_arc[vertex] += 1
            if not visited[head]:
                parent[head], vertex = vertex, head
    return _Forest(np.array(parent), np.array(preorder), np.array(postorder))
