"""Property-based tests for the in-task helpers, checked against brute-force path enumeration."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import Graph
from tieflow.tasks import division
from tieflow.tasks.arrays import smallest_connected, rebatch_by_group
from tieflow.tasks.sweep import (
    HopLimitedSweep,
    PackedGraphs,
    Sweep,
    find_affected_roots,
    compute_edge_loads,
)

ROWS = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 7), st.integers(1, 3)),
    min_size=1,
    max_size=11,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(ROWS, st.booleans(), st.booleans())
def test_edge_loads_count_every_shortest_path(rows, directed, weighted):
    rows = [(src, dst, length if weighted else 1) for src, dst, length in rows]
    src, dst, length = np.array(rows).T
    packed_graphs = PackedGraphs(np.zeros_like(src), src, dst, src != dst, directed)
    loads = compute_edge_loads(
        packed_graphs,
        np.arange(len(packed_graphs.ids)),
        np.ones(len(rows)),
        length if weighted else None,
    )
    assert loads / (1 if directed else 2) == pytest.approx(
        brute_force.compute_edge_scores(rows, directed)
    )


@HYPOTHESIS_SETTINGS
@given(ROWS, st.integers(1, 4))
def test_edge_loads_respect_hop_limit(rows, max_hops):
    src, dst, _ = np.array(rows).T
    packed_graphs = PackedGraphs(np.zeros_like(src), src, dst, src != dst)
    loads = compute_edge_loads(
        packed_graphs,
        np.arange(len(packed_graphs.ids)),
        np.ones(len(rows)),
        max_hops=max_hops,
    )
    assert loads / 2 == pytest.approx(
        brute_force.compute_edge_scores(
            [(*row[:2], 1) for row in rows], max_hops=max_hops
        )
    )


def test_hop_limited_sweep_stores_state_only_for_visited_vertices():
    ids = np.arange(10_000)
    cycle_graph = PackedGraphs(np.zeros_like(ids), ids, np.roll(ids, 1), ids >= 0)
    assert len(cycle_graph.blocks(ids, max_hops=3)) == 1
    assert HopLimitedSweep(cycle_graph, ids, max_hops=3).cells == 7 * len(ids)


@HYPOTHESIS_SETTINGS
@given(ROWS)
def test_closed_form_scores_match_path_enumeration(rows):
    graph = Graph(rows, parallel=True)
    expected = brute_force.compute_edge_scores([(src, dst, 1) for src, dst, _ in rows])
    assert [
        graph.scores.get((min(row[:2]), max(row[:2])), 0) for row in rows
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "most_wear",
    [0, 5, np.inf],
    ids=["always_afresh", "sometimes_afresh", "never_afresh"],
)
@HYPOTHESIS_SETTINGS
@given(rows=ROWS)
def test_edge_removal_scores_match_full_recomputation(most_wear, rows):
    graph = Graph([(0, 1), *rows])
    remaining_edges = sorted(
        edge for edge in graph.scores if edge[0] in graph.components[0]
    )
    src, dst = np.array(remaining_edges).T.copy()
    placeholder_columns = (
        "group",
        "piece",
        "vertices",
        "component_edges",
        "src_degree",
        "dst_degree",
    )
    component = dict.fromkeys(placeholder_columns, np.zeros_like(src)) | {
        "src": src,
        "dst": dst,
        "alive": src >= 0,
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(division, "MOST_WEAR", most_wear)
        (removals,) = division.removal_sequence(
            component, tolerance=1e-9, work_limit=np.inf
        )
    for removal in removals.sort_by("step").to_pylist():
        scores, edge = Graph(remaining_edges).scores, (removal["src"], removal["dst"])
        assert (
            scores[edge]
            == pytest.approx(removal["score"], rel=1e-12)
            == max(scores.values())
        )
        remaining_edges.remove(edge)
    assert not remaining_edges


def test_bridge_removal_recomputes_only_roots_on_smaller_side():
    ids = np.arange(100)
    path_graph = PackedGraphs(np.zeros_like(ids), ids, ids + 1, ids >= 0)
    assert find_affected_roots(path_graph, is_gone=ids == 97).tolist() == [98, 99, 100]


@HYPOTHESIS_SETTINGS
@given(ROWS)
def test_smallest_connected_labels_components_by_min_vertex_id(rows):
    src, dst, _ = np.array(rows).T
    labels = smallest_connected(8, src, dst)
    assert all(
        labels[vertex] == component[0]
        for component in Graph(rows).components
        for vertex in component
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_group_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    chunks = [chunk["key"].tolist() for chunk in rebatch_by_group(batches, ["key"])]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
    assert all(len(chunk) < chunk.count(chunk[0]) + batch_size for chunk in chunks)


def test_path_count_overflow_raises_unless_only_ratios_are_needed():
    ids = np.arange(40)
    packed_graphs = PackedGraphs(np.zeros_like(ids), ids, ids + 1, ids >= 0)
    with pytest.raises(OverflowError):
        Sweep(packed_graphs, np.array([0])).count_paths(np.full(40, 1e10))
    assert compute_edge_loads(
        packed_graphs, np.array([0]), np.full(40, 1e10)
    ) * 1e10 == pytest.approx(40 - ids, rel=1e-12)
