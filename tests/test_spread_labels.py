"""Tests that per-vertex tables are not broadcast through the driver when a graph is too large for one task."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.graphs import SEVEN_VERTEX_EDGES, make_simple_network, table
from tieflow.operators import bottlenecks
from tieflow.plans import limits
from tieflow.plans.checkpoints import Checkpoint

GROUPS = 20
ROWS = [
    (10 * group + src, 10 * group + dst)
    for group in range(GROUPS)
    for src, dst in SEVEN_VERTEX_EDGES
]


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of every table that gets a broadcast hint."""
    row_counts = []
    original_hinted = Checkpoint.hinted

    def record_broadcast_rows(checkpoint):
        if checkpoint.is_small:
            row_counts.append(checkpoint.rows)
        return original_hinted(checkpoint)

    monkeypatch.setattr(Checkpoint, "hinted", record_broadcast_rows)
    return row_counts


def test_cut_rounds_broadcasts_at_most_one_row_per_component(
    spark, set_limits, broadcast_rows
):
    expected = collect_rows(
        bottlenecks.cut_rounds(make_simple_network(spark, ROWS), rounds=2)
    )
    broadcast_rows.clear()
    set_limits({limits.TASK_ROWS: len(ROWS) // 2})
    assert_same_rows(
        bottlenecks.cut_rounds(make_simple_network(spark, ROWS), rounds=2), expected
    )
    assert max(broadcast_rows) <= 2 * GROUPS
