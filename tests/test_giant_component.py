"""Tests that a giant component search reuses the network's tiles, which also hold the small components."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.graphs import make_simple_network
from tests.test_tiles import ROWS, SIMPLE
from tieflow.operators import cuts
from tieflow.plans import limits
from tieflow.plans.tiles import TiledGraph


@pytest.fixture
def tilings(monkeypatch, set_limits):
    """Force the large-graph plans and record the edge count of each table that is partitioned into tiles."""
    set_limits(
        dict.fromkeys(
            (limits.TASK_ROWS, limits.COMPONENT_EDGES, limits.TILE_EDGES), 1_500
        )
    )
    edge_counts = []
    original_init = TiledGraph.__init__

    def recording_init(self, edges, *args, **kwargs):
        edge_counts.append(edges.rows)
        original_init(self, edges, *args, **kwargs)

    monkeypatch.setattr(TiledGraph, "__init__", recording_init)
    return edge_counts


@pytest.mark.parametrize("deep_levels", [20, 2])
def test_bridges_builds_tiles_once_regardless_of_component_depth(
    spark, set_limits, tilings, deep_levels
):
    set_limits({limits.DEEP_LEVELS: deep_levels})
    assert_same_rows(
        cuts.bridges(make_simple_network(spark, ROWS)), brute_force.bridges(SIMPLE)
    )
    assert len(tilings) == 1
