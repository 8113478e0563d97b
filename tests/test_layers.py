"""Tests for layered state and the message propagation built on it."""

import random

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.graphs import random_graph, table
from tests.test_property_graph import spread_smallest
from tieflow.operators import messages
from tieflow.operators.property_graph import build_graph
from tieflow.plans import limits
from tieflow.plans.checkpoints import checkpoint

ISOLATED_SELF_LOOPS = [(vertex, vertex) for vertex in range(1_000, 1_400)]


@pytest.mark.parametrize("direction", messages.DIRECTIONS)
def test_propagation_matches_brute_force_when_reading_only_active_edge_endpoints(
    spark, set_limits, direction
):
    set_limits({limits.BROADCAST_BYTES: 500})
    rows = random_graph(3, vertices=30, edges=45) + ISOLATED_SELF_LOOPS
    actual = spread_smallest(spark, rows, direction=direction, max_rounds=4)
    assert_same_rows(
        actual, brute_force.propagate_min_label(rows, direction, max_rounds=4)
    )
