"""Test weighted shortest paths against Dijkstra's algorithm when the final iterations update few vertices."""

import heapq
import random
from collections import defaultdict

from tests.compare import assert_same_rows
from tests.graphs import (
    LOWEST,
    EDGE_CASE_ROWS,
    chain,
    make_edges_df,
    random_graph,
    table,
)
from tests.traffic import shuffled
from tieflow.operators import cheapest_search, paths
from tieflow.operators.network import Network
from tieflow.plans.limits import LEAST_TASK_ROWS


def dijkstra_distances(rows, roots):
    adjacency = defaultdict(lambda: defaultdict(list))
    distances = {}
    for src, dst, days in (row for row in rows if None not in row[:2]):
        adjacency[src][dst].append(days)
        adjacency[dst][src].append(days)
    queue = sorted((0, 0, root, root) for root in set(roots) & set(adjacency))
    while queue:
        cost, hops, root, vertex = heapq.heappop(queue)
        if (root, vertex) not in distances:
            distances[root, vertex] = cost, hops
            for nbr, weights in adjacency[vertex].items():
                min_weight = min(
                    (days for days in weights if days and days > 0), default=1
                )
                heapq.heappush(queue, (cost + min_weight, hops + 1, root, nbr))
    return [(*pair, *distance) for pair, distance in distances.items()]


def run_cheapest_distances(spark, rows, roots):
    network = Network.weighted(make_edges_df(spark, rows, "days INT"), "days")
    return paths.weighted_distances(
        network, table(spark, [(root,) for root in roots], "root BIGINT")
    )


def test_tail_iterations_do_not_shuffle_inactive_vertices(spark):
    num_leaves = LEAST_TASK_ROWS + 1
    rows = [(0, -leaf, 1) for leaf in range(1, num_leaves + 1)] + [
        (*edge, 2) for edge in chain(*range(9))
    ]
    with shuffled(spark) as shuffle_metrics:
        tail_df = run_cheapest_distances(spark, rows, [0]).where("id >= -1")
        assert_same_rows(
            tail_df,
            [(0, -1, 1, 1), *((0, vertex, 2 * vertex, vertex) for vertex in range(9))],
        )
    assert shuffle_metrics["rows"] < 6 * num_leaves


def test_inactive_vertex_costs_can_still_decrease_with_edge_case_rows(
    spark, any_scale, monkeypatch
):
    monkeypatch.setattr(cheapest_search, "LEAST_TASK_ROWS", 1)
    rng = random.Random(5)
    edges = EDGE_CASE_ROWS + [(100 + a, 100 + b) for a, b in random_graph(5, 40, 160)]
    rows = [(*edge, rng.choice([None, -1, 0, 2, 3])) for edge in edges]
    # The path with more hops costs less, but is only found after all downstream costs have stopped changing.
    rows += [
        (200, 100, 50),
        (200, 205, 5),
        *((*edge, 1) for edge in chain(*range(200, 213), 100)),
    ]
    roots = [*range(100, 112), 200, 200, 1, 30, 40, LOWEST, 0, 20, None]
    assert_same_rows(
        run_cheapest_distances(spark, rows, roots), dijkstra_distances(rows, roots)
    )


def test_empty_edges_or_roots_return_no_rows(spark):
    assert run_cheapest_distances(spark, [], [1]).isEmpty()
    assert run_cheapest_distances(spark, [(1, 2, 1)], []).isEmpty()
