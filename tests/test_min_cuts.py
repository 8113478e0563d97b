"""Tests for minimum cuts, compared with brute-force enumeration of all cuts."""

from collections import defaultdict
from itertools import permutations

from tests import brute_force
from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import (
    HIGHEST,
    LOWEST,
    EDGE_CASE_ROWS,
    chain,
    make_edges_df,
    disjoint_random_graphs,
    make_simple_network,
)
from tieflow.operators.min_cuts import requested_min_cuts
from tieflow.operators.network import Network
from tieflow.queries import weak_points
from tieflow.sources.tables import read_table


def assert_cuts_match(spark, rows, requests):
    graph = Graph(rows, parallel=True)
    actual = requested_min_cuts(
        Network.multigraph(make_edges_df(spark, rows)), make_edges_df(spark, requests)
    )
    assert_same_rows(
        actual,
        [
            (*request, *row)
            for request in requests
            for row in brute_force.min_cut(graph, *request)
        ],
    )


def test_min_cuts_match_brute_force_for_all_connected_pairs_in_random_graphs(spark):
    rows = disjoint_random_graphs(20, vertices=8, edges=6)
    assert_cuts_match(
        spark,
        rows,
        [
            pair
            for component in Graph(rows).components
            for pair in permutations(component, 2)
        ],
    )


def test_min_cuts_handle_edge_case_requests_and_flow_cancellation(spark, any_scale):
    rerouting_edges = [
        *chain(50, 51, 52, 53),
        *chain(50, 54, 55, 52),
        *chain(51, 56, 57, 53),
    ]
    requests = [
        (50, 53),
        (1, HIGHEST),
        (1, HIGHEST),
        (4, LOWEST),
        (5, 4),
        (2**53 + 1, -1),
    ]
    assert_cuts_match(
        spark,
        EDGE_CASE_ROWS + rerouting_edges,
        [*requests, (1, 1), (1, 20), (30, 1), (99, 1), (None, 1)],
    )


def test_empty_requests_return_no_rows(spark):
    assert requested_min_cuts(
        make_simple_network(spark, EDGE_CASE_ROWS), make_edges_df(spark, [])
    ).isEmpty()


def test_requested_min_cuts_disconnect_src_from_dst(spark, data_dir):
    graph = Graph(collect_rows(read_table(spark, data_dir, "contacts"), "src", "dst"))
    cuts = defaultdict(list)
    for request_id, *row in collect_rows(
        weak_points.requested_min_cuts(spark, data_dir)
    ):
        cuts[request_id].append(row)
    for request_id, src, dst in collect_rows(
        read_table(spark, data_dir, "path_requests"), "request_id", "src", "dst"
    ):
        graph_after_cut = Graph(
            [
                *(
                    set(graph.edges)
                    - {tuple(sorted(row[:2])) for row in cuts[request_id]}
                ),
                (src, src),
            ]
        )
        src_component = next(
            (component for component in graph_after_cut.components if src in component),
            [],
        )
        assert src == dst or dst not in src_component
        for cut_src, cut_dst, cut_size, src_side_size in cuts[request_id]:
            assert (
                cut_src in src_component
                and cut_dst not in src_component
                and (cut_size, src_side_size)
                == (len(cuts[request_id]), len(src_component))
            )
