"""Test the label propagation that groups each vertex's neighbours into ego circles."""

from tests.compare import assert_same_rows, collect_rows
from tests.graphs import EDGE_CASE_ROWS, random_graph, make_simple_network
from tests.traffic import shuffled
from tieflow.operators import overlapping
from tieflow.plans import limits

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + a, 100 + b) for a, b in random_graph(4, vertices=30, edges=90)),
]


def test_extra_rounds_do_not_increase_shuffled_rows(spark):
    shuffled_row_counts = []
    for num_rounds in (1, 4):
        with shuffled(spark) as shuffle_metrics:
            overlapping._label_ego_circles(make_simple_network(spark, ROWS), num_rounds)
        shuffled_row_counts.append(shuffle_metrics["rows"])
    assert shuffled_row_counts[0] == shuffled_row_counts[1] > 0


def test_in_task_and_join_based_labels_match(spark, set_limits):
    network = make_simple_network(spark, ROWS)
    expected = collect_rows(
        overlapping._vote_by_joins(overlapping._bypassing_traffic(network), 3).df
    )
    assert_same_rows(overlapping._label_ego_circles(network, 3).df, expected)
    set_limits({limits.TASK_ROWS: 10})
    assert_same_rows(overlapping._label_ego_circles(network, 3).df, expected)
