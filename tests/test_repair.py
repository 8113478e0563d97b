"""Tests for incrementally updating distances and path counts after edges are added."""

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import chain, make_edges_df, table
from tieflow.operators.changes import repair_distances
from tieflow.plans import limits

BASE_EDGES = [
    *((0, leaf) for leaf in range(1, 20)),
    *chain(0, 20, 21, 22, 23, 24),
    *chain(30, 31, 32),
    (40, 41),
]
ADDED_EDGES = [(1, 23), (2, 21), (3, 4), (22, 30), (31, 50)]


def test_repair_returns_only_changed_rows_and_looks_up_each_vertex_at_most_once(
    spark, set_limits
):
    set_limits({limits.BROADCAST_BYTES: 2_000, limits.SCRATCH_BYTES: 2_000})
    roots = [*range(17), 24, 32, 40]
    base_rows = list(Graph(BASE_EDGES).reach(roots))
    requested_ids = []
    stored = table(spark, base_rows, "root BIGINT, id BIGINT, dist INT, paths DOUBLE")

    def lookup_distances(keys):
        requested_ids.extend(collect_rows(keys.df, "id"))
        return stored.join(keys.df, keys.df.columns, "left_semi")

    changed = repair_distances(
        lookup_distances,
        make_edges_df(spark, BASE_EDGES + ADDED_EDGES),
        make_edges_df(spark, ADDED_EDGES),
        stored,
    )
    assert_same_rows(
        changed, set(Graph(BASE_EDGES + ADDED_EDGES).reach(roots)) - set(base_rows)
    )
    assert len(requested_ids) == len(set(requested_ids)) and (40,) not in requested_ids
