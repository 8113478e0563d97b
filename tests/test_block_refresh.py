"""Test the incremental, per-block refresh of stored scores."""

import random

import pytest

from tests.brute_force import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.graphs import SEVEN_VERTEX_EDGES, make_edges_df, make_simple_network
from tests.test_blocks import MIXED_EDGES, exact_scores
from tieflow.cli import main
from tieflow.operators.block_refresh import BlockRefresh
from tieflow.operators.block_scores import rescore_drifted_blocks
from tieflow.operators.blocks import Blocks, split_into_blocks
from tieflow.operators.network import Network
from tieflow.plans import limits


def with_recomputed_scores(blocks):
    return Blocks(
        rescore_drifted_blocks(
            blocks.links.selectExpr("*", "0D AS score", "1D AS wear")
        ).df
    )


@pytest.mark.parametrize(
    "values",
    [{limits.TASK_WORK: 20}, {limits.COMPONENT_EDGES: 4}],
    ids=["slices", "joins"],
)
def test_refresh_after_mixed_changes_matches_full_recompute(spark, set_limits, values):
    rng = random.Random(0)
    ids = Graph(MIXED_EDGES).ids
    old_rows, new_rows = (
        MIXED_EDGES + [(rng.choice(ids), leaf) for leaf in range(2_000, 2_020)]
        for _ in range(2)
    )
    new_rows = [*new_rows[:30], *new_rows[32:], (101, 205), (1, 2)]
    old_blocks, new_blocks = (
        split_into_blocks(Network.multigraph(make_edges_df(spark, rows)))
        for rows in (old_rows, new_rows)
    )
    old_blocks = with_recomputed_scores(old_blocks)
    refresh = BlockRefresh(old_blocks, new_blocks)
    assert (
        refresh.plan()
        .where("action = 'reweighted' AND block_edges > 4 AND searches > 1")
        .count()
        > 1
    )
    set_limits(values)
    changed_df = refresh.changed_links()
    assert changed_df.where("wear > 0").count() > 20
    scores = {
        (a, b): score
        for df in (old_blocks.links, changed_df)
        for a, b, score in collect_rows(df, "src", "dst", "score")
    }
    assert_same_rows(
        [(*edge, scores[edge]) for edge in Graph(new_rows).edges],
        exact_scores(new_rows),
    )


def test_scores_that_drop_by_orders_of_magnitude_are_recomputed(spark):
    rows = [(a, b) for a in (1, 2) for b in (3, 4, 5)]
    blocks = split_into_blocks(make_simple_network(spark, rows))
    high_weight_df = blocks.links.selectExpr(
        "* EXCEPT (src_weight)", "1000000007L AS src_weight"
    )
    refresh = BlockRefresh(with_recomputed_scores(Blocks(high_weight_df)), blocks)
    assert collect_rows(refresh.plan(), "action", "searches") == [("reweighted", 2)]
    assert_same_rows(
        refresh.changed_links().select("src", "dst", "score"), exact_scores(rows)
    )


def test_refresh_command_handles_removal_of_all_edges(spark, tmp_path):
    for version, rows in enumerate([SEVEN_VERTEX_EDGES, [(1, 1), (None, 2)]]):
        make_edges_df(spark, rows).write.parquet(str(tmp_path / f"edges{version}"))
        main(["refresh", str(tmp_path / f"edges{version}"), str(tmp_path / "out")])
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "out" / "scores")), exact_scores(rows)
        )
