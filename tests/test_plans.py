"""Tests for checkpoints and for joins, ranking and pair generation under data skew."""

from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.graphs import table
from tieflow.plans import limits
from tieflow.plans.checkpoints import checkpoint, get_shared_dir
from tieflow.plans.joins import RepeatedJoin, skew_join
from tieflow.plans.ordering import with_running_total
from tieflow.plans.pairs import generate_pairs_within_groups
from tieflow.plans.steps import AQE_ENABLED_KEY, planned_once


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_checkpoint_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    checkpointed = checkpoint(session.range(3))
    assert list(tmp_path.glob("*/rdd-*/part-*")) and checkpointed.rows == 3
    assert get_shared_dir(session) == get_shared_dir(session)
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_size_accounts_for_string_length(spark, set_limits):
    set_limits({limits.BROADCAST_BYTES: 5_000})
    text_dfs = (
        spark.range(10).withColumn("text", F.lit("x" * size)) for size in (1, 1_000)
    )
    short, long = (checkpoint(df, top="max(id)") for df in text_dfs)
    assert (short.rows, short.totals["top"], short.is_small, long.is_small) == (
        10,
        9,
        True,
        False,
    )


def test_checkpoint_keeps_iterative_self_joins_plannable(spark):
    state = checkpoint(spark.range(3))
    for _ in range(25):
        state = checkpoint(
            state.df.join(state.hinted(), "id").join(state.hinted(), "id")
        )
    assert state.rows == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, any_scale, how):
    df = table(
        spark,
        [(key, n) for n, key in enumerate([7] * 9 + [None] * 5 + [1, 2, 3, 99])],
        "k BIGINT, n INT",
    )
    lookup = table(
        spark, [(key, f"value {key}") for key in (None, *range(20))], "k INT, v STRING"
    )
    assert_same_rows(
        skew_join(df, checkpoint(lookup), ["k"], how),
        collect_rows(df.join(lookup, "k", how)),
    )


@pytest.mark.parametrize("layout", ["identical_rows", "clustered_by_key"])
def test_hot_key_rows_are_distributed_across_partitions(spark, layout):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(limits.BROADCAST_BYTES.setting, 1_000)
    session.conf.set(limits.HOT_KEY_ROWS.setting, 1_000)
    df = session.range(0, 20_000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, id, 7) AS k", "id"
    )
    df = (
        df.drop("id")
        if layout == "identical_rows"
        else checkpoint(df.repartition("k")).df
    )
    lookup = checkpoint(session.range(20_000).selectExpr("id AS k", "-id AS v"))
    assert max_partition_rows(skew_join(df, lookup, ["k"])) < 3_000
    with RepeatedJoin(df, ["k"]) as repeated_join:
        assert max_partition_rows(repeated_join.join(lookup)) < 3_000
        assert repeated_join.join(lookup).count() == 20_000


@pytest.mark.parametrize("by", [[], ["k"]])
def test_running_totals_accumulate_across_range_partitions(spark, any_scale, by):
    rows = [(min(n % 7, 2) if by else 0, n) for n in range(60)]
    expected = [
        (key, n, sum(m for other_key, m in rows if other_key == key and m <= n))
        for key, n in rows
    ]
    totals = with_running_total(
        checkpoint(table(spark, rows, "k INT, n BIGINT")),
        by,
        ["n"],
        F.col("n"),
        "total",
    )
    assert_same_rows(totals.select("k", "n", "total"), expected)


def test_generate_pairs_emits_each_pair_once(spark, any_scale):
    groups = {1: list(range(-4, 9)), 2: [5], 3: [1, 2]}
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values * 2],
        "k INT, v BIGINT",
    )
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in combinations(values, 2)
    ]
    assert_same_rows(generate_pairs_within_groups(df, ["k"], "v"), expected)


@pytest.mark.parametrize(("groups", "size"), [(400, 6), (1, 110)])
def test_generate_pairs_scales_partitions_with_pair_count(
    spark, set_limits, groups, size
):
    set_limits({limits.TASK_ROWS: 500, limits.HUB_DEGREE: 6})
    df = spark.range(groups * size).selectExpr(f"id DIV {size} AS k", "id AS v")
    pairs = generate_pairs_within_groups(df, ["k"], "v")
    assert pairs.count() == groups * size * (size - 1) // 2
    assert max_partition_rows(pairs) <= 1_000


def test_generate_pairs_groups_null_keys_and_skips_null_and_duplicate_values(
    spark, any_scale
):
    groups = {None: range(30), 1: range(2), 2: range(1)}
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, 0, None)
    ]
    df = table(spark, rows, "k INT, v BIGINT")
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in combinations(values, 2)
    ]
    assert_same_rows(generate_pairs_within_groups(df, ["k"], "v"), expected)
    for empty_df in (
        table(spark, [], "k INT, v BIGINT"),
        checkpoint(df).df.where("k = 3"),
    ):
        assert generate_pairs_within_groups(empty_df, ["k"], "v").isEmpty()


@pytest.mark.parametrize(
    ("before", "partitions", "during"),
    [("true", 2, "false"), ("true", 200, "true"), ("false", 2, "false")],
)
def test_aqe_is_disabled_only_with_few_partitions_and_is_restored(
    spark, before, partitions, during
):
    session = spark.newSession()
    session.conf.set(AQE_ENABLED_KEY, before)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    with pytest.raises(OverflowError), planned_once(session):
        assert session.conf.get(AQE_ENABLED_KEY) == during
        raise OverflowError
    assert session.conf.get(AQE_ENABLED_KEY) == before
