"""Pair generation within groups, for queries whose output is the pairs themselves."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieflow.plans.checkpoints import checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import HUB_DEGREE, TASK_ROWS


def generate_pairs_within_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return every pair of distinct values in each group as ``(*group_cols, src, dst)`` with ``src < dst``.

    Large groups are split into hash buckets (pages), with one row per pair of pages, so no task holds a whole group
    and its output is distributed across the cluster. The number of tasks scales with the number of pairs.
    """
    spark = df.sparkSession
    page_size = HUB_DEGREE.of(spark)
    members_agg = F.expr(f"sort_array(collect_set({value_col})) AS members")
    observation = Observation()
    pair_count_sql = f"count * (least(count, {page_size}) - 1) / 2"
    group_sizes = (
        df.groupBy(*group_cols)
        .count()
        .observe(
            observation, F.expr(f"coalesce(sum({pair_count_sql}), 0) AS pairs_on_pages")
        )
    )
    large_groups = checkpoint(
        group_sizes.where(f"count > {page_size}").selectExpr(
            *group_cols, f"ceil(count / {page_size}) AS pages"
        )
    )
    within_page_pair_count = observation.get["pairs_on_pages"]
    if not large_groups.rows:
        return _generate_pairs_within_page(
            _repartition_by_pair_count(df, group_cols, within_page_pair_count)
            .groupBy(*group_cols)
            .agg(members_agg),
            group_cols,
        )

    paged_df = skew_join(df, large_groups, group_cols, "left").withColumn(
        "page", F.expr(f"pmod(xxhash64({value_col}), coalesce(pages, 1))")
    )
    pages = checkpoint(
        _repartition_by_pair_count(
            paged_df, [*group_cols, "page"], within_page_pair_count
        )
        .groupBy(*group_cols, "page")
        .agg(members_agg),
        pairs_across=f"coalesce(sum(page * size(members)), 0) * {page_size}",
    )
    page_pairs = (
        pages.df.where("page > 0")
        .selectExpr(
            *group_cols,
            "page",
            "explode(sequence(0, page - 1)) AS other_page",
            "members",
        )
        .join(
            pages.select(
                *group_cols, "page AS other_page", "members AS others"
            ).hinted(),
            [*group_cols, "other_page"],
        )
        .repartition(
            _num_partitions_for_pairs(spark, pages.totals["pairs_across"]),
            *group_cols,
            "page",
            "other_page",
        )
    )
    cross_page_pairs = (
        page_pairs.selectExpr(*group_cols, "explode(members) AS one", "others")
        .selectExpr(*group_cols, "one", "explode(others) AS other")
        .selectExpr(
            *group_cols, "least(one, other) AS src", "greatest(one, other) AS dst"
        )
    )
    return _generate_pairs_within_page(pages.df, group_cols).unionByName(
        cross_page_pairs
    )


def _repartition_by_pair_count(
    df: DataFrame, keys: Sequence[str], pair_count: float
) -> DataFrame:
    """Repartition based on the output pair count. Spark would size partitions by the much smaller input row count.

    Skip repartitioning if the pairs fit in one task per core.
    """
    spark = df.sparkSession
    if pair_count <= spark.sparkContext.defaultParallelism * TASK_ROWS.of(spark):
        return df
    return df.repartition(_num_partitions_for_pairs(spark, pair_count), *keys)


def _num_partitions_for_pairs(spark: SparkSession, pair_count: float) -> int:
    """Return a partition count that caps pairs per task, as a later aggregate or ``distinct`` holds them in memory."""
    return max(shuffle_partitions(spark), math.ceil(pair_count / TASK_ROWS.of(spark)))


def _generate_pairs_within_page(
    pages: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    exploded_df = pages.selectExpr(
        *group_cols, "members", "posexplode(members) AS (position, src)"
    )
    return exploded_df.selectExpr(
        *group_cols,
        "src",
        "explode(slice(members, position + 2, size(members))) AS dst",
    )
