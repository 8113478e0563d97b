"""Ranks and running totals over groups of any size.

A regular window function sorts each group in a single task. Here, large tables are range-partitioned by sort key and
each partition is summed independently. The few groups that span partitions add their preceding totals as an offset.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.limits import TASK_ROWS


def with_running_total(
    table: Checkpoint,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` per group. Group keys must be non-null and ``order`` must be a total ordering."""

    def running_sum_by(*partition_cols: str) -> Column:
        return F.sum(value).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    num_partitions = math.ceil(table.rows / TASK_ROWS.of(table.spark))
    if num_partitions <= 1:
        return table.df.withColumn(output_col, running_sum_by(*group_cols))

    repartitioned = table.df.repartitionByRange(num_partitions, *group_cols, *order)
    with_range_id = checkpoint(
        repartitioned.withColumn("_range", F.spark_partition_id())
    ).df
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = checkpoint(
        with_range_id.groupBy(*group_cols, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_cols,
            "_range",
            F.sum("_total").over(preceding_window).alias("_carried")
        )
        .where("_carried IS NOT NULL")
    )
    return (
        with_range_id.join(offsets.hinted(), [*group_cols, "_range"], "left")
        .withColumn(
            output_col,
            F.coalesce("_carried", F.lit(0)) + running_sum_by(*group_cols, "_range"),
        )
        .drop("_range", "_carried")
    )


def with_rank(
    table: Checkpoint,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    output_col: str = "rank_no",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(table, group_cols, order, F.lit(1), output_col)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_no``.

    Spark limits each group to ``n`` rows before the shuffle, so a skewed group costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def top_n_per_large_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Like ``top_n_per_group``, for groups that span most partitions. Partial results are merged in two stages."""
    num_buckets = math.isqrt(shuffle_partitions(df.sparkSession)) + 1
    partial_top_n = top_n_per_group(
        df.withColumn("_lane", F.spark_partition_id() % num_buckets),
        [*group_cols, "_lane"],
        order,
        n,
    )
    return top_n_per_group(partial_top_n.drop("_lane", "rank_no"), group_cols, order, n)
