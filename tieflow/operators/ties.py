"""Ranking by floating-point scores, treating differences due to rounding error as ties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.functions.scores import score_bucket, is_tied_with
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join


def filter_top_ties(
    table: Checkpoint, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Keep the rows whose non-negative ``score_col`` ties with the maximum of their group."""
    max_scores = checkpoint(
        table.df.groupBy(*group_cols).agg(F.max(score_col).alias("_top"))
    )
    return (
        skew_join(table.df, max_scores, group_cols)
        .where(is_tied_with(F.col(score_col), F.col("_top")))
        .drop("_top")
    )


def with_tie_level(table: Checkpoint, score_col: str) -> DataFrame:
    """Add ``tie_level``, an integer that increases with the positive ``score_col`` and is equal for tied scores.

    Rounding alone would separate tied scores on opposite sides of a bucket boundary, so those buckets are merged.
    """
    bucketed = table.df.withColumn("_cell", score_bucket(F.col(score_col)))
    buckets = bucketed.groupBy("_cell").agg(
        F.min(score_col).alias("lowest"), F.max(score_col).alias("highest")
    )
    prev_buckets = buckets.selectExpr("_cell + 1 AS _cell", "highest AS highest_below")
    tied_buckets = buckets.join(prev_buckets, "_cell").where(
        is_tied_with(F.col("highest_below"), F.col("lowest"))
    )
    bucket_mapping = checkpoint(
        tied_buckets.selectExpr("_cell", "_cell - 1 AS _merged")
    )
    merged = skew_join(bucketed, bucket_mapping, ["_cell"], "left")
    return merged.withColumn("tie_level", F.coalesce("_merged", "_cell")).drop(
        "_cell", "_merged"
    )
