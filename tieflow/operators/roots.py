"""Selection of root (source) vertices for graph searches."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import with_rank

# A DataFrame with a ``root`` column, a list of ids, a predicate on ``id``, or None for all vertices.
Roots = DataFrame | Iterable[int] | Column | None


def select_roots(vertices: DataFrame, roots: Roots = None) -> DataFrame:
    """Return the requested roots, deduplicated: ``(root, times_listed)``. Nulls and unknown ids are dropped."""
    if roots is None or isinstance(roots, Column):
        selected = vertices if roots is None else vertices.where(roots)
        return selected.selectExpr("id AS root", "1L AS times_listed")
    if not isinstance(roots, DataFrame):
        roots = vertices.sparkSession.createDataFrame(
            [(root,) for root in roots], "root BIGINT"
        )
    root_counts = roots.groupBy("root").agg(F.expr("count(1) AS times_listed"))
    return vertices.selectExpr("id AS root").join(root_counts, "root")


def numbered_roots(network: Network, roots: Roots) -> Checkpoint:
    """Number the requested roots from 1: ``(root, rank_no)``. Passing a DataFrame avoids computing all vertices."""
    if isinstance(roots, DataFrame):
        endpoints = network.edges.df.selectExpr("explode(array(src, dst)) AS root")
        requested = checkpoint(roots.selectExpr("bigint(root) AS root").distinct())
        selected = replace(
            requested,
            df=skew_join(endpoints, requested, ["root"], "left_semi").distinct(),
        )
    else:
        selected = checkpoint(select_roots(network.vertices, roots).select("root"))
    return checkpoint(with_rank(selected, [], ["root"]))


def select_top_degree_roots(network: Network, count: int) -> DataFrame:
    """Select the ``count`` highest-degree vertices as roots, breaking ties by smallest id."""
    return (
        network.degrees.df.orderBy(F.desc("degree"), "id")
        .limit(count)
        .selectExpr("id AS root")
    )


def seed_state(vertices: DataFrame, roots: Roots = None) -> DataFrame:
    """Build the initial search state, in which each root has reached only itself."""
    return select_roots(vertices, roots).selectExpr(
        "root",
        "root AS id",
        "0 AS dist",
        "1D AS paths",
        "0L AS children",
        "true AS is_leaf",
    )
