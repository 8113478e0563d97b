"""Nearest-root assignment and distance bounds from landmark roots. ``distances`` is the result of ``hop_distances``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import valid_edges
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join, join_endpoints


def nearest_root(vertices: DataFrame, distances: DataFrame) -> DataFrame:
    """Assign each vertex to its nearest root, breaking ties by smallest id: ``(id, root, dist, tied_roots)``."""
    nearest = (
        distances.groupBy("id", "dist")
        .agg(F.expr("min(root) AS root"), F.expr("count(1) AS tied"))
        .groupBy("id")
        .agg(
            F.expr("min_by(root, dist) AS root"),
            F.expr("min(dist) AS dist"),
            F.expr("min_by(tied, dist) AS tied"),
        )
    )
    return vertices.join(nearest, "id", "left").selectExpr(
        "id", "root", "dist", "coalesce(tied, 0) AS tied_roots"
    )


def distance_bounds(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Bound the distance between each request's ``src`` and ``dst`` using the triangle inequality, without a search.

    Adds ``landmarks``, the number of roots that reach both endpoints, and ``lower_bound`` and ``upper_bound``, which
    are null if there is no such root.
    """
    pairs = checkpoint(valid_edges(requests).select("src", "dst").distinct()).df
    endpoints = checkpoint(
        pairs.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    endpoint_distances = checkpoint(
        distances.join(endpoints.hinted(), "id", "left_semi")
    )
    bounds = (
        join_endpoints(pairs, endpoint_distances, also_on=["root"])
        .groupBy("src", "dst")
        .agg(
            F.expr("count(1) AS landmarks"),
            F.expr("max(abs(src_dist - dst_dist)) AS lower_bound"),
            F.expr("min(src_dist + dst_dist) AS upper_bound"),
        )
    )
    return skew_join(requests, checkpoint(bounds), ["src", "dst"], "left").fillna(
        0, "landmarks"
    )
