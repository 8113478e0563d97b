"""Triangle enumeration and derived metrics: neighbourhood overlap and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints


def triangle_corners(network: Network) -> DataFrame:
    """Return three rows per triangle, each with a vertex ``ego`` and its opposite edge ``(src, dst)``, ``src < dst``.

    Links are oriented towards the higher-degree endpoint. This bounds out-degree by ``sqrt(2 * links)``, so the
    adjacency lists to intersect stay short and a hub's neighbours are never collected or paired.
    """
    network.require_plain()
    ranked = network.links_with(network.degrees).selectExpr(
        "*", "src_degree <= dst_degree AS rises"
    )
    oriented = checkpoint(
        ranked.selectExpr("IF(rises, src, dst) AS src", "IF(rises, dst, src) AS dst")
    ).df
    adjacency = checkpoint(
        oriented.groupBy(F.expr("src AS id")).agg(F.expr("collect_list(dst) AS above"))
    )
    triangles = join_endpoints(oriented, adjacency).withColumn(
        "top", F.explode(F.array_intersect("src_above", "dst_above"))
    )
    corners = triangles.selectExpr(
        "stack(3, src, dst, top, dst, top, src, top, src, dst) AS (ego, one, other)"
    )
    return corners.selectExpr(
        "ego", "least(one, other) AS src", "greatest(one, other) AS dst"
    )


def tie_overlap(network: Network) -> DataFrame:
    """Compute the neighbourhood overlap of every link.

    The columns are ``(src, dst, src_degree, dst_degree, common_neighbors, overlap, is_local_bridge)``. ``overlap`` is
    the Jaccard similarity of the endpoints' neighbour sets, excluding the endpoints themselves. A local bridge has no
    common neighbours.
    """
    common_neighbors = (
        triangle_corners(network)
        .selectExpr("src", "dst", "1L AS triangles")
        .union(network.links.selectExpr("src", "dst", "0L"))
        .groupBy("src", "dst")
        .agg(F.expr("sum(triangles) AS common_neighbors"))
    )
    return join_endpoints(checkpoint(common_neighbors).df, network.degrees).selectExpr(
        "src",
        "dst",
        "src_degree",
        "dst_degree",
        "common_neighbors",
        "coalesce(try_divide(common_neighbors, src_degree + dst_degree - 2 - common_neighbors), 0D) AS overlap",
        "common_neighbors = 0 AS is_local_bridge",
    )


def clustering_coefficients(network: Network) -> DataFrame:
    """Compute each vertex's local clustering coefficient, returning ``(id, degree, triangles, clustering)``."""
    return (
        triangle_corners(network)
        .selectExpr("ego AS id", "0L AS degree", "1L AS triangles")
        .union(network.degrees.df.selectExpr("id", "degree", "0L"))
        .groupBy("id")
        .agg(F.expr("sum(degree) AS degree"), F.expr("sum(triangles) AS triangles"))
        .withColumn(
            "clustering",
            F.expr("IF(degree < 2, 0D, 2 * triangles / (degree * (degree - 1D)))"),
        )
    )
