"""Exact vertex and component metrics. Each aggregates the all-pairs results without storing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.paths import aggregate_all_pairs


def vertex_centralities(network: Network, betweenness: bool = True) -> DataFrame:
    """Compute centrality metrics for each vertex within its component. All metrics are 0 for an isolated vertex.

    ``reached`` counts the other vertices, ``total_distance`` sums the hops to them and ``eccentricity`` is the maximum.
    ``closeness`` is ``reached / total_distance``, and ``harmonic`` sums the reciprocal distances. ``betweenness``
    sums, over unordered pairs of other vertices, the fraction of their shortest paths through the vertex, and
    ``pair_share`` divides it by the number of those pairs. ``betweenness=False`` omits both and skips the backward pass.
    """
    sums = {
        "reached": "IF(dist > 0, 1, 0)",
        "total_distance": "dist",
        "harmonic": "IF(dist > 0, 1D / dist, 0D)",
    }
    closeness = "coalesce(try_divide(reached, total_distance), 0D) AS closeness"
    metrics = ["reached", "total_distance", closeness, "harmonic", "eccentricity"]
    if betweenness:
        sums["through"] = "IF(dist > 0, credit - 1, 0D)"
        pair_share = (
            "coalesce(try_divide(through, reached * (reached - 1D)), 0D) AS pair_share"
        )
        metrics += ["through / 2 AS betweenness", pair_share]
    totals = aggregate_all_pairs(
        network, "id", sums, maxima={"eccentricity": "dist"}, credits=betweenness
    )
    return totals.selectExpr("id", *metrics)


def component_summary(network: Network) -> DataFrame:
    """Return statistics for each component: ``(component, vertices, edges, diameter, radius, center, mean_distance)``.

    ``center`` is the smallest id among the vertices with minimum eccentricity.
    """
    vertices = vertex_centralities(network, betweenness=False).join(
        network.degrees.hinted(), "id"
    )
    return (
        network.with_component(vertices)
        .groupBy("component")
        .agg(
            F.expr("count(1) AS vertices"),
            F.expr("sum(degree) DIV 2 AS edges"),
            F.expr("max(eccentricity) AS diameter"),
            F.expr("min(eccentricity) AS radius"),
            F.expr("min(struct(eccentricity, id)).id AS center"),
            F.expr(
                "try_divide(sum(double(total_distance)), sum(double(reached))) AS mean_distance"
            ),
        )
    )


def distance_distribution(network: Network) -> DataFrame:
    """Count the unordered pairs at each distance: ``(dist, pairs, single_path_pairs, cumulative_share)``."""
    ordered_counts = aggregate_all_pairs(
        network, "dist", {"pairs": "1", "single": "IF(paths = 1, 1, 0)"}
    ).where("dist > 0")
    counts = ordered_counts.selectExpr(
        "dist", "pairs DIV 2 AS pairs", "single DIV 2 AS single_path_pairs"
    )
    # Unpartitioned windows are safe here because there is only one row per distance.
    running_window = Window.orderBy("dist")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "cumulative_share",
        F.sum("pairs").over(running_window) / F.sum("pairs").over(total_window),
    )
