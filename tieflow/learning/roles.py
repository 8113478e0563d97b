"""Assign structural roles, such as broker, hub and periphery, by clustering vertex centralities."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.centrality import vertex_centralities
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint

# Betweenness is rounded so that vertices which differ only by floating-point summation order get the same role.
FEATURES = {
    "degree": "ln(1 + degree)",
    "betweenness": "float(ln(1 + betweenness))",
    "closeness": "closeness",
}

# K-means can converge to a poor local optimum. Retry if the fraction of unexplained variance exceeds this threshold.
_ACCEPTABLE_COST_RATIO = 0.35
_MAX_ATTEMPTS = 5


def role_clusters(network: Network, roles: int) -> DataFrame:
    """Cluster vertices by k-means on standardised centralities: ``(id, degree, betweenness, closeness, role_id)``.

    Roles are numbered from 0 in ascending order of betweenness, so the last one contains the brokers.
    """
    centralities = (
        vertex_centralities(network)
        .join(network.degrees.hinted(), "id")
        .select("id", *FEATURES)
    )
    vertices = checkpoint(
        centralities,
        **{name: f"stddev_pop({feature})" for name, feature in FEATURES.items()},
    )
    if not vertices.rows:
        return vertices.df.withColumn("role_id", F.lit(0))

    scaled = [
        f"{feature} / {vertices.totals[name] or 1.0!r}D"
        for name, feature in FEATURES.items()
    ]
    points = vertices.df.select(
        array_to_vector(F.array(*map(F.expr, scaled))).alias("features")
    )
    centroids = _fit_centroids(
        points, roles, total_variance=vertices.rows * len(FEATURES)
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - ({float(value)!r}D), 2)"
            for feature, value in zip(scaled, centroid, strict=True)
        )
        for centroid in sorted(centroids, key=lambda centroid: centroid[1])
    )
    distances = vertices.df.selectExpr("*", f"array({distances_sql}) AS distances")
    return distances.selectExpr(
        *centralities.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS role_id",
    )


def _fit_centroids(
    points: DataFrame, num_clusters: int, total_variance: float
) -> list[np.ndarray]:
    models = []
    for seed in range(_MAX_ATTEMPTS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=15, tol=0.01).fit(points)
        )
        if models[-1].summary.trainingCost <= _ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
