"""Detect fake accounts, which send more friend requests than they accept and target mutually unconnected users."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.learning.models import fit_probability
from tieflow.operators.edges import derive_vertices
from tieflow.operators.network import Network
from tieflow.operators.triangles import clustering_coefficients
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join

FEATURES = (
    "ln(1 + degree)",
    "degree < 2",
    "clustering",
    "ln(1 + triangles)",
    "ln(1 + out_edges)",
    "out_edges / (out_edges + in_edges)",
    "coalesce(friend_log_degree, 0)",
    "coalesce(friend_clustering, 0)",
)


def classify_fake_members(
    friendships: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the probability that each vertex is a fake account: ``(id, is_fake, data_split, score)``.

    In ``friendships``, ``src`` sent the request and ``dst`` accepted it. ``labels`` is ``(id, is_fake, reviewed_at)``;
    training uses only those reviewed before ``train_before``. ``data_split`` is ``train``, ``test`` or ``unlabeled``.
    """
    data_split = (
        F.when(F.isnull("is_fake"), "unlabeled")
        .when(F.col("reviewed_at") < train_before, "train")
        .otherwise("test")
    )
    accounts = checkpoint(
        _build_vertex_features(friendships)
        .join(labels, "id", "left")
        .withColumn("data_split", data_split)
    ).df
    score = fit_probability(accounts.where("data_split = 'train'"), FEATURES, "is_fake")
    return accounts.select("id", "is_fake", "data_split", score.alias("score"))


def _build_vertex_features(friendships: DataFrame) -> DataFrame:
    network = Network.simple(friendships)
    clustering = checkpoint(clustering_coefficients(network))
    friend_features = (
        skew_join(
            network.arcs,
            clustering.select("id AS nbr", "degree", "clustering"),
            ["nbr"],
        )
        .groupBy("id")
        .agg(
            F.expr("avg(ln(degree)) AS friend_log_degree"),
            F.expr("avg(clustering) AS friend_clustering"),
        )
    )
    return (
        derive_vertices(friendships)
        .join(friend_features, "id", "left")
        .join(clustering.hinted(), "id")
    )
