"""Machine learning queries on the contact and friendship graphs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.learning import edge_scores, embedding, fakes, links, roles
from tieflow.queries.inputs import load_contact_network, load_friend_network
from tieflow.sources.tables import read_table

# Moderator labels at or after this timestamp are held out as the test set.
_TEST_SPLIT_START = datetime(2025, 3, 1, tzinfo=UTC)


def predict_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and exact betweenness for each contact edge, holding out a quarter of the components."""
    return edge_scores.predict_edge_betweenness(
        load_contact_network(spark, data_dir), held_out=F.expr("component % 4 = 0")
    )


def predict_new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the link probability for pairs with a common contact, holding out a quarter of the pairs."""
    added_edges = read_table(spark, data_dir, "contact_events").where("kind = 'add'")
    return links.predict_new_links(
        load_contact_network(spark, data_dir),
        added_edges,
        held_out=F.expr("src % 4 = 0"),
    )


def classify_fake_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account in the friendship graph is fake."""
    labels = read_table(spark, data_dir, "member_labels").withColumnRenamed(
        "member_id", "id"
    )
    return fakes.classify_fake_members(
        read_table(spark, data_dir, "friendships"), labels, _TEST_SPLIT_START
    )


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the contacts into five structural roles."""
    return roles.role_clusters(load_contact_network(spark, data_dir), roles=5)


def distance_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-dimensional embedding of each member for estimating distances in the friendship graph."""
    return embedding.distance_embedding(
        load_friend_network(spark, data_dir), read_table(spark, data_dir, "roots")
    )


def estimated_request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each requested pair's distance in the friendship graph using only the embedding."""
    requests = read_table(spark, data_dir, "path_requests").select(
        "request_id", "src", "dst"
    )
    return embedding.estimate_distances(requests, distance_embedding(spark, data_dir))
