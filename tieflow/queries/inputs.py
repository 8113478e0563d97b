"""Loaders that convert the social network's tables into operator inputs."""

from pyspark.sql import DataFrame, SparkSession

from tieflow.operators.edges import valid_edges
from tieflow.operators.network import Network
from tieflow.operators.property_graph import PropertyGraph
from tieflow.sources.tables import read_table

UNKNOWN = "unknown"


def load_contact_network(spark: SparkSession, data_dir: str) -> Network:
    """Load contacts as a simple graph. It has many components, small enough for exact all-pairs algorithms."""
    return Network.simple(read_table(spark, data_dir, "contacts"))


def load_friend_network(spark: SparkSession, data_dir: str) -> Network:
    """Load friendships as a simple graph. It has one giant component with high-degree hubs."""
    return Network.simple(read_table(spark, data_dir, "friendships"))


def members(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Load member profiles, selecting ``id`` and the given SQL expressions."""
    return read_table(spark, data_dir, "members").selectExpr(
        "member_id AS id", *attributes
    )


def load_friend_graph(
    spark: SparkSession, data_dir: str, *attributes: str
) -> PropertyGraph:
    """Load friendships as a property graph with the given member attributes, preserving edge direction."""
    return PropertyGraph(
        members(spark, data_dir, *attributes),
        valid_edges(read_table(spark, data_dir, "friendships")),
    )
