"""Queries that detect and evaluate communities and components in a network."""

from pyspark.sql import DataFrame, SparkSession

from tieflow.operators import (
    division,
    groups,
    overlapping,
    spreading,
    strong_components,
)
from tieflow.operators.network import Network
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import (
    UNKNOWN,
    load_contact_network,
    load_friend_network,
    members,
)
from tieflow.sources.tables import read_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship graph's connected components, whose sizes indicate the cost of an all-pairs run."""
    return load_friend_network(spark, data_dir).components.df


CONNECTED_COMPONENTS_SQL = sql.build_query(
    sql.graph("friendships"), sql.COMPONENTS, "SELECT * FROM components"
)


def divisive_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each component of the contact graph into communities by removing its highest-betweenness edges."""
    return division.divisive_communities(load_contact_network(spark, data_dir))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph, allowing members who bridge communities to belong to several."""
    return overlapping.overlapping_communities(load_contact_network(spark, data_dir))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph with five rounds of label propagation."""
    return spreading.label_propagation(load_friend_network(spark, data_dir), rounds=5)


LABEL_PROPAGATION_SQL = sql.build_query(
    sql.graph("friendships"),
    "voters AS (SELECT id, coalesce(nbr, id) AS nbr FROM vertices LEFT JOIN arcs USING (id))",
    """votes(step, id, community) AS (
      SELECT 0, id, id FROM vertices
      UNION ALL
      SELECT step + 1, nbr, arg_min(community, (-total, community))
      FROM (SELECT step, nbr, community, count(*) AS total
        FROM votes JOIN voters USING (id) WHERE step < 5 GROUP BY ALL)
      GROUP BY step, nbr)""",
    "SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size FROM votes WHERE step = 5",
)


def city_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's modularity contribution when the friendship graph is grouped by city."""
    cities = members(spark, data_dir, "city AS name")
    return groups.group_modularity(
        load_friend_network(spark, data_dir), cities, UNKNOWN
    ).withColumnRenamed("name", "city")


CITY_MODULARITY_SQL = sql.build_query(
    sql.graph("friendships"),
    sql.CITIES,
    """ends AS (
      SELECT c.city, count(DISTINCT c.id) AS vertices, count(*) FILTER (c.city = n.city) AS inside,
        count(nbr) AS degree, (SELECT greatest(count(*), 1) FROM arcs) AS total
      FROM cities c LEFT JOIN arcs a USING (id) LEFT JOIN cities n ON n.id = a.nbr GROUP BY c.city)""",
    """SELECT city, vertices, inside // 2 AS inner_edges, degree - inside AS cut_edges,
      inside / total - pow(degree / total, 2) AS modularity
    FROM ends""",
)


def bow_tie_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend request graph's strongly connected components and its bow-tie core, IN and OUT regions."""
    return strong_components.bow_tie(
        Network.directed(read_table(spark, data_dir, "friendships"))
    )
