"""Queries for network robustness, backbone extraction and monitor placement."""

from pyspark.sql import DataFrame, SparkSession

from tieflow.operators import bottlenecks, cuts, min_cuts, what_if
from tieflow.operators.property_graph import PropertyGraph
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import load_contact_network, load_friend_network, members
from tieflow.sources.tables import read_table


def top_bottleneck_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-betweenness contact edges in each component, with member names."""
    top_edges = bottlenecks.top_bottlenecks(
        load_contact_network(spark, data_dir), count=3
    )
    triplets = PropertyGraph(
        members(spark, data_dir, "display_name AS name"), top_edges
    ).triplets()
    return triplets.select(*top_edges.columns, "src_name", "dst_name")


TOP_BOTTLENECK_TIES_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.SCORES,
    sql.COMPONENTS,
    """SELECT component,
      row_number() OVER (PARTITION BY component ORDER BY round(ln(betweenness), 9) DESC, src, dst)::INT AS rank_no,
      src, dst, betweenness, 2 * betweenness / (component_size * (component_size - 1)) AS pair_share,
      s.display_name AS src_name, d.display_name AS dst_name
    FROM scores JOIN components ON id = src
    LEFT JOIN members s ON s.member_id = src LEFT JOIN members d ON d.member_id = dst QUALIFY rank_no <= 3""",
)


def bottleneck_cut_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact edges removed from each component by three rounds of Girvan-Newman."""
    return bottlenecks.cut_rounds(load_contact_network(spark, data_dir), rounds=3)


def edge_attack_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contact graph fragmentation as up to 20% of its edges are removed, highest betweenness first."""
    return bottlenecks.attack_curve(
        load_contact_network(spark, data_dir), percentages=(0, 1, 2, 5, 10, 20)
    )


def betweenness_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the betweenness backbone of the contact graph."""
    return bottlenecks.backbone(load_contact_network(spark, data_dir))


def monitor_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three members per contact component to maximize their combined shortest-path coverage."""
    return bottlenecks.place_monitors(load_contact_network(spark, data_dir), count=3)


def bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges of the friendship graph: edges whose removal disconnects a component."""
    return cuts.bridges(load_friend_network(spark, data_dir))


def cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut vertices (articulation points) of the contact graph and the impact of removing each."""
    return cuts.cut_vertices(load_contact_network(spark, data_dir))


def requested_min_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum edge cut closest to the source for each requested pair in the contact graph."""
    requests = read_table(spark, data_dir, "path_requests").select(
        "request_id", "src", "dst"
    )
    return min_cuts.requested_min_cuts(
        load_contact_network(spark, data_dir), requests
    ).drop("src", "dst")


def edge_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each contact edge's failure impact after rerouting, to distinguish critical edges from high-load ones."""
    return what_if.failure_impact(load_contact_network(spark, data_dir))


def introduction_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the path length reduction and betweenness of a new edge between each requested pair of contacts."""
    return what_if.shortcut_gains(
        load_contact_network(spark, data_dir),
        read_table(spark, data_dir, "path_requests"),
    )
