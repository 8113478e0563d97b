"""Metrics for a given grouping of the vertices, such as by city.

``groups`` has one row per ``id`` and a string column ``name``. A vertex without a name belongs to ``default_group``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints


def group_modularity(
    network: Network, groups: DataFrame, default_group: str
) -> DataFrame:
    """Return ``(name, vertices, inner_edges, cut_edges, modularity)`` for each group of a simple network.

    A group's modularity is the fraction of edges inside it minus the fraction expected under random rewiring.
    """
    members = checkpoint(
        network.degrees.df.join(groups.select("id", "name"), "id", "left").fillna(
            default_group, "name"
        )
    )
    inner_edges = join_endpoints(network.links, members.select("id", "name")).where(
        "src_name = dst_name"
    )
    total_degree = f"{max(network.degrees.totals['ends'], 1)}D"
    return (
        members.df.selectExpr("name", "1L AS vertices", "degree", "0L AS inner_edges")
        .union(inner_edges.selectExpr("src_name", "0L", "0L", "1L"))
        .groupBy("name")
        .agg(
            *(F.sum(name).alias(name) for name in ("vertices", "degree", "inner_edges"))
        )
        .selectExpr(
            "name",
            "vertices",
            "inner_edges",
            "degree - 2 * inner_edges AS cut_edges",
            f"2 * inner_edges / {total_degree} - pow(degree / {total_degree}, 2) AS modularity",
        )
    )


def group_pair_flow(
    scores: DataFrame, groups: DataFrame, default_group: str
) -> DataFrame:
    """Aggregate scored edges by unordered pair of endpoint groups: ``(name_a, name_b, edges, betweenness)``."""
    return (
        join_endpoints(scores, checkpoint(groups.select("id", "name")), "left")
        .fillna(default_group, ["src_name", "dst_name"])
        .groupBy(
            F.expr("least(src_name, dst_name) AS name_a"),
            F.expr("greatest(src_name, dst_name) AS name_b"),
        )
        .agg(F.expr("count(1) AS edges"), F.expr("sum(betweenness) AS betweenness"))
    )
