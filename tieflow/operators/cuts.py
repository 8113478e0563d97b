"""Bridges and articulation points, computed from one spanning tree instead of one search per removal.

The edge from a subtree to its parent is a bridge if no other link leaves the subtree's preorder interval. A subtree
can bypass its parent if one of its links leaves the parent's interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.components import connected_components
from tieflow.operators.network import Network
from tieflow.operators.trees import spanning_forest
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join


def bridges(network: Network) -> DataFrame:
    """Return the links whose removal disconnects their endpoints: ``(src, dst, src_side, dst_side, betweenness)``.

    ``src_side`` and ``dst_side`` count the vertices on each side. Every path between the two sides crosses the bridge,
    so its betweenness is their product.
    """
    bridge_subtrees = spanning_forest(network).where(
        "parent IS NOT NULL AND low >= first AND high < first + size"
    )
    return network.with_component(bridge_subtrees).selectExpr(
        "least(id, parent) AS src",
        "greatest(id, parent) AS dst",
        "IF(id < parent, size, component_size - size) AS src_side",
        "IF(id < parent, component_size - size, size) AS dst_side",
        "size * (component_size - size) AS betweenness",
    )


def cut_vertices(network: Network) -> DataFrame:
    """Return the vertices whose removal splits their component: ``(id, pieces, largest_piece, separated_pairs)``."""
    forest = checkpoint(spanning_forest(network))
    parents = forest.select(
        "id AS parent", "first AS parent_first", "first + size AS parent_end"
    )
    bypasses_parent = F.expr("low < parent_first OR high >= parent_end")
    subtrees = skew_join(forest.df, parents, ["parent"]).withColumn(
        "has_way_around", bypasses_parent
    )

    # In the auxiliary graph, a vertex represents the edge to its parent. Edges that share a cycle form one cluster.
    cross_edges = network.links_with(forest).where(
        "src_first + src_size <= dst_first OR dst_first + dst_size <= src_first"
    )
    auxiliary_edges = cross_edges.select("src", "dst").union(
        subtrees.where("has_way_around").select("id", "parent")
    )
    clusters = connected_components(checkpoint(auxiliary_edges)).select(
        "id", "component AS cluster"
    )
    disconnected_stats = (
        subtrees.join(clusters.hinted(), "id", "left")
        .groupBy("parent", F.expr("coalesce(cluster, id) AS piece"))
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("count_if(has_way_around) AS ways_around"),
        )
        .where("ways_around = 0")
        .groupBy(F.expr("parent AS id"))
        .agg(
            F.expr("count(1) AS loose"),
            F.expr("sum(size) AS total"),
            F.expr("max(size) AS most"),
            F.expr("sum(size * size) AS squares"),
        )
    )
    return (
        network.with_component(disconnected_stats)
        .withColumn("rest", F.expr("component_size - 1 - total"))
        .selectExpr(
            "id",
            "loose + IF(rest > 0, 1, 0) AS pieces",
            "greatest(most, rest) AS largest_piece",
            "(total * total - squares) DIV 2 + total * rest AS separated_pairs",
        )
        .where("pieces > 1")
    )
