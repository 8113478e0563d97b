"""Operators for multiple graphs in one table, identified by non-null key columns. Vertex ids may overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.components import connected_components
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints


def to_disjoint_union(
    edges: DataFrame, graph_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign globally unique surrogate vertex ids so that all graphs can be processed in one run as a disjoint union.

    Returns the edges as ``(*graph_key, src_id, dst_id, src, dst)``, with the surrogate ids in ``src`` and ``dst``, and
    the vertices as ``(*graph_key, id, number)``.
    """
    keyed_edges = checkpoint(edges.select(*graph_key, "src", "dst")).df
    vertex_ids = keyed_edges.selectExpr(
        *graph_key, "explode(array(src, dst)) AS id"
    ).distinct()
    vertices = checkpoint(
        vertex_ids.withColumn("number", F.monotonically_increasing_id())
    )
    reindexed_edges = join_endpoints(
        keyed_edges, vertices, also_on=graph_key
    ).selectExpr(
        *graph_key,
        "src AS src_id",
        "dst AS dst_id",
        "src_number AS src",
        "dst_number AS dst"
    )
    return reindexed_edges, vertices.df


def components_per_graph(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Return connected components as ``(*graph_key, id, part, part_size)``; ``part`` ids are unique across graphs."""
    reindexed_edges, vertices = to_disjoint_union(edges, graph_key)
    labels = connected_components(checkpoint(reindexed_edges.select("src", "dst")))
    components = labels.select(
        "id AS number", "component AS part", "component_size AS part_size"
    )
    return vertices.join(components.hinted(), "number").drop("number")
