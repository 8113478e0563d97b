"""A vertex-cut property graph: edges stay partitioned and vertex attributes are replicated (Gonzalez et al., 2014)."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from tieflow.operators.property_graph import PropertyGraph
from tieflow.operators.sharding import grid_shards, routing_table


@dataclass(frozen=True)
class ShardedGraph(PropertyGraph):
    """A graph with edges cached one ``shard`` per partition and a ``routes`` table that maps vertices to shards.

    When a graph is too large to broadcast, ``PropertyGraph.triplets`` shuffles all edges twice. This class instead
    sends each vertex once to each of its shards, so hubs cause no skew. Sharding pays off from the second use onward,
    including after ``map_vertices`` or ``update_vertices``. Use it as a context manager to unpersist the caches.
    """

    routes: DataFrame
    shards: int
    _cached: tuple[DataFrame, ...] = field(default=(), repr=False)

    @classmethod
    def on_grid(cls, graph: PropertyGraph, shards: int) -> Self:
        """Shard a graph using the 2D partitioning of ``grid_shards``."""
        return cls.of(graph.vertices, grid_shards(graph.edges, shards), shards)

    @classmethod
    def of(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        shards: int,
        routes: DataFrame | None = None,
    ) -> Self:
        """Partition and cache edges with a ``shard`` in ``[0, shards)``, computing ``routes`` if not provided."""
        edges = _materialize_cache(
            edges.repartitionById(shards, "shard").sortWithinPartitions("shard", "src")
        )
        routes = routing_table(edges) if routes is None else routes
        routes = _materialize_cache(
            routes.repartition(shards, "id").sortWithinPartitions("id")
        )
        return cls(vertices, edges, routes, shards, (edges, routes))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._cached):
            df.unpersist()

    def triplets(self) -> DataFrame:
        """Return edges with their endpoint attributes, like ``PropertyGraph``, but shuffle only the attributes."""
        attr_cols = [name for name in self.vertices.columns if name != "id"]
        routes = self.routes.withColumnRenamed("shard", "_shard")
        replicas = (
            routes.hint("merge")
            .join(self.vertices, "id")
            .repartitionById(self.shards, "_shard")
        )
        joined = self.edges
        for end in ("src", "dst"):
            attrs = replicas.selectExpr(
                "_shard AS shard",
                f"id AS {end}",
                *(f"`{c}` AS `{end}_{c}`" for c in attr_cols),
            )
            joined = joined.join(attrs.hint("merge"), ["shard", end], "left")
        return joined.select(
            *self.edges.columns,
            *(f"`{end}_{name}`" for end in ("src", "dst") for name in attr_cols),
        )


def _materialize_cache(df: DataFrame) -> DataFrame:
    """Persist ``df`` eagerly. Under AQE, later plans see a cache's partitioning only once it is materialized."""
    df.persist().count()
    return df
