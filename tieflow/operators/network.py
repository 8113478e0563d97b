"""Graph representation used by the path and structure operators."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tieflow.operators.components import components_from_hub, connected_components
from tieflow.operators.edges import (
    to_bidirectional_arcs,
    canonical_edges,
    count_copies,
    valid_edges,
)
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import RepeatedJoin, skew_join, join_endpoints
from tieflow.plans.limits import COMPONENT_EDGES, LEAST_TASK_ROWS, TASK_ROWS, TILE_EDGES
from tieflow.plans.tiles import TiledGraph, is_arrow_compatible


class Network:
    """A graph's topology, cleaned and checkpointed once for reuse across operators and steps.

    Build one from any table of ``src`` and ``dst`` ids with ``simple``, ``multigraph``, ``weighted`` or ``directed``.
    Rows with a null endpoint are ignored. A self-loop contributes its vertex but is excluded from paths.

    ``edges`` has one row per vertex pair. ``copies`` holds the number of parallel edges, and weighted networks also
    have a ``length`` column. In undirected networks, ``src <= dst``.
    """

    def __init__(self, edges: DataFrame | Checkpoint, is_directed: bool = False):
        self.edges = edges if isinstance(edges, Checkpoint) else checkpoint(edges)
        self.is_directed = is_directed
        self.is_weighted = "length" in self.edges.df.columns
        self.spark = self.edges.spark

    @classmethod
    def simple(cls, edges: DataFrame) -> Self:
        """Build an undirected network, deduplicating edges regardless of direction."""
        return cls(
            canonical_edges(edges)
            .select("src", "dst")
            .distinct()
            .selectExpr("*", "1L AS copies")
        )

    @classmethod
    def multigraph(cls, edges: DataFrame) -> Self:
        """Build an undirected network that treats duplicate pairs as parallel edges, each forming distinct paths."""
        return cls(count_copies(edges))

    @classmethod
    def weighted(cls, edges: DataFrame, cost: str) -> Self:
        """Build a simple network using each pair's minimum positive 32-bit ``cost`` as its length, defaulting to 1."""
        if not isinstance(edges.schema[cost].dataType, IntegralType):
            raise TypeError(
                f"{cost} must be an integer column, so that equally cheap paths are recognised exactly"
            )
        length = F.expr(
            f"int(coalesce(min(`{cost}`) FILTER (WHERE `{cost}` > 0), 1)) AS length"
        )
        return cls(
            canonical_edges(edges)
            .groupBy("src", "dst")
            .agg(length)
            .selectExpr("*", "1L AS copies")
        )

    @classmethod
    def directed(cls, edges: DataFrame) -> Self:
        """Build a directed network of deduplicated edges, each traversable only from ``src`` to ``dst``."""
        return cls(
            valid_edges(edges)
            .select("src", "dst")
            .distinct()
            .selectExpr("*", "1L AS copies"),
            is_directed=True,
        )

    @cached_property
    def links(self) -> DataFrame:
        """The edges, excluding self-loops."""
        return self.edges.df.where("src <> dst")

    @cached_property
    def arcs(self) -> DataFrame:
        """One ``(id, nbr)`` row per traversable direction of each link, with the link's other columns."""
        if self.is_directed:
            return self.links.withColumnsRenamed({"src": "id", "dst": "nbr"})
        return to_bidirectional_arcs(self.links)

    @cached_property
    def vertices(self) -> DataFrame:
        """The distinct endpoints, as ``id``."""
        return self.edges.df.selectExpr("explode(array(src, dst)) AS id").distinct()

    @cached_property
    def degrees(self) -> Checkpoint:
        """The link count of each vertex, as ``(id, degree)``. The ``ends`` total is the sum of all degrees."""
        endpoints = self.edges.df.selectExpr(
            "explode(array(src, dst)) AS id", "src <> dst AS is_link"
        )
        degrees = endpoints.groupBy("id").agg(F.expr("count_if(is_link) AS degree"))
        return checkpoint(degrees, ends="coalesce(sum(degree), 0)")

    @cached_property
    def components(self) -> Checkpoint:
        """The connected component of each vertex, as ``(id, component, component_size)``, ignoring edge direction."""
        if self.is_large and self.edges.rows > TASK_ROWS.of(self.spark):
            max_degree, hub = self.degrees.df.selectExpr(
                "max(struct(degree, id))"
            ).first()[0]
            # A degree this high suggests a giant component with a small diameter.
            if max_degree**2 > self.edges.rows:
                return components_from_hub(hub, self.tiles) or connected_components(
                    self.edges
                )
        return connected_components(self.edges)

    @cached_property
    def fringe(self) -> "Network | None":
        """A large network minus its giant component, if that has most of the vertices and does not fit in one task."""
        if not self.is_large:
            return None
        giant_size, giant_id = self.components.df.selectExpr(
            "max(struct(component_size, component))"
        ).first()[0]
        if 2 * giant_size <= self.components.rows:
            return None
        remaining = checkpoint(self.components.df.where(F.col("component") != giant_id))
        fringe = Network(
            skew_join(
                self.edges.df, remaining.select("id AS src"), ["src"], "left_semi"
            ),
            self.is_directed,
        )
        fringe.components = remaining
        return (
            fringe
            if self.edges.rows - fringe.edges.rows > COMPONENT_EDGES.of(self.spark)
            else None
        )

    @property
    def is_large(self) -> bool:
        """Whether the edges exceed one tile and have the Arrow-compatible schema required for tiling."""
        return self.edges.rows > TILE_EDGES.of(self.spark) and is_arrow_compatible(
            self.edges.df, "src", "dst"
        )

    @cached_property
    def tiles(self) -> TiledGraph:
        """The edges, partitioned into tiles once and reused by all iterative operators."""
        return TiledGraph(self.edges, counts_copies="copies" in self.edges.df.columns)

    def adjacency(self) -> RepeatedJoin:
        """Prepare the arcs for repeated joins with vertex state on ``id``."""
        if not self._spread_over:
            return RepeatedJoin(self.arcs, ["id"])
        # Range partitioning by receiver stays balanced despite hubs and lets nearly all messages combine map-side.
        by_receiver = self.arcs.repartitionByRange(
            self._spread_over, "nbr", "id"
        ).sortWithinPartitions("nbr")
        return RepeatedJoin(by_receiver, ["id"], cache=True)

    def links_with(
        self, vertices: Checkpoint, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Join the columns of ``vertices`` onto both endpoints of every link, as in ``join_endpoints``.

        ``vertices`` must be unique on ``id`` and the ``also_on`` columns.
        """
        if (
            not vertices.is_small
            and not also_on
            and self.is_large
            and is_arrow_compatible(vertices.df, "id")
        ):
            return self.tiles.with_ends(vertices).where("src <> dst")
        should_repartition = self._spread_over and vertices.is_small
        links = (
            self.links.repartition(self._spread_over, "src", "dst")
            if should_repartition
            else self.links
        )
        return join_endpoints(links, vertices, also_on=also_on)

    def with_component(self, vertices: DataFrame) -> DataFrame:
        """Add ``component`` and ``component_size`` to a table with one or a few rows per vertex ``id``."""
        return vertices.join(self.components.hinted(), "id")

    def with_link_component(self, links: DataFrame) -> DataFrame:
        """Add ``component`` and ``component_size`` to a table with one row per link."""
        src_components = self.components.select(
            "id AS src", "component", "component_size"
        )
        return skew_join(links, src_components, ["src"], keys=self.links.select("src"))

    def with_edge_columns(self, links: DataFrame) -> "Network":
        """Return a network with the same links but different columns, reusing the component labels."""
        network = Network(links, self.is_directed)
        network.components = self.components
        return network

    def require_plain(self) -> None:
        """Raise ``ValueError`` for a directed or weighted network."""
        if self.is_directed or self.is_weighted:
            raise ValueError(
                "this operator counts undirected hops; build the network with simple() or multigraph()"
            )

    @cached_property
    def _spread_over(self) -> int:
        """The partition count for a mid-sized graph, else 0. Spark under-partitions it due to its small byte size."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_mid_sized = (
            2 * LEAST_TASK_ROWS
            <= self.edges.rows
            <= num_cores * TASK_ROWS.of(self.spark)
        )
        return min(num_cores, self.edges.rows // LEAST_TASK_ROWS) if is_mid_sized else 0
