"""A graph whose vertices and edges have attributes."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import derive_vertices, valid_edges
from tieflow.plans.checkpoints import checkpoint, measure
from tieflow.plans.joins import join_endpoints, has_hot_keys
from tieflow.plans.limits import TILE_EDGES
from tieflow.plans.tiles import TiledGraph, is_arrow_compatible

_tiling_lock = threading.Lock()


@dataclass(frozen=True)
class PropertyGraph:
    """Vertices with a unique ``id``, and edges from ``src`` to ``dst``. Parallel edges and self-loops are preserved."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def without_edges(cls, vertices: DataFrame) -> Self:
        """Create a graph with the given vertices and no edges."""
        return cls(
            vertices, vertices.selectExpr("id AS src", "id AS dst").where("false")
        )

    def map_vertices(self, **attributes: Column) -> Self:
        """Add or replace vertex attributes using expressions over the vertex columns."""
        _reject_key_overrides(attributes, "id")
        return replace(self, vertices=self.vertices.withColumns(attributes))

    def map_edges(self, **attributes: Column) -> Self:
        """Add or replace edge attributes using expressions over the edge columns."""
        _reject_key_overrides(attributes, "src", "dst")
        return replace(self, edges=self.edges.withColumns(attributes))

    def triplets(self) -> DataFrame:
        """Return edges with endpoint attributes as ``src_<name>`` and ``dst_<name>``, null for unmatched endpoints.

        The join strategy depends on the size of the vertex table, so select only the attributes you need first.
        """
        return join_endpoints(self.edges, checkpoint(self.vertices), "left")

    def tiles(self) -> TiledGraph | None:
        """Partition the edges into tiles, cached across loops and threads.

        Return None if the edges are too few, too skewed or not Arrow-compatible.
        """
        with _tiling_lock:
            return self._tiles

    @cached_property
    def _tiles(self) -> TiledGraph | None:
        if not is_arrow_compatible(self.edges, "src", "dst"):
            return None
        edges = measure(valid_edges(self.edges))
        # All parallel edges of a hot (src, dst) key would end up in the same tile.
        if edges.rows <= TILE_EDGES.of(edges.spark) or has_hot_keys(
            edges.df.select("src", "dst")
        ):
            return None
        return TiledGraph(edges)

    def map_triplets(self, **attributes: Column) -> Self:
        """Add or replace edge attributes using expressions over the columns of ``triplets``."""
        _reject_key_overrides(attributes, "src", "dst")
        columns = dict.fromkeys([*self.edges.columns, *attributes])
        return replace(
            self, edges=self.triplets().withColumns(attributes).select(*columns)
        )

    def join_vertices(self, other: DataFrame, **attributes: Column) -> DataFrame:
        """Inner-join the vertices to a table with one row per ``id``, then add or replace ``attributes``."""
        return self.vertices.join(other, "id").withColumns(attributes)

    def update_vertices(self, updates: DataFrame) -> Self:
        """Overwrite attributes, even with nulls, from a table unique on ``id``. Unmatched vertices are unchanged."""
        columns = [name for name in updates.columns if name != "id"]
        joined = self.vertices.join(
            updates.select("id", F.struct(*columns).alias("_update")), "id", "left"
        )
        old = {
            name: F.col(name) if name in self.vertices.columns else F.lit(None)
            for name in columns
        }
        new = {
            name: F.when(F.isnull("_update"), old[name]).otherwise(
                F.col("_update")[name]
            )
            for name in columns
        }
        return replace(self, vertices=joined.withColumns(new).drop("_update"))


def build_graph(
    edges: DataFrame,
    profiles: DataFrame | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> PropertyGraph:
    """Build a graph from an edge table and a vertex attribute table, with a vertex for every endpoint and profile.

    ``has_profile`` and ``has_edges`` indicate which inputs contain the vertex. ``defaults`` apply only to endpoints
    without a profile. If ``profiles`` is omitted, the vertices are just the endpoints.
    """
    endpoints = derive_vertices(edges).select("id")
    if profiles is None:
        return PropertyGraph(endpoints, valid_edges(edges))
    vertices = (
        profiles.withColumn("has_profile", F.lit(True))
        .join(endpoints.withColumn("has_edges", F.lit(True)), "id", "full")
        .fillna(False, ["has_profile", "has_edges"])
    )
    has_profile = F.col("has_profile")
    filled_cols = {
        name: F.when(has_profile, F.col(name)).otherwise(value)
        for name, value in (defaults or {}).items()
    }
    return PropertyGraph(vertices.withColumns(filled_cols), valid_edges(edges))


def _reject_key_overrides(attributes: Mapping[str, Column], *keys: str) -> None:
    if conflicts := attributes.keys() & keys:
        raise ValueError(
            f"attributes may not redefine {sorted(conflicts)}: that would change the graph itself"
        )
