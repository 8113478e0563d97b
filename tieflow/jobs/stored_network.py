"""Persist a cleaned, bucketed network with precomputed vertex statistics for reuse by downstream jobs.

The directory contains three Parquet tables. ``arcs`` is bucketed and sorted by source vertex, so a traversal shuffles
only its frontier. Hub arcs are salted across several buckets by ``_salt``. ``vertices`` holds the degrees and connected
components. ``layout`` is a single-row metadata table and is written last.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.components import connected_components
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import (
    MAX_HOT_KEYS,
    PartitionedJoin,
    RepeatedJoin,
    skew_join,
    join_endpoints,
)
from tieflow.plans.limits import ROWS_PER_BUCKET, HOT_KEY_ROWS, LEAST_TASK_ROWS
from tieflow.sources.bucketed import cap_bucket_count, read_bucketed, write_bucketed
from tieflow.sources.edge_lists import read_edge_list
from tieflow.sources.files import require_disjoint_paths, require_empty_path

_BUCKET_KEYS = ("id", "_salt")


class StoredNetwork(Network):
    """A network written by ``store_network``, usable with any operator. Opening it reads only the metadata row."""

    def __init__(self, spark: SparkSession, path: str):
        layout = spark.read.parquet(f"{path}/layout").first()
        self._salted = read_bucketed(
            spark, f"{path}/arcs", layout.arc_schema, _BUCKET_KEYS, layout.buckets
        )
        self._salts = _salt_count(layout.hubs)
        self.buckets = layout.buckets
        self.arcs = self._salted.drop("_salt")
        links = self.arcs.withColumnsRenamed({"id": "src", "nbr": "dst"})
        self.links = links if layout.is_directed else links.where("src < dst")

        vertices = Checkpoint(
            spark.read.parquet(f"{path}/vertices"),
            layout.vertices,
            0,
            {"ends": layout.ends},
        )
        self.vertices = vertices.df.select("id")
        self.degrees = vertices.select("id", "degree")
        self.components = vertices.select("id", "component", "component_size")
        self_loops = vertices.df.where("degree = 0").selectExpr(
            "id AS src", "id AS dst", "1L AS copies"
        )
        edges = self.links.unionByName(self_loops, allowMissingColumns=True)
        super().__init__(Checkpoint(edges, layout.edges, 0, {}), layout.is_directed)

    def adjacency(self) -> RepeatedJoin:
        """Prepare the stored arcs for iterative joins using the precomputed hubs, with no shuffle or caching."""
        return PartitionedJoin(self._salted, ["id"], self._salts)

    def links_with(
        self, vertices: Checkpoint, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Join vertex attributes to links, using a bucketed join for one endpoint so links shuffle once, not twice."""
        if vertices.is_small or self.is_directed:
            return super().links_with(vertices, also_on)
        cols = [name for name in vertices.df.columns if name not in ("id", *also_on)]
        src, dst = (
            vertices.select("id", *also_on, *(f"`{c}` `{side}_{c}`" for c in cols))
            for side in ("src", "dst")
        )
        with self.adjacency() as adjacency:
            src_joined = (
                adjacency.join(src)
                .where("id < nbr")
                .withColumnsRenamed({"id": "src", "nbr": "id"})
            )
            return adjacency.join_part(src_joined, dst, also_on).withColumnRenamed(
                "id", "dst"
            )


def store_network(
    network: Network, path: str, buckets: int | None = None
) -> StoredNetwork:
    """Write a network to an empty path. By default, ``buckets`` is derived from the network's size."""
    require_empty_path(network.spark, path)
    degrees = network.degrees
    buckets = buckets or _bucket_count(network.spark, degrees.totals["ends"])
    layout = {
        "buckets": buckets,
        "is_directed": network.is_directed,
        "edges": network.edges.rows,
    }
    return _write_network(
        path, layout, degrees, network.with_component(degrees.df), network.arcs
    )


def extend_network(
    stored: StoredNetwork, added: Network, path: str, parallel: bool = False
) -> StoredNetwork:
    """Merge a stored network with new edges and write the result to an empty path, leaving the original unchanged.

    An edge present in both keeps the minimum length, and its copies are summed if ``parallel`` is set. Components are
    merged incrementally from the added edges. Unless those are too large to broadcast, unchanged arcs are copied bucket
    by bucket without a shuffle. The bucket count is preserved; use ``store_network`` to rebucket a grown network.
    """
    if (stored.is_directed, stored.is_weighted) != (
        added.is_directed,
        added.is_weighted,
    ):
        raise ValueError(
            "the added edges must be directed and weighted as the stored ones are"
        )
    require_empty_path(stored.spark, path)
    keys = ["id", "nbr"]
    incoming = checkpoint(added.arcs)
    matched, unchanged = (
        stored.arcs.join(incoming.select(*keys).hinted(), keys, how)
        for how in ("left_semi", "left_anti")
    )
    aggs = [
        f"{'sum' if parallel else 'max'}(copies) AS copies",
        *["min(length) AS length"] * stored.is_weighted,
    ]
    merged = checkpoint(
        incoming.df.unionByName(matched)
        .groupBy(*keys)
        .agg(*map(F.expr, [*aggs, "count(1) = 1 is_new"]))
    )

    new_links = merged.df.where(
        "is_new" if stored.is_directed else "is_new AND id < nbr"
    )
    vertices = _merge_vertices(
        stored, added, new_links.selectExpr("explode(array(id, nbr)) AS id")
    )
    edge_count = vertices.totals["ends"] // 2 + vertices.totals["unlinked"]
    layout = {
        "buckets": stored.buckets,
        "is_directed": stored.is_directed,
        "edges": edge_count,
    }
    return _write_network(
        path,
        layout,
        vertices.select("id", "degree"),
        vertices.df,
        merged.df.select(*unchanged.columns),
        unchanged,
    )


def index_edge_lists(
    spark: SparkSession,
    input_path: str,
    path: str,
    quarantine_path: str | None = None,
    buckets: int | None = None,
) -> StoredNetwork:
    """Parse a directory of edge lists once and store it as a network, treating duplicate lines as parallel edges."""
    require_disjoint_paths(spark, input_path, path, quarantine_path)
    require_empty_path(spark, path)
    return store_network(
        Network.multigraph(read_edge_list(spark, input_path, quarantine_path)),
        path,
        buckets,
    )


def extend_index(
    spark: SparkSession,
    stored_path: str,
    input_path: str,
    path: str,
    quarantine_path: str | None = None,
) -> StoredNetwork:
    """Write the output of ``index_edge_lists`` merged with new edge lists, parsing only the new directory."""
    require_disjoint_paths(spark, stored_path, input_path, path, quarantine_path)
    require_empty_path(spark, path)
    added = Network.multigraph(read_edge_list(spark, input_path, quarantine_path))
    return extend_network(StoredNetwork(spark, stored_path), added, path, parallel=True)


def _merge_vertices(
    stored: StoredNetwork, added: Network, new_endpoints: DataFrame
) -> Checkpoint:
    """Update degrees for the new links and relabel the components that the added edges connect."""
    labelled_edges = join_endpoints(
        added.edges.df, stored.components.select("id", "component"), "left"
    )
    component_edges = checkpoint(
        labelled_edges.selectExpr(
            "coalesce(src_component, src) AS src", "coalesce(dst_component, dst) AS dst"
        )
    )
    label_map = connected_components(component_edges).select("id AS label", "component")
    counts = stored.degrees.df.union(added.vertices.selectExpr("id", "0L")).union(
        new_endpoints.selectExpr("id", "1L")
    )
    degrees = (
        counts.groupBy("id")
        .agg(F.expr("sum(degree) AS degree"))
        .join(stored.components.hinted(), "id", "left")
    )
    labelled = checkpoint(
        degrees.selectExpr("id", "degree", "coalesce(component, id) AS label")
    ).df
    relabelled = skew_join(labelled, label_map, ["label"], "left").selectExpr(
        "id", "degree", "nvl(component, label) component"
    )
    component_sizes = checkpoint(
        relabelled.groupBy("component").agg(F.expr("count(1) AS component_size"))
    )
    vertices = skew_join(relabelled, component_sizes, ["component"])
    return checkpoint(
        vertices, ends="coalesce(sum(degree), 0)", unlinked="count_if(degree = 0)"
    )


def _write_network(
    path: str,
    layout: dict,
    degrees: Checkpoint,
    vertices: DataFrame,
    arcs: DataFrame,
    bucketed_arcs: DataFrame | None = None,
) -> StoredNetwork:
    """Repartition ``arcs`` by bucket and write them with any ``bucketed_arcs``, which need no shuffle."""
    spark = degrees.spark
    buckets = layout["buckets"]
    hot_key_rows = HOT_KEY_ROWS.of(degrees.spark)
    hot_keys = (
        degrees.df.where(F.col("degree") > hot_key_rows)
        .orderBy(F.desc("degree"), "id")
        .take(MAX_HOT_KEYS)
    )
    hubs = {hub: math.ceil(degree / hot_key_rows) for hub, degree in hot_keys}

    salt = F.pmod(F.hash("nbr"), _salt_count(hubs))
    arcs = arcs.withColumn("_salt", salt).repartition(buckets, *_BUCKET_KEYS)
    if bucketed_arcs is not None:
        arcs = arcs.union(bucketed_arcs.withColumn("_salt", salt))
    write_bucketed(
        arcs, f"{path}/arcs", _BUCKET_KEYS, buckets, order=[*_BUCKET_KEYS, "nbr"]
    )
    vertices.write.parquet(f"{path}/vertices")
    layout = layout | {
        "arc_schema": ", ".join(f"`{name}` {dtype}" for name, dtype in arcs.dtypes),
        "vertices": degrees.rows,
        "ends": degrees.totals["ends"],
        "hubs": _hub_salt_map(hubs),
    }
    layout_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in layout.items())
    )
    layout_df.write.parquet(f"{path}/layout")
    return StoredNetwork(spark, path)


def _bucket_count(spark: SparkSession, arcs: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, arcs // LEAST_TASK_ROWS + 1
    )
    return cap_bucket_count(
        spark, max(math.ceil(arcs / ROWS_PER_BUCKET.of(spark)), parallelism)
    )


def _salt_count(hubs: Mapping[int, int]) -> Column:
    return (
        F.when(F.col("id").isin(*hubs), _hub_salt_map(hubs)[F.col("id")]).otherwise(1)
        if hubs
        else F.lit(1)
    )


def _hub_salt_map(hubs: Mapping[int, int]) -> Column:
    return F.expr(
        f"CAST(map({', '.join(f'{hub}L, {salts}' for hub, salts in hubs.items())}) AS MAP<BIGINT, INT>)"
    )
