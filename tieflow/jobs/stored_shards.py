"""A graph stored as balanced shards, with a routing table that maps each vertex to its shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.sharded_graph import ShardedGraph
from tieflow.operators.sharding import clustered_shards, routing_table
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints
from tieflow.sources.files import list_matches, require_empty_path


class StoredShards:
    """Two Parquet tables: ``edges``, partitioned into ``shard=N`` directories, and ``routes`` of ``(id, shard)``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @property
    def edges(self) -> DataFrame:
        """The links as ``(src, dst, copies, shard)``. Filtering on ``shard`` enables partition pruning."""
        reader = self._spark.read.schema(
            "src BIGINT, dst BIGINT, copies BIGINT, shard INT"
        )
        return reader.parquet(f"{self._path}/edges")

    @property
    def routes(self) -> DataFrame:
        """The routing table that maps each vertex to its shards."""
        return self._spark.read.schema("id BIGINT, shard INT").parquet(
            f"{self._path}/routes"
        )

    def edges_at(self, ids: DataFrame) -> DataFrame:
        """Read the links incident to the vertices in the ``id`` column, scanning only the shards that contain them."""
        lookup_ids = checkpoint(ids.select("id").distinct())
        shard_ids = (
            self.routes.join(lookup_ids.hinted(), "id", "left_semi")
            .agg(F.collect_set("shard"))
            .first()[0]
        )
        shard_edges = self.edges.where(F.col("shard").isin(shard_ids))
        flagged = join_endpoints(
            shard_edges, lookup_ids.select("id", "true AS is_wanted"), "left"
        )
        return flagged.where("src_is_wanted OR dst_is_wanted").select(
            *shard_edges.columns
        )

    def graph(self, vertices: DataFrame) -> ShardedGraph:
        """Build a ``ShardedGraph`` from the stored shards and a table of vertex attributes."""
        shard_dirs = list_matches(self._spark, f"{self._path}/edges", "shard=*")
        shards = (
            max(
                (int(shard_dir.removeprefix("shard=")) for shard_dir in shard_dirs),
                default=0,
            )
            + 1
        )
        return ShardedGraph.of(vertices, self.edges, shards, self.routes)


def store_shards(network: Network, path: str, shards: int) -> StoredShards:
    """Write the ``clustered_shards`` of a network to an empty path. Large shards span multiple files."""
    require_empty_path(network.spark, path)
    sharded_edges = clustered_shards(network, shards)
    stored = StoredShards(network.spark, path)
    sharded_edges.sortWithinPartitions("shard", "src", "dst").write.partitionBy(
        "shard"
    ).parquet(f"{path}/edges")
    routing_table(stored.edges).sortWithinPartitions("id").write.parquet(
        f"{path}/routes"
    )
    return stored
