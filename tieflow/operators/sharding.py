"""Edge partitioning strategies that limit vertex replication across shards, regardless of vertex degree."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import valid_edges
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.ordering import with_rank
from tieflow.plans.steps import planned_once

# Vote weights are fixed-point integers, so their sums do not depend on row order.
_VOTE_UNITS = 2**32


def grid_shards(edges: DataFrame, shards: int) -> DataFrame:
    """Assign each edge with both endpoints a ``shard`` in a 2D grid, hashing ``src`` to a column and ``dst`` to a row.

    A vertex's edges fall in one column and one row, or about ``2 * sqrt(shards)`` shards. This needs no extra pass
    over the edges, and new edges can be assigned independently.
    """
    _validate_shard_count(shards)
    height = math.ceil(math.sqrt(shards))
    # The last column may have fewer shards and is chosen proportionally less often.
    col_start = f"(pmod(xxhash64(src), {shards}) DIV {height} * {height})"
    shard = F.expr(
        f"int({col_start} + pmod(xxhash64(dst, 1), least({height}, {shards} - {col_start})))"
    )
    return valid_edges(edges).withColumn("shard", shard)


def clustered_shards(network: Network, shards: int, rounds: int = 4) -> DataFrame:
    """Assign each link a ``shard``, co-locating communities. Shard sizes differ by at most one link.

    A link is placed with its lower-degree endpoint, so only the other endpoint is replicated (Xie et al., 2014).
    Vertices are clustered by ``rounds`` of label propagation, then links are sorted by cluster and split evenly.
    """
    _validate_shard_count(shards)
    network.require_plain()
    triplets = network.links_with(_cluster_vertices(network, shards, rounds))
    cluster_key = (
        "IF(src_degree <= dst_degree, xxhash64(src_cluster), xxhash64(dst_cluster))"
    )
    keyed = checkpoint(
        triplets.selectExpr(*network.links.columns, f"{cluster_key} AS _cluster")
    )
    ranked = with_rank(keyed, [], ["_cluster", "src", "dst"])
    return ranked.selectExpr(
        *network.links.columns,
        f"int((rank_no - 1) * {shards} DIV {keyed.rows or 1}) AS shard",
    )


def routing_table(edges: DataFrame) -> DataFrame:
    """Return the shards that contain each vertex, as ``(id, shard)``."""
    return edges.selectExpr("explode(array(src, dst)) AS id", "shard").distinct()


def shard_summary(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Return per-shard counts: ``(shard, edges, vertices, shared_vertices)``. Shared vertices span multiple shards."""
    unshared = (
        routes.groupBy("id")
        .agg(F.expr("min(shard) AS shard"), F.expr("count(1) AS copies"))
        .where("copies = 1")
    )
    return (
        edges.selectExpr("shard", "1 AS edges", "0 AS vertices", "0 AS shared_vertices")
        .union(routes.selectExpr("shard", "0", "1", "1"))
        .union(unshared.selectExpr("shard", "0", "0", "-1"))
        .groupBy("shard")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("edges", "vertices", "shared_vertices")
            )
        )
    )


def _cluster_vertices(network: Network, shards: int, rounds: int) -> Checkpoint:
    """Cluster non-isolated vertices as ``(id, degree, cluster)``. Hubs span all shards, so their votes weigh less."""
    state = network.degrees.where("degree > 0").select("id", "degree", "id AS cluster")
    vote_weight = f"{_VOTE_UNITS}L DIV greatest(degree, {shards}) AS units"
    best_cluster = "max(struct(units, xxhash64(cluster), cluster)).cluster AS cluster"
    with planned_once(network.spark), network.adjacency() as adjacency:
        for _ in range(rounds):
            state = checkpoint(
                adjacency.join(state)
                .selectExpr("nbr AS id", "cluster", "0L AS degree", vote_weight)
                .union(state.df.selectExpr("id", "cluster", "degree", vote_weight))
                .groupBy("id", "cluster")
                .agg(F.expr("sum(units) AS units"), F.expr("max(degree) AS degree"))
                .groupBy("id")
                .agg(F.expr("max(degree) AS degree"), F.expr(best_cluster))
            )
    return state


def _validate_shard_count(shards: int) -> None:
    if shards < 1:
        raise ValueError("there must be at least one shard")
