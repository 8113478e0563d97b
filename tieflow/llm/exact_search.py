"""Exact top-k search by integer inner product.

Vectors are sharded by norm. The shard with the largest norms is searched first to set a score threshold per query.
Each query is then routed only to shards whose norms can reach that threshold, with further pruning inside each shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.llm.leaders import INT64_MAX, FLOAT_TOLERANCE, TopKTracker
from tieflow.llm.norm_buckets import search_buckets
from tieflow.llm.vectors import VectorSearch, select_finite_vectors
from tieflow.plans.checkpoints import Checkpoint, checkpoint

# Queries are routed using the maximum norms of at most this many shard ranges, regardless of the shard count.
_ROUTING_STEPS = 512


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``(query_id, rank, vec_id, score)``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the inner product of the quantized vectors.
    If a returned score would overflow 64 bits, the search fails instead of wrapping around.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Zero and empty vectors are
    kept, and shorter vectors are zero-padded. A query never matches its own ``vec_id``, and ties are broken by
    ascending ``vec_id``. Duplicate vectors are separate candidates, and duplicate queries each get their own results.
    Other columns are ignored. With fewer than ``k`` candidates all are returned, and with none the result is empty.
    """
    quantized = F.expr(f"transform(embedding, x -> floor({scale} * x))")
    corpus, valid_queries = (
        select_finite_vectors(df).withColumn("embedding", quantized)
        for df in (vectors, queries)
    )
    search = VectorSearch.prepare(corpus, valid_queries, k)
    dim = search.width

    def search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        tracker = TopKTracker(probes, shard.sort_by([("norm", "descending")]), dim, k)
        tracker.floor[:] = probes["to_beat"].fill_null(-np.inf).to_numpy()
        search_buckets(tracker)
        return tracker.best()[0]

    shards = _shard_by_norm(
        corpus, math.ceil(search.stored_rows / search.block_rows) or 1
    )
    first = shards.totals["first"]
    last = shards.totals["last"]
    initial_probes = search.queries.df.selectExpr(
        "*", f"{first} AS shard", "double(NULL) AS to_beat"
    )
    matches = search.meet(
        shards.df.where(f"shard = {first}"),
        initial_probes,
        search_shard,
        "score BIGINT",
    )
    if first < last:
        seeds = checkpoint(matches).df
        probes = _route_queries(search, seeds, shards)
        matches = seeds.unionByName(
            search.meet(
                shards.df.where(f"shard > {first}"),
                probes,
                search_shard,
                "score BIGINT",
            )
        )
    checked_score = f"IF(abs(score) < {INT64_MAX}L, score, raise_error('a score does not fit in 64 bits')) AS score"
    return search.ranked(matches).selectExpr(
        "query_id", "rank", "vec_id", checked_score
    )


def _norm(vector_col: str) -> str:
    return f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x))"


def _shard_by_norm(df: DataFrame, num_shards: int) -> Checkpoint:
    """Range-partition vectors into balanced shards by descending norm, breaking ties by ``vec_id``."""
    partitioned = df.withColumn("norm", F.expr(_norm("embedding"))).repartitionByRange(
        num_shards, F.desc("norm"), "vec_id"
    )
    sharded = partitioned.withColumn("shard", F.spark_partition_id())
    return checkpoint(
        sharded, first="coalesce(min(shard), 0)", last="coalesce(max(shard), 0)"
    )


def _route_queries(
    search: VectorSearch, seeds: DataFrame, shards: Checkpoint
) -> DataFrame:
    """Replicate each query, with its score threshold ``to_beat``, to the remaining shards that could reach it."""
    first = shards.totals["first"]
    last = shards.totals["last"]
    step = math.ceil((last - first) / _ROUTING_STEPS)
    shard_ranges = shards.df.where(f"shard > {first}").groupBy(
        F.expr(f"(shard - {first + 1}) DIV {step}")
    )
    bounds = shard_ranges.agg(F.max("norm"), F.max("shard")).collect()
    bounds_sql = ", ".join(
        f"named_struct('norm', {norm * (1 + FLOAT_TOLERANCE)!r}D, 'shard', {shard})"
        for _, norm, shard in bounds
    )

    thresholds = seeds.groupBy("query_no").agg(
        F.expr(f"IF(count(1) = {search.k}, double(min(score)), NULL) AS to_beat")
    )
    return (
        search.queries.df.join(thresholds, "query_no", "left")
        .withColumn("length", F.expr(_norm("query")))
        .withColumn(
            "within",
            F.expr(
                f"filter(array({bounds_sql}), s -> to_beat IS NULL OR s.norm * length >= to_beat)"
            ),
        )
        .where("size(within) > 0")
        .withColumn(
            "shard", F.expr(f"explode(sequence({first + 1}, array_max(within.shard)))")
        )
        .drop("length", "within")
    )
