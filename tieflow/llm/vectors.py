"""Shared vector search helpers: filtering valid rows, splitting queries into blocks and cogrouping them with shards."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tieflow.llm.frames import select_exact_columns
from tieflow.llm.limits import BLOCK_BYTES
from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import top_n_per_group


def select_finite_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``(vec_id, embedding, *extra_columns)`` from rows with an id and a finite embedding, cast to doubles."""
    embedding_expr = "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    rows = select_exact_columns(df, "vec_id", "embedding", *extra_columns).selectExpr(
        "bigint(vec_id) AS vec_id", embedding_expr, *extra_columns
    )
    return rows.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity'))"
    )


@dataclass(frozen=True)
class VectorSearch:
    """Queries, as ``(query_no, query_id, query)``, and the size statistics used to partition a search into tasks."""

    queries: Checkpoint
    stored_rows: int
    width: int
    k: int

    @classmethod
    def prepare(cls, stored: DataFrame, queries: DataFrame, k: int) -> Self:
        """Assign each query a unique number, count the stored vectors and find the maximum dimension of both inputs."""
        if k < 1:
            raise ValueError("k must be at least 1")
        numbered_queries = checkpoint(
            queries.selectExpr(
                "monotonically_increasing_id() AS query_no",
                "vec_id AS query_id",
                "embedding AS query",
            ),
            width="max(size(query))",
        )
        stored_rows, stored_dim = stored.selectExpr(
            "count(1)", "max(size(embedding))"
        ).first()
        return cls(
            numbered_queries,
            stored_rows,
            max(stored_dim or 1, numbered_queries.totals["width"] or 1),
            k,
        )

    @property
    def block_rows(self) -> int:
        """The target number of vectors per shard, and of queries per block."""
        return max(1, BLOCK_BYTES.of(self.queries.spark) // (8 * self.width))

    def sample(self, count: int) -> Self:
        """Sample at most ``count`` queries deterministically by hash."""
        return replace(
            self,
            queries=checkpoint(
                self.queries.df.orderBy(F.xxhash64("query_id", "query")).limit(count)
            ),
        )

    def meet(
        self,
        stored: DataFrame,
        probes: DataFrame,
        match_fn: Callable[[pa.Table, pa.Table], pa.Table],
        result_fields: str,
    ) -> DataFrame:
        """Cogroup probes and stored vectors by ``shard`` and probe block, and apply ``match_fn(probes, stored)``.

        ``result_fields`` must start with the score. Each shard is replicated once per block, so hot shards are spread
        across tasks and shards without probes are not shuffled.
        """
        probes = checkpoint(probes).df
        block_counts = checkpoint(
            probes.groupBy("shard").agg(
                F.expr(f"ceil(count(1) / {self.block_rows}) AS blocks")
            )
        )

        def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
            # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for compute cost.
            with_block = skew_join(df, block_counts, ["shard"]).withColumn(
                "block", F.expr(block_expr)
            )
            return with_block.repartition(
                shuffle_partitions(block_counts.spark), "shard", "block"
            ).groupBy("shard", "block")

        grouped_probes = group_by_block(probes, "pmod(xxhash64(query_no), blocks)")
        replicated_shards = group_by_block(stored, "explode(sequence(0, blocks - 1))")
        return grouped_probes.cogroup(replicated_shards).applyInArrow(
            match_fn,
            f"query_no BIGINT, query_id BIGINT, vec_id BIGINT, {result_fields}",
        )

    def ranked(self, matches: DataFrame) -> DataFrame:
        """Return the top ``k`` matches per query, with a 1-based ``rank``."""
        top_matches = top_n_per_group(
            matches, ["query_no"], [F.desc("score"), "vec_id"], self.k
        )
        return top_matches.withColumnRenamed("rank_no", "rank")
