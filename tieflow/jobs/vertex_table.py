"""A bucketed vertex table whose inserts, updates and deletes read and rewrite only the affected buckets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.changes import latest_updates
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.limits import ROWS_PER_BUCKET
from tieflow.sources.keyed_buckets import KeyedBuckets


class VertexTable:
    """Vertices with DDL-defined ``attributes``, plus the ``update_id`` and ``changed_at`` of their latest update."""

    def __init__(self, spark: SparkSession, path: str, attributes: str):
        schema = f"id BIGINT, {attributes}, update_id BIGINT, changed_at TIMESTAMP"
        self.store = KeyedBuckets(spark, path, schema, key="id")

    def read(self) -> DataFrame:
        """Read the current vertices."""
        return self.store.read()

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Look up vertices by the ``id`` column of ``ids``, scanning only their buckets."""
        return self._beside(
            checkpoint(ids.select("id").dropna().distinct()), "left_semi"
        )

    def initialize(self, vertices: DataFrame, buckets: int | None = None) -> None:
        """Write the initial vertices unless the table exists. By default, ``buckets`` is derived from the row count."""
        if not self.store.steps:
            buckets = buckets or max(
                1,
                math.ceil(vertices.count() / ROWS_PER_BUCKET.of(vertices.sparkSession)),
            )
            self.store.create(_with_null_audit_columns(vertices), buckets)

    def add(self, vertices: DataFrame) -> DataFrame:
        """Insert and return the vertices that are not yet in the table. Missing attribute columns are set to null.

        Existing and null ids are ignored, and rows are deduplicated by keeping the smallest per id. If the target
        buckets would exceed their row limit, all buckets are split first, which rewrites no data.
        """
        rows = (
            _with_null_audit_columns(vertices)
            .to(self.store.read(buckets=()).schema)
            .where("id IS NOT NULL")
        )
        deduped = checkpoint(
            rows.groupBy("id").agg(F.min(F.struct("*")).alias("row")).select("row.*")
        )
        existing = self.store.read(bucket_ids := self.store.buckets_of(deduped.df))
        matched_ids = checkpoint(
            existing.select("id").join(deduped.select("id").hinted(), "id", "left_semi")
        )
        inserts = checkpoint(deduped.df.join(matched_ids.hinted(), "id", "left_anti"))
        if inserts.rows:
            if (
                factor := math.ceil(
                    (existing.count() + inserts.rows)
                    / len(bucket_ids)
                    / ROWS_PER_BUCKET.of(inserts.spark)
                )
            ) > 1:
                self.store.split(factor)
            self.store.replace(
                self.store.read(self.store.buckets_of(inserts.df)).union(inserts.df)
            )
        return inserts.df

    def remove(self, ids: DataFrame) -> DataFrame:
        """Delete and return the vertices in the ``id`` column of ``ids``. Earlier table versions keep their rows."""
        deletes = checkpoint(self.look_up(ids))
        if bucket_ids := self.store.buckets_of(deletes.df):
            self.store.replace(
                self.store.read(bucket_ids).join(
                    deletes.select("id").hinted(), "id", "left_anti"
                ),
                bucket_ids,
            )
        return deletes.df

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply each vertex's latest update if newer than the stored row, overwriting all attributes, even with nulls.

        Updates to unknown vertices are ignored, and the merge is idempotent. Only the buckets that the updates map to
        are read, and only those with an applied update are rewritten. Returns the changed rows as
        ``(id, before, after)``.
        """
        value_cols = self.store.read(buckets=()).drop("id").columns
        row_struct = f"struct({', '.join(f'`{name}`' for name in value_cols)})"
        latest = checkpoint(
            latest_updates(updates).selectExpr("id", f"{row_struct} AS _after")
        )
        matched = self._beside(latest, "inner").selectExpr(
            "id", f"{row_struct} AS before", "_after AS after"
        )
        changes = checkpoint(
            matched.where(
                "(after.changed_at, after.update_id) > (before.changed_at, before.update_id)"
            )
        )
        if changes.rows:
            self.store.replace(
                self._beside(changes.select("id"), "left_anti").union(
                    changes.df.select("id", "after.*")
                )
            )
        return changes.df

    def _beside(self, rows: Checkpoint, how: str) -> DataFrame:
        return self.store.read(self.store.buckets_of(rows.df)).join(
            rows.hinted(), "id", how
        )


def _with_null_audit_columns(vertices: DataFrame) -> DataFrame:
    return vertices.selectExpr(
        "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS changed_at"
    )
