"""A Parquet table hash-bucketed by key, so that lookups read and updates rewrite only the affected buckets."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieflow.plans.checkpoints import union_all
from tieflow.sources.files import create_marker, list_matches

# A step's commit marker is named with this prefix followed by the table's bucket count.
_COMMIT_MARKER_PREFIX = "_COMMITTED-"

_BUCKET_DIR_PREFIX = "bucket_no="


class KeyedBuckets:
    """A table with the given DDL ``schema``, hash-bucketed by ``key``.

    Each step writes its replacement buckets to a new directory, followed by a commit marker. A bucket is read from the
    latest committed step that contains it, so an interrupted write has no effect and reads need no join. Files are
    never overwritten or deleted. Concurrent writers are not supported.

    The bucket count can be multiplied at any time, as in extendible hashing (Fagin et al., 1979). Until a new bucket
    is first replaced, its rows are read by filtering the parent bucket that it was split from.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key

    @property
    def steps(self) -> int:
        """The number of committed steps."""
        return len(self._markers())

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Create the table from ``rows`` with the given number of buckets."""
        if self.steps:
            raise FileExistsError(f"{self.path} already holds a table")
        self._commit(rows, buckets)

    def split(self, factor: int) -> None:
        """Split every bucket into ``factor`` buckets. No data is rewritten until a new bucket is replaced."""
        if factor < 2:
            raise ValueError("a bucket must be split into at least two")
        create_marker(
            self.spark,
            f"{self._new_step()}/{_COMMIT_MARKER_PREFIX}{self._bucket_count() * factor}",
        )

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Return the distinct buckets that ``keys`` hash to. The collected result is bounded by the bucket count."""
        return [
            bucket
            for (bucket,) in keys.selectExpr(self._bucket(self._bucket_count()))
            .distinct()
            .collect()
        ]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets (all by default), opening only the files that contain them."""
        step_bucket_counts = self._markers()
        latest_paths = {}
        for step, bucket_dir in (
            path.split("/")
            for path in list_matches(
                self.spark, self.path, f"step-*/{_BUCKET_DIR_PREFIX}*"
            )
        ):
            if step in step_bucket_counts:
                latest_paths[
                    step_bucket_counts[step],
                    int(bucket_dir.removeprefix(_BUCKET_DIR_PREFIX)),
                ] = f"{self.path}/{step}/{bucket_dir}"
        current_count = max(step_bucket_counts.values(), default=0)
        reader = self.spark.read.schema(self._schema)
        dfs = []
        pending_buckets = set(range(current_count) if buckets is None else buckets)
        for count_at_write in sorted(set(step_bucket_counts.values()), reverse=True):
            if found_buckets := sorted(
                bucket
                for bucket in pending_buckets
                if (count_at_write, bucket % count_at_write) in latest_paths
            ):
                df = reader.parquet(
                    *sorted(
                        {
                            latest_paths[count_at_write, bucket % count_at_write]
                            for bucket in found_buckets
                        }
                    )
                )
                bucket_filter = f"{self._bucket(current_count)} IN ({', '.join(map(str, found_buckets))})"
                dfs.append(
                    df if count_at_write == current_count else df.where(bucket_filter)
                )
                pending_buckets.difference_update(found_buckets)
        return union_all(dfs or [reader.parquet()])

    def replace(self, rows: DataFrame, buckets: Collection[int] = ()) -> None:
        """Fully replace every bucket that ``rows`` hash to, and empty any of ``buckets`` that receive no rows."""
        self._commit(rows, self._bucket_count(), buckets)

    def _commit(
        self, rows: DataFrame, count: int, replaced_buckets: Collection[int] = ()
    ) -> None:
        step_dir = self._new_step()
        bucketed_df = (
            rows.to(self._schema)
            .withColumn("bucket_no", F.expr(self._bucket(count)))
            .repartition("bucket_no")
        )
        bucketed_df.sortWithinPartitions("bucket_no", self._key).write.partitionBy(
            "bucket_no"
        ).parquet(step_dir)
        for empty_dir in {
            f"{_BUCKET_DIR_PREFIX}{bucket}" for bucket in replaced_buckets
        } - set(list_matches(self.spark, step_dir, "*")):
            create_marker(self.spark, f"{step_dir}/{empty_dir}/_EMPTY")
        create_marker(self.spark, f"{step_dir}/{_COMMIT_MARKER_PREFIX}{count}")

    def _new_step(self) -> str:
        return f"{self.path}/step-{self.steps:010d}-{uuid.uuid4().hex}"

    def _bucket(self, count: int) -> str:
        return f"pmod(xxhash64(CAST(`{self._key}` AS {self._schema[self._key].dataType.simpleString()})), {count})"

    def _bucket_count(self) -> int:
        if not (markers := self._markers()):
            raise FileNotFoundError(f"{self.path} holds no table yet")
        return max(markers.values())

    def _markers(self) -> dict[str, int]:
        step_markers = (
            path.split("/")
            for path in list_matches(
                self.spark, self.path, f"step-*/{_COMMIT_MARKER_PREFIX}*"
            )
        )
        return {
            step: int(marker.removeprefix(_COMMIT_MARKER_PREFIX))
            for step, marker in step_markers
        }
