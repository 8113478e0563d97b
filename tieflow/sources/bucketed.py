"""Read and write bucketed Parquet datasets, which can be joined on their bucket keys without a shuffle.

Spark reads bucketing metadata from a catalog. An external table is registered only for the duration of each read or
write call, so a dataset can be used from any session, with or without a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tieflow.sources.files import qualify_path, require_empty_path


def cap_bucket_count(spark: SparkSession, requested_buckets: int) -> int:
    """Cap the requested bucket count at the session's configured maximum."""
    return min(
        requested_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int, order: Sequence[str]
) -> None:
    """Write bucketed Parquet to an empty path without a shuffle. Each task writes one file per bucket it has rows for."""
    spark = rows.sparkSession
    require_empty_path(spark, path)
    writer = rows.write.format("parquet").bucketBy(buckets, *keys).sortBy(*order)
    with _temp_table_name(spark) as table_name:
        writer.option("path", qualify_path(spark, path)).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a dataset written by ``write_bucketed``. The keys and bucket count must match those used to write it."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"tieflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
