"""Query planning for iterative steps whose join strategies are already chosen from measured sizes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tieflow.plans.checkpoints import shuffle_partitions

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@contextmanager
def planned_once(spark: SparkSession, always: bool = False) -> Iterator[None]:
    """Temporarily disable AQE, unless there are more shuffle partitions than cores and it can coalesce them.

    Each step then runs as a single job and its checkpoint preserves partitioning, avoiding a shuffle in a later join.
    Steps that set their own partition count pass ``always`` to disable AQE unconditionally.
    """
    previous_setting = spark.conf.get(AQE_ENABLED_KEY)
    if previous_setting == "false" or (
        not always and shuffle_partitions(spark) > spark.sparkContext.defaultParallelism
    ):
        yield
        return
    spark.conf.set(AQE_ENABLED_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(AQE_ENABLED_KEY, previous_setting)
