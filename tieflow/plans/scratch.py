"""Temporary storage for intermediate results, scoped to a ``with`` block.

A regular checkpoint stores rows in their in-memory format and is only deleted when the driver runs garbage collection.
The state of a large search is mostly zeros, so it is written as Parquet instead and deleted as soon as the search ends.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame

from tieflow.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    save_with_metrics,
    new_shared_path,
)
from tieflow.plans.limits import SCRATCH_BYTES

# A function with the same signature as ``checkpoint``.
CheckpointFn = Callable[..., Checkpoint]


@contextmanager
def scratch(source: Checkpoint) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function for results that scale with ``source``. Do not read them after the block exits."""
    spark = source.spark
    if source.bytes <= SCRATCH_BYTES.of(spark):
        yield checkpoint
        return
    scratch_dir = new_shared_path(spark, "scratch")
    counter = count()
    cleanup_paths = [scratch_dir]

    def materialize_as_parquet(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def save_checkpoint(
        df: DataFrame, *, in_place: bool = False, **metrics: str
    ) -> Checkpoint:
        if not in_place:
            return save_with_metrics(materialize_as_parquet, df, metrics)
        # Parquet would lose the partitioning.
        checkpointed = checkpoint(df, in_place=True, **metrics)
        cleanup_paths.append(
            checkpointed.df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed

    try:
        yield save_checkpoint
    finally:
        for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, cleanup_paths):
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)
