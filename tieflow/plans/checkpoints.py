"""Reliable checkpoints with size metrics for intermediate results.

Iterative jobs write each step to the cluster's shared checkpoint directory, so losing an executor recomputes at most
one step. Metrics are collected in the same pass, so later plans are chosen from actual sizes rather than estimates.
"""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tieflow.plans.limits import BROADCAST_BYTES, LEAST_TASK_ROWS

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_SIZE_ESTIMATE = 2**256

# Maps each session to its number of active saves and the original shuffle cleanup setting to restore.
_active_saves: dict[SparkSession, tuple[int, str]] = {}
_active_saves_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it if needed. Only local mode may use a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or posixpath.normpath(urlsplit(configured_dir).path).lstrip("./") in current_dir
    ):
        return current_dir
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tieflow-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Checkpoint:
    """A checkpointed DataFrame with upper bounds on its size and any aggregates observed during the write."""

    df: DataFrame
    rows: int
    variable_bytes: int
    totals: Mapping[str, Any]
    may_broadcast: bool = True

    @property
    def spark(self) -> SparkSession:
        """The DataFrame's Spark session."""
        return self.df.sparkSession

    @property
    def bytes(self) -> int:
        """The approximate in-memory size in bytes."""
        return self.rows * 8 * (len(self.df.columns) + 1) + self.variable_bytes

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is eligible for a broadcast join."""
        return self.may_broadcast and self.bytes <= BROADCAST_BYTES.of(self.spark)

    @property
    def shuffle_strategy(self) -> str:
        """The shuffle join hint: shuffled hash join if one partition fits in memory, otherwise sort-merge join."""
        fits_hash_table = self.bytes / shuffle_partitions(
            self.spark
        ) <= BROADCAST_BYTES.of(self.spark)
        return "shuffle_hash" if fits_hash_table else "merge"

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a hint for the cheapest join strategy that its size allows."""
        return self.df.hint("broadcast" if self.is_small else self.shuffle_strategy)

    def kept_spread(self) -> "Checkpoint":
        """Return a copy with broadcasting disabled, since every broadcast would resend the data through the driver."""
        return replace(self, may_broadcast=False)

    def compacted(self) -> DataFrame:
        """Coalesce the DataFrame based on its row count, so that unions do not accumulate tiny partitions."""
        return self.df.coalesce(self.rows // LEAST_TASK_ROWS + 1)

    def select(self, *expressions: str) -> "Checkpoint":
        """Project with SQL expressions, which must not add rows or variable-length data."""
        return replace(self, df=self.df.selectExpr(*expressions))

    def where(self, condition: str | Column, rows: int | None = None) -> "Checkpoint":
        """Filter the DataFrame. Pass ``rows`` to tighten the row count bound when the filtered count is known."""
        return replace(
            self, df=self.df.where(condition), rows=self.rows if rows is None else rows
        )


def checkpoint(df: DataFrame, *, in_place: bool = False, **totals: str) -> Checkpoint:
    """Reliably checkpoint ``df`` and collect size metrics in the same pass. ``totals`` are additional SQL aggregates.

    With ``in_place``, the result keeps its partitioning and Spark's size estimate, so every join with it needs a hint.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    result = save_with_metrics(lambda rows: rows.checkpoint(), df, totals)
    if in_place:
        return result
    saved_df = result.df

    # A checkpoint inherits its plan's size estimate. In iterative joins the estimate is squared at every step until
    # planning stalls, and after an explode it can be low enough for Spark to broadcast a huge table.
    estimated_bytes = saved_df._jdf.logicalPlan().stats().sizeInBytes()
    if estimated_bytes > _MAX_SIZE_ESTIMATE or (
        estimated_bytes < result.bytes and not result.is_small
    ):
        return replace(result, df=truncate_lineage(saved_df, spark))
    return result


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], df: DataFrame, totals: Mapping[str, str]
) -> Checkpoint:
    """Observe metrics while ``save_fn`` writes ``df``. Spark then deletes the shuffle files, which cannot be reused."""
    metric_exprs = {
        "rows": "count(1)",
        "variable_bytes": _variable_bytes_expr(df.schema),
        **totals,
    }
    observation = Observation()
    with _shuffle_cleanup_enabled(df.sparkSession):
        saved_df = save_fn(
            df.observe(
                observation,
                *(F.expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items()),
            )
        )
    metrics = observation.get
    return Checkpoint(
        saved_df, metrics["rows"], metrics["variable_bytes"] or 0, metrics
    )


def measure(stored: DataFrame) -> Checkpoint:
    """Collect size metrics for a DataFrame already in durable storage, without copying it."""
    row_count, variable_bytes = stored.selectExpr(
        "count(1)", _variable_bytes_expr(stored.schema)
    ).first()
    return Checkpoint(stored, row_count, variable_bytes or 0, {})


def truncate_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebuild ``df`` from its RDD in ``spark``, discarding its logical plan, size estimates and session settings."""
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def merge_incrementally(
    dfs: Iterable[DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    total: Checkpoint | None = None,
) -> Checkpoint:
    """Merge one or more DataFrames into a checkpointed running total, releasing each before the next is produced."""
    for df in dfs:
        total = checkpoint(merge(df if total is None else df.unionByName(total.df)))
        del df
    return total


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the session's original setting when the last thread exits the context."""
    with _active_saves_lock:
        ref_count, original_setting = _active_saves.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        _active_saves[spark] = ref_count + 1, original_setting
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_saves_lock:
            ref_count, original_setting = _active_saves.pop(spark)
            if ref_count > 1:
                _active_saves[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)


def _variable_bytes_expr(schema: StructType) -> str:
    size_exprs = []
    for field in schema:
        data_type = field.dataType
        column = f"`{field.name}`"
        if isinstance(data_type, StringType | BinaryType):
            size_exprs.append(f"octet_length({column})")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"16 + 8L * array_size({column})")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StringType
        ):
            size_exprs.append(
                f"16 + 16L * array_size({column}) + octet_length(concat_ws('', {column}))"
            )
        elif isinstance(data_type, ArrayType | MapType | StructType):
            size_exprs.append(f"2L * octet_length(to_json({column}))")
    return (
        f"sum(0L + {' + '.join(f'coalesce({expr}, 0)' for expr in size_exprs)})"
        if size_exprs
        else "0"
    )
