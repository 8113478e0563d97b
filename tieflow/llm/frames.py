"""Helpers for adding NumPy-computed columns to a DataFrame with an arbitrary schema."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tieflow.llm.text import SLICE_BYTES, slice_batches

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def protect_passthrough_columns(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Alias all columns except ``input_cols`` to avoid name collisions with an operator's internal columns.

    Also returns ``restore(result, *new_cols)``, which selects the original columns from a result and appends
    ``new_cols``. A new column replaces any original column of the same name.
    """
    if missing := set(input_cols) - set(df.columns):
        raise ValueError(f"the table lacks the columns {sorted(missing)}")
    input_indices = [df.columns.index(name) for name in input_cols]
    aliases = [
        (name if i in input_indices else f"_aside_{i}", name)
        for i, name in enumerate(df.columns)
    ]

    def restore(result: DataFrame, *new_cols: str) -> DataFrame:
        retained = [
            (alias, name) for alias, name in aliases if name.lower() not in new_cols
        ]
        return result.select(*(alias for alias, _ in retained), *new_cols).toDF(
            *(name for _, name in retained), *new_cols
        )

    return df.toDF(*(alias for alias, _ in aliases)), restore


def select_exact_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Select ``cols`` by exact name, even if other column names differ from them only in case."""
    return protect_passthrough_columns(df, *cols)[0].select(*cols)


class SchemaExtension:
    """Columns to add to or replace in a DataFrame, specified as a DDL string."""

    def __init__(self, df: DataFrame, fields: str):
        new_fields = StructType.fromDDL(fields)
        self.schema = StructType(
            list({field.name: field for field in (*df.schema, *new_fields)}.values())
        )
        self._added = to_arrow_schema(new_fields)

    def apply(self, batch: pa.RecordBatch, values: Mapping[str, Any]) -> pa.RecordBatch:
        """Return ``batch`` with the new columns populated from ``values``."""
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        return pa.record_batch(
            columns
            | {
                field.name: pa.array(values[field.name], field.type)
                for field in self._added
            }
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, limiting the batch size for large rows.

    Both the JVM and Python buffer a whole Arrow batch off-heap, some of it twice. The batch size limit is therefore
    set to ``SLICE_BYTES`` unless the session already configures one, as sessions from ``session_builder`` do.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return df.mapInArrow(func, schema)


def map_slices(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to size-limited slices of each partition's documents."""
    return map_batches(docs, lambda batches: func(slice_batches(batches)), schema)


def with_fields(
    docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], Mapping[str, Any]]
) -> DataFrame:
    """Add ``fields`` by calling ``compute`` on each size-limited slice of documents, without a shuffle."""
    extension = SchemaExtension(docs, fields)

    def add_columns(slices: Batches) -> Batches:
        for batch in slices:
            yield extension.apply(batch, compute(batch))

    return map_slices(docs, add_columns, extension.schema)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its class using cloudpickle. Python workers cache the value across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
