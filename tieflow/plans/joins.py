"""Joins for skewed data, where one key, such as a high-degree vertex, may account for a large share of the rows.

A lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted: their rows are
distributed across several reducers, and the matching lookup rows are replicated to each.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.limits import HOT_KEY_ROWS

# Any key outside the top 1,000 has under 0.1% of the rows; adaptive query execution handles that remaining skew.
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 200

# Values of these types are deterministic across task retries, unlike floating-point sums.
_EXACT_TYPES = IntegralType | StringType | BooleanType | DateType | TimestampType


def skew_join(
    rows: DataFrame,
    lookup: Checkpoint,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner, left, semi or anti), handling key skew in ``rows``.

    ``keys`` is an optional, cheaper DataFrame to sample for hot keys. Its columns must be a subset of ``on``.
    """
    if lookup.is_small:
        return rows.join(lookup.hinted(), list(on), how)
    num_salts = _salts_per_key(rows.select(*on) if keys is None else keys)
    return _join_salted(_salted(rows, num_salts), lookup, num_salts, on, how)


def split_skew_join(
    rows: Checkpoint, lookup: Checkpoint, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``skew_join``, for data dominated by a few hot keys. Their rows are joined separately to avoid a shuffle."""
    if lookup.is_small:
        return skew_join(rows.df, lookup, on, how)
    is_hot = _salts_per_key(rows.df.select(*on)) > 1
    hot_joined = skew_join(
        rows.df.where(is_hot), checkpoint(lookup.df.where(is_hot)), on, how
    )
    return hot_joined.unionByName(
        rows.df.where(~is_hot).join(lookup.hinted(), list(on), how)
    )


def join_endpoints(
    edges: DataFrame,
    vertices: Checkpoint,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join the attributes in ``vertices`` to both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``.

    ``also_on`` lists additional join keys, which must match between the endpoints and on the edge if it has them.
    """
    attribute_cols = [
        name for name in vertices.df.columns if name not in ("id", *also_on)
    ]
    joined = edges
    for endpoint in ("src", "dst"):
        lookup = vertices.select(
            f"id AS {endpoint}",
            *also_on,
            *(f"`{name}` AS `{endpoint}_{name}`" for name in attribute_cols),
        )
        join_keys = [name for name in (endpoint, *also_on) if name in joined.columns]
        joined = skew_join(
            joined,
            lookup,
            join_keys,
            how,
            keys=edges.select(*(name for name in join_keys if name in edges.columns)),
        )
    return joined


def has_hot_keys(keys: DataFrame) -> bool:
    """Estimate from a sample whether any key exceeds the hot key threshold."""
    return not keys.where(_salts_per_key(keys) > 1).isEmpty()


class RepeatedJoin:
    """Context manager for the static side of an iterative join, such as a graph's arcs.

    On the first large lookup, the static side is salted, partitioned by join key and cached, so later iterations shuffle
    only the lookup. ``cache`` also persists the original DataFrame for broadcast joins. Partitions lost with an executor
    are recomputed from the source checkpoint.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], cache: bool = False):
        self._rows = rows
        self._on = list(on)
        self._cache = cache
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> Self:
        if self._cache:
            self._rows.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()
        if self._cache:
            self._rows.unpersist()

    def join(self, lookup: Checkpoint) -> DataFrame:
        """Inner-join the static side to ``lookup``."""
        if lookup.is_small:
            static_df = (
                self._rows
                if self._cache or self._partitioned is None
                else self._partitioned.drop("_salt")
            )
            return static_df.join(lookup.hinted(), self._on)
        if self._partitioned is None:
            partition_cols = [*self._on, "_salt"]
            repartitioned = _salted(self._rows, self._salts).repartition(
                shuffle_partitions(lookup.spark), *partition_cols
            )
            self._partitioned = repartitioned.sortWithinPartitions(
                *partition_cols
            ).persist()
        return _join_salted(self._partitioned, lookup, self._salts, self._on, "inner")

    def join_part(
        self, part: DataFrame, lookup: Checkpoint, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Inner-join a subset of the static side to ``lookup``, without repeating hot key detection."""
        join_keys = [*self._on, *also_on]
        if lookup.is_small:
            return part.join(lookup.hinted(), join_keys)
        return _join_salted(
            _salted(part, self._salts), lookup, self._salts, join_keys, "inner"
        )

    @cached_property
    def _salts(self) -> Column:
        return _salts_per_key(self._rows.select(*self._on))


class PartitionedJoin(RepeatedJoin):
    """A static join side already partitioned by join key and ``_salt``, such as a bucketed table. It is never shuffled.

    ``num_salts`` evaluates to the number of salt values used for each row's key.
    """

    def __init__(self, salted_df: DataFrame, on: Sequence[str], num_salts: Column):
        super().__init__(salted_df.drop("_salt"), on)
        self._partitioned = salted_df
        self._salts = num_salts

    def __exit__(self, *exc_info: object) -> None:
        """Do nothing, since there is no cached data to unpersist."""


def _salts_per_key(keys: DataFrame) -> Column:
    """Build an expression for the number of salt values per key. Sampling affects only the plan, not the result."""
    threshold = HOT_KEY_ROWS.of(keys.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    # Cast before hashing so that both sides agree on which keys are hot, even if one uses a wider type.
    hash_expr = f"xxhash64({', '.join(f'try_cast({name} AS {data_type})' for name, data_type in keys.dtypes)})"
    counts = keys.sample(fraction, seed=0).groupBy(F.expr(hash_expr)).count()
    hot_keys = (
        counts.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return F.lit(1)
    hot_hashes = ", ".join(f"{key}L" for key, _ in hot_keys)
    map_entries = ", ".join(
        f"{key}L, {math.ceil(count / fraction / threshold)}" for key, count in hot_keys
    )
    return F.expr(
        f"IF({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
    )


def _salted(rows: DataFrame, num_salts: Column) -> DataFrame:
    """Add a retry-stable ``_salt``. The row hash spreads rows within a partition; the partition id spreads duplicates."""
    hash_cols = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = F.pmod(
        F.hash(F.lit(0), *hash_cols).cast("bigint") + F.spark_partition_id(), num_salts
    ).cast("int")
    return rows.withColumn("_salt", F.when(num_salts > 1, salt).otherwise(0))


def _join_salted(
    salted_df: DataFrame,
    lookup: Checkpoint,
    num_salts: Column,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    replicated_lookup = lookup.df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_lookup.hint(lookup.shuffle_strategy), [*on, "_salt"], how
    ).drop("_salt")
