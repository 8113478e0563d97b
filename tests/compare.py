"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            ),
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal. Zeros must match exactly; other doubles may differ by rounding."""
    actual_rows = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle or broadcast in the physical plan. Cached tables count as sources."""
    return [set(exchange.schema().fieldNames()) for exchange in _find_exchanges(df)]


def shuffled_sources(df: DataFrame) -> list[set[str]]:
    """Return the names of the scan and Python nodes that feed each shuffle or broadcast."""

    def find_sources(node: JavaObject) -> set[str]:
        is_source = "Arrow" in node.nodeName() or not _children(node)
        return (
            {node.nodeName()}
            if is_source
            else set().union(*map(find_sources, _children(node)))
        )

    return list(map(find_sources, _find_exchanges(df)))


def _find_exchanges(df: DataFrame) -> list[JavaObject]:
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += _children(node)
    return [node for node in nodes if node.nodeName().endswith("Exchange")]


def _children(node: JavaObject) -> list[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    return [node.children().apply(idx) for idx in range(node.children().size())]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
