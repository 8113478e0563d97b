"""Small test graphs, represented as edge lists."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieflow.operators.network import Network

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Two clusters connected by the bridge 2-4.
SEVEN_VERTEX_EDGES = [
    (1, 2),
    (1, 3),
    (2, 3),
    (2, 4),
    (4, 5),
    (4, 6),
    (4, 7),
    (5, 6),
    (6, 7),
]

# Duplicate edges in both directions, self-loops, null endpoints, extreme ids and multiple components.
EDGE_CASE_ROWS = [
    *SEVEN_VERTEX_EDGES,
    *[(2, 1), (4, 5), (4, 5), (4, 4), (7, HIGHEST), (LOWEST, 7), (LOWEST, 5)],
    *[(-1, 0), (0, 2**53 + 1), (2**53 + 1, 0), (2**53, 0)],
    *[(20, 21), (30, 30), (40, None), (None, 1), (None, None)],
]


def make_edges_df(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create an edge DataFrame with ``src``, ``dst`` and optional extra columns."""
    return table(
        spark,
        rows,
        f"src BIGINT, dst BIGINT{', ' if extra_columns else ''}{extra_columns}",
    )


def make_simple_network(spark: SparkSession, rows: list[tuple]) -> Network:
    """Create a simple ``Network`` from an edge list."""
    return Network.simple(make_edges_df(spark, rows))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so the JVM can read it without calling back into Python."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def random_graph(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    """Generate random edges over negative and positive ids. Duplicates and self-loops may occur."""
    rng = random.Random(seed)
    ids = range(-3, vertices - 3)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]


def clique(*ids: int) -> list[tuple[int, int]]:
    """Return the edges of the complete graph on ``ids``."""
    return list(combinations(ids, 2))


def diamond_chain(n_diamonds: int) -> list[tuple[int, int]]:
    """Return a chain of diamonds, each of which doubles the number of shortest paths from 0 to ``3 * n_diamonds``."""
    return [
        (3 * i + a, 3 * i + b)
        for i in range(n_diamonds)
        for a, b in ((0, 1), (0, 2), (1, 3), (2, 3))
    ]


def chain(*ids: int) -> list[tuple[int, int]]:
    """Return the edges of the path graph through ``ids``."""
    return list(pairwise(ids))


def disjoint_random_graphs(
    count: int, vertices: int, edges: int
) -> list[tuple[int, int]]:
    """Generate disjoint random graphs of gradually increasing density. Ids in graph n are offset by ``100 * n``."""
    return [
        (100 * n + a, 100 * n + b)
        for n in range(1, count + 1)
        for a, b in random_graph(n, vertices, edges + n)
    ]
