"""Basic transformations of an edge table: any DataFrame with ``src`` and ``dst`` id columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint and cast both endpoints to BIGINT."""
    non_null_edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    return non_null_edges.withColumns(
        {"src": F.expr("bigint(src)"), "dst": F.expr("bigint(dst)")}
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Normalise valid edges so that ``src <= dst``, preserving duplicates, self-loops and other columns."""
    return valid_edges(edges).withColumns(
        {"src": F.expr("least(src, dst)"), "dst": F.expr("greatest(src, dst)")}
    )


def count_copies(edges: DataFrame) -> DataFrame:
    """Count the rows for each unordered pair, returning one canonical edge per pair: ``(src, dst, copies)``."""
    return (
        canonical_edges(edges).groupBy("src", "dst").agg(F.expr("count(1) AS copies"))
    )


def derive_vertices(edges: DataFrame) -> DataFrame:
    """Return each endpoint with its out-degree and in-degree: ``(id, out_edges, in_edges)``."""
    endpoints = valid_edges(edges).selectExpr(
        "posexplode(array(src, dst)) AS (side, id)"
    )
    return endpoints.groupBy("id").agg(
        F.expr("count_if(side = 0) AS out_edges"),
        F.expr("count_if(side = 1) AS in_edges"),
    )


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Explode each edge into one ``(id, nbr)`` arc per direction in a single scan, preserving other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    exploded = edges.selectExpr("*", "explode(array(true, false)) AS _from_src")
    return exploded.selectExpr(
        "IF(_from_src, src, dst) AS id",
        "IF(_from_src, dst, src) AS nbr",
        *other_columns
    )
