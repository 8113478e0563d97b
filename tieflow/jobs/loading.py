"""Jobs that validate edge lists and write graph tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.functions.lines import BLANK, COMMENT, EDGE, MALFORMED, format_id_list
from tieflow.operators.degrees import adjacency_pages
from tieflow.operators.edges import derive_vertices
from tieflow.operators.network import Network
from tieflow.operators.paths import hop_distances
from tieflow.operators.property_graph import PropertyGraph
from tieflow.operators.roots import Roots
from tieflow.sources.edge_lists import (
    classify_lines,
    filter_malformed_lines,
    read_edge_list,
)
from tieflow.sources.files import require_disjoint_paths
from tieflow.sources.tables import replace_table


def load_graph(
    spark: SparkSession,
    input_path: str,
    graph_path: str,
    quarantine_path: str | None = None,
) -> PropertyGraph:
    """Load edge lists into the Parquet tables ``edges`` (with ``score`` initialized to 0) and ``vertices``."""
    require_disjoint_paths(spark, input_path, graph_path, quarantine_path)
    parsed_edges = read_edge_list(spark, input_path, quarantine_path)
    edges = replace_table(
        parsed_edges.withColumn("score", F.lit(0.0)), f"{graph_path}/edges"
    )
    return PropertyGraph(
        replace_table(derive_vertices(edges).select("id"), f"{graph_path}/vertices"),
        edges,
    )


def validate_edge_lists(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed ``(file_name, line_no, line)`` rows; report counts by type and first bad line per file."""
    first_bad_lines = (
        replace_table(filter_malformed_lines(lines), quarantine_path)
        .groupBy("file_name")
        .agg(
            F.expr("min(line_no) AS first_bad_line_no"),
            F.expr("min_by(line, line_no) AS first_bad_line"),
        )
    )
    line_counts = (
        classify_lines(lines)
        .groupBy("file_name", "kind", "src", "dst")
        .count()
        .groupBy("file_name")
        .agg(
            F.expr("sum(count) AS line_count"),
            *(
                F.expr(f"sum(IF(kind = '{kind}', count, 0)) AS {kind}_lines")
                for kind in (BLANK, COMMENT, MALFORMED)
            ),
            F.expr(f"sum(IF(kind = '{EDGE}', count, 0)) AS edges"),
            F.expr("sum(IF(src = dst, count, 0)) AS self_loops"),
            F.expr(f"sum(IF(kind = '{EDGE}', count - 1, 0)) AS repeated_edges"),
        )
    )
    return line_counts.join(first_bad_lines, "file_name", "left")


def store_adjacency_lists(
    network: Network, path: str, page_size: int = 1_000
) -> DataFrame:
    """Write sorted neighbor ids as pages of space-separated text: ``(id, page_no, neighbor_count, neighbors)``."""
    pages = adjacency_pages(network, page_size).select(
        "id",
        "page_no",
        F.size("neighbors").alias("neighbor_count"),
        format_id_list("neighbors").alias("neighbors"),
    )
    return replace_table(pages, path)


def store_landmark_distances(network: Network, roots: Roots, path: str) -> DataFrame:
    """Write hop distances from the roots for reuse by ``distance_bounds``."""
    return replace_table(hop_distances(network, roots), path)
