"""Jobs that compute edge betweenness from edge lists and write score files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.betweenness import (
    edge_betweenness_per_graph,
    edge_betweenness_per_row,
)
from tieflow.operators.roots import Roots
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.sources.edge_lists import (
    filter_malformed_lines,
    parse_edges,
    read_edge_list,
)
from tieflow.sources.files import (
    safe_overwrite_writer,
    require_disjoint_paths,
    require_replaceable,
)
from tieflow.sources.score_files import read_edge_scores, write_edge_scores


def score_edge_lists(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    roots: Roots = None,
    single_file: bool = False,
) -> DataFrame:
    """Score all valid lines in an edge-list directory as one graph and return the scores read back from the output.

    Unless ``quarantine_path`` is set, a malformed line fails the job before the output is modified.
    """
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    return score_edges(
        read_edge_list(spark, input_path, quarantine_path),
        output_path,
        roots,
        single_file,
    )


def score_edges(
    edges: DataFrame, output_path: str, roots: Roots = None, single_file: bool = False
) -> DataFrame:
    """Score each edge row, over all vertex pairs or from ``roots``, then write the scores and read them back."""
    require_replaceable(edges.sparkSession, output_path)
    write_edge_scores(
        edge_betweenness_per_row(edges.select("src", "dst"), roots),
        output_path,
        single_file=single_file,
    )
    return read_edge_scores(edges.sparkSession, output_path)


def score_each_file(
    lines: DataFrame, output_path: str, rejected_path: str
) -> DataFrame:
    """Score ``(file_name, line)`` rows as one graph per file, writing each to a subdirectory of ``output_path``.

    Files with malformed lines are skipped and listed with a sample bad line in the Parquet table at ``rejected_path``.
    """
    spark = lines.sparkSession
    require_disjoint_paths(spark, output_path, rejected_path)
    require_replaceable(spark, output_path)
    malformed_by_file = filter_malformed_lines(lines).groupBy("file_name")
    rejected_files = checkpoint(
        malformed_by_file.agg(
            F.expr("count(1) AS malformed_lines"), F.expr("min(line) AS quoted_line")
        )
    )
    safe_overwrite_writer(rejected_files.df, rejected_path).parquet(rejected_path)

    accepted_lines = skew_join(
        lines, rejected_files.select("file_name"), ["file_name"], "left_anti"
    )
    scores = edge_betweenness_per_graph(
        parse_edges(accepted_lines, strict=False), ["file_name"]
    )
    write_edge_scores(scores, output_path, folder_per="file_name")
    return read_edge_scores(spark, output_path, folder_per="file_name")
