"""Readers for edge-list text files with two vertex ids per line. ``tieflow.functions.lines`` defines the format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.functions.lines import EDGE, MALFORMED, parse_vertex_id, classify_line
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.ordering import with_rank
from tieflow.sources.files import (
    path_depth,
    safe_overwrite_writer,
    require_disjoint_paths,
    require_no_hidden_data,
)

# A lone carriage return separates fields, so only a line feed may end a line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, as ``(file_name, line)``. Large files are split across tasks."""
    return _with_file_name(_read_text(spark, path), path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines`` and add ``line_no``, the 1-based line number within each file. Requires a sort."""
    text_df = _read_text(spark, path)
    positioned_df = _with_file_name(
        text_df,
        path,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    numbered_df = with_rank(
        checkpoint(positioned_df), ["file_name"], ["block", "place"], "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files arriving in a directory as a stream of ``(file_name, line)``.

    Files whose names start with ``_`` or ``.`` are treated as in-progress writes and are read once renamed.
    """
    reader = spark.readStream.options(**_TEXT_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(path), path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, for edge lines, the smaller id as ``src`` and the larger id as ``dst``."""
    line = F.col("line")
    return (
        lines.withColumns(
            {
                "first_id": parse_vertex_id(line, 1),
                "second_id": parse_vertex_id(line, 2),
            }
        )
        .withColumn("kind", classify_line(line, F.col("first_id"), F.col("second_id")))
        .selectExpr(
            *lines.columns,
            "kind",
            f"IF(kind = '{EDGE}', least(first_id, second_id), NULL) AS src",
            f"IF(kind = '{EDGE}', greatest(first_id, second_id), NULL) AS dst",
        )
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not edges, comments or blank."""
    return (
        classify_lines(lines).where(F.col("kind") == MALFORMED).select(*lines.columns)
    )


def parse_edges(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse lines into ``(file_name, src, dst)`` with ``src <= dst``, keeping duplicates and self-loops.

    With ``strict``, a malformed line fails the job with an error that quotes it. Otherwise the line is dropped.
    """
    is_edge = F.col("kind") == EDGE
    if strict:
        error_message = F.format_string(
            "malformed edge line in %s: '%s'", "file_name", "line"
        )
        is_edge = F.when(
            F.col("kind") == MALFORMED, F.raise_error(error_message)
        ).otherwise(is_edge)
    return classify_lines(lines).where(is_edge).select("file_name", "src", "dst")


def read_edge_list(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read edge-list files as ``(src, dst)`` with ``src <= dst``, one row per valid line.

    Malformed lines fail the job unless ``quarantine_path`` is set, in which case they are written there as Parquet.
    The input is parsed eagerly and only once.
    """
    lines = read_lines(spark, path)
    if quarantine_path is None:
        return checkpoint(parse_edges(lines).select("src", "dst")).df
    require_disjoint_paths(spark, path, quarantine_path)
    quarantine_exprs = (
        f"IF(kind = '{MALFORMED}', {name}, NULL) AS {name}" for name in lines.columns
    )
    parsed_df = checkpoint(
        classify_lines(lines).selectExpr("src", "dst", *quarantine_exprs)
    ).df
    safe_overwrite_writer(
        parsed_df.where("line IS NOT NULL").select(*lines.columns), quarantine_path
    ).parquet(quarantine_path)
    return parsed_df.where("src IS NOT NULL").select("src", "dst")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    require_no_hidden_data(spark, path)
    return spark.read.options(**_TEXT_OPTIONS).text(path)


def _with_file_name(text_df: DataFrame, path: str, *extra_exprs: str) -> DataFrame:
    """Add ``file_name`` relative to ``path``, so that same-named files in different subdirectories stay distinct."""
    prefix_pattern = f"^(?:[^/]+/+){{1,{path_depth(text_df.sparkSession, path)}}}"
    relative_path = f"regexp_replace(_metadata.file_path, '{prefix_pattern}', '')"
    return text_df.selectExpr(
        f"url_decode(replace({relative_path}, '+', '%2B')) AS file_name",
        "value AS line",
        *extra_exprs,
    )
