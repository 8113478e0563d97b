"""Score text files: ``src dst score`` delimited by single spaces, with CRLF line endings and no header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.functions.scores import format_score
from tieflow.sources.files import list_matches, safe_overwrite_writer

LINE_END = "\r\n"


def write_edge_scores(
    scores: DataFrame,
    path: str,
    score_col: str = "betweenness",
    single_file: bool = False,
    folder_per: str | None = None,
) -> None:
    """Write one line per row to a directory of text files, overwriting any previous output.

    ``single_file`` writes everything from one task and is meant for small results. ``folder_per`` names a string
    column to partition the output by.
    """
    partition_cols = [] if folder_per is None else [folder_per]
    lines = scores.select(
        *partition_cols,
        F.concat_ws(" ", "src", "dst", format_score(F.col(score_col))).alias("line"),
    )
    if single_file:
        lines = lines.repartition(1)
    elif partition_cols:
        lines = lines.hint("rebalance", *partition_cols)
    safe_overwrite_writer(lines, path).partitionBy(*partition_cols).text(
        path, lineSep=LINE_END
    )


def read_score_lines(
    spark: SparkSession, path: str, folder_per: str | None = None
) -> DataFrame:
    """Read a score directory as ``line``, plus the ``folder_per`` partition column that it was written with."""
    reader = spark.read.option("lineSep", LINE_END)
    if folder_per is None:
        return reader.schema("line STRING").text(path)
    if not list_matches(spark, path, f"{folder_per}=*"):
        return reader.schema("line STRING").text(path).withColumn(folder_per, F.lit(""))
    return (
        reader.schema(f"line STRING, {folder_per} STRING")
        .text(path)
        .fillna("", folder_per)
    )


def read_edge_scores(
    spark: SparkSession, path: str, folder_per: str | None = None
) -> DataFrame:
    """Read a score directory as ``(src, dst, betweenness)``, with the values exactly as written."""
    partition_cols = [] if folder_per is None else [folder_per]
    split_df = read_score_lines(spark, path, folder_per).withColumn(
        "fields", F.split("line", " ")
    )
    return split_df.selectExpr(
        *partition_cols,
        "bigint(fields[0]) AS src",
        "bigint(fields[1]) AS dst",
        "double(fields[2]) AS betweenness",
    )
