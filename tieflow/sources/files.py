"""File-system helpers for the sinks, compatible with any file system that Spark can access."""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Top-level entries of a Spark output directory: data files, partition directories and metadata.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*"
)

# Hidden metadata entries that Spark, Hadoop and their committers write alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(committed|started)_.*|\..*\.crc|\.spark-staging-.*"
)


def list_matches(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob ``pattern``, relative to that directory."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, directory, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, marker_path = _get_fs_and_path(spark, path)
    fs.create(marker_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def path_depth(spark: SparkSession, path: str) -> int:
    """Count the segments of the fully qualified path, including its scheme and host."""
    return len(re.findall(r"[^/]+", qualify_path(spark, path)))


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``ValueError`` if any path equals or is nested under another. ``None`` entries are skipped."""
    for outer, inner in pairwise(
        sorted(qualify_path(spark, path) + "/" for path in paths if path is not None)
    ):
        if inner.startswith(outer):
            raise ValueError(
                f"{inner} and {outer} overlap; inputs and outputs need folders of their own"
            )


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path) or list_matches(spark, path, "*"):
        raise FileExistsError(f"{path} is already in use and is left alone")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, list_matches(spark, path, "*"))
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is left alone"
        )


def require_no_hidden_data(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if Spark would silently skip data at ``path`` because a name starts with ``_`` or ``.``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hidden_paths = (
        [hadoop_path.getName()]
        if fs.isFile(hadoop_path) and hadoop_path.getName()[0] in "_."
        else []
    )
    parent_glob = ""
    while len(_glob(spark, path, parent_glob + "*")):
        hidden_paths += list_matches(spark, path, parent_glob + "[_.]*")
        parent_glob += "[!_.]*/"
    if skipped := [
        name
        for name in hidden_paths
        if not _METADATA_FILE_PATTERN.fullmatch(name.rpartition("/")[2])
    ]:
        raise ValueError(
            f"Spark would skip {', '.join(skipped[:5])} in {path}; rename or move what starts with _ or ."
        )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains nothing but previous Spark output."""
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence:
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", directory) + "/" + pattern
    )
    return fs.globStatus(glob_path) or ()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
