"""Plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tieflow.sources.files import safe_overwrite_writer


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and return a DataFrame that reads it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
