"""Predefined queries on social network tables. Each takes a SparkSession and a directory of ``<table>.parquet`` files.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the tests compare their results.
Queries that write data use a new directory under the session's shared checkpoint directory.
"""
