"""Queries that validate edge lists or export the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.jobs import loading, scoring
from tieflow.operators import roots
from tieflow.operators.edges import canonical_edges, derive_vertices
from tieflow.plans.checkpoints import new_shared_path
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import load_friend_network
from tieflow.sources import score_files
from tieflow.sources.edge_lists import parse_edges
from tieflow.sources.tables import read_table


def validate_edge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality report for each edge-list file, for review before an expensive run."""
    return loading.validate_edge_lists(
        read_table(spark, data_dir, "edge_lines"), new_shared_path(spark, "quarantine")
    )


VALIDATE_EDGE_LISTS_SQL = sql.build_query(
    sql.PARSED_LINES,
    """SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 'blank') AS blank_lines,
      count(*) FILTER (kind = 'comment') AS comment_lines, count(*) FILTER (kind = 'malformed') AS malformed_lines,
      count(*) FILTER (kind = 'edge') AS edges, count(*) FILTER (kind = 'edge' AND a = b) AS self_loops,
      edges - count(DISTINCT (least(a, b), greatest(a, b))) FILTER (kind = 'edge') AS repeated_edges,
      min(line_no) FILTER (kind = 'malformed') AS first_bad_line_no,
      arg_min(line, line_no) FILTER (kind = 'malformed') AS first_bad_line
    FROM kinds GROUP BY file_name""",
)


def seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial search state with every vertex in the edge lists as a root."""
    return roots.seed_state(
        derive_vertices(
            parse_edges(read_table(spark, data_dir, "edge_lines"), strict=False)
        )
    )


SEED_STATE_SQL = sql.build_query(
    sql.PARSED_LINES,
    sql.graph("listed_edges"),
    "SELECT id AS root, id, 0 AS dist, 1::DOUBLE AS paths, 0::BIGINT AS children, true AS is_leaf FROM vertices",
)


def betweenness_job_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return edge betweenness with each file as a separate graph, rejecting files with malformed lines."""
    lines = read_table(spark, data_dir, "edge_lines").select("file_name", "line")
    return scoring.score_each_file(
        lines, new_shared_path(spark, "scores"), new_shared_path(spark, "rejected")
    )


BETWEENNESS_JOB_PER_FILE_SQL = sql.build_query(
    sql.PARSED_LINES,
    """accepted AS (
      SELECT {'file': file_name, 'id': src} AS src, {'file': file_name, 'id': dst} AS dst FROM listed_edges
      WHERE file_name NOT IN (SELECT file_name FROM kinds WHERE kind = 'malformed'))""",
    sql.graph("accepted", parallel=True),
    sql.ALL_ROOTS,
    sql.SCORES,
    f"SELECT s.src.file AS file_name, s.src.id AS src, s.dst.id AS dst, betweenness FROM ({sql.SCORE_PER_ROW}) s",
)


def write_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export friendship strengths in the score file format and return the written lines."""
    friendships = canonical_edges(read_table(spark, data_dir, "friendships"))
    path = new_shared_path(spark, "scores")
    score_files.write_edge_scores(
        friendships.withColumn("score", F.expr("coalesce(strength, 0D)")), path, "score"
    )
    return score_files.read_score_lines(spark, path)


def write_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the friendship graph's sorted adjacency lists, in pages of up to 1,000 neighbors."""
    network = load_friend_network(spark, data_dir)
    return loading.store_adjacency_lists(
        network, new_shared_path(spark, "adjacency"), page_size=1_000
    )


WRITE_ADJACENCY_LISTS_SQL = sql.build_query(
    sql.graph("friendships"),
    """paged AS (
      SELECT *, ((row_number() OVER (PARTITION BY id ORDER BY nbr) - 1) // 1000 + 1)::INT AS page_no FROM arcs)""",
    """SELECT id, page_no, count(*)::INT AS neighbor_count, string_agg(nbr, ' ' ORDER BY nbr) AS neighbors
    FROM paged GROUP BY id, page_no""",
)
