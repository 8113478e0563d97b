"""Edge and vertex betweenness centrality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.jobs.live_scores import LiveScores
from tieflow.jobs.resumable import ResumableScoring
from tieflow.jobs.root_deliveries import RootScores
from tieflow.jobs.scoring import score_edges
from tieflow.operators import betweenness, centrality, derived, groups, routes
from tieflow.operators.network import Network
from tieflow.operators.roots import select_top_degree_roots
from tieflow.plans.checkpoints import new_shared_path
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import (
    UNKNOWN,
    load_contact_network,
    load_friend_network,
    members,
)
from tieflow.sources.tables import read_table


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edge betweenness for each contact row, splitting the score across parallel edges."""
    return betweenness.edge_betweenness_per_row(
        read_table(spark, data_dir, "contacts").select("src", "dst")
    )


EDGE_BETWEENNESS_SQL = sql.build_query(
    sql.graph("contacts", parallel=True), sql.ALL_ROOTS, sql.SCORES, sql.SCORE_PER_ROW
)


def edge_betweenness_from_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each friendship row's betweenness, using shortest paths from the listed roots."""
    friendships = read_table(spark, data_dir, "friendships")
    roots = read_table(spark, data_dir, "roots")
    return score_edges(friendships, new_shared_path(spark, "scores"), roots)


EDGE_BETWEENNESS_FROM_ROOTS_SQL = sql.build_query(
    sql.graph("friendships", parallel=True),
    sql.LISTED_ROOTS,
    sql.SCORES,
    sql.SCORE_PER_ROW,
)


def hop_limited_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact edge betweenness over pairs at most three hops apart, to model short-range influence."""
    return betweenness.edge_betweenness(
        load_contact_network(spark, data_dir), max_hops=3
    )


HOP_LIMITED_BETWEENNESS_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.REACH,
    sql.DAG,
    sql.flows("dist <= 3"),
    "SELECT * FROM scores",
)


def weighted_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact edge betweenness using shortest paths weighted by ``hop_cost``."""
    network = Network.weighted(read_table(spark, data_dir, "contacts"), "hop_cost")
    return betweenness.edge_betweenness(network).withColumnRenamed(
        "length", "edge_length"
    )


WEIGHTED_EDGE_BETWEENNESS_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.lengths("contacts"),
    """dag AS (
      SELECT p.root, p.id AS parent, c.id AS child, 1 AS copies
      FROM costs p JOIN weighted_arcs a USING (id) JOIN costs c ON c.root = p.root AND c.id = a.nbr
      WHERE c.best[1] = p.best[1] + a.length)""",
    """arrivals(root, id, paths) AS (
      SELECT root, root, 1::DOUBLE FROM starts
      UNION ALL
      SELECT d.root, d.child, sum(a.paths)
      FROM arrivals a JOIN dag d ON d.root = a.root AND d.parent = a.id GROUP BY 1, 2)""",
    "reach AS (SELECT root, id, sum(paths) AS paths FROM arrivals GROUP BY root, id)",
    sql.flows(),
    "SELECT src, dst, length AS edge_length, betweenness FROM weighted_edges JOIN scores USING (src, dst)",
)


def directed_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact edge betweenness, treating edges as directed from ``src`` to ``dst``."""
    return betweenness.edge_betweenness(
        Network.directed(read_table(spark, data_dir, "contacts"))
    )


DIRECTED_EDGE_BETWEENNESS_SQL = sql.build_query(
    "edges AS (SELECT DISTINCT src, dst FROM contacts WHERE src <> dst)",
    "arcs AS (SELECT src AS id, dst AS nbr, 1 AS copies FROM edges)",
    "starts AS (SELECT DISTINCT src AS root FROM edges)",
    sql.SCORES,
    "SELECT parent AS src, child AS dst, sum(flow) AS betweenness FROM flows GROUP BY parent, child",
)


def vertex_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of each vertex in the contact graph."""
    return centrality.vertex_centralities(load_contact_network(spark, data_dir)).select(
        "id", "betweenness", "pair_share"
    )


VERTEX_BETWEENNESS_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.SCORES,
    sql.COMPONENTS,
    "through AS (SELECT parent AS id, sum(flow) AS flow FROM flows WHERE parent <> root GROUP BY parent)",
    """SELECT id, coalesce(flow / 2, 0) AS betweenness,
      coalesce(flow / ((component_size - 1) * (component_size - 2)), 0) AS pair_share
    FROM components LEFT JOIN through USING (id)""",
)


def requested_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load on contact edges from shortest paths between the requested pairs."""
    return routes.requested_edge_load(
        load_contact_network(spark, data_dir),
        read_table(spark, data_dir, "path_requests"),
    )


REQUESTED_EDGE_LOAD_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.REACH,
    "asked AS (SELECT src, dst, dist, paths FROM path_requests JOIN reach ON root = src AND id = dst)",
    """leaving AS MATERIALIZED (
      SELECT q.dst, a.id, a.nbr, q.dist - s.dist - 1 AS to_go, s.paths / q.paths AS share
      FROM asked q JOIN reach s ON s.root = q.src JOIN arcs a ON a.id = s.id)""",
    """SELECT least(l.id, l.nbr) AS src, greatest(l.id, l.nbr) AS dst,
      count(*) AS requests, sum(share * paths) AS traffic
    FROM leaving l JOIN reach t ON t.root = l.dst AND t.id = l.nbr AND t.dist = l.to_go GROUP BY 1, 2""",
)


def city_pair_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship edge betweenness from the roots and aggregate it by city pair."""
    network = load_friend_network(spark, data_dir)
    roots = read_table(spark, data_dir, "roots")
    scores = betweenness.edge_betweenness_from_roots(network, roots)
    flow = groups.group_pair_flow(
        scores, members(spark, data_dir, "city AS name"), UNKNOWN
    )
    return flow.withColumnsRenamed({"name_a": "city_a", "name_b": "city_b"})


CITY_PAIR_FLOW_SQL = sql.build_query(
    sql.graph("friendships"),
    sql.LISTED_ROOTS,
    sql.SCORES,
    sql.CITIES,
    """SELECT least(s.city, d.city) AS city_a, greatest(s.city, d.city) AS city_b, count(*) AS edges,
      sum(betweenness) AS betweenness
    FROM scores JOIN cities s ON s.id = src JOIN cities d ON d.id = dst GROUP BY 1, 2""",
)


def quarterly_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact edge's betweenness at the end of every quarter, with the previous quarter's value."""
    history = betweenness.betweenness_history(
        read_table(spark, data_dir, "contacts"), "created_at", "quarter"
    )
    return history.withColumnRenamed("period_start", "quarter_start")


QUARTERLY_BETWEENNESS_SQL = sql.build_query(
    """dated AS (
      SELECT src, dst, date_trunc('quarter', make_timestamp(epoch_us(created_at)))::DATE AS made
      FROM contacts WHERE src <> dst AND created_at IS NOT NULL)""",
    """snapshots AS (
      SELECT {'start': q.made, 'id': src} AS src, {'start': q.made, 'id': dst} AS dst
      FROM dated d JOIN (SELECT DISTINCT made FROM dated) q ON d.made <= q.made)""",
    sql.graph("snapshots"),
    sql.ALL_ROOTS,
    sql.SCORES,
    """SELECT s.src.start AS quarter_start, s.src.id AS src, s.dst.id AS dst, betweenness,
      lag(betweenness) OVER (PARTITION BY s.src.id, s.dst.id ORDER BY s.src.start) AS previous_betweenness
    FROM scores s""",
)


def trade_link_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness on the graph linking each nation to its top two supplier nations by line item count."""
    line_items, orders, customers, suppliers = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "supplier")
    )
    purchases = (
        line_items.join(suppliers, F.expr("l_suppkey = s_suppkey"))
        .join(orders, F.expr("l_orderkey = o_orderkey"))
        .groupBy("o_custkey", "s_nationkey")
        .count()
        .join(customers, F.expr("o_custkey = c_custkey"))
        .selectExpr("c_nationkey AS src", "s_nationkey AS dst", "count AS volume")
    )
    return betweenness.edge_betweenness(
        Network.simple(derived.top_partners_by_volume(purchases, count=2))
    )


TRADE_LINK_BETWEENNESS_SQL = sql.simple_betweenness_query(
    "partners",
    """partners AS (
      SELECT c_nationkey::BIGINT AS src, s_nationkey::BIGINT AS dst
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
      JOIN supplier ON l_suppkey = s_suppkey WHERE c_nationkey <> s_nationkey GROUP BY c_nationkey, s_nationkey
      QUALIFY row_number() OVER (PARTITION BY c_nationkey ORDER BY count(*) DESC, s_nationkey) <= 2)""",
)


def copurchase_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness on the co-purchase graph, using the ten highest-degree products as roots."""
    network = Network.simple(
        derived.co_occurrences(
            read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
        )
    )
    return betweenness.edge_betweenness_from_roots(
        network, select_top_degree_roots(network, count=10)
    )


COPURCHASE_BETWEENNESS_SQL = sql.build_query(
    """together AS (
      SELECT a.l_partkey AS src, b.l_partkey AS dst
      FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey)""",
    sql.graph("together"),
    sql.DEGREES,
    "starts AS (SELECT id AS root FROM degrees ORDER BY degree DESC, id LIMIT 10)",
    sql.SCORES,
    "SELECT * FROM scores",
)


def betweenness_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a contact scoring job halfway, resume it from its saved state and return the scores."""
    network = load_contact_network(spark, data_dir)
    path = new_shared_path(spark, "run")
    ResumableScoring(network, path).run(batches=2, stop_after=1)
    return ResumableScoring(network, path).run(batches=2)


BETWEENNESS_JOB_RESTART_SQL = sql.simple_betweenness_query("contacts")


def merge_root_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored friendship scores after merging every root list and replaying one of them."""
    root_lists = read_table(spark, data_dir, "roots")
    table = RootScores(
        load_friend_network(spark, data_dir), new_shared_path(spark, "scores")
    )
    table.merge(root_lists)
    table.merge(
        root_lists.where(
            F.col("list_name").eqNullSafe(root_lists.agg(F.min("list_name")).scalar())
        )
    )
    return table.scores()


MERGE_ROOT_SCORES_SQL = sql.build_query(
    sql.graph("friendships"),
    sql.LISTED_ROOTS,
    sql.SCORES,
    """SELECT least(parent, child) AS src, greatest(parent, child) AS dst, count(*) AS roots_using,
      sum(flow) / 2 AS betweenness
    FROM flows GROUP BY 1, 2""",
)


def refresh_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact edge's stored betweenness before and after applying the change feed."""
    table = LiveScores(spark, new_shared_path(spark, "scores"))
    table.initialize(read_table(spark, data_dir, "contacts"))
    old_scores = table.scores().withColumnRenamed("betweenness", "old_betweenness")
    table.apply(read_table(spark, data_dir, "contact_events"))
    return old_scores.join(
        table.scores().withColumnRenamed("betweenness", "new_betweenness"),
        ["src", "dst"],
        "full",
    )


REFRESH_BETWEENNESS_SQL = f"""
SELECT src, dst, o.betweenness AS old_betweenness, n.betweenness AS new_betweenness
FROM ({sql.simple_betweenness_query("contacts")}) o
FULL JOIN ({sql.simple_betweenness_query("changed_contacts", sql.CHANGED_CONTACTS)}) n USING (src, dst)"""
