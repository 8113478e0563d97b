"""Queries that build the member graph and compute, update and propagate its attributes."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.functions.lines import format_id_list
from tieflow.jobs.vertex_table import VertexTable
from tieflow.operators import edges, messages, property_graph, roots
from tieflow.operators.changes import latest_updates
from tieflow.operators.property_graph import PropertyGraph
from tieflow.plans.checkpoints import checkpoint, new_shared_path, union_all
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import UNKNOWN, load_friend_graph, members
from tieflow.sources.tables import read_table

_FRIENDSHIPS = sql.non_null_edges("friendships")

_LATEST_UPDATES = """
latest AS (
  SELECT *, count(DISTINCT update_id) OVER (PARTITION BY member_id) AS edits FROM member_updates
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate friendships as unordered pairs and count the occurrences of each."""
    return edges.count_copies(read_table(spark, data_dir, "friendships"))


CANONICAL_EDGES_SQL = sql.build_query(
    sql.graph("friendships"),
    "SELECT src, dst, count(*) AS copies FROM edge_rows GROUP BY src, dst",
)


def derive_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship endpoint with its out-degree (requests sent) and in-degree (requests accepted)."""
    return edges.derive_vertices(read_table(spark, data_dir, "friendships"))


DERIVE_VERTICES_SQL = sql.build_query(
    _FRIENDSHIPS,
    """SELECT id, count(*) FILTER (leaves) AS out_edges, count(*) FILTER (NOT leaves) AS in_edges
    FROM (SELECT unnest([src, dst]) AS id, unnest([true, false]) AS leaves FROM edges) GROUP BY id""",
)


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members and friendship endpoints, with default attributes where the profile is missing."""
    profiles = members(spark, data_dir, "display_name", "city")
    defaults = {"display_name": UNKNOWN, "city": UNKNOWN}
    return property_graph.build_graph(
        read_table(spark, data_dir, "friendships"), profiles, defaults
    ).vertices


BUILD_GRAPH_SQL = sql.build_query(
    sql.graph("friendships"),
    """SELECT coalesce(member_id, v.id) AS id, IF(member_id IS NULL, 'unknown', display_name) AS display_name,
      IF(member_id IS NULL, 'unknown', city) AS city,
      member_id IS NOT NULL AS has_profile, v.id IS NOT NULL AS has_edges
    FROM members FULL JOIN vertices v ON v.id = member_id""",
)


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an initial credit and derived profile features for each member."""
    graph = PropertyGraph.without_edges(
        members(spark, data_dir, "birth_year", "interests", "bio")
    ).map_vertices(
        credit=F.lit(1.0),
        birth_decade=F.expr("try_subtract(birth_year, pmod(birth_year, 10))"),
        interest_count=F.expr(
            "coalesce(array_size(array_distinct(array_compact(interests))), 0)"
        ),
        bio_length=F.length("bio"),
    )
    return graph.vertices.select(
        "id", "credit", "birth_decade", "interest_count", "bio_length"
    )


MAP_VERTICES_SQL = """
SELECT member_id AS id, 1::DOUBLE AS credit, (floor(birth_year / 10) * 10)::INT AS birth_decade,
  coalesce(list_unique(interests), 0)::INT AS interest_count, length(bio)::INT AS bio_length
FROM members"""


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship with its score reset to 0 and its strength per day of delay."""
    graph = property_graph.build_graph(
        read_table(spark, data_dir, "friendships")
    ).map_edges(
        score=F.lit(0.0),
        strength_per_day=F.expr("IF(hop_cost > 0, strength / hop_cost, NULL)"),
    )
    return graph.edges.select("src", "dst", "score", "strength_per_day")


MAP_EDGES_SQL = sql.build_query(
    _FRIENDSHIPS,
    "SELECT src, dst, 0::DOUBLE AS score, IF(hop_cost > 0, strength / hop_cost, NULL) AS strength_per_day FROM edges",
)


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship with the name and city of both endpoints."""
    graph = load_friend_graph(spark, data_dir, "display_name AS name", "city")
    return graph.triplets().select(
        "src", "dst", "strength", "src_name", "src_city", "dst_name", "dst_city"
    )


TRIPLETS_SQL = sql.build_query(
    _FRIENDSHIPS,
    """SELECT src, dst, strength, s.display_name AS src_name, s.city AS src_city,
      d.display_name AS dst_name, d.city AS dst_city
    FROM edges LEFT JOIN members s ON s.member_id = src LEFT JOIN members d ON d.member_id = dst""",
)


def map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two members of each friendship by city, age and interests."""
    graph = load_friend_graph(
        spark, data_dir, "city", "birth_year", "array_compact(interests) AS tags"
    ).map_triplets(
        same_city=F.expr("src_city = dst_city"),
        age_gap=F.expr("abs(src_birth_year - dst_birth_year)"),
        shared_interests=F.expr(
            "coalesce(array_size(array_intersect(src_tags, dst_tags)), 0)"
        ),
    )
    return graph.edges.select("src", "dst", "same_city", "age_gap", "shared_interests")


MAP_TRIPLETS_SQL = sql.build_query(
    _FRIENDSHIPS,
    """SELECT src, dst, s.city = d.city AS same_city, abs(s.birth_year - d.birth_year) AS age_gap,
      coalesce(list_unique(list_intersect(s.interests, d.interests)), 0)::INT AS shared_interests
    FROM edges LEFT JOIN members s ON s.member_id = src LEFT JOIN members d ON d.member_id = dst""",
)


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with profile updates, flagging whether the latest update changed their city."""
    updates = read_table(spark, data_dir, "member_updates").withColumnsRenamed(
        {"member_id": "id", "city": "new_city"}
    )
    graph = PropertyGraph.without_edges(members(spark, data_dir, "city AS old_city"))
    joined = graph.join_vertices(
        latest_updates(updates.drop("birth_year")),
        moved=F.expr("NOT (old_city <=> new_city)"),
    )
    return joined.select("id", "old_city", "new_city", "moved", "edits")


JOIN_VERTICES_SQL = sql.build_query(
    _LATEST_UPDATES,
    """SELECT member_id AS id, m.city AS old_city, u.city AS new_city, m.city IS DISTINCT FROM u.city AS moved, edits
    FROM members m JOIN latest u USING (member_id)""",
)


def update_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge profile updates into the stored member table and return the result."""
    table = _member_table(spark, data_dir)
    table.merge(_read_member_updates(spark, data_dir))
    return table.read().selectExpr(
        "id", "city", "birth_year", "update_id AS last_update_id"
    )


UPDATE_VERTICES_SQL = sql.build_query(
    _LATEST_UPDATES,
    """SELECT member_id AS id, IF(update_id IS NULL, m.city, u.city) AS city,
      IF(update_id IS NULL, m.birth_year, u.birth_year) AS birth_year, update_id AS last_update_id
    FROM members m LEFT JOIN latest u USING (member_id)""",
)


def member_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who moved between each pair of cities, using the rows changed by merging profile updates."""
    changes = (
        _member_table(spark, data_dir)
        .merge(_read_member_updates(spark, data_dir))
        .where("NOT before.city <=> after.city")
    )
    moves = changes.groupBy(
        F.expr("before.city AS old_city"), F.expr("after.city AS new_city")
    )
    return moves.agg(F.expr("count(1) AS members"))


MEMBER_MOVES_SQL = sql.build_query(
    _LATEST_UPDATES,
    """SELECT m.city AS old_city, u.city AS new_city, count(*) AS members
    FROM members m JOIN latest u USING (member_id) WHERE m.city IS DISTINCT FROM u.city GROUP BY ALL""",
)


def root_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the roots' updated profiles in the matching buckets of the stored member table."""
    table = _member_table(spark, data_dir)
    table.merge(_read_member_updates(spark, data_dir))
    root_ids = read_table(spark, data_dir, "roots").selectExpr("root AS id")
    return table.look_up(root_ids).select("id", "city", "birth_year")


ROOT_PROFILES_SQL = f"SELECT id, city, birth_year FROM ({UPDATE_VERTICES_SQL}) WHERE id IN (SELECT root FROM roots)"


def vetted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member table after inserting friends without a profile, merging updates and deleting fake accounts."""
    table = _member_table(spark, data_dir)
    table.add(
        edges.derive_vertices(read_table(spark, data_dir, "friendships")).select("id")
    )
    table.merge(_read_member_updates(spark, data_dir))
    table.remove(
        read_table(spark, data_dir, "member_labels")
        .where("is_fake")
        .selectExpr("member_id AS id")
    )
    return table.read().select("id", "city", "birth_year")


VETTED_MEMBERS_SQL = sql.build_query(
    sql.graph("friendships"),
    _LATEST_UPDATES,
    "accounts AS (SELECT member_id FROM members UNION SELECT id FROM vertices)",
    """SELECT member_id AS id, IF(update_id IS NULL, m.city, u.city) AS city,
      IF(update_id IS NULL, m.birth_year, u.birth_year) AS birth_year
    FROM accounts LEFT JOIN members m USING (member_id) LEFT JOIN latest u USING (member_id)
    WHERE member_id NOT IN (SELECT member_id FROM member_labels WHERE is_fake)""",
)


def select_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested roots that exist in the friendship graph."""
    vertices = edges.derive_vertices(read_table(spark, data_dir, "friendships"))
    return roots.select_roots(vertices, read_table(spark, data_dir, "roots"))


SELECT_ROOTS_SQL = sql.build_query(
    sql.graph("friendships"),
    "SELECT root, count(*) AS times_listed FROM roots JOIN vertices ON id = root GROUP BY root",
)


def aggregate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max and mean of the birth years of each member's friends."""
    return messages.aggregate_neighbors(
        load_friend_graph(spark, data_dir, "birth_year"),
        F.count("message").alias("messages"),
        F.min("message").alias("min_year"),
        F.max("message").alias("max_year"),
        F.avg("message").alias("mean_year"),
        to_src=F.col("dst_birth_year"),
        to_dst=F.col("src_birth_year"),
    )


AGGREGATE_NEIGHBORS_SQL = sql.build_query(
    _FRIENDSHIPS,
    """SELECT id, count(*) AS messages, min(birth_year) AS min_year, max(birth_year) AS max_year,
      avg(birth_year) AS mean_year
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS member_id FROM edges) JOIN members USING (member_id)
    WHERE birth_year IS NOT NULL GROUP BY id""",
)


def collect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each member's contacts into a sorted list, including duplicates."""
    contacts = edges.valid_edges(read_table(spark, data_dir, "contacts"))
    neighbor_lists = messages.collect_neighbors(
        contacts, to_src=F.col("dst"), to_dst=F.col("src")
    )
    return neighbor_lists.select(
        "id",
        F.expr("bigint(size(received)) AS messages"),
        format_id_list("received").alias("neighbors"),
    )


COLLECT_NEIGHBORS_SQL = sql.build_query(
    sql.non_null_edges("contacts"),
    """SELECT id, count(*) AS messages, string_agg(nbr, ' ' ORDER BY nbr) AS neighbors
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM edges) GROUP BY id""",
)


def active_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships incident to a root, for each of the four edge directions."""
    friendships = edges.valid_edges(read_table(spark, data_dir, "friendships")).select(
        "src", "dst"
    )
    root_ids = read_table(spark, data_dir, "roots").selectExpr("root AS id")
    return messages.active_edges(friendships, root_ids, list(messages.DIRECTIONS))


ACTIVE_EDGES_SQL = sql.build_query(
    _FRIENDSHIPS,
    "flags AS (SELECT src, dst, src IN (SELECT root FROM roots) AS s, dst IN (SELECT root FROM roots) AS d FROM edges)",
    """SELECT 'out' AS direction, src, dst FROM flags WHERE s
    UNION ALL SELECT 'in', src, dst FROM flags WHERE d
    UNION ALL SELECT 'either', src, dst FROM flags WHERE s OR d
    UNION ALL SELECT 'both', src, dst FROM flags WHERE s AND d""",
)


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the smallest id spreads in four rounds, under each rule for which edges stay active."""
    graph = property_graph.build_graph(
        read_table(spark, data_dir, "friendships").select("src", "dst")
    )
    graph = PropertyGraph(checkpoint(graph.vertices).df, graph.edges.persist())

    def propagate_min_id(direction: str) -> DataFrame:
        result = messages.propagate(
            graph,
            initial_message=F.col("id"),
            to_src=F.expr("IF(dst_label < src_label, dst_label, NULL)"),
            to_dst=F.expr("IF(src_label < dst_label, src_label, NULL)"),
            merge=F.min("message"),
            update={"label": F.col("message"), "last_round": F.col("round_no")},
            max_rounds=4,
            direction=direction,
        )
        return result.vertices.select(
            F.lit(direction).alias("direction"), "id", "label", "last_round"
        )

    with ThreadPoolExecutor(len(messages.DIRECTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(propagate_min_id), direction)
            for direction in messages.DIRECTIONS
        ]
    graph.edges.unpersist()
    return union_all(future.result() for future in futures)


def earliest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's earliest arrival time from any root, traversing friendships only at their creation time."""
    friendships = read_table(spark, data_dir, "friendships").select(
        "src", "dst", "created_at"
    )
    graph = property_graph.build_graph(friendships)
    root_flags = checkpoint(
        read_table(spark, data_dir, "roots")
        .selectExpr("root AS id", "true AS is_root")
        .distinct()
    )

    def build_message(sender: str, receiver: str) -> Column:
        sender_reached = f"({sender}_is_root OR {sender}_heard_at <= created_at)"
        arrives_earlier = f"{receiver}_is_root IS NULL AND ({receiver}_heard_at IS NULL OR created_at < {receiver}_heard_at)"
        return F.expr(f"IF({sender_reached} AND {arrives_earlier}, created_at, NULL)")

    result = messages.propagate(
        PropertyGraph(
            graph.vertices.join(root_flags.hinted(), "id", "left"), graph.edges
        ),
        initial_message=F.expr("timestamp(NULL)"),
        to_src=build_message("dst", "src"),
        to_dst=build_message("src", "dst"),
        merge=F.min("message"),
        update={"heard_at": F.col("message")},
    )
    return result.vertices.where("heard_at IS NOT NULL").select("id", "heard_at")


EARLIEST_NEWS_SQL = sql.build_query(
    _FRIENDSHIPS,
    "starts AS (SELECT DISTINCT root FROM roots WHERE root IS NOT NULL)",
    """arcs AS (
      FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr, created_at FROM edges)
      WHERE created_at IS NOT NULL AND nbr NOT IN (FROM starts))""",
    """news(id, heard_at) USING KEY (id) AS (
      SELECT nbr, min(created_at) FROM arcs JOIN starts ON root = id GROUP BY nbr
      UNION ALL
      SELECT nbr, min(created_at) FROM news n JOIN arcs USING (id) LEFT JOIN recurring.news k ON k.id = nbr
      WHERE n.heard_at <= created_at AND (k.heard_at IS NULL OR created_at < k.heard_at) GROUP BY nbr)""",
    "SELECT * FROM news",
)


def _member_table(spark: SparkSession, data_dir: str) -> VertexTable:
    table = VertexTable(
        spark, new_shared_path(spark, "members"), "city STRING, birth_year INT"
    )
    table.initialize(members(spark, data_dir, "city", "birth_year"))
    return table


def _read_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_updates").withColumnRenamed(
        "member_id", "id"
    )
