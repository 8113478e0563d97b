"""Queries that first materialize a graph as blocks (biconnected components), shards, bucketed arcs or converged state."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.jobs.stored_blocks import BlockScoreTable, store_blocks
from tieflow.jobs.stored_network import extend_network, store_network
from tieflow.jobs.stored_propagation import StoredPropagation
from tieflow.jobs.stored_shards import StoredShards, store_shards
from tieflow.operators import (
    betweenness,
    block_measures,
    block_scores,
    blocks,
    messages,
    paths,
    twins,
)
from tieflow.operators.changes import apply_tie_events
from tieflow.operators.network import Network
from tieflow.operators.property_graph import build_graph
from tieflow.operators.sharded_graph import ShardedGraph
from tieflow.plans.checkpoints import checkpoint, new_shared_path, shuffle_partitions
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import (
    load_contact_network,
    load_friend_graph,
    load_friend_network,
)
from tieflow.sources.tables import read_table

_SIMPLE_ROOT_CTES = (sql.graph("friendships"), sql.LISTED_ROOTS, sql.SCORES)


def split_into_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the friendship blocks and return their vertices, each weighted by the size of the subgraph it attaches."""
    return store_blocks(
        load_friend_network(spark, data_dir), new_shared_path(spark, "blocks")
    ).vertices


def block_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edge betweenness for the contact graph using only its stored blocks."""
    return store_blocks(
        load_contact_network(spark, data_dir), new_shared_path(spark, "blocks")
    ).scores()


BLOCK_BETWEENNESS_SQL = sql.simple_betweenness_query("contacts")


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each block of the contact graph, including the number of vertex pairs whose paths cross it."""
    return blocks.split_into_blocks(load_contact_network(spark, data_dir)).summary()


BLOCK_SUMMARY_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.COMPONENTS,
    sql.BLOCK_VERTICES,
    """SELECT block_src, block_dst, block_edges AS edges, count(*) AS vertices,
      count(*) FILTER (weight > 1) AS cut_vertices,
      ((sum(weight) * sum(weight) - sum(weight * weight)) // 2)::BIGINT AS crossing_pairs
    FROM block_vertices GROUP BY ALL""",
)


def block_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact's closeness centrality within its component, using block-local searches."""
    return block_measures.block_closeness(
        blocks.split_into_blocks(load_contact_network(spark, data_dir))
    )


BLOCK_CLOSENESS_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.REACH,
    """SELECT id, min(root) AS component, count(*) - 1 AS reached, sum(dist)::BIGINT AS total_distance,
      reached / total_distance AS closeness, max(dist)::BIGINT AS eccentricity
    FROM reach GROUP BY id HAVING count(*) > 1""",
)


def block_vertex_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact's vertex betweenness and the number of pairs its removal would disconnect."""
    return block_measures.block_vertex_betweenness(
        blocks.split_into_blocks(load_contact_network(spark, data_dir))
    )


BLOCK_VERTEX_BETWEENNESS_SQL = sql.build_query(
    sql.graph("contacts"),
    sql.ALL_ROOTS,
    sql.SCORES,
    sql.COMPONENTS,
    sql.BLOCK_VERTICES,
    "through AS (SELECT parent AS id, sum(flow) AS flow FROM flows WHERE parent <> root GROUP BY parent)",
    "pieces AS (SELECT gone AS id, count(*) AS size FROM sides GROUP BY gone, side)",
    """SELECT id, coalesce(max(flow) / 2, 0) AS betweenness,
      ((sum(size) * sum(size) - sum(size * size)) // 2)::BIGINT AS separated_pairs
    FROM pieces LEFT JOIN through USING (id) GROUP BY id""",
)


def twin_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into twin classes: vertices with identical neighborhoods in the friendship graph."""
    return twins.twin_classes(load_friend_network(spark, data_dir))


TWIN_CLASSES_SQL = sql.build_query(
    sql.graph("friendships"),
    "circles AS (SELECT id, list(nbr) AS friends FROM arcs GROUP BY id)",
    """SELECT id, least(min(id) OVER unlinked, min(id) OVER linked) AS leader,
      greatest(count(*) OVER unlinked, count(*) OVER linked) AS twins
    FROM circles
    WINDOW unlinked AS (PARTITION BY list_sort(friends)), linked AS (PARTITION BY list_sort(friends || [id]))""",
)


def twin_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edge betweenness for the contact graph with one search per twin class in each block."""
    return block_scores.score_blocks(
        blocks.split_into_blocks(load_contact_network(spark, data_dir)), twin_edges=2
    ).df


TWIN_BETWEENNESS_SQL = sql.simple_betweenness_query("contacts")


def refresh_block_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored contact scores after applying the change feed, recomputing only the changed blocks."""
    table = _build_contact_score_table(spark, data_dir)
    table.refresh(_load_updated_contact_network(spark, data_dir))
    return table.scores()


REFRESH_BLOCK_BETWEENNESS_SQL = sql.simple_betweenness_query(
    "changed_contacts", sql.CHANGED_CONTACTS
)


def block_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact block's action (kept, reweighted or rescored) and search count for the change feed."""
    return (
        _build_contact_score_table(spark, data_dir)
        .compare(_load_updated_contact_network(spark, data_dir))
        .plan()
    )


_BLOCK_ENDPOINTS_SQL_PARTS = (
    sql.COMPONENTS,
    sql.BLOCK_VERTICES,
    """SELECT * FROM (SELECT edge, block[1] AS block_src, block[2] AS block_dst, unnest(edge) AS id FROM named)
    JOIN block_vertices USING (block_src, block_dst, id)""",
)

BLOCK_REFRESH_PLAN_SQL = f"""
SELECT block_src, block_dst, block_edges,
  CASE WHEN is_same AND moved = 0 THEN 'kept' WHEN is_same AND block_edges > 1 AND moved < size THEN 'reweighted'
    ELSE 'rescored' END AS action,
  CASE WHEN action <> 'rescored' THEN moved WHEN block_edges > 1 THEN size ELSE 0 END AS searches
FROM (
  SELECT block_src, block_dst, block_edges, count(DISTINCT id) AS size, count(o.weight) = count(*) AS is_same,
    count(DISTINCT id) FILTER (n.weight <> o.weight) AS moved
  FROM ({sql.build_query(sql.CHANGED_CONTACTS, sql.graph("changed_contacts"), *_BLOCK_ENDPOINTS_SQL_PARTS)}) n
  LEFT JOIN ({sql.build_query(sql.graph("contacts"), *_BLOCK_ENDPOINTS_SQL_PARTS)}) o USING (edge, block_src, block_dst, block_edges, id)
  GROUP BY ALL)"""


def propagate_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's component label (minimum id) before and after adding the change feed's new edges."""
    rules = messages.PropagationRules(
        initial_message=F.col("id"),
        merge=F.min("message"),
        update={"label": F.col("message")},
        to_src=F.expr("IF(dst_label < src_label, dst_label, NULL)"),
        to_dst=F.expr("IF(src_label < dst_label, src_label, NULL)"),
    )
    path = new_shared_path(spark, "labels")
    labels = StoredPropagation(
        spark, path, rules, "id BIGINT, label BIGINT", "src BIGINT, dst BIGINT"
    )
    labels.extend(build_graph(read_table(spark, data_dir, "contacts")))
    previous_labels = labels.read().vertices.withColumnRenamed(
        "label", "previous_label"
    )
    labels.extend(
        build_graph(read_table(spark, data_dir, "contact_events").where("kind = 'add'"))
    )
    return labels.read().vertices.join(previous_labels, "id", "left")


_COMPONENT_LABELS_SQL_PARTS = (sql.COMPONENTS, "SELECT id, component FROM components")
_CONTACTS_WITH_ADDITIONS = "(SELECT src, dst FROM contacts UNION ALL SELECT src, dst FROM contact_events WHERE kind = 'add')"

PROPAGATE_ADDITIONS_SQL = f"""
SELECT id, n.component AS label, o.component AS previous_label
FROM ({sql.build_query(sql.graph(_CONTACTS_WITH_ADDITIONS), *_COMPONENT_LABELS_SQL_PARTS)}) n
LEFT JOIN ({sql.build_query(sql.graph("contacts"), *_COMPONENT_LABELS_SQL_PARTS)}) o USING (id)"""


def shard_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the friendship edges to seven balanced shards with low vertex replication and read them back."""
    return _build_friend_shards(spark, data_dir).edges.select("src", "dst", "shard")


def root_ties_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the friendship edges incident to the roots using the vertex-to-shard routing table."""
    roots = read_table(spark, data_dir, "roots").selectExpr("root AS id")
    return _build_friend_shards(spark, data_dir).edges_at(roots).select("src", "dst")


ROOT_TIES_FROM_SHARDS_SQL = sql.build_query(
    sql.graph("friendships"),
    "SELECT src, dst FROM edges WHERE src IN (SELECT root FROM roots) OR dst IN (SELECT root FROM roots)",
)


def circle_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean birth year of each member's friends and the mean of their means, partitioning edges once."""

    def average_neighbor_years(graph: ShardedGraph, output_col: str) -> DataFrame:
        mean = F.avg("message").alias(output_col)
        return messages.aggregate_neighbors(
            graph, mean, to_src=F.col("dst_year"), to_dst=F.col("src_year")
        )

    friend_graph = load_friend_graph(spark, data_dir, "double(birth_year) AS year")
    pruned_graph = replace(friend_graph, edges=friend_graph.edges.select("src", "dst"))
    with ShardedGraph.on_grid(pruned_graph, shuffle_partitions(spark)) as graph:
        one_hop_means = checkpoint(average_neighbor_years(graph, "year")).df
        two_hop_means = average_neighbor_years(
            replace(graph, vertices=one_hop_means), "circle_year"
        )
        return checkpoint(
            one_hop_means.withColumnRenamed("year", "friends_year").join(
                two_hop_means, "id", "full"
            )
        ).df


CIRCLE_BIRTH_YEARS_SQL = sql.build_query(
    sql.non_null_edges("friendships"),
    "arcs AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM edges)",
    """near AS (
      SELECT id, avg(birth_year) AS friends_year FROM arcs JOIN members ON member_id = nbr
      WHERE birth_year IS NOT NULL GROUP BY id)""",
    "far AS (SELECT arcs.id, avg(friends_year) AS circle_year FROM arcs JOIN near ON near.id = nbr GROUP BY arcs.id)",
    "SELECT * FROM near FULL JOIN far USING (id)",
)


def stored_graph_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances and shortest-path counts from the roots on the stored, bucketed friendship graph."""
    stored_network = store_network(
        load_friend_network(spark, data_dir), new_shared_path(spark, "network")
    )
    return paths.shortest_path_counts(
        stored_network, read_table(spark, data_dir, "roots")
    )


STORED_GRAPH_DISTANCES_SQL = sql.build_query(*_SIMPLE_ROOT_CTES, "SELECT * FROM reach")


def stored_graph_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness from the roots on the stored, bucketed friendship graph."""
    stored_network = store_network(
        load_friend_network(spark, data_dir), new_shared_path(spark, "network")
    )
    return betweenness.edge_betweenness_from_roots(
        stored_network, read_table(spark, data_dir, "roots")
    )


STORED_GRAPH_BETWEENNESS_SQL = sql.build_query(
    *_SIMPLE_ROOT_CTES, "SELECT * FROM scores"
)


def extended_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the change feed's new edges to the stored contact graph and return all edges with degrees and components."""
    contacts, events = (
        read_table(spark, data_dir, name) for name in ("contacts", "contact_events")
    )
    stored_network = store_network(
        Network.multigraph(contacts), new_shared_path(spark, "network")
    )
    additions = Network.multigraph(events.where("kind = 'add'"))
    extended_network = extend_network(
        stored_network, additions, new_shared_path(spark, "network"), parallel=True
    )
    enriched_edges = extended_network.with_link_component(
        extended_network.links_with(extended_network.degrees)
    )
    return enriched_edges.select(
        "src",
        "dst",
        "copies",
        "src_degree",
        "dst_degree",
        "component",
        "component_size",
    )


EXTENDED_GRAPH_EDGES_SQL = sql.build_query(
    sql.graph(_CONTACTS_WITH_ADDITIONS, parallel=True),
    sql.DEGREES,
    sql.COMPONENTS,
    """SELECT src, dst, copies, s.degree AS src_degree, d.degree AS dst_degree, component, component_size
    FROM edges JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst JOIN components c ON c.id = src""",
)


def _build_contact_score_table(spark: SparkSession, data_dir: str) -> BlockScoreTable:
    table = BlockScoreTable(spark, new_shared_path(spark, "scores"))
    table.refresh(load_contact_network(spark, data_dir))
    return table


def _load_updated_contact_network(spark: SparkSession, data_dir: str) -> Network:
    contacts, events = (
        read_table(spark, data_dir, name) for name in ("contacts", "contact_events")
    )
    return Network.simple(apply_tie_events(contacts, events))


def _build_friend_shards(spark: SparkSession, data_dir: str) -> StoredShards:
    return store_shards(
        load_friend_network(spark, data_dir), new_shared_path(spark, "shards"), shards=7
    )
