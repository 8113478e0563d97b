"""Distance and shortest-path queries."""

from pyspark.sql import DataFrame, SparkSession

from tieflow.functions.lines import format_id_list
from tieflow.jobs.loading import store_landmark_distances
from tieflow.operators import centrality, chains, landmarks, paths, routes
from tieflow.operators.network import Network
from tieflow.operators.shortcuts import Shortcut
from tieflow.plans.checkpoints import new_shared_path
from tieflow.queries import sql_parts as sql
from tieflow.queries.inputs import load_contact_network, load_friend_network
from tieflow.sources.tables import read_table

_MULTIGRAPH_ROOT_CTES = (
    sql.graph("friendships", parallel=True),
    sql.LISTED_ROOTS,
    sql.SCORES,
)
_SIMPLE_ROOT_CTES = (sql.graph("friendships"), sql.LISTED_ROOTS, sql.SCORES)
_SIMPLE_ALL_PAIRS_CTES = (sql.graph("contacts"), sql.ALL_ROOTS, sql.REACH)
_MULTIGRAPH_ALL_PAIRS_CTES = (
    sql.graph("contacts", parallel=True),
    sql.ALL_ROOTS,
    sql.SCORES,
)


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop distance from each root to every reachable member of the friendship graph."""
    return paths.hop_distances(
        load_friend_network(spark, data_dir), read_table(spark, data_dir, "roots")
    )


HOP_DISTANCES_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES, "SELECT root, id, dist FROM reach"
)


def search_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier size and the number of edges traversed (push or pull) at each BFS level from the roots."""
    return paths.search_steps(
        load_friend_network(spark, data_dir), read_table(spark, data_dir, "roots")
    )


def relay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain of degree-2 vertices in the friendship graph, with the two endpoints it connects."""
    return chains.Chains.of(load_friend_network(spark, data_dir)).listed()


RELAY_CHAINS_SQL = sql.build_query(
    sql.graph("friendships"),
    sql.DEGREES,
    """walks(src, last, id, hops, chain) AS (
      SELECT id, id, nbr, 1, NULL::BIGINT FROM arcs JOIN degrees USING (id) WHERE degree <> 2
      UNION ALL
      SELECT src, id, nbr, hops + 1, least(chain, id)
      FROM walks JOIN degrees USING (id) JOIN arcs USING (id) WHERE degree = 2 AND nbr <> last)""",
    """SELECT DISTINCT chain, src, id AS dst, hops FROM walks JOIN degrees USING (id)
    WHERE degree <> 2 AND hops > 1 AND src <= id""",
)


def contracted_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances and shortest-path counts from the roots, contracting each degree-2 chain to one step."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.shortest_path_counts(
        network, read_table(spark, data_dir, "roots"), Shortcut.CHAINS
    )


CONTRACTED_PATH_COUNTS_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES, "SELECT * FROM reach"
)


def path_count_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shortest friendship paths from each root as a mantissa and a base-2 exponent."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.path_count_magnitudes(network, read_table(spark, data_dir, "roots"))


PATH_COUNT_MAGNITUDES_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES,
    "powers AS (SELECT *, length(bin(paths::HUGEINT)) - 1 AS exponent FROM reach)",
    "SELECT root, id, dist, paths / pow(2, exponent) AS mantissa, exponent FROM powers",
)


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances and shortest-path counts for all connected contacts; parallel edges form separate paths."""
    return paths.all_pairs(Network.multigraph(read_table(spark, data_dir, "contacts")))


SHORTEST_PATH_COUNTS_SQL = sql.build_query(
    *_MULTIGRAPH_ALL_PAIRS_CTES, "SELECT * FROM reach"
)


def vertex_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path flow ending at or passing through each vertex, using every contact as a root."""
    network = Network.multigraph(read_table(spark, data_dir, "contacts"))
    return paths.all_pairs(network, credits=True).select("root", "id", "credit")


VERTEX_CREDITS_SQL = sql.build_query(
    *_MULTIGRAPH_ALL_PAIRS_CTES,
    "SELECT root, id, paths * pull AS credit FROM reach JOIN pulls USING (root, id)",
)


def root_vertex_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distance, path count and dependency credit from each root in the friendship graph."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.vertex_credits(network, read_table(spark, data_dir, "roots"))


ROOT_VERTEX_CREDITS_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES,
    "SELECT root, id, dist, paths, paths * pull AS credit FROM reach JOIN pulls USING (root, id)",
)


def block_vertex_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-root vertex credits, searching each biconnected component of friendships once per entry vertex."""
    return paths.vertex_credits(
        load_friend_network(spark, data_dir),
        read_table(spark, data_dir, "roots"),
        Shortcut.BLOCKS,
    )


BLOCK_VERTEX_CREDITS_SQL = sql.build_query(
    *_SIMPLE_ROOT_CTES,
    "SELECT root, id, dist, paths, paths * pull AS credit FROM reach JOIN pulls USING (root, id)",
)


def shortest_path_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships in each root's shortest-path DAG, directed away from the root."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.shortest_path_dag(network, read_table(spark, data_dir, "roots"))


SHORTEST_PATH_DAG_SQL = sql.build_query(*_MULTIGRAPH_ROOT_CTES, "SELECT * FROM dag")


def dag_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's out-degree in each root's shortest-path DAG."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.dag_fanout(network, read_table(spark, data_dir, "roots"))


DAG_FANOUT_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES,
    """SELECT r.root, r.id, coalesce(sum(copies), 0)::BIGINT AS children, children = 0 AS is_leaf
    FROM reach r LEFT JOIN dag d ON d.root = r.root AND d.parent = r.id GROUP BY r.root, r.id""",
)


def edge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root's flow on each friendship, which breaks down edge betweenness by root."""
    network = Network.multigraph(read_table(spark, data_dir, "friendships"))
    return paths.edge_credits(network, read_table(spark, data_dir, "roots"))


EDGE_CREDITS_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES, "SELECT root, parent, child, copies, flow FROM flows"
)


def contracted_edge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root's flow on each friendship, contracting degree-2 chains in the forward and backward passes."""
    flows = paths.edge_credits(
        load_friend_network(spark, data_dir),
        read_table(spark, data_dir, "roots"),
        Shortcut.CHAINS,
    )
    return flows.drop("copies")


CONTRACTED_EDGE_CREDITS_SQL = sql.build_query(
    *_SIMPLE_ROOT_CTES, "SELECT root, parent, child, flow FROM flows"
)


def weighted_root_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance from each root to every reachable member, weighted by ``hop_cost`` in days."""
    network = Network.weighted(read_table(spark, data_dir, "friendships"), "hop_cost")
    return paths.weighted_distances(network, read_table(spark, data_dir, "roots"))


WEIGHTED_ROOT_DISTANCES_SQL = sql.build_query(
    sql.graph("friendships"),
    sql.LISTED_ROOTS,
    sql.lengths("friendships"),
    "SELECT root, id, best[1] AS total_cost, best[2]::INT AS hops FROM costs",
)


def nearest_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member of the friendship graph to its nearest root."""
    network = load_friend_network(spark, data_dir)
    return landmarks.nearest_root(
        network.vertices,
        paths.hop_distances(network, read_table(spark, data_dir, "roots")),
    )


NEAREST_ROOT_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES,
    "nearest AS (SELECT * FROM reach QUALIFY dist = min(dist) OVER (PARTITION BY id))",
    """SELECT id, min(root) AS root, min(dist) AS dist, count(root) AS tied_roots
    FROM vertices LEFT JOIN nearest USING (id) GROUP BY id""",
)


def landmark_distance_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lower and upper bounds on each requested friendship distance, using stored distances from the roots."""
    roots = read_table(spark, data_dir, "roots")
    path = new_shared_path(spark, "landmarks")
    distances = store_landmark_distances(
        load_friend_network(spark, data_dir), roots, path
    )
    bounds = landmarks.distance_bounds(
        read_table(spark, data_dir, "path_requests"), distances
    )
    return bounds.select("request_id", "landmarks", "lower_bound", "upper_bound")


LANDMARK_DISTANCE_BOUNDS_SQL = sql.build_query(
    *_MULTIGRAPH_ROOT_CTES,
    """SELECT request_id, count(d.root) AS landmarks, max(abs(s.dist - d.dist)) AS lower_bound,
      min(s.dist + d.dist) AS upper_bound
    FROM path_requests LEFT JOIN reach s ON s.id = src LEFT JOIN reach d ON d.root = s.root AND d.id = dst
    GROUP BY request_id""",
)


def requested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, the shortest-path count and one shortest path for each path request."""
    results = routes.requested_paths(
        load_contact_network(spark, data_dir),
        read_table(spark, data_dir, "path_requests"),
    )
    return results.select(
        "request_id", "dist", "paths", format_id_list("route").alias("route")
    )


REQUESTED_PATHS_SQL = sql.build_query(
    *_SIMPLE_ALL_PAIRS_CTES,
    sql.DAG,
    """routes(root, id, route) AS (
      SELECT root, root, [root] FROM starts
      UNION ALL
      SELECT d.root, d.child, list_append(min(r.route), d.child)
      FROM routes r JOIN dag d ON d.root = r.root AND d.parent = r.id GROUP BY d.root, d.child)""",
    """SELECT request_id, dist, paths, array_to_string(route, ' ') AS route
    FROM path_requests LEFT JOIN (SELECT * FROM reach JOIN routes USING (root, id)) ON root = src AND id = dst""",
)


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's closeness, harmonic centrality and eccentricity within its connected component."""
    return centrality.vertex_centralities(
        load_contact_network(spark, data_dir), betweenness=False
    )


CLOSENESS_CENTRALITY_SQL = sql.build_query(
    *_SIMPLE_ALL_PAIRS_CTES,
    """SELECT id, count(*) - 1 AS reached, sum(dist)::BIGINT AS total_distance,
      IF(reached = 0, 0, reached / total_distance) AS closeness,
      coalesce(sum(1 / dist) FILTER (dist > 0), 0) AS harmonic, max(dist) AS eccentricity
    FROM reach GROUP BY id""",
)


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, diameter, radius, center and mean distance of each component of the contact graph."""
    return centrality.component_summary(load_contact_network(spark, data_dir))


COMPONENT_SUMMARY_SQL = sql.build_query(
    *_SIMPLE_ALL_PAIRS_CTES,
    sql.DEGREES,
    """spans AS (
      SELECT id, min(root) AS component, max(dist) AS eccentricity, avg(dist) FILTER (dist > 0) AS mean_distance
      FROM reach GROUP BY id)""",
    """SELECT component, count(*) AS vertices, (sum(degree) // 2)::BIGINT AS edges, max(eccentricity) AS diameter,
      min(eccentricity) AS radius, arg_min(id, (eccentricity, id)) AS center, avg(mean_distance) AS mean_distance
    FROM spans JOIN degrees USING (id) GROUP BY component""",
)


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of shortest-path lengths in the contact graph."""
    return centrality.distance_distribution(load_contact_network(spark, data_dir))


DISTANCE_DISTRIBUTION_SQL = sql.build_query(
    *_SIMPLE_ALL_PAIRS_CTES,
    """SELECT dist, count(*) AS pairs, count(*) FILTER (paths = 1) AS single_path_pairs,
      sum(count(*)) OVER (ORDER BY dist) / sum(count(*)) OVER () AS cumulative_share
    FROM reach WHERE root < id GROUP BY dist""",
)
