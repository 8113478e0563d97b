"""Shortest paths between requested vertex pairs: distances, routes and edge load."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import canonical_edges, valid_edges
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.per_component import JoinSearch, search_per_component
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import BIT_LANES, VALUE_LANES, Seeds, seed_waves
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, skew_join, join_endpoints
from tieflow.tasks import searches

_REQUEST_KEYS = ("root", "target", "batch", "lane")


def requested_distances(network: Network, requests: DataFrame) -> DataFrame:
    """Add the hop distance ``dist`` to each ``(src, dst)`` request; it is null if no path exists."""
    results = search_per_component(
        network,
        _connected_pairs(network, requests).df,
        schema="root BIGINT, id BIGINT, dist INT",
        in_task=searches.distances,
        by_joins=_make_wave_search(SearchDetail.DISTANCES, _lookup_distances),
    )
    distances = checkpoint(results.selectExpr("id AS src", "root AS dst", "dist"))
    return skew_join(requests, distances, ["src", "dst"], "left")


def requested_paths(network: Network, requests: DataFrame) -> DataFrame:
    """Add ``dist``, ``paths`` and ``route`` to each ``(src, dst)`` request; all are null if no path exists.

    ``route`` holds the vertex ids of the lexicographically smallest shortest path, including both endpoints.
    """
    results = search_per_component(
        network,
        _connected_pairs(network, requests).df,
        schema="root BIGINT, id BIGINT, paths DOUBLE, route ARRAY<BIGINT>",
        in_task=searches.routes,
        by_joins=_make_wave_search(SearchDetail.PATHS, _trace_routes),
    )
    routes = checkpoint(
        results.selectExpr(
            "id AS src", "root AS dst", "size(route) - 1 AS dist", "paths", "route"
        )
    )
    return skew_join(requests, routes, ["src", "dst"], "left")


def requested_edge_load(network: Network, requests: DataFrame) -> DataFrame:
    """Compute the load that the requests put on each edge: ``(src, dst, requests, traffic)``.

    Each request sends one unit, split evenly over its shortest paths. The ``requests`` column counts the requests with
    a shortest path through the edge. Edges with no traffic are omitted.
    """
    pairs = _connected_pairs(network, canonical_edges(requests).where("src <> dst"))
    flows = search_per_component(
        network,
        pairs.df,
        schema="root BIGINT, target BIGINT, src BIGINT, dst BIGINT, flow DOUBLE",
        in_task=searches.pair_flows,
        by_joins=_make_wave_search(SearchDetail.PATHS, _compute_pair_flows),
    )
    return (
        flows.join(pairs.hinted(), ["root", "target"])
        .groupBy("src", "dst")
        .agg(
            F.expr("sum(times) AS requests"),
            F.expr("sum(times * least(flow, 1D)) AS traffic"),
        )
    )


def _connected_pairs(network: Network, requests: DataFrame) -> Checkpoint:
    """Count the requests for each connected pair: ``(root, target, times)``. ``dst`` becomes the search root."""
    network.require_plain()
    request_counts = (
        valid_edges(requests).groupBy("src", "dst").agg(F.expr("count(1) AS times"))
    )
    joined = join_endpoints(
        request_counts, network.components.select("id", "component")
    )
    return checkpoint(
        joined.where("src_component = dst_component").selectExpr(
            "dst AS root", "src AS target", "times"
        )
    )


def _make_wave_search(
    detail: SearchDetail, result_fn: Callable[[LevelSearch, Checkpoint], DataFrame]
) -> JoinSearch:
    """Build a search that runs one wave at a time, stops at the targets and keeps only the output of ``result_fn``."""

    def search_wave(network: Network, pairs: DataFrame, seeds: Seeds) -> DataFrame:
        requests = checkpoint(
            skew_join(pairs, seeds.table, ["root"]).selectExpr(
                *_REQUEST_KEYS, "target AS id"
            )
        )
        return checkpoint(
            result_fn(
                LevelSearch(network, seeds, detail, targets=requests.df), requests
            )
        ).compacted()

    def search_by_joins(network: Network, pairs: DataFrame) -> DataFrame:
        pairs, width = checkpoint(pairs).df, (
            BIT_LANES if detail == SearchDetail.DISTANCES else VALUE_LANES
        )
        return union_all(
            search_wave(network, pairs, seeds)
            for seeds in seed_waves(network, pairs, width)
        )

    return search_by_joins


def _lookup_distances(search: LevelSearch, asked: Checkpoint) -> DataFrame:
    return search.pairs().join(asked.hinted(), ["batch", "lane", "id"])


def _trace_routes(search: LevelSearch, asked: Checkpoint) -> DataFrame:
    """Walk from each target to its root, always to the smallest id that is nearer."""
    frontiers = [checkpoint(search.look_up(asked.df))]
    with search.network.adjacency() as adjacency:
        while frontiers[-1].rows:
            predecessors = _step_to_predecessors(
                search, adjacency, frontiers[-1]
            ).groupBy(*_REQUEST_KEYS, "dist")
            frontiers.append(
                checkpoint(
                    predecessors.agg(F.expr("min(id) AS id"), F.expr("0D AS paths"))
                )
            )
    route = F.expr("sort_array(collect_list(struct(dist, id)), false).id AS route")
    by_request = union_all(frontier.compacted() for frontier in frontiers).groupBy(
        "root", "target"
    )
    return by_request.agg(F.expr("max(paths) AS paths"), route).withColumnRenamed(
        "target", "id"
    )


def _compute_pair_flows(search: LevelSearch, asked: Checkpoint) -> DataFrame:
    """Compute edge flows by backtracking from each target to its root, visiting only shortest-path vertices."""
    frontier = checkpoint(
        search.look_up(asked.df).withColumn("pull", F.expr("1 / paths"))
    )
    flows = []
    with search.network.adjacency() as adjacency:
        while frontier.rows:
            predecessors = checkpoint(
                _step_to_predecessors(search, adjacency, frontier)
            ).df
            flows.append(
                predecessors.selectExpr(
                    "root",
                    "target",
                    "id AS src",
                    "farther AS dst",
                    "paths * pull AS flow",
                )
            )
            next_level = predecessors.where("dist > 0").groupBy(
                *_REQUEST_KEYS, "id", "dist"
            )
            frontier = checkpoint(next_level.agg(F.expr("sum(pull * copies) AS pull")))
    return canonical_edges(union_all(flows))


def _step_to_predecessors(
    search: LevelSearch, adjacency: RepeatedJoin, frontier: Checkpoint
) -> DataFrame:
    """Expand the frontier to all neighbours closer to the root. ``farther`` holds the original frontier vertex."""
    neighbours = (
        adjacency.join(frontier)
        .drop("paths")
        .withColumnsRenamed({"id": "farther", "nbr": "id", "dist": "before"})
    )
    return search.look_up(neighbours).where("dist < before")
