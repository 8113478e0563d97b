"""Minimum s-t edge cuts: the fewest edges whose removal leaves no path of any length between two vertices.

By Menger's theorem, the cut size equals the maximum number of edge-disjoint paths. Augmenting paths are added one at a
time, and each may cancel flow from an earlier one. When none remains, the cut consists of the edges leaving the set of
vertices reachable from the source in the residual graph.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import valid_edges
from tieflow.operators.network import Network
from tieflow.operators.per_component import search_per_component
from tieflow.operators.seeds import batches_per_wave
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, skew_join, join_endpoints
from tieflow.plans.layers import LayeredTable
from tieflow.plans.steps import planned_once
from tieflow.tasks.min_cuts import min_cuts

_PAIR_KEYS = ["root", "target"]
_PAIR_VERTEX_KEYS = [*_PAIR_KEYS, "id"]
_CUT_SCHEMA = "root BIGINT, target BIGINT, near_id BIGINT, far_id BIGINT, cut_size BIGINT, side BIGINT"


def requested_min_cuts(network: Network, requests: DataFrame) -> DataFrame:
    """Return one row per link in the minimum cut between each request's ``src`` and ``dst``.

    The output has the request's columns followed by ``(near_id, far_id, cut_size, src_side)``. Ties are broken in
    favour of the cut that leaves the fewest vertices connected to ``src``. ``src_side`` counts those vertices, and
    ``near_id`` is the endpoint on that side. Each parallel edge counts towards ``cut_size``. Requests with null, equal
    or disconnected endpoints are omitted.
    """
    network.require_plain()
    pairs = checkpoint(
        valid_edges(requests).where("src <> dst").select("src", "dst").distinct()
    ).df
    connected = join_endpoints(
        pairs, network.components.select("id", "component")
    ).where("src_component = dst_component")
    searches = checkpoint(connected.selectExpr("src AS root", "dst AS target")).df
    cuts = checkpoint(
        search_per_component(network, searches, _CUT_SCHEMA, min_cuts, _cuts_by_joins)
    )
    cut_edges = cuts.select(
        "root AS src",
        "target AS dst",
        "near_id",
        "far_id",
        "cut_size",
        "side AS src_side",
    )
    return skew_join(requests, cut_edges, ["src", "dst"]).select(
        *requests.columns, *cut_edges.df.columns[2:]
    )


def _cuts_by_joins(network: Network, searches: DataFrame) -> DataFrame:
    pairs = checkpoint(searches.select(*_PAIR_KEYS))
    num_waves = math.ceil(pairs.rows / batches_per_wave(network, width=1))
    cuts = []
    with planned_once(network.spark), network.adjacency() as adjacency:
        for wave in range(num_waves):
            active_pairs = checkpoint(
                pairs.df.where(f"pmod(xxhash64(root, target), {num_waves}) = {wave}")
            )
            flows = active_pairs.where("false", rows=0).select(
                *_PAIR_KEYS, "root AS id", "root AS nbr", "0L AS flow"
            )
            while active_pairs.rows:
                levels = _explore(adjacency, active_pairs, flows)
                visited = union_all(level.compacted() for level in levels)
                augmentable = checkpoint(
                    visited.where("id = target").select(*_PAIR_KEYS)
                )
                if augmentable.rows < active_pairs.rows:
                    cuts.append(
                        checkpoint(
                            _extract_cut_edges(
                                skew_join(
                                    visited, augmentable, _PAIR_KEYS, "left_anti"
                                ),
                                flows,
                            )
                        ).compacted()
                    )
                if augmentable.rows:
                    flows = checkpoint(
                        _augment_flows(
                            skew_join(flows.df, augmentable, _PAIR_KEYS, "left_semi"),
                            levels,
                        )
                    )
                active_pairs = augmentable
    return union_all(cuts)


def _explore(
    adjacency: RepeatedJoin, pairs: Checkpoint, flows: Checkpoint
) -> list[Checkpoint]:
    """Run BFS on the residual graph from each root to its target. Return levels of ``(root, target, id, parent)``."""
    levels = [pairs.select(*_PAIR_KEYS, "root AS id", "root AS parent")]
    frontier = levels[0]
    visited = LayeredTable(levels[0], _PAIR_VERTEX_KEYS)
    while frontier.rows:
        arcs = adjacency.join(frontier).join(
            flows.hinted(), [*_PAIR_VERTEX_KEYS, "nbr"], "left"
        )
        grouped = arcs.where("copies > coalesce(flow, 0)").groupBy(*_PAIR_KEYS, "nbr")
        candidates = grouped.agg(F.expr("min(id) AS parent")).withColumnRenamed(
            "nbr", "id"
        )
        frontier = visited.write(
            visited.beside(candidates).where("held_parent IS NULL").drop("held_parent")
        )
        levels.append(frontier)
        finished = frontier.where("id = target", min(frontier.rows, pairs.rows)).select(
            *_PAIR_KEYS
        )
        frontier = Checkpoint(
            frontier.df.join(finished.hinted(), _PAIR_KEYS, "left_anti"),
            frontier.rows,
            0,
            {},
        )
    return levels[:-1]


def _augment_flows(flows: DataFrame, levels: list[Checkpoint]) -> DataFrame:
    """Backtrack from each reached target and add one unit of flow along its path. Flows are antisymmetric."""
    hops = [levels[-1].where("false", rows=0)]
    for level in reversed(levels[1:]):
        parents = hops[-1].select(*_PAIR_KEYS, "parent AS id", "true AS is_passed")
        path_edges = level.df.join(parents.hinted(), _PAIR_VERTEX_KEYS, "left").where(
            "is_passed OR id = target"
        )
        hops.append(checkpoint(path_edges.drop("is_passed")))
    unit_flow_expr = "stack(2, parent, id, 1L, id, parent, -1L) AS (id, nbr, flow)"
    deltas = union_all(hop.compacted() for hop in hops).selectExpr(
        *_PAIR_KEYS, unit_flow_expr
    )
    return (
        flows.unionByName(deltas)
        .groupBy(*_PAIR_VERTEX_KEYS, "nbr")
        .agg(F.expr("sum(flow) AS flow"))
        .where("flow <> 0")
    )


def _extract_cut_edges(src_side: DataFrame, flows: Checkpoint) -> DataFrame:
    """Return the links leaving each source side. All are saturated, so only the few arcs with flow are checked."""
    src_side = checkpoint(src_side.select(*_PAIR_VERTEX_KEYS))
    outgoing = flows.df.where("flow > 0").join(
        src_side.hinted(), _PAIR_VERTEX_KEYS, "left_semi"
    )
    cut = checkpoint(
        outgoing.join(
            src_side.select(*_PAIR_KEYS, "id AS nbr").hinted(),
            [*_PAIR_KEYS, "nbr"],
            "left_anti",
        )
    ).df
    sizes = (
        cut.selectExpr(*_PAIR_KEYS, "flow", "0L AS vertices")
        .union(src_side.df.selectExpr(*_PAIR_KEYS, "0L", "1L"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("sum(flow) AS cut_size"), F.expr("sum(vertices) AS side"))
    )
    return cut.join(sizes, _PAIR_KEYS).selectExpr(
        *_PAIR_KEYS, "id AS near_id", "nbr AS far_id", "cut_size", "side"
    )
