"""Total flow per link from many roots, computed with joins one wave of roots at a time."""

import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.cheapest_search import weighted_edge_flows
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.roots import Roots
from tieflow.operators.search_state import SearchDetail, Search
from tieflow.operators.seeds import Weights, seed_waves
from tieflow.operators.shortcuts import search_waves
from tieflow.plans.checkpoints import Checkpoint, checkpoint, merge_incrementally

_LINK_KEYS = ("src", "dst")


def flows_by_joins(
    network: Network,
    roots: Roots,
    max_hops: int | None = None,
    weights: Weights | None = None,
) -> Checkpoint:
    """Sum ``(src, dst, flow)`` over the roots. Each wave is merged into the total before the next one starts.

    A root sends one unit to each vertex, scaled by ``weights`` if given. With ``max_hops``, ``roots`` must be a table
    whose ``work`` column is an upper bound on the number of edges each search visits.
    """
    if network.is_weighted or network.is_directed:
        return merge_incrementally(
            (
                weighted_edge_flows(network, seeds, weights)
                for seeds in seed_waves(network, roots)
            ),
            sum_flows,
        )
    if max_hops is None and weights is None:
        return _sum_wave_flows(search_waves(network, roots, SearchDetail.FLOWS))
    avg_work = (
        math.inf if max_hops is None else roots.selectExpr("avg(work)").first()[0]
    )
    waves = seed_waves(network, roots, reach=avg_work)
    return _sum_wave_flows(
        LevelSearch(network, seeds, SearchDetail.FLOWS, max_hops, weights=weights)
        for seeds in waves
    )


def flows_with_copies(network: Network, roots: Roots) -> Checkpoint:
    """Sum ``(src, dst, copies, flow)`` over the roots of an undirected, unweighted network."""
    return _sum_wave_flows(
        search_waves(network, roots, SearchDetail.FLOWS), (*_LINK_KEYS, "copies")
    )


def sum_flows(flows: DataFrame, link: Sequence[str] = _LINK_KEYS) -> DataFrame:
    """Sum ``flow``, grouped by the ``link`` key columns."""
    return flows.groupBy(*link).agg(F.expr("sum(flow) AS flow"))


def _sum_wave_flows(
    waves: Iterable[Search], link: Sequence[str] = _LINK_KEYS
) -> Checkpoint:
    """Sum flows across waves. A single batch already has one row per link, so it needs no shuffle."""
    total = None
    for search in waves:
        flows = search.flows().selectExpr(*link, "forth + back AS flow")
        is_single_batch = (
            total is None and search.seeds.table.rows <= search.seeds.width
        )
        total = (
            checkpoint(flows)
            if is_single_batch
            else merge_incrementally([flows], partial(sum_flows, link=link), total)
        )
        del search, flows
    return total
