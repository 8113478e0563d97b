"""Distances, path counts, credits and shortest-path DAGs, per root.

Functions that take ``roots`` use a join-based search and suit a few roots in a graph of any size and depth; passing a
``shortcut`` only skips detecting that the graph is deep. ``all_pairs`` searches from every vertex and processes each
component separately. Disconnected pairs are omitted.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.cheapest_search import shortest_path_costs
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.per_component import search_per_component
from tieflow.operators.roots import Roots
from tieflow.operators.search_state import SearchDetail, Search
from tieflow.operators.seeds import BIT_LANES, Seeds, seed_waves
from tieflow.operators.shortcuts import Shortcut, search_waves
from tieflow.plans.checkpoints import merge_incrementally, union_all
from tieflow.tasks import searches


def hop_distances(
    network: Network, roots: Roots, shortcut: Shortcut | None = None
) -> DataFrame:
    """Compute the hop distance from each root to every reachable vertex, including itself: ``(root, id, dist)``."""
    return _union_wave_pairs(
        search_waves(network, roots, SearchDetail.DISTANCES, shortcut)
    ).select("root", "id", "dist")


def search_steps(network: Network, roots: Roots) -> DataFrame:
    """Return per-level work statistics for a distance search, with the columns of ``LevelSearch.steps``."""
    waves = seed_waves(network, roots, BIT_LANES)
    steps = union_all(
        LevelSearch(network, seeds, SearchDetail.DISTANCES).steps() for seeds in waves
    )
    return steps.groupBy("dist").agg(
        *(F.sum(name).alias(name) for name in steps.columns[1:])
    )


def shortest_path_counts(
    network: Network, roots: Roots, shortcut: Shortcut | None = None
) -> DataFrame:
    """Count the shortest paths from each root: ``(root, id, dist, paths)``. Raises if a count overflows a double."""
    return _union_wave_pairs(
        search_waves(network, roots, SearchDetail.PATHS, shortcut)
    ).select("root", "id", "dist", "paths")


def path_count_magnitudes(network: Network, roots: Roots) -> DataFrame:
    """Count shortest paths without overflow as ``mantissa * 2 ** exponent``: ``(root, id, dist, mantissa, exponent)``."""
    return _union_wave_pairs(
        search_waves(network, roots, SearchDetail.MAGNITUDES)
    ).select("root", "id", "dist", "mantissa", "exponent")


def vertex_credits(
    network: Network, roots: Roots, shortcut: Shortcut | None = None
) -> DataFrame:
    """Compute the traffic that ends at or passes through each vertex: ``(root, id, dist, paths, credit)``.

    Each root sends one unit to every reachable vertex, including itself, split evenly over the shortest paths. Credits
    are correct for any path count; ``paths`` is infinite where it overflows a double. Overflow raises an error only if
    ``Shortcut.CHAINS`` is explicitly requested.
    """
    waves = search_waves(network, roots, SearchDetail.CREDITS, shortcut)
    return _union_wave_pairs(waves).select("root", "id", "dist", "paths", "credit")


def shortest_path_dag(network: Network, roots: Roots) -> DataFrame:
    """Build each root's shortest-path DAG, directed away from the root: ``(root, parent, child, dist, copies)``."""
    return _union_wave_dags(
        search_waves(network, roots, SearchDetail.DISTANCES)
    ).select("root", "parent", "child", "dist", "copies")


def dag_fanout(network: Network, roots: Roots) -> DataFrame:
    """Compute each vertex's out-degree in each root's shortest-path DAG: ``(root, id, children, is_leaf)``."""
    waves = list(search_waves(network, roots, SearchDetail.DISTANCES))
    out_edges = _union_wave_dags(waves).selectExpr("root", "parent AS id", "copies")
    return (
        out_edges.unionByName(
            _union_wave_pairs(waves).selectExpr("root", "id", "0L AS copies")
        )
        .groupBy("root", "id")
        .agg(F.expr("sum(copies) AS children"), F.expr("sum(copies) = 0 AS is_leaf"))
    )


def edge_credits(
    network: Network, roots: Roots, shortcut: Shortcut | None = None
) -> DataFrame:
    """Compute each root's flow on one copy of every edge in its DAG: ``(root, parent, child, copies, flow)``."""
    waves = search_waves(network, roots, SearchDetail.CREDITS, shortcut)
    return _union_wave_dags(waves).select("root", "parent", "child", "copies", "flow")


def weighted_distances(network: Network, roots: Roots) -> DataFrame:
    """Compute minimum path costs from each root, breaking ties by fewest hops: ``(root, id, total_cost, hops)``."""
    return union_all(
        shortest_path_costs(network, seeds) for seeds in seed_waves(network, roots)
    )


def all_pairs(network: Network, credits: bool = False) -> DataFrame:
    """Return ``(root, id, dist, paths)``, and optionally ``credit``, for every ordered pair of connected vertices."""
    network.require_plain()
    detail = SearchDetail.CREDITS if credits else SearchDetail.PATHS
    return search_per_component(
        network,
        network.components.df.selectExpr("id AS root"),
        schema=_pair_schema(credits),
        in_task=partial(searches.pairs, credits=credits),
        by_joins=lambda subgraph, roots: _union_wave_pairs(
            LevelSearch(subgraph, seeds, detail)
            for seeds in seed_waves(subgraph, roots)
        ),
    )


def aggregate_all_pairs(
    network: Network,
    by: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
    credits: bool = False,
) -> DataFrame:
    """Group ``all_pairs`` by ``id`` or ``dist``, and compute the sums and maxima of named SQL expressions.

    The pairs are never materialized: in large components, each wave of roots is merged into the running totals before
    the next one starts.
    """
    network.require_plain()
    maxima, detail = maxima or {}, (
        SearchDetail.CREDITS if credits else SearchDetail.PATHS
    )

    def project(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            by, *(f"{expr} AS {name}" for name, expr in {**sums, **maxima}.items())
        )

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = (
            (F.sum if name in sums else F.max)(name).alias(name)
            for name in (*sums, *maxima)
        )
        return df.groupBy(by).agg(*agg_exprs)

    def search_by_joins(subgraph: Network, roots: DataFrame) -> DataFrame:
        def search_wave(seeds: Seeds) -> DataFrame:
            return project(LevelSearch(subgraph, seeds, detail).pairs())

        return merge_incrementally(
            map(search_wave, seed_waves(subgraph, roots)), aggregate
        ).df

    roots = network.components.df.selectExpr("id AS root")
    in_task = partial(searches.pairs, credits=credits)
    return aggregate(
        search_per_component(
            network,
            roots,
            _pair_schema(credits),
            in_task,
            search_by_joins,
            then=project,
        )
    )


def _pair_schema(credits: bool) -> str:
    return "root BIGINT, id BIGINT, dist INT, paths DOUBLE" + (
        ", credit DOUBLE" if credits else ""
    )


def _union_wave_pairs(waves: Iterable[Search]) -> DataFrame:
    return union_all(wave.seeds.with_root(wave.pairs()) for wave in waves)


def _union_wave_dags(waves: Iterable[Search]) -> DataFrame:
    return union_all(wave.seeds.with_root(wave.dag()) for wave in waves)
