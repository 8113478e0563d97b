"""What-if analysis of how distances change when one edge is removed or added, without a full search per scenario."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.cuts import bridges
from tieflow.operators.edges import canonical_edges
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.messages import propagate_min_labels
from tieflow.operators.network import Network
from tieflow.operators.per_component import (
    map_whole_groups,
    search_per_component,
    work_per_task,
)
from tieflow.operators.routes import requested_distances
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import VALUE_LANES, Seeds, batches_per_wave, seed_waves
from tieflow.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    merge_incrementally,
    union_all,
)
from tieflow.plans.joins import RepeatedJoin, skew_join
from tieflow.plans.limits import COMPONENT_EDGES
from tieflow.tasks import what_if

_PAIR_KEYS = ["src", "dst"]

# A failure is keyed by a root (batch and lane) and the only edge through which its shortest paths reach vertex ``top``.
_FAILURE_KEYS = ["batch", "lane", "src", "dst", "top"]


def failure_impact(network: Network) -> DataFrame:
    """Evaluate removing each edge of a simple graph: ``(src, dst, detour, separated_pairs, longer_pairs, extra_hops)``.

    Edges are removed one at a time. ``detour`` is the new distance between the endpoints, or null for a bridge.
    ``separated_pairs`` counts the unordered vertex pairs that become disconnected, ``longer_pairs`` counts those whose
    distance increases, and ``extra_hops`` is the total increase.

    An edge affects a root only if it is the sole last hop to some vertex. Distances are recomputed only for vertices
    whose shortest paths all use that edge, starting from their unaffected neighbours.
    """
    bridge_edges = checkpoint(
        bridges(network).selectExpr(*_PAIR_KEYS, "betweenness AS separated_pairs")
    )
    annotated_network = network.with_edge_columns(
        network.links.join(bridge_edges.hinted(), _PAIR_KEYS, "left").fillna(
            0, "separated_pairs"
        )
    )
    impacts = search_per_component(
        annotated_network,
        network.components.df.selectExpr("id AS root"),
        schema="src BIGINT, dst BIGINT, detour BIGINT, longer BIGINT, extra BIGINT",
        in_task=what_if.failures,
        by_joins=lambda subgraph, roots: merge_incrementally(
            (
                _simulate_failures(subgraph, seeds)
                for seeds in seed_waves(subgraph, roots)
            ),
            _sum_by_pair,
        ).df,
    )
    return annotated_network.links.join(
        _sum_by_pair(impacts), _PAIR_KEYS, "left"
    ).selectExpr(
        *_PAIR_KEYS,
        "int(detour) AS detour",
        "separated_pairs",
        "coalesce(longer DIV 2, 0) AS longer_pairs",
        "coalesce(extra DIV 2, 0) AS extra_hops",
    )


def shortcut_gains(network: Network, requested_pairs: DataFrame) -> DataFrame:
    """Evaluate adding each requested edge independently: ``(src, dst, dist, closer_pairs, saved_hops, betweenness)``.

    Requests are deduplicated and filtered to connected pairs with a ``dist`` of at least 2. ``closer_pairs`` counts the
    unordered pairs whose distance decreases, ``saved_hops`` is the total decrease, and ``betweenness`` is the new
    edge's score.

    A shortest path through the new edge runs from a vertex closer to one endpoint to a vertex closer to the other, so
    path lengths and counts can be derived from the searches rooted at the two endpoints.
    """
    pairs = checkpoint(
        canonical_edges(requested_pairs).select(*_PAIR_KEYS).distinct()
    ).df
    pairs_with_component = skew_join(
        pairs, network.components.select("id AS src", "component"), ["src"]
    )
    candidates = checkpoint(
        requested_distances(network, pairs_with_component).where("dist > 1")
    )
    edges = network.with_link_component(network.links)
    component_stats = checkpoint(
        edges.groupBy("component", "component_size")
        .agg(F.expr("count(1) AS edges"))
        .join(
            candidates.df.groupBy("component").agg(F.expr("count(1) AS candidates")),
            "component",
        )
        .withColumn("fits", F.col("edges") <= COMPONENT_EDGES.of(network.spark))
        .withColumn(
            "work", F.expr("component_size * (edges + candidates * component_size / 4)")
        ),
        work="coalesce(sum(IF(fits, work, 0)), 0)",
        too_large="count_if(NOT fits)",
    )
    gains = _shortcuts_in_tasks(network, candidates.df, component_stats)
    if component_stats.totals["too_large"]:
        large_components = component_stats.where("NOT fits").select("component")
        large_network = Network(
            skew_join(edges, large_components, ["component"]).select(
                *network.links.columns
            )
        )
        gains = gains.unionByName(
            _shortcuts_by_joins(
                large_network, skew_join(candidates.df, large_components, ["component"])
            )
        )
    return candidates.df.drop("component").join(_sum_by_pair(gains), _PAIR_KEYS)


def _sum_by_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in _PAIR_KEYS)
    )


def _simulate_failures(network: Network, seeds: Seeds) -> DataFrame:
    """Simulate every edge failure for one wave of roots using joins: ``(src, dst, detour, longer, extra)``."""
    search = LevelSearch(network, seeds, SearchDetail.PATHS)
    vertex_keys = [*_FAILURE_KEYS, "id"]
    affected = _find_affected_vertices(search)
    incoming_arcs = skew_join(
        network.arcs.select("id", "nbr"), affected.select(*vertex_keys), ["id"]
    )
    incoming_arcs = incoming_arcs.where(
        "least(id, nbr) <> src OR greatest(id, nbr) <> dst"
    )
    incoming_arcs = search.look_up(
        incoming_arcs.selectExpr(*_FAILURE_KEYS, "nbr AS id", "id AS nbr")
    )
    incoming_arcs = checkpoint(
        skew_join(
            incoming_arcs,
            affected.select(*vertex_keys, "true AS is_lost"),
            vertex_keys,
            "left",
        )
    ).df

    boundary_by_vertex = incoming_arcs.where("is_lost IS NULL").groupBy(
        *_FAILURE_KEYS, F.expr("nbr AS id")
    )
    internal_arcs = incoming_arcs.where("is_lost").select(*vertex_keys, "nbr")
    new_distances = propagate_min_labels(
        internal_arcs,
        boundary_by_vertex.agg(F.expr("min(dist) + 1L AS label")),
        vertex_keys,
        rise=1,
    )
    detour_expr = "IF(dist = 1 AND id = dst, label, 0) AS detour"
    return new_distances.join(affected.hinted(), vertex_keys).selectExpr(
        *_PAIR_KEYS, detour_expr, "1L AS longer", "label - dist AS extra"
    )


def _find_affected_vertices(search: LevelSearch) -> Checkpoint:
    """Find the vertices that lose all shortest paths per failure: ``top`` and those whose parents are all affected."""
    dag = checkpoint(search.dag().withColumnRenamed("parent", "id")).df
    parent_counts = checkpoint(
        dag.groupBy("batch", "lane", "child").agg(F.expr("count(1) AS parents"))
    )
    arcs = checkpoint(skew_join(dag, parent_counts, ["batch", "lane", "child"])).df
    single_parent_arcs = arcs.where("parents = 1").join(
        search.network.links.where("separated_pairs = 0"), _PAIR_KEYS, "left_semi"
    )
    levels = [
        checkpoint(
            single_parent_arcs.selectExpr(
                *_FAILURE_KEYS[:-1], "child AS top", "child AS id", "dist"
            )
        )
    ]
    with RepeatedJoin(arcs.drop(*_PAIR_KEYS), ["batch", "lane", "id"]) as arc_join:
        while levels[-1].rows:
            children = arc_join.join(levels[-1].select(*_FAILURE_KEYS, "id")).groupBy(
                *_FAILURE_KEYS, "child", "dist", "parents"
            )
            affected_children = children.count().where("count = parents")
            levels.append(
                checkpoint(
                    affected_children.selectExpr(*_FAILURE_KEYS, "child AS id", "dist")
                )
            )
    return checkpoint(union_all(level.compacted() for level in levels))


def _shortcuts_in_tasks(
    network: Network, candidates: DataFrame, component_stats: Checkpoint
) -> DataFrame:
    """Evaluate shortcuts within tasks, partitioning each component into a square grid of candidate-by-vertex tiles."""
    task_work = work_per_task(network.spark, component_stats.totals["work"])
    edges = network.with_link_component(network.links).selectExpr(
        "component", *_PAIR_KEYS, "true AS is_edge"
    )
    split_counts = component_stats.where("fits").select(
        "component", f"ceil(sqrt(work / {task_work})) AS shares"
    )
    split_ids_expr = "sequence(0L, shares - 1)"
    tiles = (
        skew_join(
            edges.union(candidates.selectExpr("component", *_PAIR_KEYS, "false")),
            split_counts,
            ["component"],
        )
        .withColumn(
            "slice",
            F.expr(
                f"explode(IF(is_edge, {split_ids_expr}, array(pmod(xxhash64(src, dst), shares))))"
            ),
        )
        .withColumn("share", F.expr(f"explode({split_ids_expr})"))
    )
    schema = "src BIGINT, dst BIGINT, closer_pairs BIGINT, saved_hops BIGINT, betweenness DOUBLE"
    num_tasks = math.ceil(component_stats.totals["work"] / task_work)
    return map_whole_groups(
        tiles, ["component", "slice", "share"], num_tasks, what_if.shortcuts, schema
    )


def _shortcuts_by_joins(network: Network, candidates: DataFrame) -> DataFrame:
    """Evaluate shortcuts using joins, about one wave of endpoints at a time, as each candidate needs a row per vertex."""
    pairs = checkpoint(candidates.select(*_PAIR_KEYS))
    num_waves = math.ceil(
        2 * pairs.rows / (VALUE_LANES * batches_per_wave(network, VALUE_LANES))
    )
    chunks = (
        pairs.df.where(f"pmod(xxhash64(src, dst), {num_waves}) = {wave}")
        for wave in range(num_waves)
    )
    return merge_incrementally(
        (_evaluate_shortcut_wave(network, chunk) for chunk in chunks), _sum_by_pair
    ).df


def _evaluate_shortcut_wave(network: Network, candidates: DataFrame) -> DataFrame:
    """Split vertices by each candidate's closer endpoint, then compare old and new paths in waves of ``src``-side roots."""

    def compute_shortest_paths(seeds: Seeds) -> DataFrame:
        return seeds.with_root(
            LevelSearch(network, seeds, SearchDetail.PATHS).pairs()
        ).select("root", "id", "dist", "paths")

    endpoints = checkpoint(
        candidates.selectExpr(*_PAIR_KEYS, "explode(array(src, dst)) AS root")
    )
    endpoint_paths = (
        checkpoint(skew_join(compute_shortest_paths(seeds), endpoints, ["root"])).df
        for seeds in seed_waves(network, endpoints.df)
    )
    sides = checkpoint(
        union_all(endpoint_paths)
        .groupBy(*_PAIR_KEYS, "id")
        .agg(
            F.expr("sum(IF(root = src, -dist, dist)) AS lead"),
            F.expr("min(dist) AS hops"),
            F.expr("min_by(paths, dist) AS ways"),
        )
    )
    src_side = sides.where("lead > 0").select(
        *_PAIR_KEYS, "id AS root", "hops AS near_hops", "ways AS near_ways"
    )
    dst_side = sides.where("lead < 0")

    def compute_gains(seeds: Seeds) -> DataFrame:
        cross_pairs = skew_join(
            checkpoint(compute_shortest_paths(seeds)).df, src_side, ["root"]
        ).join(dst_side.hinted(), [*_PAIR_KEYS, "id"])
        savings = cross_pairs.selectExpr(
            "*", "dist - near_hops - 1 - hops AS saved", "near_ways * ways AS new_paths"
        )
        return savings.where("saved >= 0").selectExpr(
            *_PAIR_KEYS,
            "IF(saved > 0, 1L, 0L) AS closer_pairs",
            "bigint(saved) AS saved_hops",
            "IF(saved > 0, 1D, 1 / (1 + paths / new_paths)) AS betweenness",
        )

    return merge_incrementally(
        map(compute_gains, seed_waves(network, src_side.df)), _sum_by_pair
    ).df
