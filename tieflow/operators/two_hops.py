"""Metrics over pairs of vertices with a common neighbour.

A hub of degree ``d`` is the common neighbour of ``d^2 / 2`` pairs, so those pairs are enumerated only when they are the
output. Otherwise, vertices adjacent to the same set of hubs are grouped as *twins* and their classes are paired instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import to_bidirectional_arcs
from tieflow.operators.network import Network
from tieflow.operators.triangles import triangle_corners
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.limits import HUB_DEGREE
from tieflow.plans.ordering import top_n_per_group, with_rank
from tieflow.plans.pairs import generate_pairs_within_groups

# Caps the size of each vertex's hub array. Any remaining large neighbourhoods fall back to full, paged pair generation.
_MAX_HUBS = 4_096


class _HubTwins(NamedTuple):
    members: Checkpoint  # (*scope, id, hubs) for every vertex adjacent to a hub
    classes: Checkpoint  # (*scope, hubs, id, size), where id is the smallest member
    overlaps: DataFrame  # (*scope, src, dst, shared) for classes src <= dst with hubs in common


def open_pairs(network: Network) -> DataFrame:
    """Return the pairs exactly two hops apart: ``(src, dst, common_neighbors, resource_allocation)``.

    The resource allocation index sums ``1 / degree`` over the common neighbours (Zhou, Lü and Zhang, 2009).
    """
    network.require_plain()
    arcs = skew_join(network.arcs.select("id", "nbr"), network.degrees, ["id"])
    return (
        generate_pairs_within_groups(arcs, ["id", "degree"], "nbr")
        .groupBy("src", "dst")
        .agg(
            F.expr("count(1) AS common_neighbors"),
            F.expr("sum(1 / degree) AS resource_allocation"),
        )
        .join(network.edges.hinted(), ["src", "dst"], "left_anti")
    )


def suggest_contacts(network: Network, count: int) -> DataFrame:
    """Return each vertex's top ``count`` non-neighbours by common neighbour count, breaking ties by smaller id.

    The columns are ``(id, rank_no, suggested_id, common_neighbors)``.
    """
    network.require_plain()
    wedges, twins = _split_wedges(network.arcs.selectExpr("nbr AS mid", "id"), [])
    candidates = to_bidirectional_arcs(wedges).selectExpr(
        "id AS src", "nbr AS dst", "1L AS wedges"
    )
    if twins is not None:
        candidates = candidates.union(
            _top_candidates_via_hubs(network, twins, count).selectExpr(
                "src", "dst", "0L"
            )
        )
    wedge_counts = candidates.groupBy("src", "dst").agg(F.expr("sum(wedges) AS wedges"))
    non_neighbours = (
        _with_shared_hubs(wedge_counts, twins, [])
        .selectExpr(
            "src AS id", "dst AS suggested_id", "wedges + shared AS common_neighbors"
        )
        .where("id <> suggested_id")
        .withColumns(
            {
                "src": F.least("id", "suggested_id"),
                "dst": F.greatest("id", "suggested_id"),
            }
        )
        .join(network.edges.hinted(), ["src", "dst"], "left_anti")
    )
    ranked = top_n_per_group(
        non_neighbours, ["id"], [F.desc("common_neighbors"), "suggested_id"], count
    )
    return ranked.select("id", "rank_no", "suggested_id", "common_neighbors")


def ego_betweenness(network: Network) -> DataFrame:
    """Compute each vertex's betweenness within its ego network: ``(id, open_pairs, ego_betweenness)``.

    A non-adjacent pair of neighbours adds ``1 / (1 + c)`` if ``c`` other neighbours also connect it. The open pair count
    is derived from the degree and triangle count, so only pairs with an alternative path need to be enumerated.
    """
    ego_edges = checkpoint(triangle_corners(network)).df
    wedges, twins = _split_wedges(
        to_bidirectional_arcs(ego_edges).withColumnRenamed("nbr", "mid"), ["ego"]
    )
    pair_counts = (
        wedges.selectExpr("ego", "src", "dst", "1L AS wedges", "0L AS closed")
        .union(ego_edges.selectExpr("ego", "src", "dst", "0L", "1L"))
        .groupBy("ego", "src", "dst")
        .agg(F.expr("sum(wedges) AS wedges"), F.expr("sum(closed) AS closed"))
    )
    # Twin classes apply a hub-only deduction to every pair. For enumerated pairs, replace it with the exact deduction.
    correction_expr = "(1 - closed) * (wedges + shared) / (wedges + shared + 1) - shared / (shared + 1) AS lost"
    terms = [
        network.degrees.df.selectExpr(
            "id AS ego", "degree * (degree - 1) DIV 2 AS pairs", "0D AS lost"
        ),
        _with_shared_hubs(pair_counts, twins, ["ego"]).selectExpr(
            "ego", "-closed AS pairs", correction_expr
        ),
    ]
    if twins is not None:
        overlaps_with_sizes = join_endpoints(
            twins.overlaps,
            twins.classes.select("ego", "id", "double(size) AS size"),
            also_on=["ego"],
        )
        num_pairs_expr = (
            "IF(src = dst, src_size * (src_size - 1) / 2, src_size * dst_size)"
        )
        terms.append(
            overlaps_with_sizes.selectExpr(
                "ego",
                "0L AS pairs",
                f"{num_pairs_expr} * shared / (shared + 1) AS lost",
            )
        )
    return (
        union_all(terms)
        .groupBy(F.expr("ego AS id"))
        .agg(F.expr("sum(pairs) AS open_pairs"), F.expr("sum(lost) AS lost"))
        .selectExpr(
            "id",
            "open_pairs",
            "IF(open_pairs = 0, 0D, open_pairs - greatest(lost, 0D)) AS ego_betweenness",
        )
    )


def _split_wedges(
    arcs: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, _HubTwins | None]:
    """Split ``(*scope, mid, id)`` rows into id pairs sharing a non-hub ``mid`` and, if hubs exist, hub twin classes."""
    centre_keys = [*scope, "mid"]
    hub_candidates = (
        arcs.groupBy(*centre_keys)
        .count()
        .where(F.col("count") > HUB_DEGREE.of(arcs.sparkSession))
    )
    hubs = checkpoint(
        hub_candidates.orderBy(F.desc("count")).limit(_MAX_HUBS).select(*centre_keys)
    )
    wedges = generate_pairs_within_groups(
        arcs.join(hubs.hinted(), centre_keys, "left_anti"), centre_keys, "id"
    ).drop("mid")
    if not hubs.rows:
        return wedges, None

    hub_arcs = arcs.join(hubs.hinted(), centre_keys, "left_semi")
    members = checkpoint(
        hub_arcs.groupBy(*scope, "id").agg(
            F.expr("sort_array(collect_list(mid)) AS hubs")
        )
    )
    classes = checkpoint(
        members.df.groupBy(*scope, "hubs").agg(
            F.expr("min(id) AS id"), F.expr("count(1) AS size")
        )
    )
    overlaps = (
        generate_pairs_within_groups(
            classes.df.selectExpr(*scope, "explode(hubs) AS mid", "id"),
            centre_keys,
            "id",
        )
        .groupBy(*scope, "src", "dst")
        .agg(F.expr("count(1) AS shared"))
        .union(classes.df.selectExpr(*scope, "id", "id", "size(hubs)"))
    )
    return wedges, _HubTwins(members, classes, overlaps)


def _with_shared_hubs(
    pairs: DataFrame, twins: _HubTwins | None, scope: Sequence[str]
) -> DataFrame:
    if twins is None:
        return pairs.withColumn("shared", F.lit(0))
    shared_hub_count = F.expr(
        "coalesce(array_size(array_intersect(src_hubs, dst_hubs)), 0)"
    )
    return join_endpoints(
        checkpoint(pairs).df, twins.members, "left", also_on=scope
    ).withColumn("shared", shared_hub_count)


def _top_candidates_via_hubs(
    network: Network, twins: _HubTwins, count: int
) -> DataFrame:
    """Shortlist for each vertex ``src`` the vertices ``dst`` that share most hubs with it, then have the smallest ids.

    The list is long enough to hold ``count`` strangers even if the vertex and all of its neighbours are on it.
    """
    members_with_class = skew_join(
        twins.members.df, twins.classes.select("hubs", "id AS class"), ["hubs"]
    )
    candidate_limits = members_with_class.join(
        network.degrees.hinted(), "id"
    ).selectExpr("id", "class", f"degree + {count + 1} AS depth")
    members = checkpoint(
        with_rank(checkpoint(candidate_limits), ["class"], ["id"], "place")
    )
    by_class = members.df.groupBy(F.expr("class AS id"))
    classes = checkpoint(
        by_class.agg(F.expr("count(1) AS size"), F.expr("max(depth) AS depth"))
    )

    reversed_overlaps = twins.overlaps.where("src <> dst").select(
        "dst", "src", "shared"
    )
    class_pairs = join_endpoints(twins.overlaps.union(reversed_overlaps), classes)
    member_ranks = _places(
        class_pairs.selectExpr(
            "src", "dst AS class", "shared", "least(src_depth, dst_size) AS depth"
        )
    )
    matched_members = skew_join(
        member_ranks, members.select("class", "place", "id AS dst"), ["class", "place"]
    )
    candidates = checkpoint(matched_members.selectExpr("src AS class", "shared", "dst"))
    ranked = with_rank(candidates, ["class"], [F.desc("shared"), "dst"], "place")

    required_ranks = _places(members.df.selectExpr("id AS src", "class", "depth"))
    return skew_join(required_ranks, checkpoint(ranked), ["class", "place"]).select(
        "src", "dst"
    )


def _places(rows: DataFrame, chunk_size: int = 65_536) -> DataFrame:
    """Explode each row into ``place`` values 1 to ``depth``, in chunks so that arrays stay bounded for large hubs."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, depth, {chunk_size}L)) AS first_place"
    )
    chunk_end_expr = f"least(first_place + {chunk_size - 1}, depth)"
    return chunks.selectExpr(
        *rows.columns, f"explode(sequence(first_place, {chunk_end_expr})) AS place"
    )
