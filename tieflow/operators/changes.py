"""Incrementally update stored results from a batch of changes, at a cost that scales with the affected data."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.betweenness import edge_betweenness
from tieflow.operators.components import connected_components
from tieflow.operators.edges import (
    to_bidirectional_arcs,
    canonical_edges,
    derive_vertices,
    valid_edges,
)
from tieflow.operators.network import Network
from tieflow.operators.offers import OFFER_KEYS, LaneOperations, union_rows_for_ids
from tieflow.operators.search_state import STATE_KEYS
from tieflow.operators.seeds import VALUE_LANES, assign_lanes
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, skew_join, join_endpoints
from tieflow.plans.ordering import with_rank
from tieflow.plans.scratch import scratch


def is_tie_event() -> Column:
    """Whether an event is valid: it has both endpoints and a time, and its ``kind`` is exactly ``add`` or ``remove``."""
    is_complete = F.expr(
        "src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND kind IS NOT NULL"
    )
    return is_complete & F.col("kind").isin("add", "remove")


def latest_tie_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each pair, by event time and then id, which determines whether the edge exists.

    The columns are ``(src, dst, event_time, event_id, is_present, events)``; ``events`` is the pair's row count.
    """
    latest = F.expr(
        "max(struct(event_time, event_id, kind = 'add' AS is_present)) AS latest"
    )
    by_pair = canonical_edges(events.where(is_tie_event())).groupBy("src", "dst")
    return by_pair.agg(latest, F.expr("count(1) AS events")).select(
        "src", "dst", "latest.*", "events"
    )


def apply_tie_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` edges that exist after applying the latest event for each pair."""
    edges = canonical_edges(pairs).select("src", "dst").distinct()
    states = edges.join(latest_tie_events(events), ["src", "dst"], "full")
    return states.where("is_present IS NOT FALSE").select("src", "dst")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per ``id``, by ``changed_at`` (nulls first) and ``update_id``, with an ``edits`` count."""
    order_columns = ["changed_at", "update_id"]
    latest = F.max_by(
        F.struct(*updates.drop("id").columns), F.struct(*order_columns)
    ).alias("latest")
    by_vertex = updates.where("id IS NOT NULL").groupBy("id")
    return by_vertex.agg(latest, F.expr("count(DISTINCT update_id) AS edits")).select(
        "id", "latest.*", "edits"
    )


def scores_by_component(network: Network) -> DataFrame:
    """Return each link's component and score in the schema ``rescore`` expects: ``(src, dst, component, betweenness)``."""
    return network.with_link_component(edge_betweenness(network)).select(
        "src", "dst", "component", "betweenness"
    )


def rescore(scores: DataFrame, changes: Checkpoint) -> DataFrame:
    """Recompute scores only for the components affected by the edge ``changes``, given as ``(src, dst, is_present)``."""
    endpoints = checkpoint(
        changes.df.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    members = scores.selectExpr("explode(array(src, dst)) AS id", "component")
    affected = checkpoint(
        skew_join(members, endpoints, ["id"], "left_semi")
        .select("component")
        .distinct()
    )
    retained = skew_join(scores, affected, ["component"], "left_semi").join(
        changes.hinted(), ["src", "dst"], "left_anti"
    )
    added = changes.df.where("is_present")
    return scores_by_component(
        Network.simple(retained.select("src", "dst").union(added.select("src", "dst")))
    )


def merge_components(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``(id, component, edge_rows)`` rows to upsert into ``labels`` after adding the edges in ``pairs``.

    Only the graph between the existing components is searched. ``edge_rows`` counts the rows with the vertex as ``src``.
    """
    endpoints = checkpoint(derive_vertices(pairs).select("id", "out_edges"))
    existing_labels = labels.join(endpoints.hinted(), "id", "left_semi")
    affected = checkpoint(
        endpoints.df.join(existing_labels, "id", "left").selectExpr(
            "id",
            "coalesce(component, id) AS component",
            "coalesce(edge_rows, 0) + out_edges AS edge_rows",
        )
    )
    joined = join_endpoints(
        valid_edges(pairs), affected.select("id", "component")
    ).where("src_component <> dst_component")
    cross_edges = checkpoint(
        joined.selectExpr("src_component AS src", "dst_component AS dst").distinct()
    )
    mapping = (
        connected_components(cross_edges)
        .where("id <> component")
        .select("id AS component", "component AS merged")
    )
    other_members = skew_join(
        labels.join(endpoints.hinted(), "id", "left_anti"), mapping, ["component"]
    )
    changed = skew_join(affected.df, mapping, ["component"], "left").unionByName(
        other_members
    )
    return changed.selectExpr(
        "id", "coalesce(merged, component) AS component", "edge_rows"
    )


def repair_distances(
    lookup: Callable[[Checkpoint], DataFrame],
    links: DataFrame,
    added: DataFrame,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Return the ``(root, id, dist, paths)`` rows to upsert for new links. ``lookup`` fetches existing rows by ``id``.

    ``links`` is the simple graph including ``added``. Every new shortest path follows an existing one up to its first
    new link, so candidates start there and propagate only while they are at least as short as the current best. Roots
    are processed in batches, and each vertex is looked up at most once. Pass ``roots`` to avoid having to derive them.
    """
    arcs = to_bidirectional_arcs(added.select("src", "dst"))
    endpoints = checkpoint(arcs.select("id").distinct())
    roots = checkpoint(
        (lookup(endpoints) if roots is None else roots).select("root").distinct()
    )
    root_lanes = assign_lanes(checkpoint(with_rank(roots, [], ["root"])), VALUE_LANES)
    lanes = LaneOperations(max(1, min(VALUE_LANES, roots.rows)))
    paths = lanes.each("paths{0}")

    def load_existing_state(ids: Checkpoint) -> DataFrame:
        lane_exprs = (
            "shiftleft(1L, lane) AS lanes",
            *lanes.each("IF(lane = {0}, paths, 0D) AS paths{0}"),
        )
        return lanes.summed(
            skew_join(lookup(ids), root_lanes, ["root"]).selectExpr(
                *OFFER_KEYS, *lane_exprs
            )
        )

    with (
        scratch(replace(endpoints, rows=endpoints.rows * roots.rows)) as save,
        RepeatedJoin(
            to_bidirectional_arcs(links.select("src", "dst")), ["id"]
        ) as adjacency,
    ):
        seen_ids = [endpoints]
        existing = [save(load_existing_state(endpoints))]
        frontiers = []
        candidates = skew_join(arcs, existing[0], ["id"]).selectExpr(
            "batch", "nbr AS id", "dist + 1 AS dist", "lanes", *paths
        )
        frontiers.append(save(lanes.shortest(candidates, existing[0].df)))
        while frontiers[-1].rows:
            messages = adjacency.join(frontiers[-1]).selectExpr(
                "batch", "nbr AS id", "dist + 1 AS dist", "lanes", *paths
            )
            sums = save(lanes.summed(messages))
            new_ids = checkpoint(
                sums.df.select("id")
                .distinct()
                .join(union_rows_for_ids(seen_ids, sums, "id"), "id", "left_anti")
            )
            if new_ids.rows:
                seen_ids.append(new_ids)
                existing.append(save(load_existing_state(new_ids)))
            frontiers.append(
                save(
                    lanes.shortest(
                        sums.df,
                        union_rows_for_ids([*existing, *frontiers], sums, *STATE_KEYS),
                    )
                )
            )
        # Clear the lane mask so existing rows contribute path counts only where a new path has the same distance.
        masked = (
            state.compacted().withColumn("lanes", F.expr("0L")) for state in existing
        )
        changed = checkpoint(
            lanes.shortest(
                union_all([*(frontier.compacted() for frontier in frontiers), *masked])
            )
        )
    by_lane = changed.df.selectExpr(
        *STATE_KEYS, f"posexplode(array({', '.join(paths)})) AS (lane, paths)"
    )
    with_roots = skew_join(
        by_lane.where("getbit(lanes, lane) = 1"), root_lanes, ["batch", "lane"]
    )
    return with_roots.select("root", "id", "dist", "paths")
