"""Overlapping community detection (based on Gregory, 2008, with the ego splitting of Epasto et al., 2017)."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.division import divisive_communities
from tieflow.operators.edges import to_bidirectional_arcs
from tieflow.operators.network import Network
from tieflow.operators.per_component import map_whole_groups, work_per_task
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import TASK_ROWS
from tieflow.plans.ordering import with_rank
from tieflow.plans.pairs import generate_pairs_within_groups
from tieflow.tasks.circles import vote

# Traffic fractions are scaled to integers so that equal sums compare exactly.
_TRAFFIC_UNITS = 720_720


def overlapping_communities(network: Network, circle_rounds: int = 4) -> DataFrame:
    """Return one row per vertex and community it belongs to: ``(id, component, community, share, memberships)``.

    Each vertex's neighbours are clustered into circles, so that the vertex carries little of the shortest-path traffic
    within a circle and much of the traffic between circles. The vertex is then split into one persona per circle,
    connected by virtual edges that carry all paths between the personas. Divisive clustering treats these like any
    other edge: one is removed when it has the highest betweenness, and the cut is kept if it is part of the partition
    with the highest modularity.

    Circles are assigned by ``circle_rounds`` iterations of synchronous label propagation, which may never converge.

    ``share`` is the fraction of the vertex's edges attached to its personas in the community, and ``memberships`` is
    the number of communities it belongs to. Community ids are arbitrary but deterministic.
    """
    endpoints = _assign_personas(network, circle_rounds)
    personas = checkpoint(
        endpoints.df.selectExpr("id", "is_side", "circle", "1L AS ties")
        .union(network.components.df.selectExpr("id", "false", "0L", "0L"))
        .groupBy("id", "is_side", "circle")
        .agg(F.expr("sum(ties) AS ties"))
    )
    personas = checkpoint(
        with_rank(personas, [], ["id", "is_side", "circle"], "persona")
    )

    real_edges = (
        skew_join(endpoints.df, personas, ["id", "is_side", "circle"])
        .groupBy(F.least("id", "nbr"), F.greatest("id", "nbr"))
        .agg(F.expr("min(persona) AS src"), F.expr("max(persona) AS dst"))
    )
    virtual_edges = skew_join(
        personas.df,
        personas.where("NOT is_side").select("id", "persona AS main"),
        ["id"],
    )
    persona_graph = Network.simple(
        real_edges.select("src", "dst").union(virtual_edges.select("main", "persona"))
    )

    memberships = (
        divisive_communities(persona_graph)
        .selectExpr("id AS persona", "community")
        .join(personas.hinted(), "persona")
        .groupBy("id", "community")
        .agg(F.expr("sum(ties) AS ties"))
    )
    memberships = checkpoint(memberships).df
    totals = checkpoint(
        memberships.groupBy("id").agg(
            F.expr("sum(ties) AS degree"), F.expr("count(1) AS memberships")
        )
    )
    return network.with_component(skew_join(memberships, totals, ["id"])).selectExpr(
        "id",
        "component",
        "community",
        "coalesce(try_divide(ties, degree), 1D) AS share",
        "memberships",
    )


def _assign_personas(network: Network, circle_rounds: int) -> Checkpoint:
    """Assign both endpoints of every link to a persona: ``(id, nbr, is_side, circle)``.

    The main persona gets the largest circle and any edges outside a circle. Each secondary circle (``is_side``) is
    identified by its smallest member id.
    """
    members = _label_ego_circles(network, circle_rounds).df
    circles = members.groupBy("ego", "label").agg(
        F.expr("min(id) AS circle"), F.expr("count(1) AS size")
    )
    circles = checkpoint(circles.where("size > 1")).df
    largest_circles = circles.groupBy("ego").agg(
        F.expr("min(struct(-size AS rank, circle)).circle AS circle")
    )
    side_circles = checkpoint(
        circles.join(largest_circles, ["ego", "circle"], "left_anti")
    )
    side_endpoints = skew_join(members, side_circles, ["ego", "label"]).selectExpr(
        "ego AS id", "id AS nbr", "circle"
    )
    arcs = network.arcs.join(side_endpoints, ["id", "nbr"], "left")
    return checkpoint(
        arcs.selectExpr(
            "id",
            "nbr",
            "circle IS NOT NULL AS is_side",
            "coalesce(circle, 0L) AS circle",
        )
    )


def _label_ego_circles(network: Network, rounds: int) -> Checkpoint:
    """Run label propagation over the neighbours of every vertex, returning ``(ego, id, label)``.

    In each round, a neighbour adopts the label with the most traffic bypassing the ego. Its own label gets a vote
    weighted like its strongest pair. Neighbours whose traffic to all others passes through the ego get no label.

    Each ego network is independent, so its pairs are shuffled once to a single task that runs all rounds. Egos with
    too many pairs for one task fall back to joins.
    """
    spark = network.spark
    pairs = checkpoint(_bypassing_traffic(network))
    exceeds_task_limit = f"degree * (degree - 1) / 2 > {TASK_ROWS.of(spark)}"
    hubs = checkpoint(
        network.degrees.df.where(exceeds_task_limit).selectExpr("id AS ego")
    )
    labels = map_whole_groups(
        skew_join(pairs.df, hubs, ["ego"], "left_anti"),
        keys=["ego"],
        tasks=math.ceil(pairs.rows / work_per_task(spark, pairs.rows)),
        in_task=partial(vote, rounds=rounds),
        schema="ego BIGINT, id BIGINT, label BIGINT",
    )
    if hubs.rows:
        labels = labels.unionByName(
            _vote_by_joins(skew_join(pairs.df, hubs, ["ego"], "left_semi"), rounds).df
        )
    return checkpoint(labels)


def _vote_by_joins(pairs: DataFrame, rounds: int) -> Checkpoint:
    bypass_arcs = checkpoint(to_bidirectional_arcs(pairs)).df
    self_weights = checkpoint(
        bypass_arcs.groupBy("ego", "id").agg(F.expr("max(units) AS units"))
    )
    weighted_arcs = bypass_arcs.unionByName(
        self_weights.df.withColumn("nbr", F.col("id"))
    )
    labels = self_weights.select("ego", "id", "id AS label")
    for _ in range(rounds):
        votes = skew_join(
            weighted_arcs, labels.select("ego", "id AS nbr", "label"), ["ego", "nbr"]
        )
        totals = votes.groupBy("ego", "id", "label").agg(F.expr("-sum(units) AS rank"))
        labels = checkpoint(
            totals.groupBy("ego", "id").agg(
                F.expr("min(struct(rank, label)).label AS label")
            )
        )
    return labels


def _bypassing_traffic(network: Network) -> DataFrame:
    """Compute the fraction of shortest paths between two neighbours that bypass the ego: ``(src, dst, ego, units)``."""
    wedges = checkpoint(
        generate_pairs_within_groups(
            network.arcs.selectExpr("id AS ego", "nbr"), ["ego"], "nbr"
        )
    ).df
    counts = (
        wedges.groupBy("src", "dst").count().join(network.links, ["src", "dst"], "left")
    )
    units_expr = (
        f"{_TRAFFIC_UNITS} - IF(copies IS NULL, {_TRAFFIC_UNITS} DIV count, 0) AS units"
    )
    return skew_join(
        wedges,
        checkpoint(counts.selectExpr("src", "dst", units_expr).where("units > 0")),
        ["src", "dst"],
    )
