"""Euler tours that root a spanning forest in a number of steps independent of its depth (Tarjan and Vishkin, 1985).

An Euler tour leaves each vertex by the link following the one it arrived on, traversing every tree link once in each
direction. Pointer doubling computes each arc's distance to the end of the tour (list ranking). The earlier of a link's
two arcs points away from the root.
"""

from pyspark.sql import DataFrame

from tieflow.operators.components import minimum_spanning_forest
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import with_rank
from tieflow.plans.steps import planned_once


def parents_by_euler_tour(network: Network, roots: Checkpoint) -> DataFrame:
    """Return ``(id, parent)`` for every vertex except the single ``root`` of each component."""
    costs = network.links.selectExpr(
        "src", "dst", "struct(xxhash64(src, dst) AS cost, src, dst) AS edge"
    )
    forest = Network(minimum_spanning_forest(costs).select("src", "dst"))
    tour = checkpoint(_build_euler_tour(forest, roots), going="count(next)")
    with planned_once(network.spark):
        while tour.totals["going"]:
            successors = tour.select(
                "arc AS next", "next AS beyond", "hops AS more_hops"
            )
            active = (
                tour.compacted()
                .join(successors.hinted(), "next")
                .selectExpr("arc", "beyond", "hops + more_hops")
            )
            tour = checkpoint(
                tour.compacted().where("next IS NULL").union(active),
                going="count(next)",
            )
    reverse_arcs = tour.select(
        "struct(arc.head AS tail, arc.tail AS head) AS arc", "hops AS return_hops"
    )
    downward_arcs = tour.df.join(reverse_arcs.hinted(), "arc").where(
        "hops > return_hops"
    )
    return downward_arcs.selectExpr("arc.head AS id", "arc.tail AS parent")


def _build_euler_tour(forest: Network, roots: Checkpoint) -> DataFrame:
    """Pair each ``arc`` with its successor ``next``, which is null for the tour's final arc back to the root."""
    arcs = checkpoint(with_rank(checkpoint(forest.arcs), ["id"], ["nbr"]))
    vertices = checkpoint(
        forest.degrees.df.join(
            roots.select("root AS id", "true AS is_top").hinted(), "id", "left"
        )
    )
    next_ranks = skew_join(arcs.df, vertices, ["id"]).selectExpr(
        "id", "nbr", "is_top", "rank_no % degree + 1 AS rank_no"
    )
    return next_ranks.join(
        arcs.select("id", "rank_no", "nbr AS onward").hinted(), ["id", "rank_no"]
    ).selectExpr(
        "struct(nbr AS tail, id AS head) AS arc",
        "IF(is_top AND rank_no = 1, NULL, struct(id AS tail, onward AS head)) AS next",
        "1L AS hops",
    )
