"""Iterative message-passing algorithms (PageRank and label propagation), which scale to any graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.scratch import scratch
from tieflow.plans.steps import planned_once
from tieflow.tasks import tile_rank


def pagerank(network: Network, rounds: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the arcs as ``(id, score)``. Scores start at 1 and always sum to the number of vertices.

    The score of dangling vertices (those without outgoing arcs) is redistributed evenly across all vertices.
    """
    if network.is_large:
        return _pagerank_in_tiles(network, rounds, damping)
    dangling_sum = "coalesce(sum(IF(out_arcs = 0, score, 0D)), 0D)"
    arc_counts = network.arcs.selectExpr("id", "1L AS out_arcs").union(
        network.vertices.selectExpr("id", "0L")
    )
    initial_state = arc_counts.groupBy("id").agg(
        F.expr("sum(out_arcs) AS out_arcs"), F.expr("1D AS score")
    )
    state = checkpoint(initial_state, stranded=dangling_sum)
    with network.adjacency() as adjacency:
        for _ in range(rounds if state.rows else 0):
            base = 1 - damping + damping * state.totals["stranded"] / state.rows
            contribs = adjacency.join(state).selectExpr(
                "nbr AS id", "0L AS out_arcs", "score / out_arcs AS share"
            )
            grouped = contribs.union(
                state.df.selectExpr("id", "out_arcs", "0D")
            ).groupBy("id")
            score = (base + damping * F.sum("share")).alias("score")
            state = checkpoint(
                grouped.agg(F.expr("sum(out_arcs) AS out_arcs"), score),
                stranded=dangling_sum,
            )
    return state.df.select("id", "score")


def label_propagation(network: Network, rounds: int) -> DataFrame:
    """Detect communities by synchronous label propagation, returning ``(id, community, community_size)``.

    Labels start as vertex ids. In each round, every vertex takes its neighbours' most frequent label, breaking ties
    by the smallest label. Isolated vertices keep their own label.
    """
    network.require_plain()
    labels = network.degrees.where("degree > 0").select("id", "id AS community")
    most_frequent_label = F.expr(
        "min(struct(-count AS rank, community)).community AS community"
    )
    with network.adjacency() as adjacency:
        for _ in range(rounds):
            label_counts = adjacency.join(labels).groupBy("nbr", "community").count()
            labels = checkpoint(
                label_counts.groupBy(F.expr("nbr AS id")).agg(most_frequent_label)
            )
    all_labels = labels.df.union(
        network.degrees.df.where("degree = 0").select("id", "id")
    )
    sizes = checkpoint(
        all_labels.groupBy("community").agg(F.expr("count(1) AS community_size"))
    )
    return skew_join(all_labels, sizes, ["community"]).select(
        "id", "community", "community_size"
    )


def _pagerank_in_tiles(network: Network, rounds: int, damping: float) -> DataFrame:
    """Compute PageRank with tile-local scores. Each round shuffles at most one value per arc and no ids."""
    tiles = network.tiles
    rank_fn = partial(tile_rank.rank, is_directed=network.is_directed, damping=damping)
    messages = [
        tiles.delivered(
            tiles.step(
                partial(tile_rank.count_arcs, is_directed=network.is_directed), []
            )
        )
    ]
    base = 1.0
    with planned_once(network.spark, always=True), scratch(network.edges) as save:
        for _ in range(max(rounds, 0) + 1):
            state = save(
                tiles.step(partial(rank_fn, base=base), messages),
                in_place=True,
                stranded="sum(figure)",
            )
            base = (
                1 - damping + damping * state.totals["stranded"] / network.degrees.rows
            )
            messages = [state.df.where("to IS NULL"), tiles.delivered(state.df)]
        return checkpoint(
            tiles.read(tile_rank.scores, "id BIGINT, score DOUBLE", messages[:1])
        ).df
