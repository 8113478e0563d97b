"""Community detection by removing the highest-betweenness edges (Newman and Girvan, 2004).

Disconnected subgraphs (*pieces*) do not affect each other's scores, so each is split independently, in generations. A
piece that fits in one task is split there within a work budget, searching again only from roots whose paths used the
removed edge. Larger pieces have edges removed until they split; after each removal, only the block that contained the
edge is rescored, from the affected roots, which are distributed across tasks. The remaining edges are checkpointed and
repartitioned. A sort then reconstructs each component's sequential removal order, and a running total of modularity
selects the best partition.

The sort key of a removal is its ``history``. Each removal has a rank (``place``), smaller for a higher score. A removal
must follow those that produced its piece, so its history lists the suffix maxima of their ranks followed by its own.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieflow.functions.scores import TIE_TOLERANCE
from tieflow.operators.block_scores import (
    score_deltas_from_removals,
    rescore_drifted_blocks,
)
from tieflow.operators.blocks import Blocks, split_into_blocks
from tieflow.operators.components import connected_components
from tieflow.operators.network import Network
from tieflow.operators.per_component import map_whole_groups, work_per_task
from tieflow.operators.ties import filter_top_ties, with_tie_level
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.limits import COMPONENT_EDGES, TASK_WORK
from tieflow.plans.ordering import top_n_per_group, with_running_total
from tieflow.tasks.division import removal_sequence

# Schema of the original edges within a piece. ``parent`` is the piece it came from in the previous generation.
_EDGE_FIELDS = dict.fromkeys(
    (
        "piece",
        "parent",
        "vertices",
        "component",
        "component_edges",
        "src",
        "dst",
        "src_degree",
        "dst_degree",
    ),
    "BIGINT",
) | {"alive": "BOOLEAN"}

# Schema of the per-edge result. ``step`` > 0 means it was removed; ``is_left`` means its ``part`` is still to be split.
_OUTCOME_FIELDS = _EDGE_FIELDS | {
    "step": "BIGINT",
    "score": "DOUBLE",
    "gain": "BIGINT",
    "is_left": "BOOLEAN",
    "part": "BIGINT",
    "part_vertices": "BIGINT",
}

# Work budget for splitting a piece, as a multiple of the largest scoring pass that fits in one task.
_SCORINGS_PER_TASK = 20


def divisive_communities(network: Network) -> DataFrame:
    """Split each component of a simple network into communities: ``(id, component, community, modularity)``.

    Edges are removed one at a time, highest betweenness first, with ties broken by smaller ids. The earliest partition
    with the highest modularity is kept, and each community is labelled with its smallest id.
    """
    network.require_plain()
    gains = checkpoint(_with_removal_sort_keys(_compute_generations(network)))
    removals = checkpoint(
        with_running_total(
            gains, ["component"], ["history", "step"], F.col("gain"), "quality"
        )
    )
    best_cuts = checkpoint(
        removals.df.where("quality > 0")
        .groupBy("component")
        .agg(
            F.expr(
                "min(struct(-quality AS loss, struct(history, step) AS moment)).moment AS last_moment"
            ),
            F.expr(
                "max(quality / (4D * component_edges * component_edges)) AS modularity"
            ),
        )
    )
    removed_links = skew_join(removals.df, best_cuts, ["component"]).where(
        "struct(history, step) <= last_moment"
    )
    remaining_links = network.links.join(removed_links, ["src", "dst"], "left_anti")
    communities = connected_components(checkpoint(remaining_links)).select(
        "id", "component AS community"
    )
    vertices = skew_join(
        network.components.df,
        best_cuts.select("component", "modularity"),
        ["component"],
        "left",
    )
    return vertices.join(communities.hinted(), "id", "left").selectExpr(
        "id",
        "component",
        "coalesce(community, id) AS community",
        "coalesce(modularity, 0D) AS modularity",
    )


def _compute_generations(network: Network) -> list[DataFrame]:
    """Return each generation's removals with their modularity gains, in units of ``1 / (4 * edges^2)``."""
    labelled = checkpoint(
        join_endpoints(network.with_link_component(network.links), network.degrees)
    ).df
    edge_counts = checkpoint(
        labelled.groupBy("component").agg(F.expr("count(1) AS component_edges"))
    )
    edges = skew_join(labelled, edge_counts, ["component"]).selectExpr(
        "*",
        "component AS piece",
        "component AS parent",
        "component_size AS vertices",
        "true AS alive",
    )
    generations = []
    while True:
        outcomes = _run_generation(network, edges.select(*_EDGE_FIELDS))
        generations.append(outcomes.df.where("step > 0"))
        if not outcomes.totals["left"]:
            return generations
        column_updates = {
            "parent": F.col("piece"),
            "piece": F.col("part"),
            "vertices": F.col("part_vertices"),
        }
        edges = outcomes.compacted().where("is_left").withColumns(column_updates)


def _run_generation(network: Network, edges: DataFrame) -> Checkpoint:
    """Run one generation of edge removals on every piece."""
    spark = network.spark
    fits_expr = f"count <= {COMPONENT_EDGES.of(spark)} AND double(count) * vertices <= {TASK_WORK.of(spark)} AS fits"
    pieces = checkpoint(
        edges.groupBy("piece", "vertices")
        .count()
        .selectExpr("piece", fits_expr, "double(count) * vertices AS work"),
        too_large="count_if(NOT fits)",
        work=f"{_SCORINGS_PER_TASK} * coalesce(sum(IF(fits, work, 0)), 0)",
    )
    flagged_edges = skew_join(edges, pieces, ["piece"])
    outcomes = map_whole_groups(
        flagged_edges.where("fits").select(*_EDGE_FIELDS),
        keys=["piece"],
        tasks=math.ceil(
            pieces.totals["work"] / work_per_task(spark, pieces.totals["work"])
        ),
        in_task=partial(
            removal_sequence,
            tolerance=TIE_TOLERANCE,
            work_limit=_SCORINGS_PER_TASK * TASK_WORK.of(spark),
        ),
        schema=", ".join(
            f"{name} {data_type}" for name, data_type in _OUTCOME_FIELDS.items()
        ),
    )
    if pieces.totals["too_large"]:
        outcomes = outcomes.unionByName(_split_once(flagged_edges.where("NOT fits")))
    return checkpoint(outcomes, left="count_if(is_left)")


def _split_once(edges: DataFrame) -> DataFrame:
    """Remove the highest-betweenness edges from each piece in ``edges`` until it splits in two."""
    removals = checkpoint(union_all(_iter_removals_until_split(edges.where("alive"))))
    flagged = edges.join(removals.hinted(), ["src", "dst"], "left").withColumn(
        "alive", F.expr("alive AND score IS NULL")
    )
    self_loops = removals.df.selectExpr("explode(array(src, dst)) AS id").select(
        "id", "id"
    )
    components = connected_components(
        checkpoint(flagged.where("alive").select("src", "dst").union(self_loops))
    )
    parts = components.select("id", "component AS part", "component_size AS vertices")
    labelled = checkpoint(join_endpoints(flagged, parts)).df

    degree_products = (
        labelled.selectExpr(
            "piece",
            "stack(2, src, src_part, src_degree, dst, dst_part, dst_degree) (id, part, degree)",
        )
        .distinct()
        .groupBy("piece", "part")
        .agg(F.expr("sum(degree) AS degree"))
        .groupBy("piece")
        .agg(
            F.expr("IF(count(1) = 2, min(degree) * max(degree), 0L) AS degree_product")
        )
    )
    cut_sizes = labelled.groupBy("piece").agg(
        F.expr("count_if(src_part <> dst_part) AS cut_edges")
    )
    return skew_join(
        labelled, checkpoint(degree_products.join(cut_sizes, "piece")), ["piece"]
    ).selectExpr(
        *_EDGE_FIELDS,
        "coalesce(step, 0) AS step",
        "score",
        "IF(is_bridge, 2 * degree_product - 4 * component_edges * cut_edges, 0) AS gain",
        "src_part = dst_part AS is_left",
        "src_part AS part",
        "src_vertices AS part_vertices",
    )


def _iter_removals_until_split(links: DataFrame) -> Iterator[DataFrame]:
    """At each step, yield the highest-betweenness link of every piece that is still connected."""
    scored = links.selectExpr(
        "src", "dst", "1L AS copies", "piece", "0D AS score", "1D AS wear"
    )
    for step in count(1):
        blocks = rescore_drifted_blocks(split_into_blocks(Network(scored)).links)
        top_links = top_n_per_group(
            filter_top_ties(blocks, ["piece"], "score"), ["piece"], ["src", "dst"], 1
        )
        removals = checkpoint(top_links, on_cycles="count_if(block_edges > 1)")
        yield removals.compacted().selectExpr(
            "src", "dst", "score", f"{step}L AS step", "block_edges = 1 AS is_bridge"
        )
        if not removals.totals["on_cycles"]:
            return

        non_bridges = removals.where("block_edges > 1").select(
            "piece", "struct(block_src, block_dst, src, dst) AS lost"
        )
        active = skew_join(blocks.df, non_bridges, ["piece"]).withColumn(
            "is_gone", F.expr("src = lost.src AND dst = lost.dst")
        )
        affected = active.where(
            "block_src = lost.block_src AND block_dst = lost.block_dst"
        ).drop("lost", "score", "wear")
        with_deltas = active.where("NOT is_gone").join(
            score_deltas_from_removals(Blocks(affected)), ["src", "dst"], "left"
        )
        drift_expr = "wear + coalesce(score + abs(change), 0) AS wear"
        scored = with_deltas.selectExpr(
            "src",
            "dst",
            "copies",
            "piece",
            "score + coalesce(change, 0) AS score",
            drift_expr,
        )


def _with_removal_sort_keys(generations: list[DataFrame]) -> DataFrame:
    """Add the ``history`` sort key to each removal. Tied scores rank equally, even across pieces."""
    columns = (
        "piece",
        "parent",
        "component",
        "component_edges",
        "step",
        "src",
        "dst",
        "score",
        "gain",
    )
    numbered = (
        removals.selectExpr(*columns, f"{generation} AS generation")
        for generation, removals in enumerate(generations)
    )
    # Within a piece, ``step`` already gives the order, so the history only needs the running maximum rank.
    window = Window.partitionBy("generation", "piece").orderBy("step")
    running_max_rank = F.expr("max(struct(-tie_level AS level, src, dst))").over(window)
    ranked = with_tie_level(checkpoint(union_all(numbered)), "score").withColumn(
        "place", running_max_rank
    )

    with_history = [
        ranked.where("generation = 0").withColumn("history", F.array("place"))
    ]
    history_expr = F.expr(
        "concat(filter(history, earlier -> earlier > place), array(place))"
    )
    for generation in range(1, len(generations)):
        parent_history = (
            with_history[-1]
            .groupBy(F.expr("piece AS parent"))
            .agg(F.expr("max_by(history, step) AS history"))
        )
        removals = ranked.where(f"generation = {generation}").join(
            parent_history, "parent"
        )
        with_history.append(
            checkpoint(removals.withColumn("history", history_expr)).compacted()
        )
    return union_all(with_history).select(
        "component", "component_edges", "history", "step", "src", "dst", "gain"
    )
