"""Exact edge betweenness per block, so that cost scales with the largest block rather than the largest component.

Within a block, the flow between two vertices is the product of their weights. A single-link block needs no search. A
block within the task size limit is replicated across tasks according to its estimated work, and each task searches from
a subset of its vertices. Larger blocks are renumbered into a disjoint union and searched with joins.

Twin vertices are structurally equivalent, so an expensive block needs only one search per twin class.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.blocks import BLOCK_KEYS, Blocks, DisjointBlocks
from tieflow.operators.flows import flows_by_joins, sum_flows
from tieflow.operators.level_search import LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.per_component import (
    InTaskSearch,
    map_whole_groups,
    work_per_task,
)
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import Seeds, Weights
from tieflow.operators.twins import BlockTwins
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import COMPONENT_EDGES, TWIN_EDGES
from tieflow.tasks import blocks as in_task
from tieflow.tasks.division import MOST_WEAR

# Slices are hash-partitioned across tasks, so the load is only balanced if each task gets several.
_SLICES_PER_TASK = 4

_EXCEEDS_ERROR_BOUND = f"wear > {MOST_WEAR} * score"


def score_blocks(blocks: Blocks, twin_edges: int | None = None) -> Checkpoint:
    """Return ``(src, dst, betweenness)`` for the links of complete blocks, as scored in their original network.

    Twin detection runs on blocks with at least ``twin_edges`` links, which defaults to the session's limit.
    """
    plan, twins = BlockPlan(blocks).split_off_costly(twin_edges)
    bridges = plan.links.df.where("block_edges = 1")
    flows = [
        bridges.selectExpr(
            "src", "dst", "2D * src_weight * dst_weight / copies AS flow"
        )
    ]
    if twins:
        flows.append(twins.link_means(_flows_from_gains(twins.led.links)))
    if plan.work:
        flows.append(plan.in_tasks(in_task.loads))
    if large := plan.large_blocks():
        flows.append(
            large.named(
                flows_by_joins(
                    large.network(), None, weights=Weights(large.weights, large.weights)
                )
            )
        )
    return checkpoint(sum_flows(union_all(flows))).select(
        "src", "dst", "flow / 2 AS betweenness"
    )


def score_deltas_from_removals(blocks: Blocks) -> DataFrame:
    """Compute the ``change`` in each link's score after removing one non-bridge link per block, flagged ``is_gone``.

    Scores outside the block are unaffected. Any pair whose paths change has one vertex closer to each endpoint of the
    removed link, so searches run only from the smaller of those two sides, with and without the link.
    """
    plan = BlockPlan(blocks)
    deltas = [plan.in_tasks(in_task.load_changes)]
    if large := plan.large_blocks():
        before = large.network()
        after = large.network("NOT is_gone")
        roots = _select_smaller_side_roots(large, before)
        weights = Weights(large.weights, large.weights)
        negated_old_flows = flows_by_joins(before, roots, weights=weights).select(
            "src", "dst", "-flow AS flow"
        )
        deltas += [
            large.named(negated_old_flows),
            large.named(flows_by_joins(after, roots, weights=weights)),
        ]
    return sum_flows(union_all(deltas)).withColumnRenamed("flow", "change")


def score_deltas_from_weight_gains(blocks: Blocks) -> DataFrame:
    """Compute the ``change`` in each link's score after the weights have increased by ``src_gain`` and ``dst_gain``.

    Scores are quadratic in the weights, so the delta is the flow from the gains to the sums of old and new weights.
    Only vertices whose weight increased need a search; ``searches`` holds their count per block.
    """
    weight_sums = {
        f"{endpoint}_weight": F.expr(f"2 * {endpoint}_weight - {endpoint}_gain")
        for endpoint in ("src", "dst")
    }
    return _flows_from_gains(blocks.links.withColumns(weight_sums)).selectExpr(
        "src", "dst", "flow / 2 AS change"
    )


def rescore_drifted_blocks(links: DataFrame) -> Checkpoint:
    """Recompute the scores of blocks in which incremental updates may have accumulated rounding error.

    Each link has a ``score`` and a ``wear``, the total magnitude of the terms accumulated into that score. A score of 0
    with positive ``wear`` marks a block that has not been scored yet.
    """
    blocks = checkpoint(links, worn=f"count_if({_EXCEEDS_ERROR_BOUND})")
    if not blocks.totals["worn"]:
        return blocks
    drifted_keys = checkpoint(
        blocks.df.where(_EXCEEDS_ERROR_BOUND).select(*BLOCK_KEYS).distinct()
    )
    new_scores = score_blocks(
        Blocks(skew_join(blocks.df, drifted_keys, BLOCK_KEYS, "left_semi"))
    )
    updates = {
        "score": F.coalesce("betweenness", "score"),
        "wear": F.expr("IF(betweenness IS NULL, wear, 0D)"),
    }
    return checkpoint(
        blocks.df.join(new_scores.hinted(), ["src", "dst"], "left")
        .withColumns(updates)
        .drop("betweenness")
    )


class BlockPlan:
    """Classifies blocks by whether they fit in one task. ``searches`` names the column with each block's root count."""

    def __init__(self, blocks: Blocks, searches: str = "block_vertices"):
        self._limit = max(1, COMPONENT_EDGES.of(blocks.links.sparkSession))
        self._searches = searches
        self._fits = f"block_edges > 1 AND block_edges <= {self._limit}"
        work_expr = f"sum(IF({self._fits}, double({searches}), 0))"
        self.links = checkpoint(
            blocks.links, work=work_expr, largest="max(block_edges)"
        )
        self.work = self.links.totals["work"] or 0

    def split_off_costly(
        self, twin_edges: int | None
    ) -> tuple["BlockPlan", BlockTwins | None]:
        """Return a plan for blocks with fewer than ``twin_edges`` links, and the twins of the remaining blocks, if any."""
        min_edges = max(
            2, TWIN_EDGES.of(self.links.spark) if twin_edges is None else twin_edges
        )
        if (self.links.totals["largest"] or 0) < min_edges:
            return self, None
        small_block_plan = BlockPlan(
            Blocks(self.links.df.where(f"block_edges < {min_edges}")), self._searches
        )
        return small_block_plan, BlockTwins(
            self.links.where(f"block_edges >= {min_edges}")
        )

    def in_tasks(
        self, search: InTaskSearch, schema: str = "src BIGINT, dst BIGINT, flow DOUBLE"
    ) -> DataFrame:
        """Partition the roots of each block that fits in a task into ``slices``, and run ``search`` on each slice."""
        task_work = work_per_task(self.links.spark, self.work)
        target_slices = (
            f"ceil({_SLICES_PER_TASK}D * block_edges * {self._searches} / {task_work})"
        )
        sliced_links = (
            self.links.df.where(self._fits)
            .withColumn("slices", F.expr(f"least({self._searches}, {target_slices})"))
            .withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
            .drop("block_edges", "block_vertices")
        )
        num_tasks = math.ceil(self.work / task_work)
        return map_whole_groups(
            sliced_links, [*BLOCK_KEYS, "slice"], num_tasks, search, schema
        )

    def large_blocks(self) -> DisjointBlocks | None:
        """Return the disjoint union of the blocks too large for one task, or ``None`` if there are none."""
        has_large_blocks = (self.links.totals["largest"] or 0) > self._limit
        return (
            DisjointBlocks(Blocks(self.links.df.where(f"block_edges > {self._limit}")))
            if has_large_blocks
            else None
        )


def _flows_from_gains(links: DataFrame) -> DataFrame:
    """Sum the flows from vertices with a weight gain, weighting each pair by source gain times target weight."""
    plan = BlockPlan(Blocks(links), searches="searches")
    flows = [plan.in_tasks(in_task.gain_loads)]
    if large := plan.large_blocks():
        gains = large.senders()
        roots = gains.df.selectExpr("id AS root")
        flows.append(
            large.named(
                flows_by_joins(
                    large.network(), roots, weights=Weights(large.weights, gains)
                )
            )
        )
    return sum_flows(union_all(flows))


def _select_smaller_side_roots(blocks: DisjointBlocks, network: Network) -> DataFrame:
    """Split each block's vertices by the closer endpoint of its removed link, and return the smaller side as ``root``."""
    endpoints = blocks.links.df.where("is_gone").selectExpr(
        "0L AS batch", "posexplode(array(src, dst)) AS (lane, root)"
    )
    distances = LevelSearch(
        network, Seeds(checkpoint(endpoints), width=2), SearchDetail.DISTANCES
    ).pairs()
    sides = distances.groupBy(F.expr("id AS number")).agg(
        F.expr("sum(IF(lane = 0, dist, -dist)) AS side")
    )
    vertices_with_side = checkpoint(sides.join(blocks.vertices.hinted(), "number")).df
    smaller_sides = checkpoint(
        vertices_with_side.groupBy(*BLOCK_KEYS).agg(
            F.expr("IF(sum(side) > 0, -1L, 1L) AS side")
        )
    )
    return skew_join(
        vertices_with_side, smaller_sides, [*BLOCK_KEYS, "side"], "left_semi"
    ).selectExpr("number AS root")
