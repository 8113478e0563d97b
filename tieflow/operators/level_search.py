"""Join-based breadth-first search for graphs of any size. Both the graph and the search state stay distributed.

The forward pass counts shortest paths level by level, and the backward pass (Brandes, 2001) accumulates dependencies
in the ``pull`` columns. Each state row covers a batch of roots, so an arc is joined and shuffled once per batch rather
than once per root. Map-side aggregation limits skew from high-degree vertices. Path counts switch to a scaled
representation from the first level at which they risk overflowing a double.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.directions import (
    LEVEL_TOTALS,
    Census,
    unvisited_totals,
    init_unvisited,
    is_wide_level,
)
from tieflow.operators.network import Network
from tieflow.operators.search_state import (
    STATE_KEYS,
    SearchDetail,
    Search,
    binary_exponent_expr,
)
from tieflow.operators.seeds import Seeds, Weights
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, skew_join
from tieflow.plans.steps import planned_once

# A path count up to this threshold cannot overflow a double within one more level.
MAX_UNSCALED_COUNT = 2.0**800


class LevelSearch(Search):
    """Level-synchronous breadth-first search. ``depth`` is the distance of the deepest level it computed.

    If ``targets`` is given as ``(batch, lane, id)`` rows, each root stops at the level where it reaches the last of its
    targets. ``demand`` is multiplied by ``weights``, if provided. The ``shortcut`` callback receives the current depth
    after each level and can end the search early by returning the full result in the format ``adopt`` expects.
    """

    def __init__(
        self,
        network: Network,
        seeds: Seeds,
        detail: SearchDetail,
        max_hops: int | None = None,
        targets: DataFrame | None = None,
        demand: str = "1",
        weights: Weights | None = None,
        shortcut: Callable[[int], DataFrame | None] | None = None,
    ):
        super().__init__(network, seeds, detail, demand)
        self._kinds = sorted({"", self._open}) if detail >= SearchDetail.PATHS else []
        self._censuses: dict[int, Census] = {}
        with planned_once(network.spark), network.adjacency() as adjacency:
            for levels in self._forward(adjacency, max_hops, targets):
                self.depth = len(levels) - 1
                if shortcut and (pairs := shortcut(self.depth)) is not None:
                    self.adopt(pairs)
                    return
            if detail >= SearchDetail.FLOWS:
                levels = self._backward(adjacency, levels, weights)
        self._state = union_all(level.compacted() for level in levels)

    def steps(self) -> DataFrame:
        """Return expansion statistics per level: ``(dist, vertices, frontier_arcs, pushed_arcs, pulled_arcs)``.

        A level's vertices and their arcs are counted once per batch. The last two columns count the joined arcs.
        """
        level_stats = (
            skew_join(self._state.select("id", "dist"), self.network.degrees, ["id"])
            .groupBy("dist")
            .agg(F.expr("count(1) AS vertices"), F.expr("sum(degree) AS frontier_arcs"))
        )
        push_stats = level_stats.selectExpr(
            "*", "frontier_arcs AS pushed_arcs", "0L AS pulled_arcs"
        )
        if not self._censuses:
            return push_stats
        counts = (
            census.joined_arcs().withColumn("dist", F.lit(dist))
            for dist, census in self._censuses.items()
        )
        return push_stats.where(~F.col("dist").isin(*self._censuses)).union(
            level_stats.join(union_all(counts), "dist")
        )

    def _forward(
        self, adjacency: RepeatedJoin, max_hops: int | None, targets: DataFrame | None
    ) -> Iterator[list[Checkpoint]]:
        """Yield the levels computed so far, once at the start and again after each non-empty level."""
        counts = self._each_count("IF(lane = {0}, 1D, 0D) AS {kind}paths{0}")
        levels = [
            self.seeds.table.select(
                "batch",
                "root AS id",
                "0 AS dist",
                "shiftleft(1L, lane) AS lanes",
                *counts,
            )
        ]
        yield levels
        while len(levels) - 1 != max_hops:
            frontier = levels[-1]
            if targets is not None:
                frontier, targets = _prune_reached_targets(frontier, targets)
            if not frontier.rows:
                break
            num_value_cols = len(self._kinds) * self.seeds.width
            census = self._censuses.get(len(levels) - 1)
            track_unvisited = len(levels) != max_hops and is_wide_level(
                self.network, frontier, num_value_cols, census
            )
            level = self._next_level(adjacency, levels, frontier, track_unvisited)
            if not level.rows:
                break
            if not math.isfinite(level.totals["largest"]):
                raise OverflowError(
                    "a number of shortest paths exceeds the range of a double"
                )
            levels.append(level)
            if (
                self.detail >= SearchDetail.MAGNITUDES
                and level.totals["largest"] > MAX_UNSCALED_COUNT
            ):
                self._is_scaled = True
                levels = [
                    unscaled.select("*", *self._each("0L AS scale{0}"))
                    for unscaled in levels
                ]
            yield levels

    def _next_level(
        self,
        adjacency: RepeatedJoin,
        levels: list[Checkpoint],
        frontier: Checkpoint,
        track_unvisited: bool,
    ) -> Checkpoint:
        """Aggregate the frontier's messages. Visited (``seen``) rows share the same shuffle to avoid an anti join."""
        if census := self._censuses.get(len(levels) - 1):
            arcs = census.arcs_from(frontier, adjacency)
        else:
            arcs = adjacency.join(frontier).selectExpr("*", "lanes AS sent")
        counts = self._each_count(
            "IF(getbit(sent, {0}) = 1, {kind}paths{0} * {kind}copies, 0D) AS {kind}paths{0}"
        )
        scales = self._each("scale{0}") * self._is_scaled
        messages = arcs.selectExpr(
            "batch",
            "nbr AS id",
            "dist + 1 AS dist",
            "sent",
            "0L AS seen",
            *counts,
            *scales,
        )
        if self._is_scaled:
            messages = self._in_common_scales(messages)

        # In an undirected graph, any previously visited neighbour is in one of the last two levels.
        visited = union_all(
            level.df
            for level in (levels if track_unvisited and not census else levels[-2:])
        )
        zeros = [
            *self._each_count("0D AS {kind}paths{0}"),
            *(f"0L AS {scale}" for scale in scales),
        ]
        messages = messages.union(
            visited.selectExpr(
                "batch", "id", "dist", "0L AS sent", "lanes AS seen", *zeros
            )
        )
        agg_exprs = ["max(dist) AS dist", "bit_or(sent) & ~bit_or(seen) AS lanes"]
        agg_exprs += [
            *self._each_count("sum({kind}paths{0}) AS {kind}paths{0}"),
            *(f"max({s}) AS {s}" for s in scales),
        ]
        totals = LEVEL_TOTALS | {
            "largest": f"max({' + '.join(['0D', *self._each_count('{kind}paths{0}')])})"
        }
        if not track_unvisited:
            reached = (
                messages.groupBy("batch", "id")
                .agg(*map(F.expr, agg_exprs))
                .where("lanes <> 0")
            )
            return self.seeds.save(
                reached.selectExpr(*STATE_KEYS, *self._kept_counts()), **totals
            )

        unvisited = (
            census.unreached(frontier)
            if census
            else init_unvisited(self.network, frontier)
        )
        unvisited = unvisited.selectExpr(
            "batch",
            "id",
            "0 AS dist",
            "0L sent",
            "0L seen",
            *zeros,
            "missing",
            "degree",
        )
        agg_exprs += [
            "bit_or(missing) & ~bit_or(seen | sent) AS missing",
            "max(degree) AS degree",
        ]
        state = self.seeds.save(
            messages.selectExpr("*", "0L AS missing", "0L AS degree")
            .union(unvisited)
            .groupBy("batch", "id")
            .agg(*map(F.expr, agg_exprs))
            .where("lanes | missing <> 0")
            .selectExpr(*STATE_KEYS, *self._kept_counts(), "missing", "degree"),
            **totals | unvisited_totals(self.seeds.width),
            reached="count_if(lanes <> 0)",
            unreached="count_if(missing <> 0)",
        )
        self._censuses[len(levels)] = Census(state)
        return state.where("lanes <> 0", state.totals["reached"]).select(
            "* EXCEPT (missing, degree)"
        )

    def _kept_counts(self) -> list[str]:
        """Build expressions that keep counts for newly reached lanes only, normalising any mantissas to below 2."""
        if not self._is_scaled:
            return self._each_count(
                "IF(getbit(lanes, {0}) = 1, {kind}paths{0}, 0D) AS {kind}paths{0}"
            )
        exponent = binary_exponent_expr("paths{0}")
        mantissa = (
            "IF(getbit(lanes, {0}) = 1, {kind}paths{0} / pow(2, "
            + exponent
            + "), 0D) AS {kind}paths{0}"
        )
        scale = (
            "IF(getbit(lanes, {0}) = 1, scale{0} + " + exponent + ", 0L) AS scale{0}"
        )
        return [*self._each_count(mantissa), *self._each(scale)]

    def _in_common_scales(self, df: DataFrame) -> DataFrame:
        """Rescale each vertex's incoming path counts to their maximum scale so that they can be summed."""
        scales = df.groupBy("batch", "id").agg(
            *map(F.expr, self._each("max(scale{0} * getbit(sent, {0})) AS top{0}"))
        )
        rescaled = self._each_count(
            "{kind}paths{0} * pow(2, least(scale{0} - top{0}, 0)) AS {kind}paths{0}"
        )
        joined = skew_join(df, checkpoint(scales), ["batch", "id"])
        return joined.selectExpr(
            "batch",
            "id",
            "dist",
            "sent",
            "seen",
            *rescaled,
            *self._each("top{0} AS scale{0}"),
        )

    def _backward(
        self, adjacency: RepeatedJoin, levels: list[Checkpoint], weights: Weights | None
    ) -> list[Checkpoint]:
        """Add the ``pull`` columns to every level, starting with the deepest."""
        columns, demand, join_weights = levels[0].df.columns, "{demand}", lambda df: df
        if weights is not None:
            demand, join_weights = self._weighing(weights)
        leaf_exprs = self._each(
            "IF(paths{0} > 0, " + demand + " / paths{0}, 0D) AS pull{0}"
        )
        parent_exprs = self._each(
            "IF(paths{0} > 0, "
            + demand
            + " / paths{0} + coalesce(onward{0}, 0D), 0D) AS pull{0}"
        )

        def add_leaf_pulls(level: Checkpoint) -> Checkpoint:
            return replace(
                level, df=join_weights(level.df).selectExpr(*columns, *leaf_exprs)
            )

        results = [add_leaf_pulls(levels[-1])]
        for level in reversed(levels[:-1]):
            if level is levels[0] and self.detail < SearchDetail.CREDITS:
                return [*results, add_leaf_pulls(level)]
            child_sums = self._onward_pulls(adjacency, level, results[-1])
            joined = level.df.hint(level.shuffle_strategy).join(
                child_sums, ["batch", "id"], "left"
            )
            results.append(
                self.seeds.save(
                    join_weights(joined).selectExpr(*columns, *parent_exprs)
                )
            )
        return results

    def _onward_pulls(
        self, adjacency: RepeatedJoin, level: Checkpoint, children: Checkpoint
    ) -> DataFrame:
        """Sum the ``pull`` values of each vertex's adjacent ``children``, using that vertex's scale in ``level``."""
        pull_expr = "pull{0} * {kind}copies"
        scales = self._each("scale{0}") * self._is_scaled
        arcs = adjacency.join(
            children.select("batch", "id", *self._each("pull{0}"), *scales)
        )
        arcs = arcs.withColumn("id", F.col("nbr"))
        if self._is_scaled:
            parents = level.select("batch", "id", *self._each("scale{0} AS own{0}"))
            arcs = adjacency.join_part(arcs, parents, also_on=["batch"])
            pull_expr += " * pow(2, least(own{0} - scale{0}, 0))"
        sum_exprs = self._each("sum(" + pull_expr + ") AS onward{0}", kind=self._open)
        return arcs.groupBy("batch", "id").agg(*map(F.expr, sum_exprs))

    def _weighing(
        self, weights: Weights
    ) -> tuple[str, Callable[[DataFrame], DataFrame]]:
        """Return the weighted demand SQL template and a function that joins its weight columns onto state rows."""

        def join_weight(df: DataFrame) -> DataFrame:
            return df.join(weights.targets.hinted(), "id")

        if weights.roots is None:
            return "{demand} * weight", join_weight
        roots = self.seeds.table.df.join(
            weights.roots.select("id AS root", "weight").hinted(), "root"
        )
        weight_exprs = self._each("sum(IF(lane = {0}, weight, 0D)) AS root_weight{0}")
        batch_weights = checkpoint(
            roots.groupBy("batch").agg(*map(F.expr, weight_exprs))
        )
        return "{demand} * weight * root_weight{0}", lambda df: skew_join(
            join_weight(df), batch_weights, ["batch"]
        )

    def _each_count(self, template: str) -> list[str]:
        """Format a SQL template for each lane and each ``kind`` of path count."""
        return [
            expr for kind in self._kinds for expr in self._each(template, kind=kind)
        ]


def _prune_reached_targets(
    level: Checkpoint, targets: DataFrame
) -> tuple[Checkpoint, DataFrame]:
    """Remove the targets reached in ``level`` and filter the level to lanes that still have pending targets."""
    joined = skew_join(
        targets, level.select("batch", "id", "lanes"), ["batch", "id"], "left"
    )
    pending = checkpoint(
        joined.where("getbit(coalesce(lanes, 0), lane) = 0").select(
            "batch", "lane", "id"
        )
    )
    if not pending.rows:
        return level.where("false", rows=0), pending.df
    lane_masks = checkpoint(
        pending.df.groupBy("batch").agg(
            F.expr("bit_or(shiftleft(1L, lane)) AS seeking")
        )
    )
    pruned = (
        skew_join(level.df, lane_masks, ["batch"])
        .withColumn("lanes", F.expr("lanes & seeking"))
        .drop("seeking")
    )
    return replace(level, df=pruned.where("lanes <> 0")), pending.df
