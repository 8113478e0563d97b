"""Chain contraction, for searching high-diameter networks in few iterations.

A *relay* is a vertex of degree 2, and any other vertex is a *junction*. Pointer doubling finds both ends of each
relay's chain in a number of iterations logarithmic in the longest chain. A search then traverses a whole chain in one
iteration, and each relay's result is derived from the nearer chain end. Credit is also propagated back over whole
chains: a relay's credit is the amount entering its chain minus the amount absorbed by the preceding relays.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.offers import OFFER_KEYS, LaneOperations, union_rows_for_ids
from tieflow.operators.search_state import STATE_KEYS, SearchDetail
from tieflow.operators.seeds import Seeds
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, skew_join
from tieflow.plans.scratch import CheckpointFn, scratch
from tieflow.plans.steps import planned_once
from tieflow.plans.tiles import TiledGraph, replicate_per_batch
from tieflow.tasks import tile_chains


@dataclass(frozen=True)
class Chains:
    """The two ``walks`` from each relay to a junction: ``(id, nbr, last, end, hops, ways)``.

    A walk leaves ``id`` towards ``nbr``, and enters the junction ``end`` from the relay ``last``. ``ways`` is the
    product of its link multiplicities (``copies``). A cycle made only of relays has no walks.
    """

    network: Network
    relays: Checkpoint
    walks: Checkpoint

    @classmethod
    def of(cls, network: Network, kept: Checkpoint | None = None) -> Self:
        """Find the chains of a network. Vertices whose ``id`` is in ``kept`` are treated as junctions."""
        network.require_plain()
        relays = network.degrees.df.where("degree = 2").select("id")
        relays = checkpoint(
            relays if kept is None else relays.join(kept.hinted(), "id", "left_anti")
        )
        first_hops = skew_join(network.arcs, relays, ["id"], "left_semi").selectExpr(
            "id",
            "nbr",
            "id AS last",
            "nbr AS end",
            "1 AS hops",
            "double(copies) AS ways",
        )
        flagged = skew_join(
            first_hops, relays.select("id AS end", "true AS goes_on"), ["end"], "left"
        )
        steps = [
            checkpoint(flagged.fillna(False, "goes_on"), going="count_if(goes_on)")
        ]
        with planned_once(network.spark):
            # Each step completes some walks of every unfinished chain, so if none completes, only cycles remain.
            while 0 < steps[-1].totals["going"] < steps[-1].rows:
                steps.append(
                    checkpoint(_double_walks(steps), going="count_if(goes_on)")
                )
        finished = union_all(
            step.compacted().where("NOT goes_on") for step in steps
        ).drop("goes_on")
        return cls(
            network, relays, checkpoint(finished, longest="coalesce(max(hops) + 1, 1)")
        )

    def listed(self) -> DataFrame:
        """Return the chains as ``(chain, src, dst, hops)``, keyed by their smallest relay id, with ``src <= dst``."""
        agg_exprs = (
            "min(last) AS tip",
            "min(end) AS src",
            "max(end) AS dst",
            "sum(hops) AS hops",
        )
        relays = self.walks.df.groupBy("id").agg(*map(F.expr, agg_exprs))
        chains = relays.groupBy("tip", "src", "dst", "hops").agg(
            F.expr("min(id) AS chain")
        )
        return chains.select("chain", "src", "dst", "hops")

    def junction_walks(self) -> DataFrame:
        """Return the walks between junctions, over a link or a chain, as ``(id, last, end, hops, ways)``."""
        outgoing = skew_join(self.network.arcs, self.relays, ["id"], "left_anti")
        suffixes = self.walks.select(
            "id AS nbr", "nbr AS next", "last", "end", "hops", "ways"
        )
        joined = skew_join(
            outgoing, suffixes, ["nbr"], "left", keys=self.network.arcs.select("nbr")
        ).where("NOT next <=> id")
        end_exprs = ("coalesce(last, id) AS last", "coalesce(end, nbr) AS end")
        walks = joined.selectExpr(
            "id",
            *end_exprs,
            "1 + coalesce(hops, 0) AS hops",
            "copies * coalesce(ways, 1D) AS ways",
        )
        return walks.where("id <> end")

    def reach(self, seeds: Seeds, detail: SearchDetail) -> DataFrame:
        """Compute the state for ``Search.adopt``. Roots must be junctions. Raises if a path count overflows a double."""
        with scratch(self.network.edges) as save:
            return checkpoint(_ChainSearch(self, seeds, detail, save).state()).df


class _ChainSearch:
    """A search over the contracted graph of junctions. Each row holds the state for a batch of roots."""

    def __init__(
        self, chains: Chains, seeds: Seeds, detail: SearchDetail, save: CheckpointFn
    ):
        self._walks = chains.walks.df
        self._seeds = seeds
        self._detail = detail
        self._save = save
        self._lanes = LaneOperations(seeds.width if detail >= SearchDetail.PATHS else 0)
        self._network = chains.network
        self._crossings = save(chains.junction_walks()).df

    def state(self) -> DataFrame:
        """Run the search and return the state rows for junctions and relays."""
        contracted_arcs = self._crossings.drop("last")
        with planned_once(contracted_arcs.sparkSession), RepeatedJoin(
            contracted_arcs, ["id"]
        ) as adjacency:
            if (
                self._network.is_large
                and self._detail < SearchDetail.FLOWS
                and self._seeds.table.rows
            ):
                junctions = self._counted(self._junctions_in_tiles())
            else:
                steps = self._forward(adjacency)
                junctions = self._settled(union_all(step.compacted() for step in steps))
            chain_ends = self._at_chain_ends(junctions)
            relays = self._settled(self._offers(self._walks, chain_ends))
            if self._detail < SearchDetail.FLOWS:
                return junctions.df.unionByName(relays.df)
            segments = self._legs(self._offers(self._walks, chain_ends), relays)
            pulls = self._backward(
                adjacency, steps, self._own_pulls(junctions, segments)
            )
        chain_candidates = self._offers(self._crossings.where("hops > 1"), chain_ends)
        relay_pulls = self._relay_pulls(
            segments, chain_candidates, self._at_chain_ends(pulls)
        )
        return junctions.df.unionByName(relays.df).join(
            pulls.df.unionByName(relay_pulls).hint("merge"), OFFER_KEYS
        )

    def _forward(self, adjacency: RepeatedJoin) -> list[Checkpoint]:
        """Run the forward pass. Step n counts the paths of n walks and propagates only those that are shortest so far."""
        initial_paths = self._lanes.each("IF(lane = {0}, 1D, 0D) AS paths{0}")
        steps = [
            self._seeds.table.select(
                "batch",
                "root AS id",
                "0 AS dist",
                "shiftleft(1L, lane) AS lanes",
                *initial_paths,
            )
        ]
        while True:
            messages = adjacency.join(steps[-1]).selectExpr(
                "batch", "end AS id", *self._walked
            )
            visited = union_all(step.compacted().select(*STATE_KEYS) for step in steps)
            if steps[-1].is_small and not all(step.is_small for step in steps):
                candidates = self._save(self._lanes.summed(messages))
                messages = candidates.df
                visited = union_rows_for_ids(steps, candidates, *STATE_KEYS)
            if not (step := self._save(self._lanes.shortest(messages, visited))).rows:
                return steps
            steps.append(step)

    def _junctions_in_tiles(self) -> DataFrame:
        """Compute the final junction state with a tiled version of ``_forward``. Self-loops retain isolated roots."""
        roots = self._seeds.table.df
        kwargs = {"width": self._seeds.width}
        edges = self._crossings.where("id < end").selectExpr(
            "id AS src", "end AS dst", "hops", "ways"
        )
        edges = replace(
            self._network.edges,
            df=edges.union(roots.selectExpr("root", "root", "1", "1D")),
        )
        tiles = TiledGraph(edges)
        batches = self._seeds.batches()
        step_fn = partial(
            tile_chains.cross, **kwargs, counts=self._detail >= SearchDetail.PATHS
        )
        steps = []
        messages = [
            tiles.delivered(
                tiles.handed(roots.selectExpr("root AS id", "batch AS _batch", "lane"))
            )
        ]
        with planned_once(tiles.spark, always=True):
            while not steps or steps[-1].totals["passed_on"]:
                step_output = tiles.step(
                    step_fn,
                    [replicate_per_batch(tiles.columns, batches), *messages],
                    batches,
                )
                steps.append(
                    self._save(step_output, in_place=True, passed_on="count(figure)")
                )
                messages = [
                    tiles.delivered(steps[-1].df),
                    steps[-1].df.where(f"channel = {tile_chains.NEAREST}"),
                ]
        schema = ", ".join(
            (
                "_batch BIGINT, id BIGINT, dist INT, lanes BIGINT",
                *self._lanes.each("paths{0} DOUBLE"),
            )
        )
        local_states = [step.df.where("to IS NULL") for step in steps]
        junctions = tiles.read(
            partial(tile_chains.junctions, last=len(steps) - 1, **kwargs),
            schema,
            local_states,
            batches,
        )
        return junctions.withColumnRenamed("_batch", "batch")

    @property
    def _walked(self) -> list[str]:
        """The column expressions for a state row after it traverses a walk."""
        return [
            "dist + hops AS dist",
            "lanes",
            *self._lanes.kept("paths{0} * ways", "paths"),
        ]

    def _settled(self, candidates: DataFrame) -> Checkpoint:
        return self._counted(self._lanes.shortest(candidates))

    def _counted(self, df: DataFrame) -> Checkpoint:
        max_paths = (
            f"greatest({', '.join(['0D', '0D', *self._lanes.each('paths{0}')])})"
        )
        state = self._save(df, largest=f"coalesce(max({max_paths}), 0)")
        if not math.isfinite(state.totals["largest"]):
            raise OverflowError(
                "a number of shortest paths exceeds the range of a double"
            )
        return state

    def _at_chain_ends(self, junctions: Checkpoint) -> Checkpoint:
        """Filter a large junction table to chain endpoints, to avoid shuffling the other junctions."""
        if junctions.is_small:
            return junctions
        return self._save(
            junctions.df.join(self._chain_ends.hinted(), "id", "left_semi")
        )

    @cached_property
    def _chain_ends(self) -> Checkpoint:
        return self._save(self._walks.selectExpr("end AS id").distinct())

    def _offers(self, walks: DataFrame, junctions: Checkpoint) -> DataFrame:
        """Compute candidate distances and path counts for each walk's ``id`` from the search state at its ``end``."""
        reached = skew_join(
            walks, junctions.select("id AS end", "* EXCEPT (id)"), ["end"]
        )
        return reached.selectExpr("batch", "id", *self._walked, "end", "last", "hops")

    def _legs(self, candidates: DataFrame, relays: Checkpoint) -> DataFrame:
        """Keep the candidates that complete shortest paths, each with its ``share`` of the relay's path count, ``all``."""
        totals = relays.select(
            *OFFER_KEYS, "lanes AS settled", *self._lanes.each("paths{0} AS all{0}")
        )
        shortest = candidates.join(totals.hinted(), OFFER_KEYS).withColumn(
            "lanes", F.expr("lanes & settled")
        )
        shares = [
            *self._lanes.kept("paths{0} / all{0}", "share"),
            *self._lanes.each("all{0}"),
        ]
        return self._save(
            shortest.where("lanes <> 0").selectExpr(
                *STATE_KEYS, "end", "last", "hops", *shares
            )
        ).df

    def _own_pulls(self, junctions: Checkpoint, segments: DataFrame) -> DataFrame:
        """Compute each junction's initial ``pull`` (credit per path) from 1 plus its shares of its chains' relays."""
        by_junction = segments.groupBy(
            "batch", F.expr("end AS id"), F.expr("dist - hops AS dist")
        )
        shares = self._save(
            by_junction.agg(*map(F.expr, self._lanes.each("sum(share{0}) AS share{0}")))
        )
        pull_exprs = self._lanes.kept("(1 + coalesce(share{0}, 0D)) / paths{0}", "pull")
        return junctions.df.join(shares.hinted(), OFFER_KEYS, "left").selectExpr(
            *STATE_KEYS, *pull_exprs
        )

    def _backward(
        self, adjacency: RepeatedJoin, steps: list[Checkpoint], initial: DataFrame
    ) -> Checkpoint:
        """Run the backward pass, propagating ``pull`` values through the steps in reverse order.

        Whenever a step reaches a junction at its final distance, the next step reaches all of its children. A junction
        therefore has the same ``pull`` in each such step.
        """
        lanes = self._lanes
        pull_exprs = self._lanes.kept("pull{0}", "pull")
        visits = (
            step.compacted().selectExpr(*OFFER_KEYS, "lanes AS met", f"{n} AS step")
            for n, step in enumerate(steps)
        )
        visits = Checkpoint(union_all(visits), sum(step.rows for step in steps), 0, {})
        by_step = (
            initial.join(visits.hinted(), OFFER_KEYS)
            .withColumn("lanes", F.expr("lanes & met"))
            .where("lanes <> 0")
        )
        by_step = self._save(by_step.selectExpr("step", *STATE_KEYS, *pull_exprs))
        levels = [
            by_step.where(f"step = {n}", step.rows).select("* EXCEPT (step)")
            for n, step in enumerate(steps)
        ]
        accumulated = [levels.pop()]
        for level in reversed(levels):
            message_exprs = (
                "batch",
                "end AS id",
                "dist - hops AS dist",
                "0L",
                *lanes.kept("pull{0} * ways", "pull"),
            )
            sums = lanes.summed(
                level.df.union(
                    adjacency.join(accumulated[-1]).selectExpr(*message_exprs)
                ),
                "pull",
            )
            accumulated.append(
                self._save(
                    sums.where("lanes <> 0").selectExpr(*STATE_KEYS, *pull_exprs)
                )
            )
        grouped = union_all(level.compacted() for level in accumulated).groupBy(
            *OFFER_KEYS
        )
        return self._save(
            grouped.agg(*map(F.expr, lanes.each("max(pull{0}) AS pull{0}")))
        )

    def _relay_pulls(
        self, segments: DataFrame, candidates: DataFrame, pulls: Checkpoint
    ) -> DataFrame:
        """Compute relay ``pull`` values from the ``load`` entering each side of a chain, minus 1 per preceding relay."""
        lanes = self._lanes
        keys = ["batch", "end", "last"]
        flows = lanes.each("IF(pull{0} > 0, paths{0} * pull{0}, 0D)")
        transit = skew_join(
            candidates, pulls, OFFER_KEYS, keys=self._walks.selectExpr("end AS id")
        ).selectExpr(*keys, *flows)
        inflows = (
            segments.select(*keys, *lanes.each("share{0}"))
            .union(transit)
            .groupBy(*keys)
        )
        loads = self._save(
            inflows.agg(*map(F.expr, lanes.each("sum(share{0}) AS load{0}")))
        )
        pull_exprs = lanes.kept("(load{0} - (hops - 1)) / all{0}", "pull")
        return lanes.summed(
            skew_join(segments, loads, keys).selectExpr(*STATE_KEYS, *pull_exprs),
            "pull",
        ).drop("lanes")


def _double_walks(steps: list[Checkpoint]) -> DataFrame:
    """Extend each unfinished walk by the walk that continues from its end. Each join key matches at most two walks."""
    finished = (step.compacted().where("NOT goes_on") for step in steps[:-1])
    suffixes = union_all([steps[-1].df, *finished]).selectExpr(
        "id AS end", "struct(*) AS next"
    )
    unfinished = steps[-1].where("goes_on", steps[-1].totals["going"])
    joined = suffixes.join(unfinished.hinted(), "end").where("next.nbr <> last")
    totals = ("hops + next.hops AS hops", "ways * next.ways AS ways")
    return joined.selectExpr(
        "id", "nbr", "next.last", "next.end", *totals, "next.goes_on"
    )
