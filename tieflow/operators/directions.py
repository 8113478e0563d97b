"""Direction-optimising BFS: choose push (top-down) or pull (bottom-up) per root and level (Beamer et al., 2012).

Once a search has visited most of the graph, nearly all frontier arcs lead to visited vertices. It is then cheaper to
scan the few unvisited vertices and check whether each has a neighbour in the frontier. A ``Census`` tracks those
vertices. It is maintained only while levels are wide, in the same rows and pass as the level itself.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint
from tieflow.plans.joins import RepeatedJoin
from tieflow.plans.limits import WIDE_LEVEL_ROWS

# Aggregates of the previous level that are needed to track unvisited vertices.
LEVEL_TOTALS = {
    "first_batch": "min(batch)",
    "last_batch": "max(batch)",
    "live": "bit_or(lanes)",
}

# A level is wide if it contains at least 1 / _WIDE_SHARE of the vertices per batch.
_WIDE_SHARE = 16

# Relative cost of pulling: it takes two joins, and roots that keep pushing still use many of the frontier's arcs.
_PULL_COST = 4


def is_wide_level(
    network: Network, level: Checkpoint, num_value_columns: int, census: "Census | None"
) -> bool:
    """Return whether tracking unvisited vertices would be cheap relative to computing the next level.

    Each value column adds planning and compilation time for the extra joins, so the row threshold scales with their
    number. The current ``census`` gives an upper bound on the next level's row count.
    """
    row_count = (
        min(level.rows, census.rows.totals["unreached"]) if census else level.rows
    )
    if (
        row_count < WIDE_LEVEL_ROWS.of(network.spark) * max(1, num_value_columns)
        or "first_batch" not in level.totals
    ):
        return False
    return level.rows * _WIDE_SHARE >= network.degrees.rows * _batches(level)


def init_unvisited(network: Network, frontier: Checkpoint) -> DataFrame:
    """Return ``(batch, id, missing, degree)`` for every batch and vertex, marked unvisited in all active lanes."""
    batch_expr = f"explode(sequence({frontier.totals['first_batch']}L, {frontier.totals['last_batch']}L)) AS batch"
    return _filter_active_lanes(
        network.degrees.df.selectExpr(batch_expr, "id", "-1L AS missing", "degree"),
        frontier,
    )


def unvisited_totals(width: int) -> dict[str, str]:
    """Build aggregate expressions that count, per lane, the arcs of the frontier and of the unvisited vertices."""
    return {
        mask: f"array({', '.join(f'sum(getbit({mask}, {lane}) * degree)' for lane in range(width))})"
        for mask in ("lanes", "missing")
    }


@dataclass(frozen=True)
class Census:
    """A BFS level whose ``rows`` have a ``degree`` and include unvisited vertices, flagged per lane in ``missing``."""

    rows: Checkpoint

    @cached_property
    def pulling(self) -> int:
        """Signed 64-bit mask of the lanes that pull in the next step."""
        arc_counts = enumerate(
            zip(self.rows.totals["lanes"], self.rows.totals["missing"], strict=True)
        )
        mask = sum(
            1 << lane
            for lane, (push_arcs, pull_arcs) in arc_counts
            if pull_arcs * _PULL_COST < push_arcs
        )
        return (mask + 2**63) % 2**64 - 2**63

    def unreached(self, frontier: Checkpoint) -> DataFrame:
        """Return the vertices still unvisited in active lanes, as ``(batch, id, missing, degree)``."""
        return _filter_active_lanes(
            self.rows.df.select("batch", "id", "missing", "degree"), frontier
        )

    def arcs_from(self, frontier: Checkpoint, adjacency: RepeatedJoin) -> DataFrame:
        """Join the frontier to the arcs needed for the next step. ``sent`` is the mask of lanes that use each arc."""
        pull_mask = F.lit(self.pulling).cast("bigint")
        push_vertices = frontier.df.withColumn(
            "sent", F.col("lanes").bitwiseAND(F.bitwise_not(pull_mask))
        ).where("sent <> 0")
        push_arcs = adjacency.join(replace(frontier, df=push_vertices))
        if not self.pulling:
            return push_arcs
        pull_vertices = self.rows.df.select(
            "batch", "id", F.col("missing").bitwiseAND(pull_mask).alias("wanted")
        )
        candidate_arcs = adjacency.join(
            replace(self.rows, df=pull_vertices.where("wanted <> 0"))
        )
        reversed_arcs = candidate_arcs.withColumns(
            {"id": F.col("nbr"), "nbr": F.col("id")}
        )
        pull_arcs = adjacency.join_part(
            reversed_arcs, frontier, also_on=["batch"]
        ).withColumn("sent", F.expr("lanes & wanted"))
        return push_arcs.unionByName(pull_arcs.where("sent <> 0").drop("wanted"))

    def joined_arcs(self) -> DataFrame:
        """Count the arcs joined in the next step, as a single ``(pushed_arcs, pulled_arcs)`` row."""
        return self.rows.df.selectExpr(
            f"sum(IF(lanes & ~bigint({self.pulling}) <> 0, degree, 0)) AS pushed_arcs",
            f"sum(IF(missing & bigint({self.pulling}) <> 0, degree, 0)) AS pulled_arcs",
        )


def _batches(level: Checkpoint) -> int:
    return level.totals["last_batch"] - level.totals["first_batch"] + 1


def _filter_active_lanes(unvisited: DataFrame, frontier: Checkpoint) -> DataFrame:
    """Mask out lanes with an empty frontier. Otherwise one root in a small component would keep every vertex tracked."""
    if _batches(frontier) == 1:
        joined = unvisited.withColumn(
            "live", F.lit(frontier.totals["live"]).cast("bigint")
        )
    else:
        active_lanes = frontier.df.groupBy("batch").agg(F.expr("bit_or(lanes) AS live"))
        joined = unvisited.join(
            Checkpoint(active_lanes, _batches(frontier), 0, {}).hinted(), "batch"
        )
    return joined.selectExpr(
        "batch", "id", "missing & live AS missing", "degree"
    ).where("missing <> 0")
