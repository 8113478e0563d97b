"""Candidate distances and path counts for label-correcting searches, where a later step may find a shorter path.

Rows are ``(batch, id, dist, lanes)`` with value columns per root, as in ``search_state``. This lets an arc be joined
and shuffled once for all roots in a batch that reach it at the same distance. A value is 0 unless its bit is set in the
``lanes`` bitmask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.search_state import STATE_KEYS
from tieflow.plans.checkpoints import Checkpoint, union_all

OFFER_KEYS = ["batch", "id", "dist"]


@dataclass(frozen=True)
class LaneOperations:
    """Label-correcting search operations on rows with ``width`` value columns of each kind."""

    width: int

    def each(self, template: str) -> list[str]:
        """Format a SQL template for each lane, substituting the lane index for ``{0}``."""
        return [template.format(lane) for lane in range(self.width)]

    def kept(self, value_expr: str, prefix: str) -> list[str]:
        """Build one aliased expression per lane, masked to 0 unless the lane's bit is set in ``lanes``."""
        return self.each(
            "IF(getbit(lanes, {0}) = 1, " + value_expr + ", 0D) AS " + prefix + "{0}"
        )

    def summed(self, df: DataFrame, prefix: str = "paths") -> DataFrame:
        """Group by batch, vertex and distance, merging the lane masks and summing each lane's values."""
        sum_exprs = self.each("sum(" + prefix + "{0}) AS " + prefix + "{0}")
        return df.groupBy(*OFFER_KEYS).agg(
            *map(F.expr, ["bit_or(lanes) AS lanes", *sum_exprs])
        )

    def shortest(
        self, candidates: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Sum each root's ``paths`` at the minimum candidate distance, unless ``existing`` has a shorter distance."""
        path_cols = self.each("paths{0}")
        df = candidates.selectExpr(*STATE_KEYS, "lanes AS seen", *path_cols)
        if existing is not None:
            df = df.union(
                existing.selectExpr(*OFFER_KEYS, "0L", "lanes", *self.each("0D"))
            )
        agg_exprs = [
            "bit_or(lanes) AS lanes",
            "bit_or(seen) AS seen",
            *self.each("sum(paths{0}) AS paths{0}"),
        ]
        sums = df.groupBy(*OFFER_KEYS).agg(*map(F.expr, agg_exprs)).where("seen <> 0")
        # Each window partition has one row per distinct distance between the vertex and the batch's roots.
        window = "PARTITION BY batch, id ORDER BY dist ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        masked = sums.selectExpr(
            *OFFER_KEYS,
            f"lanes & ~coalesce(bit_or(seen) OVER ({window}), 0L) AS lanes",
            *path_cols,
        )
        return masked.where("lanes <> 0").selectExpr(
            *STATE_KEYS, *self.kept("paths{0}", "paths")
        )


def union_rows_for_ids(
    tables: Sequence[Checkpoint], id_filter: Checkpoint, *columns: str
) -> DataFrame:
    """Union the selected columns of ``tables``. If ``id_filter`` is small, keep only rows whose ``id`` is in it."""
    combined = union_all(table.compacted().select(*columns) for table in tables)
    ids = id_filter.select("id")
    return combined.join(ids.hinted(), "id", "left_semi") if ids.is_small else combined
