"""Incremental refresh of exact scores after a network change, doing only the work that each block requires.

A block's scores depend only on its own links and weights. If neither has changed, it is ``kept``. If only the weights
have changed, because vertices outside it were added, removed or moved, it is ``reweighted`` by searching only from the
vertices that represent them. Any other block is ``rescored``. Adding a peripheral vertex therefore requires one search
in a large block instead of a full recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.block_scores import (
    score_deltas_from_weight_gains,
    rescore_drifted_blocks,
)
from tieflow.operators.blocks import BLOCK_KEYS, Blocks
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join

# Rescoring a bridge needs no search, and reweighting saves no searches if every weight in the block has changed.
_REFRESH_ACTION_EXPR = """CASE WHEN is_new THEN 'rescored' WHEN risen + fallen = 0 THEN 'kept'
    WHEN block_edges = 1 OR risen + fallen = block_vertices THEN 'rescored' ELSE 'reweighted' END"""


class BlockRefresh:
    """Compares a network's blocks ``after`` a change with the scored blocks from ``before`` it.

    The ``before`` links carry a ``score`` and its rounding error accumulator ``wear``, as returned by
    ``changed_links``. If ``before`` has no links, every block is scored from scratch.
    """

    def __init__(self, before: Blocks, after: Blocks):
        self._columns = after.links.columns
        join_keys = [*after.link_columns, *BLOCK_KEYS, "block_edges"]
        previous_links = before.links.selectExpr(
            *join_keys,
            "src_weight AS src_before",
            "dst_weight AS dst_before",
            "score",
            "wear",
        )
        self._links = checkpoint(after.links.join(previous_links, join_keys, "left")).df

        group_keys = [*BLOCK_KEYS, "block_edges", "block_vertices"]
        weight_deltas = "stack(2, src, src_weight - src_before, dst, dst_weight - dst_before) AS (id, move)"
        agg_exprs = (
            "any(move IS NULL) AS is_new",
            "count_if(move > 0) AS risen",
            "count_if(move < 0) AS fallen",
        )
        blocks = (
            self._links.selectExpr(*group_keys, weight_deltas)
            .distinct()
            .groupBy(*group_keys)
            .agg(*map(F.expr, agg_exprs))
        )
        self._blocks = checkpoint(
            blocks.withColumn("action", F.expr(_REFRESH_ACTION_EXPR))
        )

    def plan(self) -> DataFrame:
        """Return the refresh plan without running any search: ``(block_src, block_dst, block_edges, action, searches)``."""
        searches_expr = "IF(action <> 'rescored', risen + fallen, IF(block_edges > 1, block_vertices, 0)) AS searches"
        return self._blocks.df.selectExpr(
            *BLOCK_KEYS, "block_edges", "action", searches_expr
        )

    def changed_links(self) -> DataFrame:
        """Return the links of all ``reweighted`` and ``rescored`` blocks with their updated scores."""
        changed_blocks = self._blocks.where("action <> 'kept'")
        actions = changed_blocks.select(
            *BLOCK_KEYS, "action = 'reweighted' AS is_reweighted", "risen", "fallen"
        )
        links = checkpoint(
            skew_join(self._links, actions, BLOCK_KEYS),
            reweighted="count_if(is_reweighted)",
        )
        scored_links = links.df.where("NOT is_reweighted").selectExpr(
            *self._columns, "0D AS score", "1D AS wear"
        )
        if links.totals["reweighted"]:
            scored_links = scored_links.union(
                self._reweighted(links.df.where("is_reweighted"))
            )
        return rescore_drifted_blocks(scored_links).df

    def _reweighted(self, links: DataFrame) -> DataFrame:
        """Update scores for weight decreases first and increases second, so no term exceeds the old or new score."""

        def compute_score_deltas(
            weight_suffix: str, baseline_suffix: str, searches_col: str, output_col: str
        ) -> DataFrame:
            column_exprs = {"searches": F.col(searches_col)}
            for endpoint in ("src", "dst"):
                column_exprs[f"{endpoint}_weight"] = F.col(
                    f"{endpoint}_{weight_suffix}"
                )
                column_exprs[f"{endpoint}_gain"] = F.expr(
                    f"greatest({endpoint}_{weight_suffix} - {endpoint}_{baseline_suffix}, 0)"
                )
            links_with_gains = links.where(f"{searches_col} > 0").withColumns(
                column_exprs
            )
            blocks = Blocks(
                links_with_gains.select(
                    *self._columns, "src_gain", "dst_gain", "searches"
                )
            )
            return score_deltas_from_weight_gains(blocks).withColumnRenamed(
                "change", output_col
            )

        decreases = compute_score_deltas("before", "weight", "fallen", "lost")
        increases = compute_score_deltas("weight", "before", "risen", "won")
        links_with_deltas = (
            links.join(decreases, ["src", "dst"], "left")
            .join(increases, ["src", "dst"], "left")
            .fillna(0, ["lost", "won"])
        )
        return links_with_deltas.selectExpr(
            *self._columns,
            "score - lost + won AS score",
            "wear + score + lost + won AS wear",
        )
