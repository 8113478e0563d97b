"""Shortest-path search over the block-cut tree, taking as many iterations as the deepest block has BFS levels.

All paths from a root into a block enter through the same vertex. All blocks are therefore searched in parallel from
their entry vertices, and each entry is searched once, however many roots share it. Combined with the block vertex
weights, the path counts within each block give the final credits. Distances and path counts from the root are then
accumulated by pointer doubling.
"""

import sys
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.blocks import (
    BLOCK_KEYS,
    Blocks,
    DisjointBlocks,
    split_into_blocks,
)
from tieflow.operators.network import Network
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import VALUE_LANES, Seeds, assign_lanes
from tieflow.operators.tiled_search import search_levels
from tieflow.operators.trees import build_ancestor_tables
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join, split_skew_join
from tieflow.plans.ordering import with_rank

_LANE_KEYS = ["batch", "lane"]
_VIA_KEYS = [*_LANE_KEYS, "via"]


class BlockTree:
    """The block-cut tree of a network, rooted at the centroid of each component and reusable across searches.

    A block's parent cut vertex (the ``gate`` column) is the vertex whose weight is at least half the component size;
    only a root block has none. A vertex's parent block, if any, is the unique block that contains the vertex but does
    not have it as its parent cut vertex. ``blocks`` is the number of blocks.
    """

    def __init__(self, network: Network):
        network.require_plain()
        self._network = network
        is_first_link = "src = block_src AND dst = block_dst"
        self._links = checkpoint(
            split_into_blocks(network).links, count=f"count_if({is_first_link})"
        )
        self.blocks: int = self._links.totals["count"]

    def entries(self, seeds: Seeds) -> DataFrame:
        """Return each root's entry vertex for each block of its component, by id (``via``) and number (``start``).

        A root enters its ancestor blocks from below, and every other block through that block's parent cut vertex.
        """
        ancestors = seeds.table.select(*_LANE_KEYS, "root AS id")
        roots = checkpoint(
            self._network.with_component(ancestors.df).select(*_LANE_KEYS, "component")
        )
        for ancestor_table in self._leaps:
            next_ancestors = skew_join(
                ancestor_table.compacted(), ancestors, ["id"]
            ).select(*_LANE_KEYS, "above")
            ancestors = checkpoint(ancestors.compacted().union(next_ancestors))
        parents = checkpoint(skew_join(self._homes.df, ancestors, ["id"]))
        joined = skew_join(self._gates.df, roots, ["component"]).join(
            parents.hinted(), [*_LANE_KEYS, *BLOCK_KEYS], "left"
        )
        return joined.selectExpr(
            *_LANE_KEYS,
            *BLOCK_KEYS,
            "nvl(id, gate) AS via",
            "nvl(number, gate_number) AS start",
        )

    def reach(self, seeds: Seeds, detail: SearchDetail) -> DataFrame:
        """Compute the search results for ``Search.adopt``. Path counts that overflow a double raise only for ``PATHS``."""
        entries = checkpoint(self.entries(seeds))
        in_block = self._search_inside(entries, detail)
        initial = (
            "bigint(NULL) AS via",
            "0 AS dist",
            "1D AS paths",
            "0L AS scale",
            "double(component_size) AS credit",
        )
        roots = self._network.with_component(
            seeds.table.df.withColumnRenamed("root", "id")
        )
        segments = checkpoint(
            roots.selectExpr(
                *_LANE_KEYS, "id", *initial, "true AS may_lead_on"
            ).unionByName(in_block)
        )

        entry_ids = checkpoint(
            entries.df.selectExpr(*_LANE_KEYS, "via AS id").distinct()
        )
        prefixes = segments.df.where("may_lead_on").join(
            entry_ids.hinted(), [*_LANE_KEYS, "id"], "left_semi"
        )
        prefixes = checkpoint(prefixes, going="count(via)")
        while prefixes.totals["going"]:
            prefixes = checkpoint(
                _extend_segments(
                    skew_join(
                        prefixes.compacted(),
                        _as_previous_segments(prefixes),
                        _VIA_KEYS,
                        "left",
                    )
                ),
                going="count(via)",
            )
        joined = split_skew_join(
            segments, _as_previous_segments(prefixes), _VIA_KEYS, "left"
        )
        pairs = checkpoint(
            _extend_segments(joined).drop("via"), scale="coalesce(max(scale), 0)"
        )
        if (
            detail == SearchDetail.PATHS
            and pairs.totals["scale"] >= sys.float_info.max_exp
        ):
            raise OverflowError(
                "a number of shortest paths exceeds the range of a double"
            )
        return pairs.df

    def _search_inside(self, entries: Checkpoint, detail: SearchDetail) -> DataFrame:
        """Return each root's path segments within the blocks. The blocks are disjoint, so their searches share lanes.

        ``may_lead_on`` flags segments that end at a cut vertex, as only those can be followed by another segment.
        """
        distinct_entries = checkpoint(
            entries.df.selectExpr(*BLOCK_KEYS, "start AS root").distinct()
        )
        ranked = checkpoint(
            with_rank(distinct_entries, BLOCK_KEYS, ["root"]),
            most="coalesce(max(rank_no), 1)",
        )
        width = min(VALUE_LANES, ranked.totals["most"])
        entry_seeds = Seeds(assign_lanes(ranked, width), width)
        has_credits = detail >= SearchDetail.FLOWS
        inner_detail = SearchDetail.CREDITS if has_credits else SearchDetail.MAGNITUDES
        search = search_levels(
            self._apart.network(),
            entry_seeds,
            inner_detail,
            weights=self._apart.weights,
        )
        vertex_lookup = self._apart.vertices.select(
            "number AS id", "id AS name", *BLOCK_KEYS, "weight > 1 AS may_lead_on"
        )
        reached = search.pairs_with(vertex_lookup).where("dist > 0")
        slot_expr = f"batch * {width} + lane AS slot"
        value_exprs = (
            "mantissa AS paths",
            "exponent AS scale",
            "credit" if has_credits else "double(NULL) AS credit",
        )
        segments = checkpoint(
            reached.selectExpr(
                *BLOCK_KEYS,
                slot_expr,
                "name AS id",
                "dist",
                *value_exprs,
                "may_lead_on",
            )
        )
        slots = skew_join(
            entries.df, entry_seeds.table.select("root AS start", slot_expr), ["start"]
        ).drop("start")
        return split_skew_join(segments, checkpoint(slots), [*BLOCK_KEYS, "slot"]).drop(
            *BLOCK_KEYS, "slot"
        )

    @cached_property
    def _apart(self) -> DisjointBlocks:
        return DisjointBlocks(Blocks(self._links.df))

    @cached_property
    def _gates(self) -> Checkpoint:
        heaviest = F.expr(
            "IF(2 * max(weight) >= sum(weight), max(struct(weight, id, number)), NULL) AS heaviest"
        )
        blocks = self._apart.vertices.df.groupBy(*BLOCK_KEYS).agg(heaviest)
        joined = skew_join(
            blocks,
            self._network.components.select("id AS block_src", "component"),
            ["block_src"],
        )
        return checkpoint(
            joined.selectExpr(
                *BLOCK_KEYS,
                "component",
                "heaviest.id AS gate",
                "heaviest.number gate_number",
            )
        )

    @cached_property
    def _homes(self) -> Checkpoint:
        parent_blocks = skew_join(
            self._apart.vertices.df, self._gates, BLOCK_KEYS
        ).where("NOT id <=> gate")
        return checkpoint(
            parent_blocks.selectExpr(*BLOCK_KEYS, "id", "number", "gate AS parent")
        )

    @cached_property
    def _leaps(self) -> list[Checkpoint]:
        return build_ancestor_tables(self._homes)


def _as_previous_segments(segments: Checkpoint) -> Checkpoint:
    return segments.select(
        *_LANE_KEYS,
        "id AS via",
        "via AS origin",
        "dist AS more",
        "paths AS times",
        "scale AS shift",
    )


def _extend_segments(segments: DataFrame) -> DataFrame:
    """Extend each ``via``-to-``id`` segment by its joined ``_as_previous_segments`` row. A null ``via`` means the root."""
    product = "paths * coalesce(times, 1D)"
    return segments.selectExpr(
        *_LANE_KEYS,
        "id",
        "origin AS via",
        "dist + coalesce(more, 0) AS dist",
        f"{product} / IF({product} < 2, 1, 2) AS paths",
        f"scale + coalesce(shift, 0) + IF({product} < 2, 0, 1) AS scale",
        "credit",
    )
