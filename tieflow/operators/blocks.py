"""Split a network at its cut vertices into blocks that can be scored independently (Puzis et al., 2012).

Two links belong to the same block (biconnected component) if some cycle contains both, and a bridge is its own block.
A shortest path that enters a block crosses it along a shortest path of that block. Each vertex of a block can therefore
represent the subgraph attached to it: its *weight* is the number of vertices that stay connected to it, itself
included, once the block's links are removed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.per_component import search_per_component
from tieflow.operators.trees import forest_by_joins
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join, join_endpoints, split_skew_join
from tieflow.tasks import blocks as in_task

# A block is identified by its first link.
BLOCK_KEYS = ("block_src", "block_dst")

BLOCK_COLUMNS = (
    *BLOCK_KEYS,
    "block_edges",
    "block_vertices",
    "src_weight",
    "dst_weight",
)


@dataclass(frozen=True)
class Blocks:
    """The ``links`` of an undirected network, each with its block key, block size and endpoint weights."""

    links: DataFrame

    @property
    def link_columns(self) -> list[str]:
        """The original link columns, excluding the block columns."""
        return [name for name in self.links.columns if name not in BLOCK_COLUMNS]

    def vertices(self) -> DataFrame:
        """Return each block's vertices: ``(block_src, block_dst, id, block_edges, weight)``."""
        ends = self.links.selectExpr(
            *BLOCK_KEYS,
            "block_edges",
            "stack(2, src, src_weight, dst, dst_weight) (id, weight)",
        )
        return ends.select(*BLOCK_KEYS, "id", "block_edges", "weight").distinct()

    def summary(self) -> DataFrame:
        """Return statistics for each block: ``(block_src, block_dst, edges, vertices, cut_vertices, crossing_pairs)``.

        ``crossing_pairs`` counts the vertex pairs in the whole component whose shortest paths use a link of the block.
        """
        return (
            self.vertices()
            .groupBy(*BLOCK_KEYS, F.expr("block_edges AS edges"))
            .agg(
                F.expr("count(1) AS vertices"),
                F.expr("count_if(weight > 1) AS cut_vertices"),
                F.expr(
                    "(sum(weight) * 1BD * sum(weight) - sum(weight * 1BD * weight)) DIV 2 AS crossing_pairs"
                ),
            )
        )


class DisjointBlocks:
    """Blocks with a surrogate key, ``number``, for each (block, vertex), so that cut vertices no longer connect them.

    ``links`` and ``weights`` use the surrogate keys. ``links`` keeps the original endpoints as ``src_id`` and ``dst_id``.
    """

    def __init__(self, blocks: Blocks):
        self.vertices = checkpoint(
            blocks.vertices().withColumn("number", F.monotonically_increasing_id())
        )
        self.weights = self.vertices.select("number AS id", "double(weight) AS weight")
        joined = join_endpoints(
            blocks.links,
            self.vertices.select(*BLOCK_KEYS, "id", "number"),
            also_on=BLOCK_KEYS,
        )
        endpoint_exprs = (
            "least(src_number, dst_number) AS src",
            "greatest(src_number, dst_number) AS dst",
        )
        self._columns = blocks.link_columns
        other_columns = [
            name
            for name in (*self._columns, "src_number", "dst_number")
            if name not in ("src", "dst")
        ]
        self.links = checkpoint(
            joined.selectExpr(
                "src AS src_id", "dst AS dst_id", *endpoint_exprs, *other_columns
            )
        )

    def network(self, condition: str = "true") -> Network:
        """Build a network from the renumbered links that match ``condition``."""
        return Network(self.links.where(condition).select(*self._columns))

    def senders(self) -> Checkpoint:
        """Return the root weights: the positive ``gain`` values, or the target weights if there are no gain columns."""
        if "src_gain" not in self._columns:
            return self.weights
        gains = self.links.df.selectExpr(
            "stack(2, src_number, src_gain, dst_number, dst_gain) AS (id, weight)"
        )
        return checkpoint(gains.where("weight > 0").distinct())

    def named(self, flows: Checkpoint) -> DataFrame:
        """Map the surrogate keys in ``flows`` back to the original vertex ids."""
        return self.links.df.join(flows.hinted(), ["src", "dst"]).selectExpr(
            "src_id AS src", "dst_id AS dst", "flow"
        )


def split_into_blocks(network: Network) -> Blocks:
    """Find the blocks from one spanning tree per component, without a search per vertex or link."""
    if network.is_directed:
        raise ValueError("only an undirected network has blocks")
    fields = [*network.links.dtypes, *((name, "bigint") for name in BLOCK_COLUMNS)]
    roots = network.components.df.where("id = component").selectExpr("id AS root")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields)
    join_fn = partial(_split_by_joins, components=network.components)
    return Blocks(
        search_per_component(
            network,
            roots,
            schema,
            in_task.make_block_splitter(network.links.columns),
            join_fn,
        )
    )


def _split_by_joins(
    network: Network, tops: DataFrame, components: Checkpoint
) -> DataFrame:
    unweighted = (
        Network(network.links.drop("length")) if network.is_weighted else network
    )
    forest = checkpoint(forest_by_joins(unweighted, tops))
    tree = checkpoint(_tree_links_by_block(network, forest))
    shares = checkpoint(_compute_weight_shares(tree))
    weighted_tree = tree.df.join(
        shares.where("share > 0").select("id", "share AS weight").hinted(), "id", "left"
    )

    # A link belongs to the same block as the parent link of whichever endpoint comes later in preorder.
    labelled = network.links_with(
        checkpoint(weighted_tree.select("id", "first", "block", "weight"))
    )
    labelled = labelled.withColumn(
        "block", F.expr("IF(src_first > dst_first, src_block, dst_block)")
    )
    # An endpoint whose parent link belongs to another block is the root vertex of this block.
    non_root_weights = (
        f"IF({end}_block = block, {end}_weight, NULL) AS {end}_weight"
        for end in ("src", "dst")
    )
    links = checkpoint(
        labelled.selectExpr(*network.links.columns, "block", *non_root_weights)
    )
    keys = links.df.groupBy("block").agg(
        F.expr("min(struct(src, dst)) AS name"), F.expr("count(1) AS block_edges")
    )
    sizes = tree.df.groupBy("block").agg(F.expr("count(1) + 1 AS block_vertices"))
    block_roots = skew_join(shares.df.where("share < 0"), components, ["id"])
    stats = keys.join(sizes, "block").join(
        block_roots.selectExpr("block", "share + component_size top_weight"), "block"
    )
    blocks = checkpoint(
        stats.selectExpr(
            "* EXCEPT (name)", "name.src AS block_src", "name.dst AS block_dst"
        )
    )
    weights = {
        name: F.coalesce(name, "top_weight") for name in ("src_weight", "dst_weight")
    }
    return split_skew_join(links, blocks, ["block"]).withColumns(weights)


def _tree_links_by_block(network: Network, forest: Checkpoint) -> DataFrame:
    """Label each vertex with the ``block`` of the link to its parent (Tarjan and Vishkin, 1985).

    Two tree links share a cycle if a cross link connects their subtrees, or if one is directly below the other and its
    subtree has a link that bypasses the vertex between them.
    """
    parents = forest.select(
        "id AS parent", "first AS parent_first", "first + size AS parent_end"
    )
    bypassing = skew_join(forest.df, parents, ["parent"]).where(
        "low < parent_first OR high >= parent_end"
    )
    links = network.links_with(forest.select("id", "first", "size"))
    cross_links = links.where(
        "src_first + src_size <= dst_first OR dst_first + dst_size <= src_first"
    )
    labels = Network(
        cross_links.select("src", "dst").union(bypassing.select("id", "parent")),
        is_directed=True,
    ).components
    labelled = forest.df.join(labels.hinted(), "id", "left")
    return labelled.selectExpr(
        "id", "parent", "first", "size", "coalesce(component, id) AS block"
    )


def _compute_weight_shares(tree: Checkpoint) -> DataFrame:
    """Compute the ``share`` of each ``(block, id)``: its subtree size minus those of its children in the same block.

    Only the block's root vertex has a negative ``share``. The caller must add the component size to get its weight.
    """
    shares = tree.df.where("parent IS NOT NULL").selectExpr(
        "block", "stack(2, id, size, parent, -size) AS (id, share)"
    )
    return shares.groupBy("block", "id").agg(F.expr("sum(share) AS share"))
