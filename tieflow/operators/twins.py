"""Detect *twins*: structurally equivalent vertices that can be swapped without changing the graph (Puzis et al., 2012).

Twins have the same neighbours, excluding each other. Examples are the followers of the same few celebrities, or clique
members with no outside edges. Within an equivalence class, either all twins are adjacent or none are.

Candidate classes come from a hash of each vertex's edges. A join then validates every edge against the class leader,
the vertex with the smallest id. This avoids collecting adjacency lists or enumerating pairs within a class. Hash
collisions can cause true twins to be missed, but never produce false positives.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.blocks import BLOCK_KEYS, Blocks
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join, join_endpoints


class Twins:
    """Twin classes for the endpoints of undirected ``edges``, which must have ``src_weight`` and ``dst_weight``.

    Twins must have equal weights, and their edges must match on ``copies`` and ``length`` where present. ``group_cols``
    identify independent graphs. ``vertices`` has those columns plus ``(id, weight, leader)``, where ``leader`` is the
    smallest id in the class.
    """

    def __init__(self, edges: Checkpoint, group_cols: Sequence[str] = ()):
        self._links = edges
        self._within = list(group_cols)
        self._traits = [
            name for name in ("copies", "length") if name in edges.df.columns
        ]
        arcs_expr = (
            "stack(2, src, dst, src_weight, dst, src, dst_weight) AS (id, nbr, weight)"
        )
        self._arcs = edges.df.selectExpr(*group_cols, *self._traits, arcs_expr)
        self.vertices = self._confirmed(
            checkpoint(self._proposed(), followers="count_if(id <> leader)")
        )

    def classes(self) -> DataFrame:
        """Return one row per class, including singletons: ``(*group_cols, leader, weight, twins)``."""
        return self.vertices.df.groupBy(*self._within, "leader", "weight").agg(
            F.expr("count(1) AS twins")
        )

    def with_sizes(self) -> DataFrame:
        """Return ``vertices`` with the class size in a ``twins`` column."""
        return skew_join(
            self.vertices.df,
            checkpoint(self.classes().drop("weight")),
            [*self._within, "leader"],
        )

    def _proposed(self) -> DataFrame:
        """Assign candidate leaders by digest. Adjacent twins match only after their shared edge is XORed out of both."""
        vertex_cols = [*self._within, "id", "weight"]
        signature_cols = [*self._within, "weight", "degree", "digest"]
        agg_exprs = F.expr("count(1) AS degree"), F.expr(
            f"bit_xor({self._digest('nbr')}) AS digest"
        )
        digests = checkpoint(self._arcs.groupBy(*vertex_cols).agg(*agg_exprs))
        non_adjacent = skew_join(
            digests.df,
            checkpoint(
                digests.df.groupBy(*signature_cols).agg(F.expr("min(id) AS leader"))
            ),
            signature_cols,
        )
        adjacent = (
            join_endpoints(
                self._links.df.select(*self._key), digests, also_on=self._within
            )
            .where("src_weight = dst_weight AND src_degree = dst_degree")
            .where(
                f"(src_digest ^ {self._digest('dst')}) = (dst_digest ^ {self._digest('src')})"
            )
            .selectExpr(
                *self._within, "dst AS id", "dst_weight AS weight", "src AS leader"
            )
        )
        return (
            non_adjacent.select(*vertex_cols, "leader")
            .union(adjacent)
            .groupBy(*vertex_cols)
            .agg(F.expr("min(leader) AS leader"))
        )

    def _confirmed(self, candidates: Checkpoint) -> Checkpoint:
        """Move any vertex with an edge that its leader lacks into its own class. Degrees are already known to match."""
        vertex_keys = [*self._within, "id"]
        followers = candidates.where(
            "id <> leader", candidates.totals["followers"]
        ).select(*vertex_keys, "leader")
        if not followers.rows:
            return candidates
        expected_edges = checkpoint(
            skew_join(self._arcs, followers, vertex_keys)
            .withColumn("nbr", F.expr("IF(nbr = leader, id, nbr)"))
            .selectExpr(
                *vertex_keys,
                "least(leader, nbr) AS src",
                "greatest(leader, nbr) AS dst",
                *self._traits,
            )
        )
        missing_edges = skew_join(
            expected_edges.df, self._links.select(*self._key), self._key, "left_anti"
        )
        false_positives = checkpoint(
            missing_edges.selectExpr(*vertex_keys, "id AS own").distinct()
        )
        if not false_positives.rows:
            return candidates
        flagged = candidates.df.join(false_positives.hinted(), vertex_keys, "left")
        return checkpoint(
            flagged.selectExpr(
                *vertex_keys, "weight", "coalesce(own, leader) AS leader"
            )
        )

    @property
    def _key(self) -> list[str]:
        return [*self._within, "src", "dst", *self._traits]

    def _digest(self, neighbour_col: str) -> str:
        return f"xxhash64({', '.join([neighbour_col, *self._traits])})"


class BlockTwins(Twins):
    """Twin classes within blocks, so that only the leader of each class is used as a search root.

    Every twin contributes the same total flow as its leader to a class, or to the edges between two classes. Scores are
    equal within each such group, so averaging the leaders' contributions over the group is exact.
    """

    def __init__(self, edges: Checkpoint):
        super().__init__(edges, BLOCK_KEYS)

    @cached_property
    def led(self) -> Blocks:
        """The blocks with their ``searches`` count, plus the ``leader`` and source weight (``gain``) of each endpoint."""
        sources = self.with_sizes().selectExpr(
            *BLOCK_KEYS, "id", "leader", "IF(id = leader, twins * weight, 0) AS gain"
        )
        search_counts = checkpoint(
            self.vertices.df.groupBy(*BLOCK_KEYS).agg(
                F.expr("count_if(id = leader) AS searches")
            )
        )
        enriched_edges = join_endpoints(
            self._links.df, checkpoint(sources), also_on=BLOCK_KEYS
        )
        return Blocks(
            checkpoint(
                skew_join(
                    enriched_edges,
                    search_counts,
                    BLOCK_KEYS,
                    keys=self._links.df.select(*BLOCK_KEYS),
                )
            ).df
        )

    def link_means(self, edge_flows: DataFrame) -> DataFrame:
        """Average ``(src, dst, flow)`` over the edges between each pair of classes."""
        class_pair_cols = {
            "low": F.least("src_leader", "dst_leader"),
            "high": F.greatest("src_leader", "dst_leader"),
        }
        edges = self.led.links.withColumns(class_pair_cols).select(
            "src", "dst", *BLOCK_KEYS, *class_pair_cols
        )
        return _average_over_groups(
            edges, edge_flows, "flow", [*BLOCK_KEYS, *class_pair_cols]
        )

    def vertex_means(self, vertex_flows: DataFrame) -> DataFrame:
        """Average ``(block_src, block_dst, id, passing)`` over the twins in each class."""
        return _average_over_groups(
            self.vertices.df, vertex_flows, "passing", [*BLOCK_KEYS, "leader"]
        )


def twin_classes(network: Network) -> DataFrame:
    """Give every vertex with a link the smallest id and the size of its class of twins: ``(id, leader, twins)``."""
    if network.is_directed:
        raise ValueError("twins are found only in an undirected network")
    edges = network.edges.where("src <> dst").select(
        "*", "1 AS src_weight", "1 AS dst_weight"
    )
    return Twins(edges).with_sizes().select("id", "leader", "twins")


def _average_over_groups(
    members: DataFrame,
    contributions: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Split each group's ``value_col`` total evenly among its members. Other ``contributions`` columns are the join key."""
    member_keys = contributions.drop(value_col).columns
    sums = checkpoint(
        contributions.groupBy(*member_keys).agg(F.sum(value_col).alias(value_col))
    )
    mean_expr = F.expr(f"avg(coalesce({value_col}, 0)) AS {value_col}")
    means = checkpoint(
        members.join(sums.hinted(), member_keys, "left")
        .groupBy(*group_cols)
        .agg(mean_expr)
    )
    return skew_join(members, means, group_cols).select(*member_keys, value_col)
