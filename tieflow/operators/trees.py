"""Spanning trees with subtrees encoded as preorder intervals in fixed-width rows (Tarjan and Vishkin, 1985)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.per_component import search_giant_in_place
from tieflow.operators.search_state import SearchDetail
from tieflow.operators.seeds import Seeds
from tieflow.operators.tiled_search import search_levels
from tieflow.operators.tours import parents_by_euler_tour
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import DEEP_LEVELS
from tieflow.plans.ordering import with_running_total
from tieflow.tasks.traversals import spanning_trees


def spanning_forest(network: Network) -> DataFrame:
    """Build a spanning tree per component: ``(id, parent, first, size, low, high)``. Roots have a null ``parent``.

    Vertices are numbered in preorder, so a subtree covers ``[first, first + size)``. ``low`` and ``high`` are the
    minimum and maximum preorder numbers in the subtree or adjacent to it through a non-tree link.
    """
    network.require_plain()

    def build_with_joins(subnetwork: Network, roots: DataFrame) -> DataFrame:
        return forest_by_joins(
            subnetwork,
            roots,
            left_out=network.fringe if subnetwork is network else None,
        )

    return search_giant_in_place(
        network,
        network.components.df.where("id = component").selectExpr("id AS root"),
        schema="id BIGINT, parent BIGINT, first BIGINT, size BIGINT, low BIGINT, high BIGINT",
        in_task=spanning_trees,
        by_joins=build_with_joins,
    )


def forest_by_joins(
    network: Network, roots: DataFrame, left_out: Network | None = None
) -> DataFrame:
    """Build a spanning tree from each ``root`` and number it by pointer doubling. Handles components of any size.

    Components without a root must belong to ``left_out``.
    """
    seeds = Seeds(
        checkpoint(roots.selectExpr("root", "0L AS batch", "0 AS lane")), width=1
    )
    parents = checkpoint(
        _assign_parents(network, seeds, left_out).union(
            seeds.table.df.selectExpr("root", "NULL")
        )
    )
    ancestor_tables = build_ancestor_tables(parents)

    sizes = _aggregate_subtrees(
        parents.select("id", "1L AS size"), ancestor_tables, "sum(size) AS size"
    )
    tree = checkpoint(parents.df.join(sizes.hinted(), "id"))
    siblings = with_running_total(
        tree.where("parent IS NOT NULL"), ["parent"], ["id"], F.col("size"), "so_far"
    )
    offsets = siblings.selectExpr("id", "so_far - size + 1 AS first").union(
        seeds.table.df.selectExpr("root", "0L")
    )
    preorder = checkpoint(
        tree.df.join(
            _sum_over_ancestors(checkpoint(offsets), ancestor_tables).hinted(), "id"
        )
    )

    non_tree_links = network.links_with(preorder).where(
        "NOT src_parent <=> dst AND NOT dst_parent <=> src"
    )
    neighbour_preorder = non_tree_links.selectExpr(
        "stack(2, src, dst_first, dst, src_first) AS (id, first)"
    )
    bounds = neighbour_preorder.union(preorder.df.select("id", "first")).groupBy("id")
    bounds = checkpoint(
        bounds.agg(F.expr("min(first) AS low"), F.expr("max(first) AS high"))
    )
    return preorder.df.join(
        _aggregate_subtrees(
            bounds, ancestor_tables, "min(low) AS low", "max(high) AS high"
        ).hinted(),
        "id",
    )


def build_ancestor_tables(parents: Checkpoint) -> list[Checkpoint]:
    """Build binary lifting tables of ``(id, above)`` for the ancestors 1, 2, 4, ... levels up."""
    tables = [parents.where("parent IS NOT NULL").select("id", "parent AS above")]
    while tables[-1].rows:
        next_jump = tables[-1].select("id AS above", "above AS beyond")
        tables.append(
            checkpoint(
                skew_join(tables[-1].df, next_jump, ["above"]).selectExpr(
                    "id", "beyond AS above"
                )
            )
        )
    return tables[:-1]


def _assign_parents(
    network: Network, roots: Seeds, left_out: Network | None
) -> DataFrame:
    """Use each vertex's smallest BFS predecessor as its parent, falling back to an Euler tour for deep networks."""
    max_depth = DEEP_LEVELS.of(network.spark)
    search = search_levels(network, roots, SearchDetail.DISTANCES, max_hops=max_depth)
    if search.depth == max_depth:
        # Exclude components without a root, since their Euler tours would never terminate.
        if left_out is not None:
            network = Network(
                skew_join(
                    network.links,
                    left_out.components.select("id AS src"),
                    ["src"],
                    "left_anti",
                )
            )
        return parents_by_euler_tour(network, roots.table)
    dag = network.links_with(checkpoint(search.arrivals().select("id", "dist"))).where(
        "src_dist <> dst_dist"
    )
    arcs = dag.selectExpr(
        "IF(src_dist > dst_dist, src, dst) AS id",
        "IF(src_dist > dst_dist, dst, src) AS parent",
    )
    return arcs.groupBy("id").agg(F.expr("min(parent) AS parent"))


def _aggregate_subtrees(
    values: Checkpoint, ancestor_tables: list[Checkpoint], *agg_exprs: str
) -> Checkpoint:
    """Aggregate vertex values over each subtree. Each iteration doubles the depth that a row covers."""
    for ancestors in ancestor_tables:
        propagated = (
            values.df.join(ancestors.hinted(), "id")
            .drop("id")
            .withColumnRenamed("above", "id")
        )
        values = checkpoint(
            union_all([values.df, propagated])
            .groupBy("id")
            .agg(*map(F.expr, agg_exprs))
        )
    return values


def _sum_over_ancestors(
    values: Checkpoint, ancestor_tables: list[Checkpoint]
) -> Checkpoint:
    """Sum ``first`` over each vertex and its ancestors. Each iteration doubles the height that a row covers."""
    for ancestors in ancestor_tables:
        inherited = skew_join(
            ancestors.df, values.select("id AS above", "first"), ["above"]
        ).drop("above")
        values = checkpoint(
            union_all([values.df, inherited])
            .groupBy("id")
            .agg(F.expr("sum(first) AS first"))
        )
    return values
