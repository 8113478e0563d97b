"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import to_bidirectional_arcs, canonical_edges
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.limits import DEEP_LEVELS, TASK_ROWS
from tieflow.plans.steps import planned_once
from tieflow.plans.tiles import TiledGraph
from tieflow.tasks import tile_search
from tieflow.tasks.arrays import label_components

_LABEL_SCHEMA = "id BIGINT, component BIGINT, component_size BIGINT"


def connected_components(edges: Checkpoint) -> Checkpoint:
    """Return ``(id, component, component_size)`` for every endpoint, labelling each component with its smallest id.

    Each iteration contracts every vertex into a random neighbour, shrinking the graph by a constant factor regardless
    of its diameter. Once the row count confirms that the remaining edges fit, they are labelled in a single task.

    If the graph does not fit in one task, its labels are never broadcast, since they are about as large as the graph.
    """
    contractions: list[Checkpoint] = []
    while edges.rows > TASK_ROWS.of(edges.spark):
        contractions.append(
            _choose_leaders(edges, seed=len(contractions)).kept_spread()
        )
        joined = join_endpoints(edges.df.select("src", "dst"), contractions[-1]).where(
            "src_leader <> dst_leader"
        )
        edges = checkpoint(
            canonical_edges(
                joined.selectExpr("src_leader AS src", "dst_leader AS dst")
            ).distinct()
        )

    labels = checkpoint(
        edges.df.select("src", "dst")
        .coalesce(1)
        .mapInArrow(label_components, _LABEL_SCHEMA)
    )
    for leaders in reversed(contractions):
        members = skew_join(
            leaders.df,
            labels.select("id AS leader", "component").kept_spread(),
            ["leader"],
            "left",
        )
        labels = checkpoint(
            members.selectExpr("id", "coalesce(component, leader) AS component")
        )
    return _relabel_by_min_id(labels).kept_spread() if contractions else labels


def components_from_hub(hub: int, tiles: TiledGraph) -> Checkpoint | None:
    """Compute ``connected_components`` labels using BFS for the hub's component and contraction for the rest.

    The BFS shuffles a few bits per edge (Slota et al., 2014). Returns None if it does not finish within ``DEEP_LEVELS``.
    """
    spark = tiles.spark
    search_kwargs = {"width": 1, "counts": False}
    root = tiles.delivered(
        tiles.handed(
            spark.range(1).select(F.lit(hub).alias("id"), F.lit(0).alias("lane"))
        )
    )
    with planned_once(spark, always=True):
        level = checkpoint(
            tiles.step(partial(tile_search.start, **search_kwargs), [root]),
            in_place=True,
        )
        for _ in range(DEEP_LEVELS.of(spark)):
            messages = [
                tiles.delivered(level.df),
                level.df.where(f"channel = {tile_search.SEEN}"),
            ]
            next_level = tiles.step(
                partial(tile_search.advance, **search_kwargs, returns=False), messages
            )
            level = checkpoint(next_level, in_place=True, reached="count(figure)")
            if not level.totals["reached"]:
                break
        else:
            return None
    visited = checkpoint(
        tiles.read(tile_search.seen_vertices, "id BIGINT", [level.df]), name="min(id)"
    )
    other_labels = connected_components(
        checkpoint(
            tiles.read(tile_search.unseen_edges, "src BIGINT, dst BIGINT", [level.df])
        )
    )
    hub_labels = visited.compacted().select(
        "id", F.lit(visited.totals["name"]), F.lit(visited.rows)
    )
    return checkpoint(other_labels.df.union(hub_labels)).kept_spread()


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """Return the ``edge`` fields of the minimum spanning forest of ``(src, dst, edge)`` links.

    ``edge`` is a struct that acts as the weight and must be unique. In each iteration, every component selects its
    minimum outgoing link (Borůvka), which at least halves the number of components.
    """
    candidates = checkpoint(links)
    forest = [candidates.df.where("false")]
    while candidates.rows:
        incident = candidates.df.selectExpr(
            "explode(array(src, dst)) AS fragment", "struct(edge, src, dst) AS offer"
        )
        min_links = checkpoint(
            incident.groupBy("fragment")
            .agg(F.expr("min(offer) AS best"))
            .select("best.*")
            .distinct()
        )
        forest.append(min_links.df)
        labelled = join_endpoints(
            candidates.df, connected_components(min_links).select("id", "component")
        )
        cross_links = labelled.where("src_component <> dst_component")
        candidates = checkpoint(
            cross_links.selectExpr(
                "src_component AS src", "dst_component AS dst", "edge"
            )
        )
    return union_all(forest).select("edge.*")


def _choose_leaders(edges: Checkpoint, seed: int) -> Checkpoint:
    """Map each vertex to its leader: the vertex with the lowest hash among itself and its neighbours."""
    min_hash_nbr = F.expr(f"min_by(nbr, xxhash64(nbr, {seed})) AS nbr")
    candidates = (
        to_bidirectional_arcs(edges.df.select("src", "dst"))
        .groupBy("id")
        .agg(min_hash_nbr)
    )
    return checkpoint(
        candidates.selectExpr(
            "id", f"IF(xxhash64(id, {seed}) < xxhash64(nbr, {seed}), id, nbr) AS leader"
        )
    )


def _relabel_by_min_id(labels: Checkpoint) -> Checkpoint:
    by_label = labels.df.groupBy("component")
    stats = checkpoint(
        by_label.agg(F.expr("min(id) AS name"), F.expr("count(1) AS component_size"))
    )
    return checkpoint(
        skew_join(labels.df, stats, ["component"]).selectExpr(
            "id", "name AS component", "component_size"
        )
    )
