"""Message passing over a property graph, either for a single round or until no more messages are sent.

``to_src`` and ``to_dst`` are expressions over the columns of ``PropertyGraph.triplets``. They define the messages sent
to each edge's source and destination. Null messages are dropped.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.property_graph import PropertyGraph
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import RepeatedJoin, join_endpoints
from tieflow.plans.layers import LayeredTable
from tieflow.plans.steps import planned_once
from tieflow.plans.tiles import TiledGraph, is_arrow_compatible

# SQL predicate that selects the active edges for each direction.
DIRECTIONS = {
    "out": "src_is_active",
    "in": "dst_is_active",
    "either": "src_is_active OR dst_is_active",
    "both": "src_is_active AND dst_is_active",
}

# If more than 1 in N vertices is active, looking up their neighbours costs more than sending all vertices to tiles.
_FEW_ACTIVE = 16

# A hop is narrow if it decreases fewer than 1 in N labels.
_NARROW_HOP = 32


def aggregate_neighbors(
    graph: PropertyGraph,
    *aggregates: Column,
    to_src: Column | None = None,
    to_dst: Column | None = None,
) -> DataFrame:
    """Aggregate the incoming ``message`` values per vertex. Vertices that receive no messages are omitted."""
    return (
        _send_messages(graph.triplets(), to_src, to_dst).groupBy("id").agg(*aggregates)
    )


def collect_neighbors(
    triplets: DataFrame, to_src: Column | None = None, to_dst: Column | None = None
) -> DataFrame:
    """Collect each vertex's incoming messages into a sorted array, including duplicates: ``(id, received)``.

    ``triplets`` can be a plain edge table if the messages use no attributes. Duplicates are shuffled as counts, but
    each output row grows with its vertex's degree. For graphs with supernodes, use ``adjacency_pages`` instead.
    """
    message_counts = (
        _send_messages(triplets, to_src, to_dst).groupBy("id", "message").count()
    )
    runs_expr = "sort_array(collect_list(struct(message, count)))"
    received_expr = f"flatten(transform({runs_expr}, run -> array_repeat(run.message, int(run.count)))) AS received"
    return message_counts.groupBy("id").agg(F.expr(received_expr))


def active_edges(
    edges: DataFrame, active: DataFrame, directions: Sequence[str] = ("either",)
) -> DataFrame:
    """Return the edges incident to an ``id`` in ``active``, with one row per matching ``direction``."""
    flags = checkpoint(active.select("id").distinct()).select("id", "true AS is_active")
    matches_sql = ", ".join(
        f"IF({_active_edge_predicate(direction)}, '{direction}', NULL)"
        for direction in directions
    )
    return (
        join_endpoints(edges, flags, "left")
        .where(DIRECTIONS["either"])
        .select(F.expr(f"explode(array({matches_sql})) AS direction"), *edges.columns)
        .where("direction IS NOT NULL")
    )


@dataclass(frozen=True, eq=False)
class PropagationRules:
    """Rules for sending messages, merging them and updating vertices. See ``propagate`` for the fields."""

    initial_message: Column
    merge: Column
    update: Mapping[str, Column]
    to_src: Column | None = None
    to_dst: Column | None = None
    direction: str = "either"

    def __post_init__(self) -> None:
        _active_edge_predicate(self.direction)

    def started(self, vertices: DataFrame) -> DataFrame:
        """Apply the initial message to all vertices as round 0."""
        return self._updated(vertices.withColumn("message", self.initial_message), 0)

    def delivered(
        self, triplets: DataFrame, vertices: Checkpoint, round_no: int
    ) -> DataFrame:
        """Send messages along ``triplets``, then update and return only the ``vertices`` that received one."""
        return self._updated(
            self._merged(triplets).join(vertices.hinted(), "id"), round_no
        )

    def after(
        self, triplets: DataFrame, vertices: Checkpoint, round_no: int
    ) -> DataFrame:
        """Send messages along ``triplets`` and return all ``vertices``, updating those that received one."""
        joined = vertices.hinted().join(
            self._merged(triplets).withColumn("_round_no", F.lit(round_no)),
            "id",
            "left",
        )
        has_message = F.isnotnull("_round_no")
        updates = {
            name: F.when(has_message, expr).otherwise(F.col(f"`{name}`"))
            for name, expr in self.update.items()
        }
        updated = joined.withColumn(
            "round_no", F.coalesce("_round_no", "round_no")
        ).withColumns(updates)
        return updated.select(*(f"`{name}`" for name in vertices.df.columns))

    def _merged(self, triplets: DataFrame) -> DataFrame:
        return (
            _send_messages(triplets, self.to_src, self.to_dst)
            .groupBy("id")
            .agg(self.merge.alias("message"))
        )

    def _updated(self, receivers: DataFrame, round_no: int) -> DataFrame:
        return (
            receivers.withColumn("round_no", F.lit(round_no))
            .withColumns(dict(self.update))
            .drop("message")
        )


def propagate(
    graph: PropertyGraph,
    initial_message: Column,
    merge: Column,
    update: Mapping[str, Column],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    max_rounds: int | None = None,
    direction: str = "either",
) -> PropertyGraph:
    """Run Pregel (Malewicz et al., 2010) rounds until no messages are sent or ``max_rounds`` is reached.

    ``merge`` is an aggregate over ``message``. ``update`` computes a receiver's new attributes from its current ones,
    the merged ``message`` and ``round_no``. Round 0 updates every vertex with ``initial_message``. In later rounds, an
    edge sends messages only if the endpoints specified by ``direction`` received one in the previous round.

    Once few vertices are active, each round reads only the endpoints of their edges and writes only the receivers.
    """
    rules = PropagationRules(initial_message, merge, update, to_src, to_dst, direction)
    active = checkpoint(rules.started(graph.vertices))
    state = LayeredTable(active, ["id"])
    run_rounds(
        rules, graph.edges, state, active, max_rounds=max_rounds, tiled=graph.tiles
    )
    return PropertyGraph(state.current().df.drop("round_no"), graph.edges)


def run_rounds(
    rules: PropagationRules,
    edges: DataFrame,
    state: LayeredTable,
    active: Checkpoint,
    rounds_done: int = 0,
    max_rounds: int | None = None,
    tiled: Callable[[], TiledGraph | None] = lambda: None,
) -> None:
    """Run the remaining rounds, writing to ``state``. ``active`` holds the receivers from round ``rounds_done``.

    If the vertices are too large to broadcast and ``tiled`` returns a tiled graph, they are shuffled to the edge tiles.
    """
    with RepeatedJoin(edges, ["src"]) as by_src, RepeatedJoin(edges, ["dst"]) as by_dst:
        joins = {"src": by_src, "dst": by_dst}
        while active.rows and rounds_done != max_rounds:
            vertices = state.current()
            tiles = (
                tiled()
                if not vertices.is_small and is_arrow_compatible(vertices.df, "id")
                else None
            )
            full_scan = tiles is not None and (
                not active.is_small or active.rows * _FEW_ACTIVE > state.layers[0].rows
            )
            candidate_edges = edges
            if not vertices.is_small and not state.is_busy and not full_scan:
                if active.is_small:
                    candidate_edges = checkpoint(
                        _filter_active_edges(edges, active, rules.direction)
                    ).df
                    vertices = state.look_up(_distinct_endpoints(candidate_edges))
                else:
                    vertices = state.look_up(
                        _get_active_endpoints(joins, active, rules.direction)
                    )
            flagged = vertices.select("*", f"round_no = {rounds_done} AS is_active")
            if vertices.is_small:
                triplets = join_endpoints(candidate_edges, flagged).where(
                    DIRECTIONS[rules.direction]
                )
            elif tiles:
                triplets = tiles.with_ends(flagged, touching="is_active").where(
                    DIRECTIONS[rules.direction]
                )
            else:
                triplets = _build_active_triplets(
                    joins, flagged, active, rules.direction if rounds_done else "out"
                )
            rounds_done += 1
            if full_scan:
                active = state.rewrite(
                    rules.after(triplets, vertices, rounds_done),
                    f"round_no = {rounds_done}",
                )
            else:
                active = state.write(rules.delivered(triplets, vertices, rounds_done))


def propagate_min_labels(
    arcs: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    rise: int = 0,
    enough: float = math.inf,
) -> DataFrame:
    """Propagate ``label`` from ``id`` to ``nbr``, adding ``rise`` per hop and keeping the minimum at each vertex.

    ``keys`` contains ``id`` and any columns that identify separate graphs. Unreached vertices are omitted. A hop that
    decreases only a few labels writes only the changed rows.

    A caller that propagates a single label and traverses the last few paths itself can set ``enough`` to stop early.
    Propagation then ends at the first narrow hop after which the state has more than ``enough`` rows.
    """
    frontier = checkpoint(labels.selectExpr(*keys, "label", "true AS fell"))
    state = LayeredTable(frontier, keys)
    is_lower = "held_label IS NULL OR label < held_label"
    with planned_once(frontier.spark), RepeatedJoin(
        arcs, keys, cache=True
    ) as adjacency:
        while frontier.rows and state.current().rows <= max(
            enough, _NARROW_HOP * frontier.rows
        ):
            msgs = (
                adjacency.join(frontier)
                .withColumn("id", F.col("nbr"))
                .selectExpr(*keys, f"label + {rise} AS label")
            )
            if state.is_busy:
                # All rows are rewritten anyway, so merge them in the same shuffle that aggregates the messages.
                existing = state.current().df.selectExpr(*keys, "label AS held_label")
                grouped = msgs.unionByName(existing, allowMissingColumns=True).groupBy(
                    *keys
                )
                candidates = grouped.agg(
                    F.expr("min(label) AS label"),
                    F.expr("min(held_label) AS held_label"),
                )
                min_labels = candidates.selectExpr(
                    *keys, f"{is_lower} AS fell", "least(label, held_label) AS label"
                )
                frontier = state.rewrite(min_labels, "fell")
            else:
                candidates = state.beside(
                    msgs.groupBy(*keys).agg(F.expr("min(label) AS label")),
                    may_broadcast=False,
                )
                frontier = state.write(
                    candidates.where(is_lower).selectExpr(
                        *keys, "label", "true AS fell"
                    )
                )
    return state.current().df.select(*keys, "label")


def _get_active_endpoints(
    joins: Mapping[str, RepeatedJoin], active: Checkpoint, direction: str
) -> Checkpoint:
    """Return the distinct endpoints of all potentially active edges."""
    join_keys = {"in": ["dst"], "either": ["src", "dst"]}.get(direction, ["src"])
    return _distinct_endpoints(
        union_all(joins[key].join(active.select(f"id AS {key}")) for key in join_keys)
    )


def _filter_active_edges(
    edges: DataFrame, active: Checkpoint, direction: str
) -> DataFrame:
    """Select the active edges in a single scan. Assumes ``active`` is small enough to broadcast."""
    flagged = join_endpoints(edges, active.select("id", "true AS is_active"), "left")
    return flagged.where(DIRECTIONS[direction]).select(
        *(f"`{name}`" for name in edges.columns)
    )


def _distinct_endpoints(edges: DataFrame) -> Checkpoint:
    return checkpoint(edges.selectExpr("explode(array(src, dst)) AS id").distinct())


def _build_active_triplets(
    joins: Mapping[str, RepeatedJoin],
    vertices: Checkpoint,
    active: Checkpoint,
    direction: str,
) -> DataFrame:
    """Join active vertices to the edge partitions, then shuffle only the matching edges to join the other endpoint."""
    senders = active.select("*", "true AS is_active")

    def prefix_columns(key: str, table: Checkpoint) -> Checkpoint:
        attributes = (
            f"`{name}` AS `{key}_{name}`" for name in table.df.columns if name != "id"
        )
        return table.select(f"id AS {key}", *attributes)

    def build_triplets(key: str, other_key: str) -> DataFrame:
        edges = joins[key].join(prefix_columns(key, senders))
        return joins[other_key].join_part(
            edges,
            prefix_columns(other_key, senders if direction == "both" else vertices),
        )

    if direction == "in":
        return build_triplets("dst", "src")
    if direction == "either":
        return build_triplets("src", "dst").unionByName(
            build_triplets("dst", "src").where("NOT src_is_active")
        )
    return build_triplets("src", "dst")


def _active_edge_predicate(direction: str) -> str:
    if direction not in DIRECTIONS:
        raise ValueError(
            f"direction must be one of {list(DIRECTIONS)}, not {direction!r}"
        )
    return DIRECTIONS[direction]


def _send_messages(
    triplets: DataFrame, to_src: Column | None, to_dst: Column | None
) -> DataFrame:
    message_structs = [
        F.struct(F.col(endpoint).alias("id"), message.alias("message"))
        for endpoint, message in (("src", to_src), ("dst", to_dst))
        if message is not None
    ]
    if not message_structs:
        raise ValueError("give to_src, to_dst or both")
    return triplets.select(F.inline(F.array(*message_structs))).where(
        "message IS NOT NULL"
    )
