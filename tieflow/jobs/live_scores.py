"""A persisted table of exact betweenness scores, updated incrementally from edge change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.changes import latest_tie_events, rescore, scores_by_component
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.sources.store import DELETED, Store, Table

_EDGE_KEYS = ["src", "dst"]


class LiveScores:
    """Maintains a simple graph's edge betweenness and the latest event applied to each vertex pair."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark,
            path,
            scores=Table(
                "src BIGINT, dst BIGINT, component BIGINT, betweenness DOUBLE",
                key=_EDGE_KEYS,
            ),
            decisions=Table(
                "src BIGINT, dst BIGINT, event_time TIMESTAMP, event_id BIGINT",
                key=_EDGE_KEYS,
            ),
        )

    def scores(self) -> DataFrame:
        """Return a snapshot of the current ``(src, dst, betweenness)`` rows that is unaffected by later events."""
        return self.store.read("scores").drop("component")

    def initialize(self, edges: DataFrame) -> None:
        """Score the initial graph if the store has no commits yet."""
        if not self.store.steps:
            self.store.commit(scores=scores_by_component(Network.simple(edges)))

    def apply(self, events: DataFrame) -> None:
        """Apply events in a single commit, ignoring duplicates and events older than the latest one for their pair."""
        if changes := self.changes_for(events):
            self.store.commit(**changes)

    def changes_for(self, events: DataFrame) -> dict[str, DataFrame]:
        """Compute each table's upserts and deletes. Only components that gain or lose an edge are rescored."""
        applied_events = self.store.read("decisions").selectExpr(
            *_EDGE_KEYS, "struct(event_time, event_id) AS decided_by"
        )
        scores = self.store.read("scores")
        new_events = checkpoint(
            latest_tie_events(events.where("src <> dst"))
            .join(applied_events, _EDGE_KEYS, "left")
            .where("decided_by IS NULL OR struct(event_time, event_id) > decided_by")
            .join(scores, _EDGE_KEYS, "left")
            .selectExpr(
                *_EDGE_KEYS,
                "event_time",
                "event_id",
                "is_present",
                "is_present = isnull(component) AS flips",
            ),
            flips="count_if(flips)",
        )
        changes = {"decisions": new_events.df} if new_events.rows else {}
        if new_events.totals["flips"]:
            changed_edges = new_events.where("flips", rows=new_events.totals["flips"])
            tombstones = changed_edges.df.where("NOT is_present").select(
                *_EDGE_KEYS, F.lit(True).alias(DELETED)
            )
            changes["scores"] = rescore(scores, changed_edges).unionByName(
                tombstones, allowMissingColumns=True
            )
        return changes
