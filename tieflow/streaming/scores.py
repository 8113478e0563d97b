"""Streaming jobs that incrementally maintain exact edge betweenness."""

from pyspark.sql import DataFrame

from tieflow.functions.dates import utc_period_start
from tieflow.jobs.live_scores import LiveScores
from tieflow.operators.betweenness import edge_betweenness_per_graph
from tieflow.operators.changes import is_tie_event
from tieflow.operators.edges import canonical_edges
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.sources.store import Store, Table
from tieflow.streaming.sink import StoredStream


def track_betweenness(
    events: DataFrame, initial_edges: DataFrame, path: str
) -> StoredStream:
    """Score the initial graph if ``path`` is new, then update the scores from add and remove events.

    Table: ``scores (src, dst, component, betweenness)``. Each micro-batch rescores only the components that it changes.
    """
    live_scores = LiveScores(events.sparkSession, path)
    live_scores.initialize(initial_edges)
    return StoredStream(
        events, live_scores.store, live_scores.changes_for, steps_before=1
    )


def track_weekly_betweenness(events: DataFrame, path: str) -> StoredStream:
    """Score the ties added in each UTC week as a separate graph, allowing arbitrarily late events.

    Table: ``scores (week_start, src, dst, betweenness)``, partitioned by week. Weeks with new ties are fully rewritten.
    """
    key_cols = ["week_start", "src", "dst"]
    table = Table(
        "week_start DATE, src BIGINT, dst BIGINT, betweenness DOUBLE",
        key_cols,
        partition_by=["week_start"],
    )
    store = Store(events.sparkSession, path, scores=table)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        stored_ties = store.read("scores").select(*key_cols)
        add_events = canonical_edges(
            batch_df.where(is_tie_event()).where("kind = 'add' AND src <> dst")
        )
        batch_ties = (
            add_events.withColumn("week_start", utc_period_start("event_time", "week"))
            .select(*key_cols)
            .distinct()
        )
        new_ties = checkpoint(batch_ties.join(stored_ties, key_cols, "left_anti"))
        if not new_ties.rows:
            return {}
        affected_ties = skew_join(
            stored_ties,
            checkpoint(new_ties.df.select("week_start").distinct()),
            ["week_start"],
            "left_semi",
        )
        return {
            "scores": edge_betweenness_per_graph(
                affected_ties.unionByName(new_ties.df), ["week_start"]
            )
        }

    return StoredStream(events, store, compute_changes)
