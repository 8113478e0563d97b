"""Streaming jobs that incrementally maintain edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.changes import is_tie_event, latest_tie_events
from tieflow.plans.checkpoints import checkpoint
from tieflow.sources.edge_lists import filter_malformed_lines, parse_edges
from tieflow.sources.store import Store, Table
from tieflow.streaming.feeds import TIE_EVENTS
from tieflow.streaming.sink import StoredStream

_EDGE_KEY = ["src", "dst"]


def ingest_edge_lists(lines: DataFrame, path: str) -> StoredStream:
    """Count the canonical edges in a stream of ``(file_name, line)``. Each file must arrive in a single micro-batch.

    Tables: ``edges (src, dst, copies, file_count)``, and ``quarantine`` with the malformed lines.
    """
    store = Store(
        lines.sparkSession,
        path,
        edges=Table(
            "src BIGINT, dst BIGINT, copies BIGINT, file_count BIGINT", key=_EDGE_KEY
        ),
        quarantine=Table("file_name STRING, line STRING"),
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        grouped_edges = parse_edges(batch_df, strict=False).groupBy(*_EDGE_KEY)
        counts = checkpoint(
            grouped_edges.agg(
                F.expr("count(1) AS copies"),
                F.expr("count(DISTINCT file_name) AS file_count"),
            )
        )
        return {
            "edges": store.added_to("edges", counts),
            "quarantine": filter_malformed_lines(batch_df),
        }

    return StoredStream(lines, store, compute_changes)


def track_ties(events: DataFrame, path: str) -> StoredStream:
    """Maintain the state of every tie from add and remove events that may be duplicated or arbitrarily late.

    Tables: ``ties (src, dst, is_present, event_time, event_id, events)`` with each pair's latest event and distinct
    event count, and ``quarantine`` with the invalid events. Lateness is unbounded, so deduplication must retain every
    event id. The ids are stored in the ``seen`` table, which each micro-batch scans, so the stream itself is stateless.
    """
    schema = "src BIGINT, dst BIGINT, is_present BOOLEAN, event_time TIMESTAMP, event_id BIGINT, events BIGINT"
    tables = {
        "ties": Table(schema, key=_EDGE_KEY),
        "quarantine": Table(TIE_EVENTS),
        "seen": Table("event_id BIGINT"),
    }
    store = Store(events.sparkSession, path, **tables)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        deduped_batch = checkpoint(batch_df.dropDuplicates(["event_id"]))
        duplicate_ids = store.read("seen").join(
            deduped_batch.select("event_id").hinted(), "event_id", "left_semi"
        )
        new_events = deduped_batch.df.join(
            checkpoint(duplicate_ids).hinted(), "event_id", "left_anti"
        )
        tie_updates = checkpoint(latest_tie_events(new_events))
        merged_ties = (
            tie_updates.df.unionByName(
                store.read("ties").join(tie_updates.hinted(), _EDGE_KEY, "left_semi")
            )
            .groupBy(*_EDGE_KEY)
            .agg(
                F.expr("max(struct(event_time, event_id, is_present)) AS latest"),
                F.expr("sum(events) AS events"),
            )
        )
        return {
            "ties": merged_ties.select(*_EDGE_KEY, "latest.*", "events"),
            "quarantine": new_events.where(~is_tie_event()),
            "seen": new_events.select("event_id"),
        }

    return StoredStream(events, store, compute_changes)
