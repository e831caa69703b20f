"""Sessionize each post's events, with exact results for arbitrarily late data.

Spark's ``session_window`` either needs a watermark, which drops late events, or rewrites all
sessions in every batch. It also sends all of a hot post's events to one task. This job stores
sessions in a keyed table instead, and each batch upserts only those it extends or merges.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import MINUTE, interval_seconds, time_bucket_index
from postmill.operators.feed import filter_events_with_post_id
from postmill.operators.keyed import newest_first
from postmill.sinks.keyed_table import IS_DELETED, KeyedTable
from postmill.streaming.run import Batch, StreamRun

SESSION = {
    "unique_id": "string",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "n_events": "bigint",
}


@dataclass(frozen=True)
class PostSessions:
    """Per-post sessions that end after more than ``gap`` seconds of inactivity."""

    folder: Folder
    gap: int = 30 * MINUTE

    def start(self, events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start sessionizing a stream of raw events, deduplicated by event ID."""
        post_events = filter_events_with_post_id(events).select(
            "event_id", "unique_id", "ts"
        )
        return run.for_each_new(post_events, ["event_id"], "ts", self._update)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._table.read().select(*SESSION)

    @property
    def _table(self) -> KeyedTable:
        schema = SESSION | {
            "last_slot": "bigint",
            "batch_id": "bigint",
            IS_DELETED: "boolean",
        }
        key_cols = ["unique_id", "first_ts"]
        return KeyedTable(
            self.folder,
            schema,
            key_cols,
            newest_first("batch_id"),
            sort_by=["last_slot"],
        )

    def _update(self, batch: Batch) -> None:
        bucket = time_bucket_index(col("ts"), self.gap)
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even the hottest post to two rows per hour at the default gap.
        partial_sessions = batch.rows.groupBy("unique_id", bucket).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_events"),
        )
        # A session's end time never decreases, so file statistics can safely prune old sessions.
        may_merge = col("last_slot") >= batch.rows.agg(F.min(bucket)).first()[0] - 1
        stored_sessions = self._table.read_part(
            lambda sessions: batch.part_of(sessions.where(may_merge), "unique_id")
        ).select(*SESSION, col("first_ts").alias("stored_as"))
        intervals = stored_sessions.unionByName(
            partial_sessions.select(*SESSION), allowMissingColumns=True
        )
        metadata_cols = {
            "last_slot": time_bucket_index(col("last_ts"), self.gap),
            "batch_id": lit(batch.number),
        }
        self._table.put(self._merge(intervals).withColumns(metadata_cols), batch.name)

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        post_window = Window.partitionBy("unique_id").orderBy("first_ts")
        prev_max_end = F.max("last_ts").over(
            post_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        first_ts = col("first_ts")
        start = col("start")
        new_start = when(
            prev_max_end.isNull()
            | (first_ts - prev_max_end > interval_seconds(self.gap)),
            first_ts,
        )
        # Each interval contributes to its session and, if its key changed, tombstones the old key.
        keys = array_distinct(array(start, coalesce("stored_as", start)))
        return (
            intervals.withColumn("start", new_start)
            .withColumn("start", F.max(start).over(post_window))
            .withColumn("first_ts", explode(keys))
            .groupBy("unique_id", "first_ts", (first_ts != start).alias(IS_DELETED))
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.sum("n_events").alias("n_events"),
                bool_or(isnull("stored_as")).alias("has_new_piece"),
            )
            .where(col("has_new_piece") | col(IS_DELETED))
        )
