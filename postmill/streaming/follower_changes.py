"""Track follower count changes per post, correcting them when late readings arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import calendar_date, interval_seconds
from postmill.intermediate import cached
from postmill.operators.feed import EVENT_ORDER, filter_known_follower_counts
from postmill.operators.keyed import first_per_key, newest_first
from postmill.operators.ordered import OrderedRows, apply_ordered_by_key, lag
from postmill.operators.skew import prefilter_by_batch_keys
from postmill.sinks.keyed_table import IS_DELETED, KeyedTable
from postmill.sinks.tables import DayTable
from postmill.streaming.run import Batch, StreamRun

_EVENT = {"event_id": "bigint", "unique_id": "string", "ts": "timestamp_ntz"}
_READING = _EVENT | {"new_count": "bigint"}
CHANGE = _EVENT | {"old_count": "bigint", "new_count": "bigint"}
_VERSION = CHANGE | {"batch_id": "bigint"}


@dataclass(frozen=True)
class FollowerChanges:
    """Maintain a changelog of follower counts.

    An in-order reading only needs the latest reading for its post, which is kept in a keyed table.
    A late reading can fall between any two stored readings, so the full history is also kept,
    partitioned by date, with the previous count on each row. The history is only scanned for late
    readings, and only from their date onwards.
    """

    folder: Folder

    def start(self, events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start tracking changes from a stream of raw events."""
        readings = filter_known_follower_counts(events).withColumnRenamed(
            "follower_count", "new_count"
        )
        return run.for_each_batch(readings, self._update)

    def read(self) -> DataFrame:
        """Return the current changelog."""
        return self._changes.read().select(*CHANGE)

    @property
    def _latest(self) -> KeyedTable:
        order_by = newest_first(*EVENT_ORDER)
        return KeyedTable(self.folder / "latest", _READING, ["unique_id"], order_by)

    @property
    def _history(self) -> DayTable:
        return DayTable(self.folder / "history", _VERSION, dated_by="ts")

    @property
    def _changes(self) -> KeyedTable:
        schema = _VERSION | {IS_DELETED: "boolean"}
        return KeyedTable(
            self.folder / "changes", schema, ["event_id"], newest_first("batch_id")
        )

    def _update(self, batch: Batch) -> None:
        """Apply a micro-batch to the changelog, history and latest readings.

        The latest readings are written last, so a replay sees the same state as the failed attempt.
        """
        if self._latest.has(batch.name):
            return
        latest = self._latest.read_part(lambda df: batch.part_of(df, "unique_id"))
        with cached(latest), cached(self._stored_neighbours(batch, latest)) as stored:
            incoming = batch.rows.withColumn("is_new", lit(True))
            readings = stored.withColumn("is_new", lit(False)).unionByName(incoming)
            revised = apply_ordered_by_key(
                readings, ["unique_id"], [*EVENT_ORDER, "is_new"], _recompute_changes
            )
            with cached(revised.withColumn("batch_id", lit(batch.number))) as versions:
                is_unchanged = col("old_count") == col("new_count")
                updates = versions.where(~(col("is_new") & is_unchanged))
                self._changes.put(
                    updates.withColumn(IS_DELETED, is_unchanged), batch.name
                )
                self._history.append(versions, batch.name)
        latest_in_batch = first_per_key(
            batch.rows, ["unique_id"], newest_first(*EVENT_ORDER)
        )
        self._latest.put(latest_in_batch, batch.name)

    def _stored_neighbours(self, batch: Batch, latest: DataFrame) -> DataFrame:
        """Return the latest readings, plus the history of posts that have late readings.

        History is read from the date of the earliest late reading. A synthetic seed row just before
        that date carries each post's preceding count.
        """
        earliest = F.min(struct(*EVENT_ORDER)).alias("earliest")
        joined = batch.rows.groupBy("unique_id").agg(earliest).join(latest, "unique_id")
        late_posts = joined.where(col("earliest") <= struct(*EVENT_ORDER))
        n_late, min_date = late_posts.agg(
            count("*"), F.min(calendar_date("earliest.ts"))
        ).first()
        if not n_late:
            return latest.select(*_READING)

        history = self._history.read(self._history.days_between(min_date))
        prior = prefilter_by_batch_keys(
            history.where(history.batch_id < batch.number),
            late_posts,
            "unique_id",
            n_late,
        )
        seed_rows = (
            first_per_key(prior, ["unique_id"], [*EVENT_ORDER, desc("batch_id")])
            .dropna(subset="old_count")
            .withColumn("ts", lit(min_date).cast("timestamp_ntz") - interval_seconds(1))
            .withColumns(
                {"new_count": col("old_count"), "event_id": lit(None).cast("bigint")}
            )
        )
        return latest.unionByName(prior.union(seed_rows).select(*_READING))


def _recompute_changes(readings: OrderedRows) -> DataFrame:
    """Return new readings and their immediate stored successors, each with its previous count."""
    is_new = col("is_new")
    event_id = col("event_id")
    # A redelivered reading sorts immediately after the stored row it duplicates.
    deduplicated = readings.with_running(twin=lag(event_id)).where(
        ~(is_new & event_id.eqNullSafe(col("twin")))
    )
    return (
        deduplicated.with_running(before=lag(struct("new_count", is_new)))
        .df.where(is_new | col("before.is_new"))
        .select(*_READING, is_new, col("before.new_count").alias("old_count"))
    )
