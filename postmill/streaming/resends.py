"""Throttle resends: emit a post, then suppress it for an event-time interval.

Spark's ``dropDuplicatesWithinWatermark`` evicts state only between batches, keeps an arbitrary
event from each burst and drops late events. This job throttles by event time within each batch,
so for a time-ordered feed the output does not depend on batch boundaries.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import (
    HOUR,
    ntz_literal,
    interval_seconds,
    time_bucket_index,
)
from postmill.functions.columns import integer_divide
from postmill.intermediate import cached, materialized
from postmill.operators.clean import clean
from postmill.operators.feed import EVENT_ORDER
from postmill.operators.keyed import top_n_per_key
from postmill.operators.skew import lookup
from postmill.schema import omit_fields
from postmill.sinks.tables import DayTable
from postmill.streaming.dedupe import DELIVERY
from postmill.streaming.run import Batch, StreamRun

# Maximum events shuffled per post and time bucket (``memory`` seconds wide) in one pass.
EVENTS_PER_SLOT = 500

_EMITTED_DELIVERY = DELIVERY | {"is_late": "boolean"}


@dataclass(frozen=True)
class ResendFilter:
    """Emit an event only if it is over ``memory`` seconds after its post's last emitted event.

    Within a batch, events are processed in order of ``ts``, then ``event_id``. An event with a null
    ``unique_id`` is treated as a separate post.

    The watermark is ``memory`` seconds behind the latest event emitted by earlier batches. Events
    older than the watermark cannot be checked against the retained history. They are throttled only
    against other late events in the same batch, and are emitted with ``is_late`` set.

    The job uses no state store. It reads its history from its own output, starting ``memory``
    seconds before the watermark, and never scans older date partitions.
    """

    folder: Folder
    memory: int = HOUR

    def start(self, events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start filtering a stream of raw events."""
        return run.for_each_batch(clean(events).select(*DELIVERY), self._write)

    def read(self) -> DataFrame:
        """Return the events emitted so far."""
        return self._table.read().select(*_EMITTED_DELIVERY)

    @property
    def _table(self) -> DayTable:
        return DayTable(
            self.folder, _EMITTED_DELIVERY | {"batch_name": "string"}, dated_by="ts"
        )

    def _write(self, batch: Batch) -> None:
        is_late, history = self._recall(batch)
        deliveries = batch.rows.withColumns({"is_late": is_late, "is_new": lit(True)})
        with ExitStack() as caches:
            emitted = _throttle_deliveries(
                deliveries.unionByName(history), self.memory, caches
            )
            self._table.append(
                emitted.withColumn("batch_name", lit(batch.name)), batch.name
            )

    def _recall(self, batch: Batch) -> tuple[Column, DataFrame]:
        """Return the late-event predicate and the emitted events within the lookback window.

        Rows from the current batch are excluded, since a failed attempt may have written some.
        """

        def read_emitted(days: list[date]) -> DataFrame:
            df = self._table.read(days).where(col("batch_name") != batch.name)
            return df.where("NOT is_late").select(
                *_EMITTED_DELIVERY, lit(False).alias("is_new")
            )

        interval = timedelta(seconds=self.memory)
        for day in reversed(self._table.days_between()):
            if max_ts := read_emitted([day]).agg(F.max("ts")).first()[0]:
                watermark = ntz_literal(max_ts - interval)
                cutoff_ts = max_ts - 2 * interval
                recent = read_emitted(self._table.days_between(cutoff_ts.date()))
                return col("ts") < watermark, recent.where(
                    recent.ts >= ntz_literal(cutoff_ts)
                )
        return lit(False), read_emitted([])


def _throttle_deliveries(
    deliveries: DataFrame, gap: int, caches: ExitStack
) -> DataFrame:
    """Return the new deliveries to emit. Input rows with ``is_new`` false were already emitted.

    To limit skew from hot keys, only a post's first events in each bucket of ``gap`` seconds are
    shuffled. If the next event to emit may have been truncated, the scan for that post stops. The
    next pass resumes it with buckets aligned to the end of its suppression interval.
    """
    fallback_key = when(isnull("unique_id"), col("event_id"))
    deliveries = deliveries.withColumn(
        "post", struct("unique_id", "is_late", fallback_key)
    )
    pending = deliveries.withColumn("slot", time_bucket_index(col("ts"), gap))
    emitted_dfs = []
    while True:
        scans = caches.enter_context(
            cached(_scan_deliveries_by_post(pending, gap), compressed=False)
        )
        emitted_dfs.append(scans.select(inline("passed")).where("is_new"))
        incomplete = scans.where("has_stopped")
        if not incomplete.count():
            return reduce(DataFrame.union, emitted_dfs)
        resume_ts = (element_at("passed", -1)["ts"] + interval_seconds(gap)).alias(
            "due"
        )
        pending = (
            lookup(
                deliveries,
                materialized(incomplete.select("post", resume_ts)),
                ["post"],
                "inner",
            )
            .where("is_new AND ts > due")
            .withColumn(
                "slot", integer_divide(col("ts") - col("due"), interval_seconds(gap))
            )
        )


def _scan_deliveries_by_post(deliveries: DataFrame, gap: int) -> DataFrame:
    """Return each post's emitted deliveries, history first, and whether its scan stopped early."""
    sort_cols = ["is_new", *EVENT_ORDER]
    event_struct = struct(
        *sort_cols, "slot", "place", *omit_fields(_EMITTED_DELIVERY, *sort_cols)
    )
    events = col("steps")

    def build_state(emitted: Column, has_stopped: Column) -> Column:
        return struct(emitted.alias("passed"), has_stopped.alias("has_stopped"))

    def update_state(acc: Column, event: Column) -> Column:
        emitted = acc["passed"]
        last_emitted = element_at(emitted, -1)
        should_emit = ~event["is_new"] | (
            event["ts"] - last_emitted["ts"] > interval_seconds(gap)
        )
        is_truncated = (event["place"] == EVENTS_PER_SLOT) & (
            event["slot"] > last_emitted["slot"]
        )
        return (
            when(acc["has_stopped"], acc)
            .when(should_emit, build_state(array_append(emitted, event), lit(False)))
            .otherwise(build_state(emitted, is_truncated))
        )

    initial_state = build_state(F.slice(events, 1, 1), lit(False))
    final_state = aggregate(
        F.slice(events, 2, size(events)), initial_state, update_state
    )
    return (
        top_n_per_key(
            deliveries, ["post", "slot", "is_new"], EVENT_ORDER, EVENTS_PER_SLOT
        )
        .groupBy("post")
        .agg(sort_array(collect_list(event_struct)).alias("steps"))
        .select("post", inline(array(final_state)))
    )
