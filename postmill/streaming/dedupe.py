"""Deduplicate redelivered events in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postmill.operators.clean import clean
from postmill.sinks.tables import Appendable
from postmill.streaming.run import Batch, StreamRun

DELIVERY = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "unique_id": "string",
    "category": "string",
    "follower_count": "bigint",
}


def start_event_dedupe(
    events: DataFrame, table: Appendable, run: StreamRun
) -> StreamingQuery:
    """Write each ``event_id`` once, regardless of how late its duplicates arrive."""

    def write_batch(batch: Batch) -> None:
        table.append(batch.rows, batch.name)

    return run.for_each_new(
        clean(events).select(*DELIVERY), ["event_id"], "ts", write_batch
    )
