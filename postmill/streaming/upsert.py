"""Stream upserts from the topic directly into the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postmill.sinks.keyed_table import Upsertable
from postmill.sinks.tables import Appendable
from postmill.streaming.append import (
    message_records,
    quarantine_rejects,
    clean_valid_records,
)
from postmill.streaming.run import Batch, StreamRun


def start_upsert(
    messages: DataFrame, store: Upsertable, quarantine: Appendable, run: StreamRun
) -> StreamingQuery:
    """Upsert each batch. Rows are versioned, so a late message never overwrites a newer row."""

    def write_batch(batch: Batch) -> None:
        quarantine_rejects(batch, quarantine)
        store.upsert(clean_valid_records(batch.rows), batch.name)

    return run.for_each_new_message(
        messages.drop("origin_id"), write_batch, message_records
    )
