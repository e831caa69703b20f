"""Real-time job that streams messages from the topic to the append table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postmill.operators.clean import clean
from postmill.operators.records import decode_messages, is_rejected, is_valid
from postmill.schema import RECORD_ID_SCHEMA, STORED_POST_SCHEMA
from postmill.sinks.existing_files import ExistingParquetTable
from postmill.sinks.jdbc import KeylessJdbcTable
from postmill.sinks.tables import Appendable
from postmill.streaming.run import Batch, StreamRun

STREAMED_POST = RECORD_ID_SCHEMA | STORED_POST_SCHEMA


def message_records(messages: DataFrame) -> DataFrame:
    """Decode messages into records. An empty array still yields a row, so its offset is tracked."""
    return decode_messages(messages, "msg_value", keep_empty=True)


def clean_valid_records(records: DataFrame) -> DataFrame:
    """Select and clean the valid records, using the message timestamp as their version."""
    return clean(records.where(is_valid())).withColumn("ts", col("msg_ts"))


def quarantine_rejects(batch: Batch, quarantine: Appendable) -> None:
    """Quarantine rejected records. Skip the write if there are none, to avoid empty files."""
    rejected_df = batch.rows.where(is_rejected())
    if not rejected_df.isEmpty():
        quarantine.append(rejected_df, batch.name)


def start_append_to_existing(
    messages: DataFrame,
    table: ExistingParquetTable | KeylessJdbcTable,
    quarantine: Appendable,
    run: StreamRun,
) -> StreamingQuery:
    """Stream cleaned records into an existing table without changing its schema.

    The table must have the ten ``APPENDED_POST_SCHEMA`` columns and is validated before the stream
    starts. A follower count that overflows the target column type is stored as null.
    """

    def write_batch(batch: Batch) -> None:
        quarantine_rejects(batch, quarantine)
        count = col("follower_count").try_cast(table.schema["follower_count"])
        table.append(
            clean_valid_records(batch.rows).withColumn("follower_count", count),
            batch.name,
        )

    table.check()
    return run.for_each_new_message(messages, write_batch, message_records)


def start_clean_append(
    messages: DataFrame,
    table: Appendable,
    quarantine: Appendable,
    run: StreamRun,
    after_write: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Clean and append each valid record once, and quarantine invalid records with their errors.

    ``after_write`` is called with each batch after its records are written but before the batch is
    committed. If it raises, the job stops and replays that batch on restart.
    """

    def write_batch(batch: Batch) -> None:
        quarantine_rejects(batch, quarantine)
        table.append(clean_valid_records(batch.rows), batch.name)
        if after_write:
            after_write(batch)

    return run.for_each_new_message(messages, write_batch, message_records)
