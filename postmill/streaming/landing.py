"""Ingest topic messages into the landing folder and clean newly landed files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postmill.plans.post_store import to_landed_posts, decode_object_records
from postmill.schema import CLEAN_POST_SCHEMA
from postmill.sinks.tables import Appendable, DayTable
from postmill.sources.landing import to_landing_records
from postmill.streaming.append import quarantine_rejects
from postmill.streaming.run import Batch, StreamRun

LANDED_POST = {
    "object_key": "string",
    "pos": "int",
    "landed_at": "timestamp_ntz",
} | CLEAN_POST_SCHEMA


def start_landing(
    messages: DataFrame, landing: DayTable, run: StreamRun
) -> StreamingQuery:
    """Write each message with a non-null value to the landing table exactly once, unparsed."""
    return run.for_each_new_message(
        messages,
        lambda batch: landing.append(to_landing_records(batch.rows), batch.name),
    )


def start_landed_cleaning(
    landing_records: DataFrame,
    table: Appendable,
    quarantine: Appendable,
    run: StreamRun,
) -> StreamingQuery:
    """Clean and append the valid records of each new file, with their source object key."""

    def write_batch(batch: Batch) -> None:
        quarantine_rejects(batch, quarantine)
        table.append(to_landed_posts(batch.rows), batch.name)

    return run.for_each_batch(decode_object_records(landing_records), write_batch)
