"""End-to-end real-time pipeline from requests through the topic to the append table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from postmill.plans.ingest import validate_requests, publish_validated_requests
from postmill.schema import MESSAGE_ID_SCHEMA, RECORD_ID_SCHEMA, STORED_POST_SCHEMA
from postmill.sinks.tables import Appendable
from postmill.sources.topic import Topic
from postmill.streaming.append import (
    message_records,
    quarantine_rejects,
    clean_valid_records,
)
from postmill.streaming.run import Batch, StreamRun

REQUESTED_POST = {"request_id": "bigint"} | STORED_POST_SCHEMA | RECORD_ID_SCHEMA


def start_publishing(
    requests: DataFrame, topic: Topic, request_quarantine: Appendable, run: StreamRun
) -> StreamingQuery:
    """Publish the valid requests in a stream and quarantine the rejected ones."""

    def publish_batch(batch: Batch) -> None:
        publish_validated_requests(batch.rows, topic, request_quarantine, batch.name)

    return run.for_each_batch(validate_requests(requests), publish_batch)


def start_consuming(
    topic: Topic, table: Appendable, quarantine: Appendable, run: StreamRun
) -> StreamingQuery:
    """Append one cleaned row per request.

    A retried publish gets a new offset from the broker, so messages are deduplicated by request ID
    and timestamp. The timestamp is needed because a source row may have the same ID. Messages from
    external producers have no ID and are deduplicated by partition and offset instead.
    """

    def write_batch(batch: Batch) -> None:
        quarantine_rejects(batch, quarantine)
        table.append(clean_valid_records(batch.rows), batch.name)

    fallback_key = when(col("request_id").isNull(), struct(*MESSAGE_ID_SCHEMA))
    messages = topic.read_stream().withColumnRenamed("origin_id", "request_id")
    keyed_df = messages.withColumn(
        "identity", struct("request_id", "msg_ts", fallback_key.alias("place"))
    )
    return run.for_each_new(
        keyed_df, ["identity"], "msg_ts", write_batch, message_records
    )


def run_realtime_path(
    requests: DataFrame,
    topic: Topic,
    table: Appendable,
    request_quarantine: Appendable,
    quarantine: Appendable,
    run: StreamRun,
) -> None:
    """Run both stages with separate checkpoints until they catch up or either terminates."""
    queries = [
        start_publishing(requests, topic, request_quarantine, run.stage("publish"))
    ]
    try:
        if run.until_caught_up:
            queries[0].awaitTermination()
        queries.append(start_consuming(topic, table, quarantine, run.stage("consume")))
        active_queries = queries[1:] if run.until_caught_up else queries
        while not any(query.awaitTermination(1) for query in active_queries):
            continue
    finally:
        for query in queries:
            query.stop()
