"""Producers that publish API requests or a full source table to the topic."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from postmill.functions.clock import instant_to_ntz
from postmill.functions.wire import serialize_post
from postmill.intermediate import cached
from postmill.operators.records import decode_bodies, is_rejected, is_valid
from postmill.schema import RAW_POST_SCHEMA, conform_to_schema
from postmill.sinks.tables import Appendable
from postmill.sources.connectors import Connector
from postmill.sources.jdbc import read_jdbc_partitioned
from postmill.sources.topic import Topic


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate that each request body is a single valid record. Arrays are rejected."""
    return decode_bodies(requests, "body")


def publish_validated_requests(
    validated: DataFrame, topic: Topic, quarantine: Appendable, batch: str | None = None
) -> None:
    """Publish valid requests, dropping extra fields, and quarantine the rejected ones."""
    accepted = validated.where(is_valid())
    topic.publish(_to_messages(accepted, col("request_id"), col("received_at")), batch)
    quarantine.append(validated.where(is_rejected()), batch)


def publish_requests(
    requests: DataFrame, topic: Topic, quarantine: Appendable, batch: str | None = None
) -> None:
    """Validate each request once and route it to either the topic or the quarantine."""
    with cached(validate_requests(requests)) as validated:
        publish_validated_requests(validated, topic, quarantine, batch)


def read_source_posts(
    spark: SparkSession,
    source: Connector,
    index_column: str = "post_index",
    connections: int = 8,
) -> DataFrame:
    """Read the full source table, using parallel connections for JDBC sources."""
    source_schema = {
        index_column if name == "post_index" else name: RAW_POST_SCHEMA[name]
        for name in RAW_POST_SCHEMA
    }
    if source.format == "jdbc":
        posts = conform_to_schema(
            read_jdbc_partitioned(spark, source, index_column, connections),
            source_schema,
        )
    else:
        posts = source.read(spark, source_schema)
    return posts.toDF(*RAW_POST_SCHEMA)


def publish_table(posts: DataFrame, topic: Topic, batch: str | None = None) -> None:
    """Publish every source row without validation or cleaning.

    Post indexes repeat across batches, so each batch is published as a separate series.
    """
    messages = _to_messages(
        posts, col("post_index"), instant_to_ntz(current_timestamp())
    )
    topic.publish(messages, batch, series=f"source {batch or uuid.uuid4().hex}")


def _to_messages(posts: DataFrame, origin_id: Column, sent_at: Column) -> DataFrame:
    return posts.select(
        origin_id.alias("origin_id"),
        sent_at.alias("msg_ts"),
        serialize_post().cast("binary").alias("msg_value"),
    )
