"""Queries that publish, decode, clean and sample records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postmill.operators.clean import clean
from postmill.operators.flatten import flatten_json
from postmill.operators.picking import every, hash_sample, select_rows_by_position
from postmill.operators.records import decode_bodies
from postmill.operators.union import union_tables
from postmill.plans.event_log import CLEAN_EVENT_SCHEMA
from postmill.plans.ingest import publish_requests, publish_table, read_source_posts
from postmill.plans.validation import (
    VALIDATION_RESULT_SCHEMA,
    get_parseable_records,
    validate_topic,
)
from postmill.queries.workspace import Workspace
from postmill.schema import (
    RAW_POST_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
)
from postmill.sources.tables import read_for_parsing, read_table, table_connector
from postmill.sources.topic import FolderTopic


def ingest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid API requests and return the decoded messages."""
    workspace = Workspace(spark, data_dir, "ingest")
    topic = FolderTopic(workspace.folder / "topic")
    rejected_requests = workspace.append_table("refused", REJECTED_REQUEST_SCHEMA)
    publish_requests(
        workspace.read_for_parsing("api_requests"), topic, rejected_requests
    )
    published = topic.read().withColumnRenamed("origin_id", "request_id")
    return decode_bodies(published, "msg_value").select("request_id", *RAW_POST_SCHEMA)


def publish_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row and read the messages back as text."""
    topic = FolderTopic(Workspace(spark, data_dir, "publish").folder / "topic")
    publish_table(
        read_source_posts(spark, table_connector(data_dir, "source_posts")), topic
    )
    message = col("msg_value").cast("string")
    return topic.read().select("origin_id", message).toDF("post_index", "message")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each record in the topic and quarantine rejects."""
    workspace = Workspace(spark, data_dir, "validate")
    results = workspace.append_table("verdicts", VALIDATION_RESULT_SCHEMA)
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    validate_topic(workspace.read("topic_messages"), results, quarantine, batch="all")
    return results.read()


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every JSON object in the topic into raw columns, including incomplete records."""
    return get_parseable_records(read_table(spark, data_dir, "topic_messages"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning rules to every delivery in the event feed."""
    return clean(read_table(spark, data_dir, "post_events")).select(*CLEAN_EVENT_SCHEMA)


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each landed JSON object into leaf values keyed by dotted path."""
    return flatten_json(
        read_for_parsing(spark, data_dir, "landed_objects"), "object_key", "body"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four post tables by column name."""
    table_names = ("source_posts", "post_events", "post_store", "appended_posts")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return union_tables(tables, RAW_POST_SCHEMA | {"ts": "timestamp_ntz"})


def rows_at_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every 100th source row in index order, starting at position 37."""
    posts = read_table(spark, data_dir, "source_posts")
    return select_rows_by_position(posts, "post_index", every(100, start=37))


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 10% of the source table."""
    posts = read_table(spark, data_dir, "source_posts")
    return hash_sample(posts, "post_index", fraction=26 / 256, seed=100)
