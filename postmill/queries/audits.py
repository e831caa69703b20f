"""Audit queries for data quality, keys, offsets and reconciliation between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from postmill.queries.workspace import Workspace
from postmill.reports import keys, offsets, operations, quality, reconcile
from postmill.sinks.tables import publish_result
from postmill.sources.tables import read_for_parsing, read_table, read_tables


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's distinct follower counts, media types and tag lists, raw and cleaned."""
    return quality.profile_values(read_table(spark, data_dir, "post_events"))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily metrics on nulls, blanks and cleaning effects per field."""
    workspace = Workspace(spark, data_dir, "quality")
    return publish_result(
        quality.field_metrics(workspace.read("post_events")), workspace.folder
    )


def request_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request rejection rates by reason."""
    return quality.reject_rates(read_for_parsing(spark, data_dir, "api_requests"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in client requests."""
    return quality.profile_request_fields(
        read_for_parsing(spark, data_dir, "api_requests")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics on late and out-of-order events."""
    return quality.lateness_metrics(read_table(spark, data_dir, "post_events"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations on ``unique_id`` in each table upstream of the keyed table."""
    table_names = ("source_posts", "post_events", "appended_posts")
    return keys.find_key_violations(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and indexes that do not map one-to-one."""
    return keys.find_conflicting_keys(read_table(spark, data_dir, "post_events"))


def reconcile_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with missing or duplicate landed objects, and objects with no matching message."""
    messages, objects = read_tables(spark, data_dir, "topic_messages", "landed_objects")
    return reconcile.reconcile_topic_with_landing(messages, objects)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post between the keyed table and the append table."""
    store, appended = read_tables(spark, data_dir, "post_store", "appended_posts")
    return reconcile.reconcile_keyed_with_appended(store, appended)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with no usable event, and events with no matching source row."""
    source, events = read_tables(spark, data_dir, "source_posts", "post_events")
    return reconcile.reconcile_source_with_feed(source, events)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous offset ranges in the topic, with gaps and redeliveries."""
    return offsets.find_contiguous_offset_ranges(
        read_table(spark, data_dir, "topic_messages")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, lag and throughput of every logged consumer batch."""
    progress, messages = read_tables(
        spark, data_dir, "consumer_offsets", "topic_messages"
    )
    return offsets.batch_lag(progress, messages)


def store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and size in bytes per column of the keyed and append tables."""
    table_names = ("post_store", "appended_posts")
    return operations.profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's hot keys: the ten posts with the most writes to the keyed table."""
    return operations.most_written_keys(read_table(spark, data_dir, "post_events"))


def request_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's request traffic consists of duplicate bodies."""
    return operations.repeated_requests(read_table(spark, data_dir, "api_requests"))


def landing_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in which a consumer landed no objects, including ongoing gaps."""
    return operations.find_landing_gaps(read_table(spark, data_dir, "landed_objects"))


def region_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sixteen balanced index ranges for pre-splitting a wide-row table."""
    return operations.compute_balanced_key_ranges(
        read_table(spark, data_dir, "source_posts")
    )
