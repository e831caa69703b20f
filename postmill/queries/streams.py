"""Run the streaming jobs over stored tables until all available input is processed.

Stateful jobs receive their input in at least three micro-batches. A table with too few files for
that is copied into chunks (waves), and the job is restarted between waves.
"""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, octet_length
from pyspark.sql.streaming import StreamingQuery

from postmill.functions.clock import format_timestamp
from postmill.operators.keyed import DataQualityError
from postmill.queries.workspace import Workspace
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    MESSAGE_ID_SCHEMA,
    RECORD_ID_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    STORED_POST_SCHEMA,
)
from postmill.sinks.csv_files import read_csv
from postmill.sinks.existing_files import ExistingParquetTable
from postmill.sources.landing import landed_message_bytes, landing_table
from postmill.sources.replay import run_in_waves
from postmill.sources.topic import FolderTopic
from postmill.streaming import dedupe
from postmill.streaming.append import (
    STREAMED_POST,
    start_append_to_existing,
    start_clean_append,
)
from postmill.streaming.enrich import ENRICHED_EVENT, start_enrichment
from postmill.streaming.export import EXPORTED_POST, start_csv_export
from postmill.streaming.fanout import Fanout
from postmill.streaming.follower_changes import FollowerChanges
from postmill.streaming.hourly_counts import hourly_counts_table, start_hourly_counts
from postmill.streaming.landing import LANDED_POST, start_landed_cleaning, start_landing
from postmill.streaming.landing_delay import LandingDelays
from postmill.streaming.progress import ProgressLog
from postmill.streaming.realtime_path import REQUESTED_POST, run_realtime_path
from postmill.streaming.resends import ResendFilter
from postmill.streaming.run import Batch
from postmill.streaming.sessions import PostSessions
from postmill.streaming.sliding_tags import SlidingTags
from postmill.streaming.upsert import start_upsert

_INJECTED_FAILURE_MESSAGE = "planned stop between writing a batch and recording it"


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic to the landing folder and return metadata for each message read back."""
    workspace = Workspace(spark, data_dir, "land")
    run = workspace.run("topic_messages")
    landing = landing_table(workspace.folder / "landing")
    start_landing(workspace.stream("topic_messages"), landing, run).awaitTermination()
    return landing.read().select(
        *MESSAGE_ID_SCHEMA,
        "dt",
        format_timestamp(col("landed_at")).alias("sent_second"),
        octet_length(landed_message_bytes()).cast("bigint").alias("n_bytes"),
        md5(landed_message_bytes()).alias("value_md5"),
    )


def stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job over the whole topic and return the append table."""
    workspace = Workspace(spark, data_dir, "append")
    run = workspace.run("topic_messages")
    table = workspace.append_table("posts", STREAMED_POST)
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    query = start_clean_append(
        workspace.stream("topic_messages"), table, quarantine, run
    )
    query.awaitTermination()
    return table.read()


def stream_append_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to a plain Parquet copy of the legacy ten-column table and return it."""
    workspace = Workspace(spark, data_dir, "append-existing")
    run = workspace.run("topic_messages")
    table = ExistingParquetTable(workspace.folder / "posts", APPENDED_POST_SCHEMA)
    workspace.read("appended_posts").write.parquet(table.folder.path)
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    query = start_append_to_existing(
        workspace.stream("topic_messages"), table, quarantine, run
    )
    query.awaitTermination()
    return table.read()


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the real-time job after an injected failure and return the rows of both sinks.

    The first non-empty batch is written but not committed, and the remaining waves arrive while
    the job is down.
    """
    workspace = Workspace(spark, data_dir, "restart")
    run = workspace.run("topic_messages")
    topic = workspace.waves("topic_messages")
    table = workspace.append_table("posts", STREAMED_POST)
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    start_query = partial(start_clean_append, topic.stream(), table, quarantine, run)

    def inject_failure(batch: Batch) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    has_failed = False
    for wave in range(topic.waves):
        topic.release(wave)
        has_failed = has_failed or _hits_injected_failure(
            start_query(after_write=inject_failure)
        )
    if not has_failed and not workspace.read("topic_messages").isEmpty():
        raise DataQualityError("the job consumed messages without stopping")
    start_query().awaitTermination()

    appended = table.read().select(
        *RECORD_ID_SCHEMA,
        lit("table").alias("destination"),
        "unique_id",
        "follower_count",
    )
    rejected = quarantine.read().select(
        *RECORD_ID_SCHEMA, lit("quarantine").alias("destination")
    )
    return appended.unionByName(rejected, allowMissingColumns=True)


def realtime_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing append table's rows plus one row per accepted request."""
    workspace = Workspace(spark, data_dir, "realtime-path")
    run = workspace.run("api_requests")
    table = workspace.append_table("posts", REQUESTED_POST)
    table.append(workspace.read("appended_posts"))
    run_realtime_path(
        workspace.stream("api_requests"),
        FolderTopic(workspace.folder / "topic"),
        table,
        workspace.append_table("refused", REJECTED_REQUEST_SCHEMA),
        workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA),
        run,
    )
    return table.read().select("request_id", *STORED_POST_SCHEMA)


def stream_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned feed as CSV and read it back with its schema."""
    workspace = Workspace(spark, data_dir, "csv")
    run = workspace.run("post_events")
    start_csv_export(
        workspace.stream("post_events"), workspace.folder / "csv", run
    ).awaitTermination()
    return read_csv(workspace.folder / "csv", EXPORTED_POST)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records in landed JSON files and return each with its source object."""
    workspace = Workspace(spark, data_dir, "landed-files")
    run = workspace.run("landed_objects")
    files = workspace.waves("landed_objects")
    table = workspace.append_table("posts", LANDED_POST)
    quarantine = workspace.append_table("quarantine", REJECTED_OBJECT_SCHEMA)
    run_in_waves(
        lambda: start_landed_cleaning(files.stream(), table, quarantine, run), files
    )
    return table.read()


def stream_upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole topic in micro-batches and return the keyed table."""
    workspace = Workspace(spark, data_dir, "upsert")
    run = workspace.run("topic_messages")
    topic = workspace.replay("topic_messages")
    store = workspace.store_copy()
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    run_in_waves(lambda: start_upsert(topic.stream(), store, quarantine, run), topic)
    return store.read().select(*STORED_POST_SCHEMA)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the topic to three sinks and return reconciled totals per partition and day."""
    workspace = Workspace(spark, data_dir, "fanout")
    run = workspace.run("topic_messages")
    topic = workspace.replay("topic_messages")
    fanout = Fanout.below(workspace.folder)
    run_in_waves(lambda: fanout.start(topic.stream(), run), topic)
    fanout.check()
    return fanout.totals()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per event."""
    workspace = Workspace(spark, data_dir, "dedupe")
    run = workspace.run("post_events")
    feed = workspace.replay("post_events", *dedupe.DELIVERY)
    table = workspace.append_table("events", dedupe.DELIVERY)
    run_in_waves(lambda: dedupe.start_event_dedupe(feed.stream(), table, run), feed)
    return table.read()


def stream_watermark_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent posts; a post can be emitted again after one hour of event time.

    The watermark depends on earlier batches, so the feed is always split by arrival order.
    """
    workspace = Workspace(spark, data_dir, "resends")
    run = workspace.run("post_events")
    feed = workspace.exact_waves("post_events", *dedupe.DELIVERY)
    job = ResendFilter(workspace.folder / "passed")
    run_in_waves(lambda: job.start(feed.stream(), run), feed)
    return job.read()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, duration, rate and offsets of each batch of the real-time job."""
    workspace = Workspace(spark, data_dir, "progress")
    run = workspace.run("topic_messages")
    topic = workspace.replay("topic_messages")
    progress_log = ProgressLog(workspace.folder / "log")
    table = workspace.append_table("posts", STREAMED_POST)
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    start_query = partial(start_clean_append, topic.stream(), table, quarantine, run)
    for wave in range(topic.waves):
        topic.release(wave)
        progress_log.follow(start_query(after_write=progress_log.record_offsets))
    return progress_log.report()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and category, including all late-arriving events."""
    workspace = Workspace(spark, data_dir, "hourly")
    run = workspace.run("post_events")
    agg_columns = ("category", "is_image_or_video", "downloaded", "follower_count")
    feed = workspace.replay("post_events", "event_id", "ts", *agg_columns)
    table = hourly_counts_table(workspace.folder / "counts")
    run_in_waves(lambda: start_hourly_counts(feed.stream(), table, run), feed)
    return table.read()


def stream_sliding_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by post count in each sliding 24-hour window."""
    workspace = Workspace(spark, data_dir, "sliding-tags")
    run = workspace.run("post_events")
    feed = workspace.replay("post_events", "ts", "unique_id", "tag_list")
    job = SlidingTags(workspace.folder / "tags")
    run_in_waves(lambda: job.start(feed.stream(), run), feed)
    return job.top()


def stream_post_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each post's events, splitting on inactivity gaps longer than 30 minutes."""
    workspace = Workspace(spark, data_dir, "sessions")
    run = workspace.run("post_events")
    feed = workspace.replay("post_events", "event_id", "ts", "unique_id")
    job = PostSessions(workspace.folder / "sessions")
    run_in_waves(lambda: job.start(feed.stream(), run), feed)
    return job.read()


def stream_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery by comparing it with the post's row in the keyed table."""
    workspace = Workspace(spark, data_dir, "lookup")
    run = workspace.run("post_events")
    table = workspace.append_table("events", ENRICHED_EVENT)
    read_store = partial(workspace.read, "post_store")
    start_enrichment(
        workspace.stream("post_events"), read_store, table, run
    ).awaitTermination()
    return table.read()


def stream_follower_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose follower count differs from the post's previous reading."""
    workspace = Workspace(spark, data_dir, "follower-changes")
    run = workspace.run("post_events")
    feed = workspace.replay(
        "post_events", "event_id", "ts", "unique_id", "follower_count"
    )
    job = FollowerChanges(workspace.folder / "followers")
    run_in_waves(lambda: job.start(feed.stream(), run), feed)
    return job.read()


def stream_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each message to its landed object, matching only within ten minutes."""
    workspace = Workspace(spark, data_dir, "landing-delay")
    run = workspace.run("topic_messages")
    topic = workspace.replay("topic_messages")
    files = workspace.replay("landed_objects")
    job = LandingDelays(workspace.folder / "delays")
    run_in_waves(lambda: job.start(topic.stream(), files.stream(), run), topic, files)
    return job.read()


def _hits_injected_failure(query: StreamingQuery) -> bool:
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
        return True
    return False
