"""Batch jobs that load and maintain tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, md5

from postmill.functions.clock import calendar_date
from postmill.operators.records import is_rejected
from postmill.plans import daily, repair
from postmill.plans.archive import Archive
from postmill.plans.batch_path import run_batch_pipeline
from postmill.plans.catalog import REJECTED_SOURCE_ROW_SCHEMA, rebuild_store_table
from postmill.plans.event_log import EventLog
from postmill.plans.post_store import upsert_events, load_objects
from postmill.plans.purge import purge_deleted
from postmill.plans.resume import OUTSTANDING_MESSAGE_SCHEMA, resume_consumers
from postmill.plans.retention import expire_objects
from postmill.plans.validation import decode_topic_records
from postmill.plans.wide_rows import (
    DAILY_WIDE_ROW_SCHEMA,
    create_wide_rows,
    daily_wide_row_table,
    wide_row_table,
)
from postmill.queries.workspace import Workspace
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    CLEAN_POST_SCHEMA,
    CONSUMER_BATCH_SCHEMA,
    LANDED_OBJECT_SCHEMA,
    MESSAGE_ID_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    STORED_POST_SCHEMA,
)
from postmill.sinks.tables import SnapshotTable
from postmill.sources.connectors import Connector


def load_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed objects into the keyed table and return its rows."""
    workspace = Workspace(spark, data_dir, "keyed-load")
    store = workspace.store_copy()
    load_objects(
        workspace.landing().read(),
        store,
        workspace.append_table("quarantine", REJECTED_OBJECT_SCHEMA),
    )
    return store.read().select(*STORED_POST_SCHEMA)


def load_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a wide-row table from all landed objects and return its cells."""
    workspace = Workspace(spark, data_dir, "wide-load")
    table = wide_row_table(
        spark, Connector("parquet", {"path": (workspace.folder / "rows").path})
    )
    create_wide_rows(
        workspace.landing().read(),
        table,
        workspace.append_table("quarantine", REJECTED_OBJECT_SCHEMA),
    )
    return table.cells()


def daily_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all earlier dates, run and retry the latest date, and return the run ledger."""
    workspace = Workspace(spark, data_dir, "daily-keyed")
    landing = workspace.landing()
    store = workspace.store_copy()
    quarantine = daily.daily_quarantine_table(workspace.folder / "quarantine")
    ledger = daily.Ledger(workspace.folder / "ledger")
    date_ranges = _backfill_and_latest_ranges(workspace.read("landed_objects"))
    for start_date, end_date in date_ranges + date_ranges[-1:]:
        daily.load_keyed_daily(landing, store, quarantine, ledger, start_date, end_date)
    return ledger.read()


def daily_wide_row_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates, rerun the earliest date and return the wide rows."""
    workspace = Workspace(spark, data_dir, "daily-wide")
    landing = workspace.landing()
    table = daily_wide_row_table(workspace.folder / "rows")
    quarantine = daily.daily_quarantine_table(workspace.folder / "quarantine")
    date_ranges = _backfill_and_latest_ranges(workspace.read("landed_objects"))
    for start_date, end_date in date_ranges + [
        (start_date, start_date) for start_date, _ in date_ranges[:1]
    ]:
        daily.load_wide_rows_daily(landing, table, quarantine, start_date, end_date)
    return table.read().select(*DAILY_WIDE_ROW_SCHEMA)


def create_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog table ``postmill_store`` from the source table and return it."""
    workspace = Workspace(spark, data_dir, "create-store")
    quarantine = SnapshotTable(
        workspace.folder / "quarantine", REJECTED_SOURCE_ROW_SCHEMA
    )
    table_name = "postmill_store"
    source = workspace.read("source_posts")
    rebuild_store_table(
        source, table_name, workspace.folder / "store", quarantine, replace_managed=True
    )
    return spark.table(table_name)


def batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the API requests and return follower counts of travel posts."""
    workspace = Workspace(spark, data_dir, "batch-path")
    return run_batch_pipeline(
        workspace.read_for_parsing("api_requests"), workspace.folder, batch="all"
    )


def daily_partition_load(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 1, 16)
) -> DataFrame:
    """Load events in two batches by arrival date, reload the day before the split and return the log."""
    workspace = Workspace(spark, data_dir, "event-log")
    events = workspace.read("post_events")
    event_log = EventLog(workspace.folder)
    is_first_batch = calendar_date("arrived_at") < lit(second_load_from)
    event_log.load(events.where(is_first_batch))
    event_log.load(events.where(~is_first_batch))
    event_log.reload_day(events, second_load_from - timedelta(days=1))
    return event_log.table.read().select("event_id", "dt", "ts", *CLEAN_POST_SCHEMA)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all landed objects and return the verified manifest."""
    workspace = Workspace(spark, data_dir, "archive")
    archive = Archive(workspace.folder)
    archive.add(workspace.read("landed_objects"))
    return archive.manifest.read()


def expire_landing(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Delete expired objects and return the remaining ones with their retention reasons."""
    landing = Workspace(spark, data_dir, "expiry").landing()
    reasons = expire_objects(landing, retention)
    return (
        landing.read().select(*LANDED_OBJECT_SCHEMA).join(reasons, "object_key", "left")
    )


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge posts deleted from the source and count retained and archived rows per store and post."""
    workspace = Workspace(spark, data_dir, "purge")
    appended = SnapshotTable(workspace.folder / "appended", APPENDED_POST_SCHEMA)
    appended.publish(workspace.read("appended_posts"))
    labeled_dfs = []
    for name, table in (
        ("post_store", workspace.store_copy()),
        ("appended_posts", appended),
    ):
        archive = workspace.append_table(f"archived_{name}", table.schema)
        purge_deleted(workspace.read("source_posts"), table, archive)
        for output in (table, archive):
            labeled_dfs.append(
                output.read().select(lit(name), "unique_id", lit(output is table))
            )
    is_kept = col("is_kept")
    return (
        reduce(DataFrame.union, labeled_dfs)
        .toDF("table_name", "unique_id", "is_kept")
        .groupBy("table_name", "unique_id")
        .agg(count_if(is_kept).alias("n_kept"), count_if(~is_kept).alias("n_archived"))
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire feed into the keyed table and return the new snapshot."""
    workspace = Workspace(spark, data_dir, "compact-store")
    store = workspace.store_copy()
    upsert_events(workspace.read("post_events"), store)
    return store.read().select(*STORED_POST_SCHEMA, "event_id")


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume stopped consumers twice and return the outstanding messages that were written."""
    workspace = Workspace(spark, data_dir, "resume")
    output = workspace.append_table("messages", OUTSTANDING_MESSAGE_SCHEMA)
    progress = workspace.append_table("offsets", CONSUMER_BATCH_SCHEMA)
    messages = workspace.read("topic_messages")
    old_progress = workspace.read("consumer_offsets")
    for _ in range(2):
        resume_consumers(messages, old_progress, output, progress)
    value_md5 = md5("msg_value").alias("value_md5")
    return output.read().select(
        *MESSAGE_ID_SCHEMA, "msg_ts", value_md5, "maybe_written"
    )


def redrive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the topic's rejected records twice and return those repaired from the source table."""
    workspace = Workspace(spark, data_dir, "redrive")
    quarantine = workspace.append_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    repaired = workspace.append_table("posts", repair.REPAIRED_RECORD_SCHEMA)
    quarantine.append(
        decode_topic_records(workspace.read("topic_messages")).where(is_rejected())
    )
    for _ in range(2):
        repair.redrive(quarantine, workspace.read("source_posts"), repaired)
    return repaired.read()


def repair_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append table with follower counts backfilled and replayed rows deduplicated."""
    workspace = Workspace(spark, data_dir, "repair")
    repaired = SnapshotTable(workspace.folder / "posts", repair.REPAIRED_POST_SCHEMA)
    quarantine = SnapshotTable(workspace.folder / "quarantine", APPENDED_POST_SCHEMA)
    appended = workspace.read("appended_posts")
    source = workspace.read("source_posts")
    repair.rewrite_append_table(appended, source, repaired, quarantine)
    return repaired.read()


def _backfill_and_latest_ranges(objects: DataFrame) -> list[tuple[date, date]]:
    """Return run date ranges covering all objects: the backfill, if any, then the latest date."""
    run_date = daily.run_date(col("landed_at"))
    min_date, max_date = objects.agg(F.min(run_date), F.max(run_date)).first()
    if min_date is None:
        return []
    backfill_ranges = (
        [(min_date, max_date - timedelta(days=1))] if min_date < max_date else []
    )
    return [*backfill_ranges, (max_date, max_date)]
