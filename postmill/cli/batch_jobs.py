"""Subcommands for the batch jobs. Each job is safe to retry after a failure."""

from datetime import date, timedelta

from postmill.cli.options import (
    BATCH_OPTION,
    LANDING_OPTION,
    OUTPUT_OPTION,
    QUARANTINE_OPTION,
    SOURCE_OPTIONS,
    STORE_OPTION,
    TOPIC_OPTION,
    UPSERT_TARGET_OPTION,
    CommandRegistry,
    require_existing,
    folder,
    location_option,
    option,
)
from postmill.cli.settings import Settings
from postmill.operators.picking import hash_sample
from postmill.plans import catalog, daily, ingest, repair, resume, validation, wide_rows
from postmill.plans.archive import Archive
from postmill.plans.batch_path import run_batch_pipeline
from postmill.plans.bucket_import import import_bucket
from postmill.plans.event_log import EventLog
from postmill.plans.post_store import upsert_events, load_objects, post_store
from postmill.plans.purge import purge_deleted
from postmill.plans.retention import expire_objects
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    CONSUMER_BATCH_SCHEMA,
    EVENT_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    STORED_POST_SCHEMA,
)
from postmill.sinks.stores import cassandra_ddl
from postmill.sinks.tables import AppendTable, SnapshotTable

COMMANDS = CommandRegistry()

_REQUESTS_OPTION = location_option("--requests", "the posted requests")
_EVENTS_OPTION = location_option("--events", "the feed of raw events")
_WIDE_ROWS_OPTION = location_option(
    "--table", "the wide-row table: a folder, or an HBase connection"
)
_LEDGER_OPTION = folder("--ledger", "the ledger of runs")
_RUN_DATE_OPTIONS = (
    option(
        "--date",
        "the (first) run date; default: the last one due",
        type=date.fromisoformat,
    ),
    option("--through", "the last run date of a range", type=date.fromisoformat),
)


@COMMANDS.add(
    "publish-requests", _REQUESTS_OPTION, TOPIC_OPTION, QUARANTINE_OPTION, BATCH_OPTION
)
def publish_requests(given: Settings) -> None:
    """Validate request bodies and publish the valid ones."""
    requests = given.read("requests", REQUEST_SCHEMA)
    quarantine = given.file_table("quarantine", REJECTED_REQUEST_SCHEMA)
    ingest.publish_requests(requests, given.topic(), quarantine, given.args.batch)


@COMMANDS.add(
    "publish-source",
    *SOURCE_OPTIONS,
    TOPIC_OPTION,
    BATCH_OPTION,
    option("--sample", "publish only this share of the rows, such as 0.1", type=float),
    option("--seed", "which sample to draw", type=int, default=100),
)
def publish_source(given: Settings) -> None:
    """Publish the rows of the source table without validation."""
    args, posts = given.args, given.source_posts()
    if args.sample is not None:
        posts = hash_sample(posts, "post_index", args.sample, args.seed)
    ingest.publish_table(posts, given.topic(), args.batch)


@COMMANDS.add(
    "validate",
    require_existing(TOPIC_OPTION),
    folder("--verdicts", "the table of verdicts"),
    QUARANTINE_OPTION,
    BATCH_OPTION,
)
def validate(given: Settings) -> None:
    """Write a validation result for every record in the topic and quarantine rejected records."""
    results_table = given.file_table("verdicts", validation.VALIDATION_RESULT_SCHEMA)
    quarantine = given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    validation.validate_topic(
        given.topic().read(), results_table, quarantine, given.args.batch
    )


@COMMANDS.add(
    "import-objects",
    folder("--objects", "files that hold one message each"),
    LANDING_OPTION,
)
def import_objects(given: Settings) -> None:
    """Import a bucket with one message per file into the landing folder."""
    import_bucket(given.folder("objects"), given.landing())


@COMMANDS.add(
    "expire-landing",
    require_existing(LANDING_OPTION),
    option("--keep-days", "for how long every object is kept", type=float, default=7),
)
def expire_landing(given: Settings) -> None:
    """Delete objects past the retention period, unless a load or repair still needs them."""
    expire_objects(given.landing(), timedelta(days=given.args.keep_days))


@COMMANDS.add(
    "purge",
    *SOURCE_OPTIONS,
    require_existing(STORE_OPTION),
    folder("--appended", "the snapshots of a ten-column append table", required=False),
    OUTPUT_OPTION,
)
def purge(given: Settings) -> None:
    """Archive posts that were deleted from the source table and remove them from the stores."""
    tables = {"store": post_store(given.folder("store"))}
    if given.args.appended:
        given.require("appended")
        tables["appended"] = SnapshotTable(
            given.folder("appended"), APPENDED_POST_SCHEMA
        )
    for name, table in tables.items():
        archive = AppendTable(given.folder("output") / name, table.schema)
        purge_deleted(given.source_posts(), table, archive)


@COMMANDS.add(
    "import-store",
    location_option("--rows", "cleaned posts, one row per unique_id"),
    STORE_OPTION,
)
def import_store(given: Settings) -> None:
    """Create a keyed table from the rows of an existing one. Fails if the target exists."""
    post_store(given.folder("store")).create(given.read("rows", STORED_POST_SCHEMA))


@COMMANDS.add(
    "load-store",
    require_existing(LANDING_OPTION),
    UPSERT_TARGET_OPTION,
    QUARANTINE_OPTION,
)
def load_store(given: Settings) -> None:
    """Validate and clean all landed objects and upsert them by unique_id."""
    quarantine = given.file_table("quarantine", REJECTED_OBJECT_SCHEMA)
    load_objects(given.landing().read(), given.upsert_target(), quarantine)


@COMMANDS.add(
    "load-wide-rows",
    require_existing(LANDING_OPTION),
    _WIDE_ROWS_OPTION,
    QUARANTINE_OPTION,
)
def load_wide_rows(given: Settings) -> None:
    """Create a wide-row table, keyed by index, from all landed objects. Fails if it exists."""
    table = wide_rows.wide_row_table(given.spark, given.connector("table"))
    quarantine = given.file_table("quarantine", REJECTED_OBJECT_SCHEMA)
    wide_rows.create_wide_rows(given.landing().read(), table, quarantine)


@COMMANDS.add(
    "daily-store",
    require_existing(LANDING_OPTION),
    UPSERT_TARGET_OPTION,
    QUARANTINE_OPTION,
    _LEDGER_OPTION,
    *_RUN_DATE_OPTIONS,
)
def daily_store(given: Settings) -> None:
    """Upsert by unique_id the records that landed in the 24 hours before 08:00 on the run date."""
    daily.load_keyed_daily(
        given.landing(),
        given.upsert_target(),
        daily.daily_quarantine_table(given.folder("quarantine")),
        daily.Ledger(given.folder("ledger")),
        *given.run_dates(),
    )


@COMMANDS.add(
    "daily-wide-rows",
    require_existing(LANDING_OPTION),
    _WIDE_ROWS_OPTION,
    QUARANTINE_OPTION,
    *_RUN_DATE_OPTIONS,
)
def daily_wide_rows(given: Settings) -> None:
    """Upsert by index the records that landed in the 24 hours before 08:00 on the run date."""
    daily.load_wide_rows_daily(
        given.landing(),
        given.wide_row_target(),
        daily.daily_quarantine_table(given.folder("quarantine")),
        *given.run_dates(),
    )


@COMMANDS.add(
    "batch-path",
    _REQUESTS_OPTION,
    OUTPUT_OPTION,
    BATCH_OPTION,
    location_option(
        "--topic", "the topic, if not a folder below --output", required=False
    ),
    option(
        "--category", "the category whose follower counts are shown", default="travel"
    ),
)
def batch_path(given: Settings) -> None:
    """Publish, land, clean and load requests, then show a category's follower counts."""
    args = given.args
    requests = given.read("requests", REQUEST_SCHEMA)
    topic = given.topic() if args.topic else None
    run_batch_pipeline(
        requests, given.folder("output"), args.batch, args.category, topic
    ).show()


@COMMANDS.add(
    "create-table",
    option("name", "its catalog name"),
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
    QUARANTINE_OPTION,
    option(
        "--replace-managed",
        "also drop a table that owns its files",
        action="store_true",
    ),
)
def create_table(given: Settings) -> None:
    """Recreate a catalog table with the declared schema and populate it from the source table."""
    quarantine = SnapshotTable(
        given.folder("quarantine"), catalog.REJECTED_SOURCE_ROW_SCHEMA
    )
    args = given.args
    posts = given.source_posts()
    output = given.folder("output")
    catalog.rebuild_store_table(
        posts, args.name, output, quarantine, args.replace_managed
    )


@COMMANDS.add("store-ddl", option("name", "the table's name, with its keyspace"))
def store_ddl(given: Settings) -> None:
    """Print the Cassandra DDL for the keyed table."""
    print(cassandra_ddl(given.args.name, STORED_POST_SCHEMA, ["unique_id"]))


@COMMANDS.add(
    "load-log",
    _EVENTS_OPTION,
    OUTPUT_OPTION,
    option(
        "--reload-day", "rebuild just this day from the feed", type=date.fromisoformat
    ),
)
def load_log(given: Settings) -> None:
    """Load new events into the cleaned event log, which is partitioned by day."""
    events = given.read("events", EVENT_SCHEMA)
    event_log = EventLog(given.folder("output"))
    if given.args.reload_day:
        event_log.reload_day(events, given.args.reload_day)
    else:
        event_log.load(events)


@COMMANDS.add(
    "archive",
    require_existing(LANDING_OPTION),
    OUTPUT_OPTION,
    option(
        "--day",
        "a day to archive; default: all",
        type=date.fromisoformat,
        action="append",
    ),
)
def archive(given: Settings) -> None:
    """Compact landed objects into a few files per day and verify them against a manifest."""
    Archive(given.folder("output")).add(given.landing().read(given.args.day))


@COMMANDS.add(
    "compact-store",
    require_existing(STORE_OPTION),
    location_option("--events", "a feed to fold in", required=False),
)
def compact_store(given: Settings) -> None:
    """Publish a new snapshot of the keyed table, retaining the previous one."""
    store = post_store(given.folder("store"))
    if given.args.events:
        upsert_events(given.read("events", EVENT_SCHEMA), store)
    else:
        store.compact()


@COMMANDS.add(
    "resume",
    require_existing(TOPIC_OPTION),
    location_option("--offsets", "the stopped consumers' progress log"),
    OUTPUT_OPTION,
)
def resume_consumers(given: Settings) -> None:
    """Write the messages that stopped consumers left unprocessed and record the new offsets."""
    output = given.folder("output")
    resume.resume_consumers(
        given.topic().read(),
        given.read("offsets", CONSUMER_BATCH_SCHEMA),
        AppendTable(output / "messages", resume.OUTSTANDING_MESSAGE_SCHEMA),
        AppendTable(output / "offsets", CONSUMER_BATCH_SCHEMA),
    )


@COMMANDS.add(
    "redrive",
    require_existing(QUARANTINE_OPTION),
    *SOURCE_OPTIONS,
    folder("--table", "the repaired records"),
)
def redrive(given: Settings) -> None:
    """Repair quarantined messages with values from the source table and clean them."""
    repair.redrive(
        given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA),
        given.source_posts(),
        given.file_table("table", repair.REPAIRED_RECORD_SCHEMA),
    )


@COMMANDS.add(
    "repair-appended",
    location_option("--table", "the damaged append table"),
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
)
def repair_appended(given: Settings) -> None:
    """Copy an append table, restoring lost counts and deduplicating replayed rows."""
    output = given.folder("output")
    repair.rewrite_append_table(
        given.read("table", APPENDED_POST_SCHEMA),
        given.source_posts(),
        SnapshotTable(output / "posts", repair.REPAIRED_POST_SCHEMA),
        SnapshotTable(output / "quarantine", APPENDED_POST_SCHEMA),
    )
