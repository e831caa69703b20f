"""Subcommands for the streaming jobs. Each job resumes from its checkpoint."""

from postmill.cli.options import (
    APPEND_TARGET_OPTION,
    LANDING_OPTION,
    OUTPUT_OPTION,
    QUARANTINE_OPTION,
    STORE_OPTION,
    TOPIC_OPTION,
    UPSERT_TARGET_OPTION,
    CommandRegistry,
    require_existing,
    folder,
    option,
)
from postmill.cli.settings import Settings
from postmill.functions.clock import HOUR
from postmill.plans.post_store import OBJECT_RECORD_KEY, post_store
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    EVENT_SCHEMA,
    RECORD_ID_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
)
from postmill.streaming import dedupe
from postmill.streaming.append import (
    STREAMED_POST,
    start_append_to_existing,
    start_clean_append,
)
from postmill.streaming.enrich import ENRICHED_EVENT, start_enrichment
from postmill.streaming.export import start_console_preview, start_csv_export
from postmill.streaming.fanout import Fanout
from postmill.streaming.follower_changes import FollowerChanges
from postmill.streaming.hourly_counts import hourly_counts_table, start_hourly_counts
from postmill.streaming.landing import LANDED_POST, start_landed_cleaning, start_landing
from postmill.streaming.landing_delay import LandingDelays
from postmill.streaming.progress import ProgressLog
from postmill.streaming.realtime_path import REQUESTED_POST, run_realtime_path
from postmill.streaming.resends import ResendFilter
from postmill.streaming.sessions import PostSessions
from postmill.streaming.sliding_tags import SlidingTags
from postmill.streaming.upsert import start_upsert

COMMANDS = CommandRegistry()

_EVENTS_OPTION = folder(
    "--events", "the folder in which the feed's Parquet files appear"
)
_STREAM_OPTIONS = (
    folder("--progress", "where this job, and no other, records its progress"),
    option("--every", "the interval between batches, such as '10 seconds'"),
    option(
        "--until-caught-up", "stop once everything present is done", action="store_true"
    ),
    option("--forget-after", "keep identities as state for so long, such as '14 days'"),
    option(
        "--copy-splits",
        "state partitions that share one row's copies",
        type=int,
        default=64,
    ),
    option("--state-partitions", "default: spark.sql.shuffle.partitions", type=int),
)


@COMMANDS.add("land", TOPIC_OPTION, LANDING_OPTION, *_STREAM_OPTIONS)
def land(given: Settings) -> None:
    """Write each raw message from the topic to the landing folder exactly once."""
    start_landing(
        given.topic().read_stream(), given.landing(), given.run()
    ).awaitTermination()


@COMMANDS.add(
    "append",
    TOPIC_OPTION,
    APPEND_TARGET_OPTION,
    QUARANTINE_OPTION,
    folder(
        "--monitor",
        "where to record each batch's rows, time and offsets",
        required=False,
    ),
    *_STREAM_OPTIONS,
)
def append(given: Settings) -> None:
    """Validate and clean the topic's records and append them to a table in real time."""
    progress_log = ProgressLog(given.folder("monitor")) if given.args.monitor else None
    query = start_clean_append(
        given.topic().read_stream(),
        given.append_target(STREAMED_POST, list(RECORD_ID_SCHEMA)),
        given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA),
        given.run(),
        after_write=progress_log.record_offsets if progress_log else None,
    )
    if progress_log:
        progress_log.follow(query)
    query.awaitTermination()


@COMMANDS.add(
    "append-existing",
    TOPIC_OPTION,
    require_existing(APPEND_TARGET_OPTION),
    QUARANTINE_OPTION,
    *_STREAM_OPTIONS,
)
def append_existing(given: Settings) -> None:
    """Append the topic's cleaned records to an existing ten-column table without a key."""
    start_append_to_existing(
        given.topic().read_stream(),
        given.existing_target(APPENDED_POST_SCHEMA, list(RECORD_ID_SCHEMA)),
        given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA),
        given.run(),
    ).awaitTermination()


@COMMANDS.add(
    "realtime-path",
    folder("--requests", "the folder in which Parquet files of requests appear"),
    TOPIC_OPTION,
    APPEND_TARGET_OPTION,
    folder("--refused", "where refused requests are kept"),
    QUARANTINE_OPTION,
    *_STREAM_OPTIONS,
)
def realtime_path(given: Settings) -> None:
    """Publish a stream of requests and append the resulting messages to a table."""
    run_realtime_path(
        given.stream("requests", REQUEST_SCHEMA),
        given.topic(),
        given.append_target(REQUESTED_POST, list(RECORD_ID_SCHEMA)),
        given.file_table("refused", REJECTED_REQUEST_SCHEMA),
        given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA),
        given.run(),
    )


@COMMANDS.add(
    "upsert", TOPIC_OPTION, UPSERT_TARGET_OPTION, QUARANTINE_OPTION, *_STREAM_OPTIONS
)
def upsert(given: Settings) -> None:
    """Upsert records from the topic directly into the keyed table."""
    messages = given.topic().read_stream()
    quarantine = given.file_table("quarantine", REJECTED_MESSAGE_SCHEMA)
    start_upsert(
        messages, given.upsert_target(), quarantine, given.run()
    ).awaitTermination()


@COMMANDS.add(
    "fanout",
    TOPIC_OPTION,
    OUTPUT_OPTION,
    option(
        "--check",
        "at the end, compare the counts with the outputs",
        action="store_true",
    ),
    *_STREAM_OPTIONS,
)
def fanout(given: Settings) -> None:
    """Read the topic once and fan out to a landing folder, a clean table and a quarantine table."""
    outputs = Fanout.below(given.folder("output"))
    outputs.start(given.topic().read_stream(), given.run()).awaitTermination()
    if given.args.check:
        outputs.check()


@COMMANDS.add(
    "clean-landed",
    LANDING_OPTION,
    APPEND_TARGET_OPTION,
    QUARANTINE_OPTION,
    *_STREAM_OPTIONS,
)
def clean_landed(given: Settings) -> None:
    """Clean each new file in the landing folder and append its records to a table."""
    start_landed_cleaning(
        given.landing().read_stream(),
        given.append_target(LANDED_POST, list(OBJECT_RECORD_KEY)),
        given.file_table("quarantine", REJECTED_OBJECT_SCHEMA),
        given.run(),
    ).awaitTermination()


@COMMANDS.add("export-csv", _EVENTS_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def export_csv(given: Settings) -> None:
    """Write the cleaned feed as CSV files, by default every 10 seconds."""
    events = given.stream("events", EVENT_SCHEMA)
    start_csv_export(events, given.folder("output"), given.run()).awaitTermination()


@COMMANDS.add("watch", _EVENTS_OPTION, *_STREAM_OPTIONS)
def watch(given: Settings) -> None:
    """Print the first cleaned rows of each micro-batch from the feed."""
    start_console_preview(
        given.stream("events", EVENT_SCHEMA), given.run()
    ).awaitTermination()


@COMMANDS.add("dedupe", _EVENTS_OPTION, APPEND_TARGET_OPTION, *_STREAM_OPTIONS)
def dedupe_events(given: Settings) -> None:
    """Write deduplicated events, regardless of how late the duplicates arrive."""
    table = given.append_target(dedupe.DELIVERY, ["event_id"])
    dedupe.start_event_dedupe(
        given.stream("events", EVENT_SCHEMA), table, given.run()
    ).awaitTermination()


@COMMANDS.add(
    "filter-resends",
    _EVENTS_OPTION,
    OUTPUT_OPTION,
    option(
        "--memory",
        "seconds of event time for which a post is kept",
        type=int,
        default=HOUR,
    ),
    *_STREAM_OPTIONS,
)
def filter_resends(given: Settings) -> None:
    """Emit a post once and suppress its resends until its state expires."""
    job = ResendFilter(given.folder("output"), given.args.memory)
    job.start(given.stream("events", EVENT_SCHEMA), given.run()).awaitTermination()


@COMMANDS.add(
    "enrich",
    _EVENTS_OPTION,
    require_existing(STORE_OPTION),
    OUTPUT_OPTION,
    *_STREAM_OPTIONS,
)
def enrich(given: Settings) -> None:
    """Compare each incoming post with its row in the keyed table."""
    events = given.stream("events", EVENT_SCHEMA)
    store = post_store(given.folder("store"))
    table = given.file_table("output", ENRICHED_EVENT)
    start_enrichment(events, store.read, table, given.run()).awaitTermination()


@COMMANDS.add("hourly-counts", _EVENTS_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def hourly_counts(given: Settings) -> None:
    """Maintain counts per hour and category, updating them as late events arrive."""
    table = hourly_counts_table(given.folder("output"))
    start_hourly_counts(
        given.stream("events", EVENT_SCHEMA), table, given.run()
    ).awaitTermination()


@COMMANDS.add("sliding-tags", _EVENTS_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def sliding_tags(given: Settings) -> None:
    """Count posts per tag over 24-hour windows that slide every six hours."""
    job = SlidingTags(given.folder("output"))
    job.start(given.stream("events", EVENT_SCHEMA), given.run()).awaitTermination()


@COMMANDS.add("sessions", _EVENTS_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def sessions(given: Settings) -> None:
    """Sessionize each post's events with a 30-minute inactivity gap."""
    job = PostSessions(given.folder("output"))
    job.start(given.stream("events", EVENT_SCHEMA), given.run()).awaitTermination()


@COMMANDS.add("follower-changes", _EVENTS_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def follower_changes(given: Settings) -> None:
    """Maintain a change history of each post's follower count."""
    job = FollowerChanges(given.folder("output"))
    job.start(given.stream("events", EVENT_SCHEMA), given.run()).awaitTermination()


@COMMANDS.add(
    "landing-delays", TOPIC_OPTION, LANDING_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS
)
def landing_delays(given: Settings) -> None:
    """Flag messages that do not reach the landing folder within ten minutes."""
    messages = given.topic().read_stream()
    landed_objects = given.landing().read_stream()
    LandingDelays(given.folder("output")).start(
        messages, landed_objects, given.run()
    ).awaitTermination()
