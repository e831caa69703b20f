"""Test streaming jobs batch by batch with late data, redeliveries, restarts and replays."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postmill.plans.ingest import publish_table
from postmill.plans.post_store import post_store
from postmill.schema import (
    APPENDED_POST_SCHEMA,
    EVENT_SCHEMA,
    LANDED_OBJECT_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_POST_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
)
from postmill.sinks.csv_files import read_csv
from postmill.sinks.existing_files import ExistingParquetTable
from postmill.sinks.tables import MAX_BATCH_BYTES, PARQUET, AppendTable
from postmill.sources.landing import landed_message_bytes, landing_table
from postmill.sources.topic import FolderTopic
from postmill.streaming import dedupe
from postmill.streaming.append import (
    STREAMED_POST,
    start_append_to_existing,
    start_clean_append,
)
from postmill.streaming.export import (
    EXPORTED_POST,
    start_console_preview,
    start_csv_export,
)
from postmill.streaming.fanout import Fanout
from postmill.streaming.follower_changes import FollowerChanges
from postmill.streaming.hourly_counts import hourly_counts_table, start_hourly_counts
from postmill.streaming.landing import start_landing
from postmill.streaming.landing_delay import LandingDelays
from postmill.streaming.progress import ProgressLog
from postmill.streaming.resends import ResendFilter
from postmill.streaming.run import StreamRun
from postmill.streaming.sessions import PostSessions
from postmill.streaming.sliding_tags import SlidingTags
from postmill.streaming.upsert import start_upsert
from tests.rows import (
    arrow_table,
    at,
    multiset,
    body,
    event,
    make_df,
    landed_object,
    message,
    post,
    rows,
)


class FileStreamSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, folder, schema, max_batch_bytes=MAX_BATCH_BYTES):
        self.path, self.schema = Path(folder.path), schema
        self.stream = PARQUET.read_stream(folder, schema, max_batch_bytes)

    def add(self, *records):
        filename = f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(arrow_table(records, self.schema), self.path / filename)


@pytest.fixture
def events(folder):
    return FileStreamSource(folder / "events", EVENT_SCHEMA)


@pytest.fixture
def topic(folder):
    return FileStreamSource(folder / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def run(folder):
    return StreamRun((folder / "progress").path, until_caught_up=True)


@pytest.fixture
def quarantine(folder):
    return AppendTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)


def delete_last_commit(run):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(run.progress, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def corrupt_files(folder):
    """Deliberately corrupt the test's Parquet files so that a job fails if it rereads them."""
    for file in folder.rglob("*.parquet"):
        file.write_bytes(b"spoilt")


def run_batches_with_replay(start_query, run, source, *batches):
    """Restart the query for each batch, then replay the last batch."""
    for batch in batches:
        source.add(*batch)
        start_query().awaitTermination()
    delete_last_commit(run)
    start_query().awaitTermination()


def test_landing_stores_each_payload_once_in_bounded_batches(folder, run):
    topic = FileStreamSource(folder / "topic", MESSAGE_SCHEMA, 1)
    landing = landing_table(folder / "landing")
    topic.add(message(0, b"\xff"), message(1, ""), message(2, None))
    topic.add(message(0, b"\xff"), message(3, "a\nb"), message(3, "a\nb", part=1))
    query = start_landing(topic.stream, landing, run)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 3]
    assert rows(landing.read().select(landed_message_bytes())) == multiset(
        b"\xff", b"", b"a\nb", b"a\nb"
    )


def test_processing_time_query_runs_until_stopped(folder, topic, quarantine):
    table = AppendTable(folder / "posts", STREAMED_POST)
    run = StreamRun(
        (folder / "progress").path, every="100 milliseconds", offsets_repeat=False
    )
    query = start_clean_append(topic.stream, table, quarantine, run)
    try:
        for offset, count in enumerate(["10k", 10]):
            topic.add(message(offset, body(follower_count=count)))
            query.processAllAvailable()
        assert query.isActive
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()
    assert rows(table.read(), "follower_count") == multiset(10_000, 10)
    assert quarantine.batches() == []


def test_cache_loss_between_sink_writes_does_not_drop_records(folder, topic, run):
    class CacheClearingTable(AppendTable):
        def append(self, df, batch=None):
            super().append(df, batch)
            df.sparkSession.catalog.clearCache()

    table = AppendTable(folder / "posts", STREAMED_POST)
    quarantine = CacheClearingTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)
    batches = [message(0, body())], [
        message(0, body()),
        message(1, body()),
        message(2, "?"),
    ]
    run_batches_with_replay(
        lambda: start_clean_append(topic.stream, table, quarantine, run),
        run,
        topic,
        *batches,
    )
    assert rows(table.read(), "msg_offset") == multiset(0, 1)
    assert rows(quarantine.read(), "msg_offset") == multiset(2)


def test_append_to_existing_keeps_identical_records_but_skips_replays(
    folder, topic, run, quarantine
):
    table = ExistingParquetTable(folder / "posts", APPENDED_POST_SCHEMA)
    columns = sorted(APPENDED_POST_SCHEMA)
    make_df(folder.spark, [{}], APPENDED_POST_SCHEMA).select(columns).write.parquet(
        table.folder.path
    )
    first_msg = message(0, body(follower_count="3000M"))
    two_record_msg = message(1, f"[{body()}, {body()}]")
    start_query = partial(
        start_append_to_existing, topic.stream, table, quarantine, run
    )
    run_batches_with_replay(
        start_query, run, topic, [first_msg], [first_msg, two_record_msg]
    )
    assert table.read().columns == columns
    assert rows(table.read(), "unique_id", "follower_count") == multiset(
        (None, None), ("a", None), ("a", 1500), ("a", 1500)
    )


def test_late_message_does_not_overwrite_newer_row(folder, topic, run, quarantine):
    store = post_store(folder / "store")
    late_batch = [message(1, body(title="old"), at(days=-9)), message(2, "{}")]
    batches = [message(0, body(title="new"))], late_batch
    run_batches_with_replay(
        lambda: start_upsert(topic.stream, store, quarantine, run), run, topic, *batches
    )
    assert rows(store.read(), "title") == multiset("new")
    assert rows(quarantine.read(), "msg_offset", "raw_value") == multiset((2, b"{}"))


def test_republished_table_is_not_treated_as_redelivery(spark, folder, run, quarantine):
    topic = FolderTopic(folder / "topic")
    store = post_store(folder / "store")
    for count in ("1", "2"):
        publish_table(
            make_df(spark, [post(follower_count=count)], RAW_POST_SCHEMA),
            topic,
            f"day-{count}",
        )
        start_upsert(topic.read_stream(), store, quarantine, run).awaitTermination()
    assert rows(store.read(), "follower_count") == multiset(2)


def test_fanout_is_idempotent_on_replay(folder, topic, run):
    fanout = Fanout.below(folder)
    batch = map(message, range(4), [f"[{body()}, {body()}, 1]", "[]", None, body()])
    run_batches_with_replay(lambda: fanout.start(topic.stream, run), run, topic, batch)
    fanout.check()
    assert rows(fanout.totals()) == multiset((0, at().date(), 4, 3, 3, 2, 3))


@pytest.mark.parametrize("state", [{}, {"forget_after": "14 days", "copy_splits": 4}])
def test_deduplicates_across_restarts_and_keeps_late_events(folder, events, state):
    table = AppendTable(folder / "once", dedupe.DELIVERY)
    run = StreamRun((folder / "progress").path, until_caught_up=True, **state)
    batches = [event(1), event(2, at(days=400))], [event(1), event(3, at(days=-400))]
    run_batches_with_replay(
        lambda: dedupe.start_event_dedupe(events.stream, table, run),
        run,
        events,
        *batches,
    )
    assert rows(table.read(), "event_id") == multiset(1, 2, 3)


def test_drops_very_late_duplicate_without_state_store(folder, events, run):
    table = AppendTable(folder / "once", dedupe.DELIVERY)
    for batch in ([event(1)], [event(2, at(days=200))], [event(1), event(3)]):
        events.add(*batch)
        query = dedupe.start_event_dedupe(events.stream, table, run)
        query.awaitTermination()
        corrupt_files(Path(run.progress, "delivered", f"dt={at(days=200).date()}"))
    assert not query.lastProgress.stateOperators
    assert rows(table.read(), "event_id") == multiset(1, 2, 3)


def test_resend_suppression_expires_after_one_hour(folder, events, run):
    job = ResendFilter(folder / "passed")
    run_batches_with_replay(
        lambda: job.start(events.stream, run),
        run,
        events,
        [event(1), event(2, unique_id=None), event(3, unique_id=None)],
        [event(4, at(hours=1)), event(5, at(days=5), unique_id="b")],
        [
            event(6, at(days=5, minutes=-9), unique_id="b"),
            event(7, at(days=5, minutes=-9)),
        ],
        [
            event(8, at(minutes=1)),
            event(9, at(minutes=2)),
            event(10, at(days=5, hours=1)),
        ],
    )
    assert rows(job.read().where("NOT is_late"), "event_id") == multiset(
        1, 2, 3, 5, 7, 10
    )
    assert rows(job.read().where("is_late"), "event_id") == multiset(8)

    corrupt_files(Path(job.folder.path, f"dt={at().date()}"))
    run_batches_with_replay(
        lambda: job.start(events.stream, run), run, events, [event(11, at(days=6))]
    )


@pytest.mark.parametrize(
    ("n_batches", "n_hot"), [(1, 0), (1, 9000), (3, 9000), (10, 0)]
)
def test_resend_filter_matches_reference_implementation(folder, run, n_batches, n_hot):
    rng = random.Random(7)
    timestamped_ids = [
        (at(minutes=10 * rng.randrange(200)), rng.choice("abcd")) for _ in range(600)
    ]
    timestamped_ids += [
        (at(hours=rng.triangular(0, 5, 5)), "hot") for _ in range(n_hot)
    ]
    records = [
        event(n, ts, unique_id=post_id)
        for n, (ts, post_id) in enumerate(sorted(timestamped_ids))
    ]
    last_emitted_ts = defaultdict(lambda: datetime.min)
    expected_ids = []
    for record in records:
        if record["ts"] - last_emitted_ts[record["unique_id"]] > timedelta(hours=1):
            last_emitted_ts[record["unique_id"]] = record["ts"]
            expected_ids.append(record["event_id"])

    events = FileStreamSource(folder / "in", EVENT_SCHEMA)
    job = ResendFilter(folder / "out")
    batch_size = len(records) // n_batches
    for start in range(0, len(records), batch_size):
        events.add(*records[start : start + batch_size])
        job.start(events.stream, run).awaitTermination()
    assert rows(folder.spark.read.parquet(job.folder.path), "event_id") == multiset(
        *expected_ids
    )


def test_progress_is_recorded_for_every_batch(folder, topic, run, quarantine):
    table = AppendTable(folder / "posts", STREAMED_POST)
    log = ProgressLog(folder / "log")
    first_batch = [message(4, body()), message(6, "?"), message(7, "[]")]
    for batch in (first_batch, [message(0, "[]", part=1)]):
        topic.add(*batch)
        log.follow(
            start_clean_append(topic.stream, table, quarantine, run, log.record_offsets)
        )
    report_df = log.report().where("duration_ms > 0 AND rows_per_second > 0")
    assert rows(
        report_df, "batch_id", "n_input_rows", "n_valid", "n_rejected", "offsets"
    ) == multiset((0, 3, 1, 1, "0:4-7"), (1, 1, 0, 0, "1:0-0"))


def test_late_event_updates_hourly_count(folder, events, run):
    table = hourly_counts_table(folder / "counts")
    first_event = event(1, category=None)
    late_event = event(3, at(minutes=59), category=None)
    batches = [first_event, event(2, at(days=9))], [first_event, late_event]
    run_batches_with_replay(
        lambda: start_hourly_counts(events.stream, table, run), run, events, *batches
    )
    assert rows(table.read(), "hour_start", "n_events") == multiset(
        (at(), 2), (at(days=9), 1)
    )


def test_post_is_counted_once_per_sliding_window(folder, events, run):
    job = SlidingTags(folder / "tags")
    batches = [event(1, tag_list="Sea")], [event(2, at(hours=-18), tag_list="sea, sea")]
    run_batches_with_replay(
        lambda: job.start(events.stream, run), run, events, *batches
    )
    assert rows(job.top()) == multiset(
        *((at(hours=hours), 1, "sea", 1) for hours in range(-36, 1, 6))
    )


def test_late_event_merges_two_sessions(folder, events, run):
    job = PostSessions(folder / "sessions")
    after_gap_ts = at(minutes=90, microseconds=1)
    batches = [event(1), event(2, at(hours=1)), event(3, after_gap_ts)], [
        event(4, at(minutes=30))
    ]
    run_batches_with_replay(
        lambda: job.start(events.stream, run), run, events, *batches
    )
    assert rows(job.read()) == multiset(
        ("a", at(), at(hours=1), 3), ("a", after_gap_ts, after_gap_ts, 1)
    )


def test_late_event_retracts_follower_change(folder, events, run):
    job = FollowerChanges(folder / "changes")
    first, late, last = (
        event(n, at(days=n), follower_count=count) for n, count in enumerate("577")
    )
    run_batches_with_replay(
        lambda: job.start(events.stream, run), run, events, [first, last], [late, last]
    )
    assert rows(job.read(), "event_id", "old_count", "new_count") == multiset((1, 5, 7))


def test_history_is_read_only_for_late_events_with_earlier_partitions_pruned(
    folder, events, run
):
    def process_days(*days):
        follower_counts = {0: "5", 2: "6", 3: "6", 4: "7", 5: "8"}
        batch = [
            event(day, at(days=day), follower_count=follower_counts[day])
            for day in days
        ]
        run_batches_with_replay(
            lambda: job.start(events.stream, run), run, events, batch
        )

    job = FollowerChanges(folder / "changes")
    history_dir = Path(job.folder.path, "history")
    process_days(0, 4)
    corrupt_files(history_dir / f"dt={at().date()}")
    process_days(2)
    process_days(3)
    corrupt_files(history_dir)
    process_days(5)
    assert rows(job.read(), "event_id", "old_count") == multiset((2, 5), (4, 6), (5, 7))


def test_pending_message_is_matched_after_restart(folder, topic, run):
    objects = FileStreamSource(folder / "objects", LANDED_OBJECT_SCHEMA)
    job = LandingDelays(folder / "delays")
    topic.add(message(0, "x", at(microseconds=9)), message(1, "y"))
    overdue = [landed_object("too late", "y", at(minutes=10, seconds=1))]
    on_time = [
        landed_object("b", "x", at(minutes=10)),
        landed_object("a", "x", at(minutes=10)),
    ]
    run_batches_with_replay(
        lambda: job.start(topic.stream, objects.stream, run),
        run,
        objects,
        overdue,
        on_time,
    )
    assert rows(job.read(), "msg_offset", "object_key", "is_overdue") == multiset(
        (0, "a", False), (1, None, True)
    )


def test_csv_export_is_idempotent_on_replay(folder, events, run):
    csv_dir = folder / "csv"
    run_batches_with_replay(
        lambda: start_csv_export(events.stream, csv_dir, run),
        run,
        events,
        [event(1), event(1)],
    )
    assert rows(read_csv(csv_dir, EXPORTED_POST), "event_id") == multiset(1, 1)


def test_console_preview_consumes_stream(events, run):
    events.add(event(1))
    query = start_console_preview(events.stream, run)
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 1
