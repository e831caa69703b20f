"""Tests for batch job idempotency, quarantine handling and preservation of existing data."""

from datetime import date, datetime

import pytest

from postmill.operators.keyed import DataQualityError
from postmill.plans import adhoc, catalog, daily, repair, resume, wide_rows
from postmill.plans.archive import Archive
from postmill.plans.batch_path import run_batch_pipeline
from postmill.plans.event_log import EventLog
from postmill.plans.post_store import load_objects, post_store
from postmill.plans.validation import decode_topic_records
from postmill.schema import (
    CONSUMER_BATCH_SCHEMA,
    EVENT_SCHEMA,
    KEYED_POST_SCHEMA,
    LANDED_OBJECT_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_POST_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
)
from postmill.sinks.tables import AppendTable, SnapshotTable
from postmill.sources.connectors import Connector
from postmill.sources.landing import landing_table
from tests.rows import (
    at,
    multiset,
    body,
    event,
    make_df,
    landed_object,
    message,
    post,
    request,
    rows,
)

RUN_DATES = [date(2024, 1, 10), date(2024, 1, 11)]
OBJECTS = [
    landed_object("before eight", body(title="first"), at(hours=-4, seconds=-1)),
    landed_object("at eight", body(title="second"), at(hours=-4)),
    landed_object("array", f"[{body(unique_id='b', post_index=2)}, 7]"),
    landed_object("empty", "[]"),
]
EXPECTED_LEDGER = multiset(
    (RUN_DATES[0], 1, 1, 0, 1, 1, 1), (RUN_DATES[1], 3, 2, 1, 2, 1, 2)
)


def crash(*_):
    raise RuntimeError("crash")


@pytest.fixture
def landing(spark, folder):
    table = landing_table(folder / "landing")
    table.append(make_df(spark, OBJECTS, LANDED_OBJECT_SCHEMA))
    return table


def test_load_objects_is_idempotent(folder, landing):
    store = post_store(folder / "store")
    quarantine = AppendTable(folder / "bad", REJECTED_OBJECT_SCHEMA)
    for _ in range(2):
        load_objects(landing.read(), store, quarantine)
    assert rows(store.read(), "unique_id", "title") == multiset(
        ("a", "second"), ("b", "A title")
    )
    assert rows(quarantine.read(), "object_key", "pos", "errors") == multiset(
        ("array", 1, "corrupt")
    )


def test_ledger_is_consistent_after_crash_and_retries(folder, landing, monkeypatch):
    store = post_store(folder / "store")
    ledger = daily.Ledger(folder / "ledger")
    quarantine = daily.daily_quarantine_table(folder / "bad")
    daily.load_keyed_daily(landing, store, quarantine, ledger, RUN_DATES[0])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(daily.Ledger, "confirm", crash)
        daily.load_keyed_daily(landing, store, quarantine, ledger, RUN_DATES[1])
    assert rows(ledger.read(), "run_date") == multiset(RUN_DATES[0])

    for run_date in reversed(RUN_DATES):
        daily.load_keyed_daily(landing, store, quarantine, ledger, run_date)
    assert rows(ledger.read()) == EXPECTED_LEDGER
    assert rows(store.read(), "title") == multiset("second", "A title")
    assert rows(quarantine.read(), "dt", "object_key") == multiset(
        (RUN_DATES[1], "array")
    )


def test_backfill_matches_daily_ledger_and_prunes_partitions(folder, landing, tmp_path):
    # Add a corrupt file so that any run that reads this partition fails.
    corrupt_partition = tmp_path / "landing/dt=2024-01-12/generation=0/batch=corrupt"
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part.json").write_text("not json")
    store = post_store(folder / "store")
    ledger = daily.Ledger(folder / "ledger")
    daily.load_keyed_daily(
        landing, store, daily.daily_quarantine_table(folder / "bad"), ledger, *RUN_DATES
    )
    assert rows(ledger.read()) == EXPECTED_LEDGER


@pytest.mark.parametrize(
    ("now", "day"),
    [("07:59:59+00:00", 9), ("08:00:00+00:00", 10), ("09:00:00+02:00", 9)],
)
def test_daily_run_is_due_at_0800_utc(now, day):
    assert daily.last_due_date(datetime.fromisoformat(f"2024-01-10T{now}")) == date(
        2024, 1, day
    )


def test_run_without_objects_warns_and_writes_nothing(folder, landing, caplog):
    store = post_store(folder / "store")
    ledger = daily.Ledger(folder / "ledger")
    quarantine = daily.daily_quarantine_table(folder / "bad")
    daily.load_keyed_daily(landing, store, quarantine, ledger, date(2024, 2, 1))
    assert "no objects have landed" in caplog.text
    assert folder.names() == ["landing"]


def test_date_range_load_processes_only_existing_partitions(folder, landing):
    table = wide_rows.daily_wide_row_table(folder / "rows")
    quarantine_dir = folder / "bad"
    full_date_range = date(1970, 1, 1), date.max
    daily.load_wide_rows_daily(
        landing, table, daily.daily_quarantine_table(quarantine_dir), *full_date_range
    )
    assert rows(table.read(), "post_index") == multiset(1, 2)


def test_loading_older_date_does_not_overwrite_newer_wide_row(folder, landing):
    table = wide_rows.daily_wide_row_table(folder / "rows")
    for run_date in reversed(RUN_DATES):
        daily.load_wide_rows_daily(
            landing, table, daily.daily_quarantine_table(folder / "bad"), run_date
        )
    assert rows(table.read(), "post_index", "title") == multiset(
        (1, "second"), (2, "A title")
    )


def test_create_wide_rows_registers_view_and_fails_if_table_exists(
    spark, folder, landing
):
    target = Connector("parquet", {"path": (folder / "rows").path})
    table = wide_rows.wide_row_table(spark, target)
    quarantine = AppendTable(folder / "bad", REJECTED_OBJECT_SCHEMA)
    wide_rows.create_wide_rows(landing.read(), table, quarantine, view="wide")
    assert rows(spark.sql("SELECT index FROM wide")) == multiset(1, 2)
    with pytest.raises(Exception, match="already exists"):
        wide_rows.create_wide_rows(landing.read(), table, quarantine)


def test_batch_pipeline_is_idempotent(spark, folder):
    bodies = [
        body(follower_count="1"),
        body(follower_count="2"),
        body(title=None),
        None,
    ]
    requests_df = make_df(spark, map(request, range(4), bodies), REQUEST_SCHEMA)
    for _ in range(2):
        assert rows(run_batch_pipeline(requests_df, folder, "monday")) == multiset(
            ("a", 2)
        )
    assert landing_table(folder / "landing").read().count() == 2
    rejected_df = AppendTable(folder / "refused", REJECTED_REQUEST_SCHEMA).read()
    assert rows(rejected_df, "errors", "raw_value") == multiset(
        ("title", bodies[2].encode()), ("null_value", None)
    )


def test_rebuild_discards_old_rows_and_drop_removes_table(spark, folder):
    quarantine = SnapshotTable(folder / "bad", catalog.REJECTED_SOURCE_ROW_SCHEMA)
    for records in ([post()], [post(title=None)]):
        catalog.rebuild_store_table(
            make_df(spark, records, RAW_POST_SCHEMA), "made", folder, quarantine
        )
    assert spark.table("made").isEmpty()
    assert spark.table("made").dtypes == list(KEYED_POST_SCHEMA.items())
    assert rows(quarantine.read(), "errors") == multiset("title")
    catalog.drop_table(spark, "made")
    assert not spark.catalog.tableExists("made")


def test_dropping_managed_table_requires_opt_in(spark, folder):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="would delete its files"):
        catalog.drop_table(spark, "managed")
    assert spark.table("managed").count() == 3

    source_df = make_df(spark, [post()], RAW_POST_SCHEMA)
    quarantine = SnapshotTable(folder / "bad", catalog.REJECTED_SOURCE_ROW_SCHEMA)
    catalog.rebuild_store_table(
        source_df, "managed", folder, quarantine, replace_managed=True
    )
    assert rows(spark.table("managed"), "unique_id") == multiset("a")


def test_event_log_deduplicates_events(spark, folder):
    event_log = EventLog(folder)
    events = [event(1), event(1), event(2, title=None)]
    event_log.load(make_df(spark, events, EVENT_SCHEMA))
    event_log.load(make_df(spark, [*events, event(3)], EVENT_SCHEMA))
    assert rows(event_log.table.read(), "event_id") == multiset(1, 3)
    assert rows(event_log.quarantine.read(), "event_id", "errors") == multiset(
        (2, "title")
    )


def test_archive_is_idempotent_and_detects_content_mismatch(spark, folder):
    archive = Archive(folder)
    for _ in range(2):
        archive.add(make_df(spark, OBJECTS, LANDED_OBJECT_SCHEMA))
    assert rows(archive.objects.read(), "body") == multiset(
        *(obj["body"] for obj in OBJECTS)
    )
    with pytest.raises(DataQualityError):
        archive.add(
            make_df(
                spark,
                [*OBJECTS[:-1], landed_object("empty", "{}")],
                LANDED_OBJECT_SCHEMA,
            )
        )
    assert rows(archive.manifest.read(), "n_objects") == multiset(len(OBJECTS))


def test_resume_after_crash_before_offset_commit_writes_no_duplicates(spark, folder):
    class FailingOffsetLog(AppendTable):
        append = crash

    def make_topic_df(n_messages):
        return make_df(
            spark,
            [message(offset, "x") for offset in range(n_messages)],
            MESSAGE_SCHEMA,
        )

    output = AppendTable(folder / "messages", resume.OUTSTANDING_MESSAGE_SCHEMA)
    offset_log = AppendTable(folder / "offsets", CONSUMER_BATCH_SCHEMA)
    initial_offsets_df = make_df(spark, [], CONSUMER_BATCH_SCHEMA)
    with pytest.raises(RuntimeError, match="crash"):
        resume.resume_consumers(
            make_topic_df(2),
            initial_offsets_df,
            output,
            FailingOffsetLog(offset_log.folder, offset_log.schema),
        )
    for _ in range(2):
        resume.resume_consumers(
            make_topic_df(3), initial_offsets_df, output, offset_log
        )
    assert rows(output.read(), "msg_offset") == multiset(0, 1, 2)
    assert rows(offset_log.read(), "batch_id", "end_offset") == multiset((0, 2), (1, 3))


def test_rejected_records_are_repaired_or_remain_quarantined(spark, folder):
    payloads = [
        body(title=None, category="own"),
        body(title=None, unique_id="other"),
        "cut off {",
    ]
    quarantine = AppendTable(folder / "bad", REJECTED_MESSAGE_SCHEMA)
    quarantine.append(
        decode_topic_records(
            make_df(spark, map(message, range(3), payloads), MESSAGE_SCHEMA)
        )
    )
    repaired = AppendTable(folder / "posts", repair.REPAIRED_RECORD_SCHEMA)
    repair.redrive(
        quarantine, make_df(spark, [post(title="found")], RAW_POST_SCHEMA), repaired
    )
    assert rows(repaired.read(), "msg_offset", "title", "category") == multiset(
        (0, "found", "own")
    )
    assert rows(
        repair.get_unrepaired_rejects(quarantine, repaired), "errors"
    ) == multiset("title", "corrupt")


def test_query_binds_sql_parameters_and_preview_enforces_row_limit(spark):
    posts_df = spark.sql(
        "SELECT id AS unique_id, 'travel' category, 5 follower_count FROM range(50)"
    )
    assert adhoc.query_follower_counts(posts_df, "x' OR '1' = '1").isEmpty()
    preview = adhoc.preview(
        adhoc.query_follower_counts(posts_df), 3, names=["post", "followers"]
    )
    assert preview["followers"].tolist() == [5, 5, 5]
    with pytest.raises(ValueError, match="preview"):
        adhoc.preview(posts_df, adhoc.MAX_PREVIEW_ROWS + 1)
