"""Test bucket imports, landing table retention and purging of deleted posts."""

import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from postmill.plans.bucket_import import describe_objects, import_bucket
from postmill.plans.purge import purge_deleted
from postmill.plans.retention import expire_objects
from postmill.schema import LANDED_OBJECT_SCHEMA
from postmill.sinks.tables import AppendTable, SnapshotTable
from postmill.sources import bucket
from postmill.sources.landing import landed_message_bytes, landing_table
from tests.rows import at, multiset, body, make_df, landed_object, rows

ID_SCHEMA = {"unique_id": "string"}


def ids(spark, *values):
    return make_df(spark, [{"unique_id": value} for value in values], ID_SCHEMA)


def test_bucket_import_loads_each_object_once_and_preserves_bytes(folder, tmp_path):
    contents = {
        "a": b'{\n"a": 1}',
        "empty.json": b"",
        "_b.json": b"\xff",
        "s3:x.gz": b"not packed",
        ".hidden/_deep/.c [1]*.json": b"[]",
        "2024-01-05 17:49:11.json": body().encode(),
        "c/2024-02-30 17:49:11.json": body().encode(),
    }
    for key, content in contents.items():
        (tmp_path / "bucket" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bucket" / key).write_bytes(content)
    landing = landing_table(folder / "landing")
    import_bucket(folder / "bucket", landing)

    shutil.copytree(tmp_path / "bucket", tmp_path / "other mount")
    (tmp_path / "other mount/new").write_bytes(b"7")
    import_bucket(folder / "other mount", landing)
    imported_df = landing.read().select("object_key", landed_message_bytes())
    assert rows(imported_df) == multiset(*contents.items(), ("new", b"7"))
    valid_df = describe_objects(landing.read()).where("n_valid = 1")
    assert rows(valid_df, "named_at") == multiset(
        datetime(2024, 1, 5, 17, 49, 11), None
    )


def test_flat_directory_listing_is_distributed_across_tasks(folder, tmp_path):
    sizes = {f"{n}.json": n for n in range(100)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    files_df = bucket.list_files(folder)
    assert rows(files_df, "path", "n_bytes") == multiset(*sizes.items())
    rows_per_task = rows(files_df.selectExpr("input_file_name()"))
    assert max(rows_per_task.values()) < len(sizes) / 2


def test_large_directory_is_listed_in_bounded_batches(tmp_path):
    names = [str(n) for n in range(10_001)]
    for name in names:
        (tmp_path / name).touch()

    def assert_bounded_batches(list_fn, root):
        batches = list(list_fn(iter([pa.record_batch({"path": [""]})]), root))
        assert list(map(len, batches)) == [10_000, 1]
        assert multiset(
            *pa.Table.from_batches(batches)["path"].to_pylist()
        ) == multiset(*names)

    assert_bounded_batches(bucket._list_folders, tmp_path.as_uri())
    assert_bounded_batches(bucket._list_paths, str(tmp_path))


def test_object_reads_are_batched_by_byte_size(tmp_path):
    sizes = {"a": 0, "b": 4, "c": 5, "d": 30, "e": 6, "f": 1}
    for name, size in sizes.items():
        (tmp_path / name).write_text(name * size)
    listing = pa.record_batch({"path": list(sizes), "n_bytes": list(sizes.values())})
    batches = bucket._read(iter([listing, listing[:0]]), str(tmp_path), batch_bytes=10)
    assert [batch["content"].to_pylist() for batch in batches] == [
        [b"", b"bbbb", b"ccccc"],
        [b"d" * 30],
        [b"eeeeee", b"f"],
    ]


def test_retention_keeps_current_rejected_and_recent_objects_and_is_idempotent(
    spark, folder
):
    landing = landing_table(folder)
    objects = [
        landed_object("superseded", body(), at(days=-30)),
        landed_object("empty", "[]", at(days=-7, seconds=-1)),
        landed_object("of its id", body(unique_id="b"), at(days=-20)),
        landed_object("of its index", body(post_index=2), at(days=-20)),
        landed_object("broken", f"[{body()}, 1]", at(days=-20)),
        landed_object("just in time", "[]", at(days=-7)),
        landed_object("last", body()),
    ]
    landing.append(make_df(spark, objects, LANDED_OBJECT_SCHEMA))
    reasons_df = expire_objects(landing, timedelta(days=7))
    assert rows(reasons_df, "reason") == multiset(
        "current", "current", "rejected", "recent", "recent"
    )
    assert rows(landing.read(), "object_key") == multiset(
        *(obj["object_key"] for obj in objects[2:])
    )

    files_before_rerun = folder.matches("*/*/*/*")
    expire_objects(landing, timedelta(days=7))
    assert folder.matches("*/*/*/*") == files_before_rerun


def test_retrying_interrupted_purge_does_not_duplicate_archived_rows(spark, folder):
    class FailingSnapshotTable(SnapshotTable):
        def publish(self, df):
            raise OSError("crash")

    table = SnapshotTable(folder / "posts", ID_SCHEMA)
    archive = AppendTable(folder / "archive", ID_SCHEMA)
    table.publish(ids(spark, "a", "b", "", "", None))
    purge_deleted(ids(spark, None), table, archive)
    with pytest.raises(OSError, match="crash"):
        purge_deleted(
            ids(spark, "a", "b"), FailingSnapshotTable(table.folder, ID_SCHEMA), archive
        )
    assert table.read().count() == 5

    for _ in range(3):
        purge_deleted(ids(spark, "a", None), table, archive)
    assert (rows(table.read()), rows(archive.read())) == (
        multiset("a", None),
        multiset("", "", "b"),
    )
