"""Tests for appending to existing tables. SQL statements are recorded, not executed."""

import pytest

from postmill.folders import Folder
from postmill.schema import APPENDED_POST_SCHEMA, RECORD_ID_SCHEMA
from postmill.sinks.existing_files import ExistingParquetTable
from postmill.sinks.jdbc import JdbcTable, KeylessJdbcTable
from postmill.streaming.append import STREAMED_POST
from tests.rows import multiset, rows

URL = "jdbc:postgresql:unused"


@pytest.fixture
def tables():
    return {}


@pytest.fixture
def sent(monkeypatch, tables):
    """Stub a database containing ``tables`` and return the list of recorded transactions."""
    transactions = []

    def fake_execute(_, *statements):
        transactions.append(statements)
        return 0

    def fake_write(_, df, table, mode):
        tables.setdefault(table, dict(df.dtypes))

    monkeypatch.setattr(JdbcTable, "_execute", fake_execute)
    monkeypatch.setattr(JdbcTable, "_write", fake_write)
    monkeypatch.setattr(JdbcTable, "_columns_of", lambda _, table: tables.get(table))
    return transactions


def test_key_index_is_created_once_for_new_table(spark, sent):
    for _ in range(2):
        JdbcTable(
            spark, URL, "app.posts", STREAMED_POST, list(RECORD_ID_SCHEMA)
        ).check()
    assert sent == [
        ('CREATE INDEX posts_key ON app.posts ("msg_partition", "msg_offset", "pos")',)
    ]


def test_schema_mismatches_are_reported_before_executing_statements(
    spark, tables, sent
):
    tables["posts"] = APPENDED_POST_SCHEMA
    with pytest.raises(
        ValueError, match=r"pos \(int\) is missing; follower_count is int, not"
    ):
        JdbcTable(spark, URL, "posts", STREAMED_POST, list(RECORD_ID_SCHEMA)).check()
    with pytest.raises(ValueError, match="unique_id .* is missing"):
        KeylessJdbcTable(
            spark, URL, "absent", APPENDED_POST_SCHEMA, list(RECORD_ID_SCHEMA)
        ).check()
    assert not sent


def test_keyless_table_inserts_rows_and_batch_id_in_one_transaction(
    spark, tables, sent
):
    tables["posts"] = {"OTHER": "int", "TITLE": "string"}
    table = KeylessJdbcTable(spark, URL, "posts", {"title": "string"}, ["id"])
    table.append(spark.range(2).selectExpr("id", "'same' AS title"), "b-1")

    staging_table = list(tables)[-1]
    new_batch_filter = (
        "WHERE NOT EXISTS (SELECT 1 FROM posts_batches WHERE batch = 'b-1')"
    )
    dedup_subquery = f'(SELECT DISTINCT "id", "title" FROM {staging_table}) s'
    assert sent == [
        ("CREATE TABLE posts_batches (batch VARCHAR(200) PRIMARY KEY)",),
        (
            f'INSERT INTO posts ("TITLE") SELECT "title" FROM {dedup_subquery} {new_batch_filter}',
            f"INSERT INTO posts_batches (batch) SELECT DISTINCT 'b-1' FROM {staging_table} {new_batch_filter}",
        ),
        (f"DROP TABLE {staging_table}",),
    ]


def test_replay_completes_partially_committed_batch(spark, folder, monkeypatch):
    table = ExistingParquetTable(folder / "posts", {"id": "bigint"})
    original_rename = Folder.rename_to
    spark.range(1).selectExpr("'own' AS note", "id").write.parquet(table.folder.path)

    def fail_on_second_file(source, target):
        if "part-00001" in source.path:
            raise OSError("crash")
        original_rename(source, target)

    batch_df = spark.range(1, 4, numPartitions=3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "rename_to", fail_on_second_file)
        table.append(batch_df, "a")
    for _ in range(2):
        table.append(batch_df, "a")
    assert rows(table.read()) == multiset(("own", 0), (None, 1), (None, 2), (None, 3))
    with pytest.raises(ValueError, match="note is string, not int"):
        ExistingParquetTable(table.folder, {"note": "int"}).check()
