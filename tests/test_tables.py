"""Test file-backed tables under batch replays, write failures and concurrent access."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import isnull

from postmill.operators.keyed import DataQualityError, newest_first
from postmill.sinks.csv_files import LOSSLESS_CSV, read_csv
from postmill.sinks.keyed_table import IS_DELETED, KeyedTable
from postmill.sinks.tables import AppendTable, DayTable
from tests.rows import at, multiset, make_df, rows

DATED_SCHEMA = {"id": "int", "ts": "timestamp_ntz"}
VERSIONED_SCHEMA = {"id": "int", "version": "int", IS_DELETED: "boolean"}


def make_dated_df(spark, *ids_and_days):
    return make_df(
        spark,
        [{"id": row_id, "ts": at(days=day)} for row_id, day in ids_and_days],
        DATED_SCHEMA,
    )


def make_versioned_df(spark, *values):
    records = [dict(zip(VERSIONED_SCHEMA, (*row, False))) for row in values]
    return make_df(spark, records, VERSIONED_SCHEMA)


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost executor'), id) AS id"
    )


@pytest.fixture
def keyed(folder):
    return KeyedTable(folder, VERSIONED_SCHEMA, ["id"], newest_first("version"))


def test_last_generation_returns_highest_number(folder):
    assert folder.last_generation() == 0
    for generation in (9, 100, 10):
        folder.generation(generation).create()
    assert folder.last_generation() == 100


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder, {"id": "int"})
    for batch_id in ("first", "first", "second"):
        table.append(spark.range(2), batch_id)
    assert rows(table.read()) == multiset(0, 0, 1, 1)
    assert table.batches() == ["first", "second"]


def test_failed_append_leaves_no_files_and_can_be_retried(spark, folder):
    table = AppendTable(folder, {"id": "int"})
    with pytest.raises(Exception, match="lost executor"):
        table.append(make_failing_df(spark), "batch")
    assert folder.names() == []
    table.append(spark.range(1), "batch")
    assert rows(table.read()) == multiset(0)


def test_read_ignores_uncommitted_staging_files(spark, folder):
    table = AppendTable(folder, {"id": "bigint"})
    table.append(spark.range(1))
    with folder.staging() as staging_dir:
        spark.range(5).write.parquet(staging_dir.path)
        assert rows(table.read()) == multiset(0)


def test_replace_days_leaves_other_partitions_untouched(spark, folder):
    table = DayTable(folder, DATED_SCHEMA, dated_by="ts")
    table.append(make_dated_df(spark, (1, 0), (2, 1)))
    other_partition_files = table.read([at(days=1).date()]).inputFiles()
    for row_id in range(10, 21):
        table.replace_days([at().date()], make_dated_df(spark, (row_id, 0), (99, 1)))
    table.append(make_dated_df(spark, (3, 0)))
    assert rows(table.read(), "id") == multiset(20, 3, 2)
    assert rows(table.read([at().date(), at(days=5).date()]), "id") == multiset(20, 3)
    assert table.read([at(days=1).date()]).inputFiles() == other_partition_files


def test_retrying_partial_batch_writes_missing_partitions(spark, folder):
    table = DayTable(folder, DATED_SCHEMA, dated_by="ts")
    table.append(make_dated_df(spark, (1, 0)), "batch")
    table.append(make_dated_df(spark, (1, 0), (2, 1)), "batch")
    assert rows(table.read(), "id") == multiset(1, 2)


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, keyed):
    keyed.upsert(make_versioned_df(spark, (1, 5), (2, 1), (2, 2)))
    keyed.upsert(make_versioned_df(spark, (1, 4), (2, 3)))
    keyed.load(make_versioned_df(spark, (1, 3), (3, 1)))
    assert rows(keyed.read(), "id", "version") == multiset((1, 5), (2, 3), (3, 1))


def test_small_upsert_is_merged_into_large_snapshot(spark, keyed):
    keyed.create(
        spark.range(50_000).selectExpr("id", "1 AS version", f"false AS {IS_DELETED}")
    )
    keyed.upsert(make_versioned_df(spark, (0, 2), (1, 0), (2, 2, True), (-1, 1)))
    assert keyed.read().count() == 50_000
    assert rows(keyed.read().where("id < 3"), "id", "version") == multiset(
        (-1, 1), (0, 2), (1, 1)
    )


def test_compaction_preserves_results_for_existing_and_new_readers(spark, keyed):
    keyed = replace(keyed, compact_every=2)
    keyed.upsert(make_versioned_df(spark, (1, 1), (2, 1)), "a")
    keyed.upsert(make_versioned_df(spark, (2, 2, True)), "b")
    pre_compaction_df = keyed.read()
    keyed.upsert(make_versioned_df(spark, (3, 1)), "c")
    keyed.put(make_versioned_df(spark, (4, 1)), "c")
    assert not keyed.has("a")
    assert rows(keyed.keys()) == multiset(1, 3)
    assert rows(pre_compaction_df, "id") == multiset(1)


def test_failed_load_preserves_previous_snapshot(spark, keyed):
    keyed.create(make_versioned_df(spark, (1, 1)))
    with pytest.raises(Exception, match="lost executor"):
        keyed.load(make_failing_df(spark))
    assert rows(keyed.read(), "id") == multiset(1)


def test_compaction_fails_on_concurrent_write(spark, keyed):
    class ConcurrentlyModifiedTable(KeyedTable):
        def read(self):
            stale_df = super().read()
            keyed.upsert(make_versioned_df(spark, (2, 1)))
            return stale_df

    keyed.create(make_versioned_df(spark, (1, 1)))
    with pytest.raises(DataQualityError, match="another job"):
        ConcurrentlyModifiedTable(**vars(keyed)).compact()
    assert rows(keyed.read(), "id") == multiset(1, 2)


def test_create_rejects_duplicate_keys_and_existing_table(spark, keyed):
    with pytest.raises(DataQualityError):
        keyed.create(make_versioned_df(spark, (1, 1), (1, 2)))
    assert keyed.read().isEmpty()
    keyed.create(make_versioned_df(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        keyed.create(make_versioned_df(spark, (2, 1)))


def test_csv_round_trip_is_lossless(spark, folder):
    rng = random.Random(6)
    tokens = [*'a ,"\\\t\n\r#é😀\x00\ufeff', "\r\n", "null", '""']
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2000)),
    ]
    schema = {"first": "string", "ts": "timestamp_ntz", "last": "string"}
    records = [
        {"first": text, "ts": at(microseconds=7), "last": text} for text in texts
    ]
    source_df = make_df(spark, records, schema).withColumn("flag", isnull("first"))
    LOSSLESS_CSV.writer(source_df).save((folder / "csv").path)
    assert rows(read_csv(folder / "csv", schema | {"flag": "boolean"})) == rows(
        source_df
    )
