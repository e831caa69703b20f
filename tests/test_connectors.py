"""Tests for external system connectors. JDBC tests use embedded Derby, so no port is opened."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader

from postmill.plans.ingest import read_source_posts
from postmill.plans.post_store import (
    cassandra_post_store,
    to_landed_posts,
    load_objects,
    decode_object_records,
)
from postmill.plans.wide_rows import WIDE_ROW_SCHEMA, HBasePosts, wide_row_table
from postmill.schema import (
    LANDED_OBJECT_SCHEMA,
    RAW_POST_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    STORED_POST_SCHEMA,
)
from postmill.sinks.jdbc import JdbcTable
from postmill.sinks.stores import HBASE_FORMAT, cassandra_ddl, column_mapping
from postmill.sinks.tables import AppendTable
from postmill.sources.connectors import Connector
from postmill.sources.topic import (
    PUBLISHED_MESSAGE,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.rows import at, multiset, body, make_df, landed_object, message, post, rows

DERBY_OPTIONS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_jdbc_read_is_partitioned_across_connections(spark, url):
    posts_df = make_df(
        spark, [post(post_index=n * n, title=None) for n in range(40)], RAW_POST_SCHEMA
    )
    source = Connector("jdbc", {"url": url, "dbtable": "posts", **DERBY_OPTIONS})
    source.write(posts_df.withColumnRenamed("post_index", "index"), "errorifexists")
    result_df = read_source_posts(spark, source, index_column="index", connections=4)
    assert rows(result_df) == rows(posts_df)
    assert len(rows(result_df.select(spark_partition_id()))) == 4


def test_index_gaps_do_not_skew_jdbc_partitions(spark, url):
    indexes = [None, -(2**63), *range(200), 2**32, 2**63 - 1]
    posts_df = make_df(
        spark, [post(post_index=index) for index in indexes], RAW_POST_SCHEMA
    )
    source = Connector("jdbc", {"url": url, "dbtable": "posts", **DERBY_OPTIONS})
    source.write(posts_df, "errorifexists")
    result_df = read_source_posts(spark, source, connections=4)
    assert rows(result_df, "post_index") == multiset(*indexes)
    assert (
        max(rows(result_df.select(spark_partition_id())).values()) <= len(indexes) / 2
    )


def test_empty_source_table_returns_no_posts(spark, url):
    source = Connector("jdbc", {"url": url, "dbtable": "posts", **DERBY_OPTIONS})
    source.write(make_df(spark, [], RAW_POST_SCHEMA), "errorifexists")
    assert read_source_posts(spark, source).isEmpty()


def test_jdbc_append_is_idempotent_for_replayed_batches_and_tasks(spark, url):
    options = DERBY_OPTIONS | {"createTableColumnTypes": "name VARCHAR(20)"}
    table = JdbcTable(
        spark, url, "posts", {"id": "bigint", "name": "string"}, ["id"], options
    )
    batch_df = spark.range(3).withColumn("name", lit("same"))
    table.append(batch_df.where("id < 2"))
    table.append(batch_df.union(batch_df))
    assert rows(table.read()) == multiset((0, "same"), (1, "same"), (2, "same"))
    tables_df = spark.read.jdbc(url, "sys.systables", properties=DERBY_OPTIONS).where(
        "tabletype = 'T'"
    )
    assert rows(tables_df, "tablename") == multiset("POSTS")


def test_failed_jdbc_append_writes_no_rows(spark, url):
    table = JdbcTable(spark, url, "posts", {"id": "bigint"}, ["id"], DERBY_OPTIONS)
    with pytest.raises(Exception, match="lost executor"):
        table.append(
            spark.range(99).selectExpr(
                "if(id = 98, raise_error('lost executor'), id) id"
            )
        )
    assert table.read().isEmpty()


def test_connector_repr_hides_options():
    # Dummy password, not a real credential.
    assert "made-up" not in repr(Connector("jdbc", {"password": "made-up"}))


def test_origin_id_and_timestamp_round_trip_through_kafka_records(spark):
    sent_message = message(7, "{}", at(microseconds=5), part=2) | {"origin_id": 2**40}
    producer_df = to_kafka_records(make_df(spark, [sent_message], PUBLISHED_MESSAGE))
    assert "key" not in producer_df.columns
    consumer_df = producer_df.selectExpr(
        "*", "2 partition", "7L offset", "timestamp_seconds(0) timestamp"
    )
    assert from_kafka_records(consumer_df).first().asDict() == sent_message
    headerless_row = from_kafka_records(
        consumer_df.withColumn("headers", F.slice("headers", 1, 0))
    ).first()
    assert (headerless_row.origin_id, headerless_row.msg_ts.isoformat()) == (
        None,
        "1970-01-01T00:00:00",
    )


def test_kafka_topic_is_read_from_earliest_offset(spark):
    class EchoingBroker(DataSource):
        """Fake Kafka source that emits one message per reader option."""

        def schema(self):
            return (
                "value binary, partition int, offset bigint, timestamp timestamp, "
                "headers array<struct<key: string, value: binary>>"
            )

        def reader(self, schema):
            values = [
                f"{name.lower()}={value}".encode()
                for name, value in self.options.items()
            ]

            class Reader(DataSourceReader):
                def read(self, partition):
                    return (
                        (value, 0, offset, None, None)
                        for offset, value in enumerate(values)
                    )

            return Reader()

    spark.dataSource.register(EchoingBroker)
    topic = KafkaTopic(
        spark, "posts", {"kafka.bootstrap.servers": "a"}, format="EchoingBroker"
    )
    expected = {
        b"subscribe=posts",
        b"startingoffsets=earliest",
        b"kafka.bootstrap.servers=a",
    }
    assert expected <= rows(topic.read(), "msg_value").keys()


def test_cassandra_store_writes_latest_row_with_version_as_write_time(spark, folder):
    target = Connector("parquet", {"path": (folder / "sent").path})
    objects = [
        landed_object("new", body(title="new"), at(seconds=1)),
        landed_object("old", body(title="old")),
    ]
    quarantine = AppendTable(folder / "quarantine", REJECTED_OBJECT_SCHEMA)
    store = cassandra_post_store(spark, target)
    load_objects(make_df(spark, objects, LANDED_OBJECT_SCHEMA), store, quarantine)
    assert rows(store.keys()) == multiset("a")
    written_df = target.read_as_stored(spark)
    assert written_df.columns == [*STORED_POST_SCHEMA, "write_time"]
    assert rows(written_df, "title", "write_time") == multiset(
        ("new", 1_704_888_001_000_000)
    )


def test_cassandra_ddl_is_generated_from_schema():
    schema = {"id": "string", "n": "bigint", "ts": "timestamp_ntz"}
    expected = "CREATE TABLE a.b (id text, n bigint, ts timestamp, PRIMARY KEY (id))"
    assert cassandra_ddl("a.b", schema, ["id"]) == expected


def test_hbase_upsert_sets_column_mapping_and_cell_timestamp(spark, monkeypatch):
    write_calls = []
    monkeypatch.setattr(Connector, "write", lambda *args: write_calls.append(args))
    objects = [
        landed_object("new", body(title="new"), at(seconds=1)),
        landed_object("old", body(title="old")),
    ]
    posts_df = to_landed_posts(
        decode_object_records(make_df(spark, objects, LANDED_OBJECT_SCHEMA))
    )
    HBasePosts(
        wide_row_table(spark, Connector(HBASE_FORMAT, {"hbase.table": "p"}))
    ).upsert(posts_df)

    ((connector, written_df, mode),) = write_calls
    assert (mode, rows(written_df, "index", "title")) == (
        "append",
        multiset((1, "new")),
    )
    assert connector.options["hbase.columns.mapping"] == column_mapping(
        WIDE_ROW_SCHEMA, "index"
    )
    assert connector.options["hbase.spark.query.timestamp"] == "1704888001000"


def test_column_mapping_lists_row_key_first_and_uses_schema_types():
    mapping = column_mapping(WIDE_ROW_SCHEMA, "index").split(",")
    assert mapping[:2] == ["index long :key", "category STRING Incoming_Data:category"]
    assert "downloaded int Incoming_Data:downloaded" in mapping
    assert len(mapping) == len(RAW_POST_SCHEMA)
