"""Keyed table of posts, and the jobs that load it from landed objects or the event feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postmill.folders import Folder
from postmill.intermediate import cached
from postmill.operators.clean import clean, is_complete
from postmill.operators.keyed import newest_first
from postmill.operators.records import decode_messages, is_rejected, is_valid
from postmill.schema import RECORD_ID_SCHEMA, STORED_POST_SCHEMA, conform_to_schema
from postmill.sinks.keyed_table import KeyedTable, Upsertable
from postmill.sinks.stores import CassandraTable
from postmill.sinks.tables import AppendTable
from postmill.sources.connectors import Connector
from postmill.sources.landing import LANDING_RECORD, landed_message_bytes

# Provenance columns, also used to break ties on ts. A row without any of them (e.g. from an
# imported table) is superseded by an incoming row with the same timestamp.
PROVENANCE_SCHEMA = {
    "event_id": "bigint",
    "origin_id": "bigint",
    "object_key": "string",
} | RECORD_ID_SCHEMA

OBJECT_RECORD_KEY = ("object_key", "pos")


def _precedence() -> list[Column]:
    return newest_first("ts", *PROVENANCE_SCHEMA)


def post_store(folder: Folder, origin: DataFrame | None = None) -> KeyedTable:
    """Return the table that keeps the latest row by ``ts`` per ``unique_id``, across all writers."""
    return KeyedTable(
        folder,
        STORED_POST_SCHEMA | PROVENANCE_SCHEMA,
        ["unique_id"],
        _precedence(),
        origin=origin,
    )


def cassandra_post_store(spark: SparkSession, connector: Connector) -> CassandraTable:
    """Return a Cassandra-backed post store. ``connector`` specifies the keyspace and table."""
    return CassandraTable(
        spark,
        connector,
        STORED_POST_SCHEMA,
        ["unique_id"],
        _precedence(),
        PROVENANCE_SCHEMA,
    )


def decode_object_records(objects: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Decode the bodies of landed objects into records with parsed fields and ``errors``."""
    payloads = conform_to_schema(objects, LANDING_RECORD).select(
        "object_key", "landed_at", "origin_id", landed_message_bytes().alias("value")
    )
    return decode_messages(payloads, "value", keep_empty=keep_empty)


def to_landed_posts(records: DataFrame) -> DataFrame:
    """Clean the valid records and use ``landed_at`` as their version timestamp."""
    return clean(records.where(is_valid())).withColumn("ts", col("landed_at"))


def quarantine_objects(records: DataFrame, quarantine: AppendTable) -> None:
    """Quarantine rejected records, skipping any already written by an earlier run."""
    quarantine.append_missing(records.where(is_rejected()), OBJECT_RECORD_KEY)


def load_objects(
    objects: DataFrame, store: Upsertable, quarantine: AppendTable
) -> None:
    """Validate, clean and upsert landed objects. The load is idempotent."""
    with cached(decode_object_records(objects)) as records:
        quarantine_objects(records, quarantine)
        store.load(to_landed_posts(records))


def upsert_events(events: DataFrame, store: KeyedTable) -> None:
    """Upsert the latest complete event for each post and publish a new snapshot."""
    store.load(clean(events.where(is_complete())))
