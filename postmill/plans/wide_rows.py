"""Wide-row table of posts, keyed by the source index instead of ``unique_id``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from postmill.folders import Folder
from postmill.functions.clock import ntz_to_instant
from postmill.intermediate import cached
from postmill.operators.keyed import first_per_key, newest_first
from postmill.plans.post_store import (
    to_landed_posts,
    decode_object_records,
    quarantine_objects,
)
from postmill.schema import CLEAN_POST_SCHEMA, JSON_NAMES
from postmill.sinks.keyed_table import KeyedTable
from postmill.sinks.stores import WideRowTable
from postmill.sinks.tables import AppendTable
from postmill.sources.connectors import Connector

WIDE_ROW_SCHEMA = {
    name: CLEAN_POST_SCHEMA[column] for column, name in JSON_NAMES.items()
}
DAILY_WIDE_ROW_SCHEMA = CLEAN_POST_SCHEMA | {"object_key": "string", "run_date": "date"}


def _precedence() -> list[Column]:
    return newest_first("landed_at", "object_key", "pos")


def _as_wide_rows(posts: DataFrame) -> DataFrame:
    return first_per_key(posts, ["post_index"], _precedence()).withColumnsRenamed(
        JSON_NAMES
    )


def wide_row_table(spark: SparkSession, target: Connector) -> WideRowTable:
    """Return an HBase- or file-backed wide-row table with one cell per non-key field."""
    return WideRowTable(spark, target, WIDE_ROW_SCHEMA, key="index")


def daily_wide_row_table(folder: Folder) -> KeyedTable:
    """Return a file-backed wide-row table that supports daily upserts."""
    schema = DAILY_WIDE_ROW_SCHEMA | {"landed_at": "timestamp_ntz", "pos": "int"}
    return KeyedTable(folder, schema, ["post_index"], _precedence())


@dataclass(frozen=True)
class HBasePosts:
    """HBase sink for daily wide-row loads."""

    table: WideRowTable

    def upsert(self, posts: DataFrame) -> None:
        """Upsert posts with the run's latest ``landed_at`` as the cell version.

        This prevents an older run from overwriting newer data.
        """
        version = posts.agg(unix_millis(ntz_to_instant(F.max("landed_at")))).first()[0]
        if version is not None:
            self.table.put(_as_wide_rows(posts), version)


def create_wide_rows(
    objects: DataFrame,
    table: WideRowTable,
    quarantine: AppendTable,
    view: str = "wide_posts",
) -> None:
    """Write the latest landed record per index to a new table and register it as a temp view."""
    with cached(decode_object_records(objects)) as records:
        quarantine_objects(records, quarantine)
        table.create(_as_wide_rows(to_landed_posts(records)))
    table.read().createOrReplaceTempView(view)
