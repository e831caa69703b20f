"""The landing folder: raw messages as date-partitioned JSON Lines, with many objects per file.

Each record holds an object's key, timestamp and unparsed body. Bodies that are not valid UTF-8 are
stored as base64 in ``raw_bytes``, so every payload can be recovered byte for byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    is_valid_utf8,
    regexp_extract,
    when,
)

from postmill.folders import Folder
from postmill.schema import LANDED_OBJECT_SCHEMA, MESSAGE_ID_SCHEMA, conform_to_schema
from postmill.sinks.tables import JSON_LINES, DayTable

LANDING_RECORD = (
    LANDED_OBJECT_SCHEMA
    | {"raw_bytes": "binary", "origin_id": "bigint"}
    | MESSAGE_ID_SCHEMA
)


def landing_table(folder: Folder) -> DayTable:
    """Return the landing table, partitioned by the date of ``landed_at``."""
    return DayTable(folder, LANDING_RECORD, dated_by="landed_at", format=JSON_LINES)


def landed_message_bytes() -> Column:
    """Return a landing record's message payload as binary."""
    return coalesce(col("body").cast("binary"), col("raw_bytes"))


def object_key_prefix() -> Column:
    """Extract the part of ``object_key`` before the last slash, or '' if there is no slash."""
    return regexp_extract("object_key", r"(?s)^(.*)/", 1)


def to_landing_records(df: DataFrame) -> DataFrame:
    """Convert each message with a non-null value to a landing record.

    The key is built from the partition and offset, so it is unique within the topic. The timestamp
    comes from the message, so reprocessing it produces an identical record.
    """
    key = format_string("p%05d/%019d.json", "msg_partition", "msg_offset")
    columns = {
        "object_key": key,
        "landed_at": col("msg_ts"),
        **body_columns(col("msg_value")),
    }
    return conform_to_schema(
        df.where(col("msg_value").isNotNull()).withColumns(columns), LANDING_RECORD
    )


def body_columns(payload: Column) -> dict[str, Column]:
    """Map the payload to ``body`` if it is valid UTF-8, and to ``raw_bytes`` otherwise."""
    text = payload.cast("string")
    is_utf8 = is_valid_utf8(text)
    return {"body": when(is_utf8, text), "raw_bytes": when(~is_utf8, payload)}
