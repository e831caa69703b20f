"""Helpers for building small test inputs and collecting results. All data is synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postmill.schema import JSON_NAMES, Schema, conform_to_schema, to_ddl

Record = dict[str, Any]

START = datetime(2024, 1, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return ``START`` offset by the given ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def post(**overrides: Any) -> Record:
    """Build a complete raw post record with optional field overrides."""
    return {
        "category": "travel",
        "post_index": 1,
        "unique_id": "a",
        "title": "A title",
        "description": "Some words",
        "follower_count": "1.5k",
        "tag_list": "sea,sun",
        "is_image_or_video": "image",
        "image_src": "https://img.example.com/a.jpg",
        "downloaded": 1,
        "save_location": "Local save in /data/travel",
    } | overrides


def body(**overrides: Any) -> str:
    """Build a raw post with ``post`` and serialize it as JSON."""
    return json.dumps(
        {JSON_NAMES.get(name, name): value for name, value in post(**overrides).items()}
    )


def event(event_id: int, ts: datetime = START, **overrides: Any) -> Record:
    return {"event_id": event_id, "ts": ts, "arrived_at": ts} | post(**overrides)


def message(
    offset: int, value: str | bytes | None, ts: datetime = START, part: int = 0
) -> Record:
    value = value.encode() if isinstance(value, str) else value
    return {
        "msg_partition": part,
        "msg_offset": offset,
        "msg_ts": ts,
        "msg_value": value,
    }


def landed_object(key: str, text: str, landed_at: datetime = START) -> Record:
    return {"object_key": key, "landed_at": landed_at, "body": text}


def request(request_id: int, text: str | None, received_at: datetime = START) -> Record:
    return {"request_id": request_id, "received_at": received_at, "body": text}


def arrow_table(records: Iterable[Mapping[str, Any]], schema: Schema) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with nulls."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def make_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(arrow_table(records, schema), to_ddl(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of plain values for a single column."""
    collected = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)


def multiset(*items: Any) -> Counter:
    return Counter(items)
