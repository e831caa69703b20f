"""Schemas for the post record and related tables.

A schema is an ordered mapping from column name to SQL type, so schemas can be merged with ``|``.
The library never infers a schema from data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


def omit_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a copy of the schema without the given columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def schema_of(df: DataFrame) -> dict[str, str]:
    """Return a mapping of the DataFrame's column names to SQL types."""
    return dict(df.dtypes)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns by name, filling missing columns with null."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def check_columns(table: str, actual: Schema, expected: Schema) -> None:
    """Raise a ``ValueError`` listing any expected columns that are missing or have the wrong type."""
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} ({dtype}) is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise ValueError(f"table {table} cannot take the rows: {'; '.join(errors)}")


RAW_POST_SCHEMA = {
    "category": "string",
    "post_index": "bigint",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "string",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
}

# Maps each column name to its JSON field name.
JSON_NAMES = {name: name for name in RAW_POST_SCHEMA} | {"post_index": "index"}

# All post columns except the two identifiers.
CONTENT_FIELDS = tuple(omit_fields(RAW_POST_SCHEMA, "post_index", "unique_id"))

CLEAN_POST_SCHEMA = {
    "category": "string",
    "post_index": "bigint",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "bigint",
    "tag_list": "string",
    "is_image_or_video": "string",
    "is_video": "boolean",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
}

KEYED_POST_SCHEMA = {"unique_id": "string"} | omit_fields(
    CLEAN_POST_SCHEMA, "post_index"
)
STORED_POST_SCHEMA = KEYED_POST_SCHEMA | {"ts": "timestamp_ntz"}
APPENDED_POST_SCHEMA = omit_fields(KEYED_POST_SCHEMA, "is_video") | {
    "follower_count": "int"
}

EVENT_SCHEMA = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
} | RAW_POST_SCHEMA
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}
LANDED_OBJECT_SCHEMA = {
    "object_key": "string",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

MESSAGE_ID_SCHEMA = {"msg_partition": "bigint", "msg_offset": "bigint"}
RECORD_ID_SCHEMA = MESSAGE_ID_SCHEMA | {"pos": "int"}
MESSAGE_SCHEMA = MESSAGE_ID_SCHEMA | {"msg_ts": "timestamp_ntz", "msg_value": "binary"}

CONSUMER_BATCH_SCHEMA = {
    "batch_id": "bigint",
    "msg_partition": "bigint",
    "end_offset": "bigint",
    "planned_at": "timestamp_ntz",
    "is_committed": "boolean",
}

# A quarantined record: its validation errors, raw payload and any fields that could be parsed.
_REJECT_SCHEMA = {"errors": "string", "raw_value": "binary"} | RAW_POST_SCHEMA
REJECTED_REQUEST_SCHEMA = omit_fields(REQUEST_SCHEMA, "body") | _REJECT_SCHEMA
REJECTED_MESSAGE_SCHEMA = (
    RECORD_ID_SCHEMA | {"msg_ts": "timestamp_ntz"} | _REJECT_SCHEMA
)
REJECTED_OBJECT_SCHEMA = (
    omit_fields(LANDED_OBJECT_SCHEMA, "body") | {"pos": "int"} | _REJECT_SCHEMA
)
