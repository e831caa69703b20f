"""Parse raw JSON values into typed, validated post records. Works on batches and streams.

A record is valid if it is a JSON object whose eleven fields are all present and correctly typed.
The two integer fields accept a quoted or unquoted integer; the others accept a string, or a number
kept verbatim. Field names are case-sensitive, the last occurrence of a duplicate name is used, and
extra fields are ignored.

Most values need only a single parse. Only arrays, and objects in which a field's type is ambiguous
from its text, take the slow path that adds type markers to the JSON before parsing it.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    try_validate_utf8,
    when,
    zip_with,
)

from postmill.functions import json_text
from postmill.functions.columns import any_of, let
from postmill.operators.clean import missing_fields
from postmill.schema import JSON_NAMES, RAW_POST_SCHEMA

NULL_VALUE = "null_value"
CORRUPT = "corrupt"

_TEXT_FIELDS = [
    JSON_NAMES[column] for column, dtype in RAW_POST_SCHEMA.items() if dtype == "string"
]


def decode_bodies(df: DataFrame, value: str) -> DataFrame:
    """Replace column ``value``, which should hold one JSON object, with its parsed record.

    Adds the eleven raw fields, null where invalid; ``errors``, which is '' for a valid record,
    otherwise 'null_value', 'corrupt' or the names of the invalid fields; and ``raw_value``, the
    bytes of a rejected record.
    """
    # The generator blocks predicate pushdown, which would otherwise repeat the parse per field.
    return _decode_records(
        df, value, F.explode(array(_parse_single_record())).alias("_record")
    )


def decode_messages(
    df: DataFrame, value: str, *, keep_empty: bool = False
) -> DataFrame:
    """Decode like ``decode_bodies``, but explode arrays into rows indexed by ``pos``.

    With ``keep_empty``, an empty array yields a row with null ``pos`` and ``errors``, so that
    input values can still be counted. That row is neither valid nor rejected.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return _decode_records(
        df, value, explode(_parse_all_records()).alias("pos", "_record")
    )


def is_valid() -> Column:
    """Return whether a decoded record has no errors."""
    return col("errors") == ""


def is_rejected() -> Column:
    """Return whether a decoded record should be quarantined."""
    return col("errors") != ""


def is_object() -> Column:
    """Return whether the record was a JSON object, valid or not."""
    return ~col("errors").isin(NULL_VALUE, CORRUPT)


def is_first_of_value() -> Column:
    """Return true for exactly one row per input value decoded with ``keep_empty``."""
    return coalesce(col("pos"), lit(0)) == 0


def _decode_records(df: DataFrame, value: str, records: Column) -> DataFrame:
    """Decode ``value`` under the fixed name ``_value``, so the large expressions are built once."""
    return (
        df.withColumnRenamed(value, "_value")
        .select("*", records)
        .select("*", "_record.fields.*")
        .withColumn("errors", _validation_errors())
        .withColumn("raw_value", when(is_rejected(), col("_record.raw")))
        .drop("_value", "_record")
    )


@cache
def _validation_errors() -> Column:
    return (
        when(isnotnull("_record.fields"), missing_fields())
        .when(isnotnull("_record.raw"), CORRUPT)
        .when(isnotnull("_record"), NULL_VALUE)
    )


@cache
def _parse_single_record() -> Column:
    return _make_record(_parse_fields(_value_as_utf8()), col("_value"))


@cache
def _parse_all_records() -> Column:
    """Parse one record per array element, each with its own raw text, or one for a non-array."""

    def parse_element(marked_json: Column, raw: Column) -> Column:
        fields = when(
            json_text.is_object(marked_json), _parse_marked_fields(marked_json)
        )
        return _make_record(fields, coalesce(raw, lit("null")))

    text = _value_as_utf8()
    raw_items = json_text.parse_array_items(text)
    elements = zip_with(
        json_text.parse_array_items(_mark_json_types(text)), raw_items, parse_element
    )
    may_be_array = ~col("_value").cast("string").startswith("{")
    return coalesce(when(may_be_array, elements), array(_parse_single_record()))


def _make_record(fields: Column, raw: Column) -> Column:
    """Build a record struct. ``fields`` is null unless the record is a JSON object."""
    return struct(fields.alias("fields"), raw.cast("binary").alias("raw"))


def _value_as_utf8() -> Column:
    return try_validate_utf8(col("_value").cast("string"))


def _mark_json_types(text: Column) -> Column:
    return json_text.quote_numbers(json_text.mark_strings(text))


def _parse_fields(text: Column) -> Column:
    """Parse an object into typed fields, reparsing with type markers if any type is ambiguous."""

    def resolve_types(members: Column) -> Column:
        is_ambiguous = any_of(
            json_text.is_ambiguous(members[name]) for name in _TEXT_FIELDS
        )
        reparsed = _parse_marked_fields(_mark_json_types(text))
        return when(is_ambiguous, reparsed).when(
            members.isNotNull(), _build_typed_struct(members.getField)
        )

    return let(json_text.parse_object_fields(text, JSON_NAMES.values()), resolve_types)


def _parse_marked_fields(marked_json: Column) -> Column:
    """Parse a marked object into typed fields. Numbers are quoted, so only strings are accepted."""

    def extract_string_fields(members: Column) -> Column:
        fields = _build_typed_struct(
            lambda name: json_text.unmark_string(members[json_text.marked_name(name)])
        )
        return when(members.isNotNull(), fields)

    marked_names = map(json_text.marked_name, JSON_NAMES.values())
    return let(
        json_text.parse_object_fields(marked_json, marked_names), extract_string_fields
    )


def _build_typed_struct(get_field_text: Callable[[str], Column]) -> Column:
    """Build a struct of the raw post columns from the text of each JSON field."""
    fields = []
    for column, dtype in RAW_POST_SCHEMA.items():
        text = get_field_text(JSON_NAMES[column])
        fields.append(
            (text if dtype == "string" else json_text.parse_integer(text, dtype)).alias(
                column
            )
        )
    return struct(*fields)
