"""Serialization to the topic's wire format: one ASCII-only JSON object per post."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    left,
    lit,
    overlay,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from postmill.functions.columns import let
from postmill.schema import JSON_NAMES

_ASCII_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}

# The only character outside printable ASCII that Spark's JSON writer does not escape.
_DEL_CHAR = "\x7f"

# JSON never contains a raw control character, so this is a safe placeholder for an escaped backslash.
_BACKSLASH_PLACEHOLDER = "\x01"


def serialize_post() -> Column:
    """Serialize the eleven raw post columns as a JSON message, in record order and including nulls.

    Separators are followed by one space, and characters outside printable ASCII are escaped
    with lowercase hex digits. Consumers that compare messages byte for byte rely on both.
    """
    record = struct(*(col(column).alias(name) for column, name in JSON_NAMES.items()))
    text = to_json(record, _ASCII_JSON_OPTIONS)
    spaced = regexp_replace(text, ',"([a-z_]++)":', ', "$1": ')
    spaced = overlay(spaced, lit(" "), len('{"category":') + 1, 0)

    def normalize_escapes(text: Column) -> Column:
        escaped = replace(text, lit(_DEL_CHAR), lit(f"\\u{ord(_DEL_CHAR):04x}"))
        needs_normalization = text.contains("\\u") | text.contains(_DEL_CHAR)
        return when(needs_normalization, _lower_case_escapes(escaped)).otherwise(text)

    return let(spaced, normalize_escapes)


def _lower_case_escapes(text: Column) -> Column:
    def lowercase_hex_digits(segment: Column, index: Column) -> Column:
        hex_digits = translate(left(segment, lit(4)), "ABCDEF", "abcdef")
        return when(index > 0, overlay(segment, hex_digits, 1)).otherwise(segment)

    segments = split(replace(text, lit(r"\\"), lit(_BACKSLASH_PLACEHOLDER)), r"\\u")
    lowered = array_join(transform(segments, lowercase_hex_digits), r"\u")
    return replace(lowered, lit(_BACKSLASH_PLACEHOLDER), lit(r"\\"))
