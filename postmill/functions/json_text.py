"""Strict, type-aware JSON parsing on top of ``from_json``.

``from_json`` alone cannot validate input. It ignores trailing content after the first value and,
with a string schema, returns the same text for ``true`` and ``"true"``. Two steps address this
while still leaving the parsing to Spark:

* The text is parsed as the first element of an array whose second element is a random sentinel
  unknown to clients. Finding the sentinel at index 1 proves that the text was exactly one value.
* ``mark_strings`` inserts a space after every quote. Between tokens this is ordinary whitespace,
  but every string and key now starts with a space, which no other JSON value does.

Parsing marked text yields marked values, which ``json_type``, ``unmark_string`` and ``number``
interpret. Nested objects and arrays are returned as marked text.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from postmill.functions.columns import let

_STRING_MARKER = " "
_SENTINEL_TOKEN = secrets.token_hex(8)
# By default the parser rejects deep nesting, long numbers and long strings as malformed.
_NO_LIMIT_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = _NO_LIMIT_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UP_TO_NUMBER_PATTERN = r'(?:[^"0-9-]++|"[^"]*+")*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_BRACKET_PATTERN = r'\G(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+[{}\[\]]'

# The parser reads any depth, but cannot serialize a value back to text beyond this nesting depth.
_MAX_WRITTEN_DEPTH = 1000

# Matches the parser's output for objects, arrays, booleans and numbers that lose their original
# formatting: decimals, -0, and values that overflow a double, which become a quoted word.
_AMBIGUOUS_VALUE_PATTERN = r'^(?:[{\["]|(?:true|false|0|-?[0-9]+\.[0-9E+-]+)\z)'
_AMBIGUOUS_FIRST_CHARS = '{["tf-0123456789'


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a space. Escaped quotes are Unicode-escaped first to skip them."""
    escaped = text
    for character in ("\\", '"'):
        unicode_escape = f"\\u{ord(character):04x}"
        escaped = replace(escaped, lit(f"\\{character}"), lit(unicode_escape))
    normalized = when(text.contains('\\"'), escaped).otherwise(text)
    return replace(normalized, lit('"'), lit('"' + _STRING_MARKER))


def marked_name(name: str) -> str:
    """Return a field name as it appears in marked text."""
    return _STRING_MARKER + name


def quote_numbers(marked: Column) -> Column:
    """Convert numbers to strings so that ``1.50`` or ``1e3`` keeps its original formatting."""
    return regexp_replace(
        marked,
        rf"\G({_UP_TO_NUMBER_PATTERN})({_NUMBER_PATTERN})(?!\s*:)",
        f'$1"{_STRING_MARKER}$2"',
    )


def parse_object_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of strings; null for any other input."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "end")]
    )
    return _parse_single_value(
        text, schema, f'{{"end":"{_SENTINEL_TOKEN}"}}', lambda sentinel: sentinel["end"]
    )


def parse_object_entries(marked: Column) -> Column:
    """Parse a JSON object into an array of (name, value) structs; null for any other input.

    For duplicate keys, only the last entry is kept.
    """
    schema = MapType(StringType(), StringType())
    members = _parse_nested_value(
        marked,
        schema,
        f'{{"end":"{_SENTINEL_TOKEN}"}}',
        lambda sentinel: sentinel["end"],
    )
    return transform(
        let(reverse(map_entries(members)), _deduplicate_entries),
        lambda entry: struct(
            unmark_string(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def parse_array_items(text: Column) -> Column:
    """Parse a JSON array into an array of strings; null for any other input."""
    return _parse_nested_value(
        text,
        ArrayType(StringType()),
        f'["{_SENTINEL_TOKEN}"]',
        lambda sentinel: get(sentinel, 0),
    )


def is_ambiguous(value: Column) -> Column:
    """Return whether a value from unmarked text might be neither a string nor a verbatim number."""
    return contains(lit(_AMBIGUOUS_FIRST_CHARS), left(value, lit(1))) & value.rlike(
        _AMBIGUOUS_VALUE_PATTERN
    )


def is_string(marked: Column) -> Column:
    """Return whether a marked value is a JSON string."""
    return marked.startswith(_STRING_MARKER)


def is_object(marked: Column) -> Column:
    """Return whether a marked value is a JSON object."""
    return marked.startswith("{")


def unmark_string(marked: Column) -> Column:
    """Strip the marker from a marked string; null for a value of any other type."""
    return when(is_string(marked), substr(marked, lit(len(_STRING_MARKER) + 1)))


def json_type(marked: Column) -> Column:
    """Return a marked value's type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        when(marked.isNull(), "null")
        .when(is_string(marked), "string")
        .when(is_object(marked), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def parse_integer(text: Column, sql_type: str) -> Column:
    """Cast ASCII digits with an optional minus sign to ``sql_type``; null if invalid or out of range."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(sql_type))


def number(marked: Column) -> Column:
    """Cast a JSON number to double. The parser returns out-of-range values as a quoted word."""
    return btrim(marked, lit('"')).try_cast("double")


def _parse_single_value(
    text: Column,
    schema: DataType,
    sentinel_json: str,
    extract_token: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value. ``sentinel_json`` must match ``schema`` and contain the token."""
    wrapped = concat(lit(f'{{"{_SENTINEL_TOKEN}":['), text, lit(f",{sentinel_json}]}}"))
    envelope_schema = (
        StructType().add(_SENTINEL_TOKEN, ArrayType(schema)).add("fault", StringType())
    )

    def unwrap_value(parsed: Column) -> Column:
        pair = parsed[_SENTINEL_TOKEN]
        is_valid = parsed["fault"].isNull() & (
            extract_token(get(pair, 1)) == _SENTINEL_TOKEN
        )
        return when(is_valid, pair[0])

    return let(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value)


def _parse_nested_value(
    text: Column,
    schema: DataType,
    sentinel_json: str,
    extract_token: Callable[[Column], Column],
) -> Column:
    """Parse like ``_parse_single_value``, returning nested values of any depth as text."""
    is_valid = parse_object_fields(concat(lit('{"":'), text, lit("}")), []).isNotNull()
    is_too_deep = (octet_length(text) > _MAX_WRITTEN_DEPTH) & is_valid
    return coalesce(
        _parse_single_value(text, schema, sentinel_json, extract_token),
        when(
            is_too_deep,
            _parse_single_value(
                _stringify_nested(text), schema, sentinel_json, extract_token
            ),
        ),
    )


def _stringify_nested(text: Column) -> Column:
    """Encode each object or array inside the top-level value as a string. Requires valid JSON."""

    def make_state(depth: Column, end: Column, offsets: Column) -> Column:
        return struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def update_state(state: Column, chunk: Column) -> Column:
        is_opening = right(chunk, lit(1)).isin("{", "[").cast("int")
        depth = state["depth"]
        end = state["end"] + length(chunk)
        offsets = state["cuts"]
        offsets = when(
            depth + is_opening == 2, array_append(offsets, end - is_opening)
        ).otherwise(offsets)
        return make_state(depth + 2 * is_opening - 1, end, offsets)

    def rebuild_json(offsets: Column) -> Column:
        def encode_segment(start: Column, i: Column) -> Column:
            raw = substr(
                text, start + 1, coalesce(get(offsets, i + 1), length(text)) - start
            )
            return when(i % 2 == 0, raw).otherwise(
                btrim(to_json(array(raw)), lit("[]"))
            )

        return array_join(transform(offsets, encode_segment), "")

    chunks = regexp_extract_all(text, lit(_NEXT_BRACKET_PATTERN), 0)
    initial_state = make_state(lit(0), lit(0), array(lit(0)))
    return let(aggregate(chunks, initial_state, update_state)["cuts"], rebuild_json)


def _deduplicate_entries(entries: Column) -> Column:
    def keep_first(keys: Column) -> Column:
        deduplicated = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
            entries
        )

    return let(entries["key"], keep_first)
