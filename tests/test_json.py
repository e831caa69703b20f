"""Tests comparing the JSON decoders and wire format with Python's ``json`` module.

The documents are synthetic, and most are deliberately invalid.
"""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, left, lit

from postmill.functions.wire import serialize_post
from postmill.operators.flatten import flatten_json, flatten_structs
from postmill.operators.records import decode_bodies, decode_messages
from postmill.schema import JSON_NAMES, RAW_POST_SCHEMA
from tests.rows import multiset, body, make_df, post, rows

VALUES = (
    r""" "x" | "" | " 7" | "7" | "-07" | "+7" | "1.50" | "true" | "null" | "[1]" | "{\"a\":1}" """
    r"""| "\\" | "\\\"" | "é\n\/" | "é😀" | "\"Infinity\"" | "٣" | 7 | 0 | -0 | 1.50 | 1e3 """
    r"""| 1E999 | 2147483648 | 9223372036854775807 | 9223372036854775808 | true | false | null """
    r"""| [] | [1,"a",[{}]] | {} | {"a":{"":2.5,"b":{"c":"d"}},"a.":1,"e":1,"e":{"f":null}}"""
).split("|") + [json.dumps("é😀")]
ESCAPED_TITLE = f"\\u{ord('t'):04x}itle"
CORRUPTION_TOKENS = [
    '"',
    "'",
    ",",
    ":",
    "{",
    "}",
    "[",
    "]",
    "\\",
    " ",
    "\n",
    "\t",
    "0",
    "NaN",
    "//",
    "\x00",
]
EDGE_CASE_DOCUMENTS = [
    "{} {}",
    "{},{}",
    "{}]}",
    '{}],"x":[{}',
    "[{}],[1]",
    "{1:2}",
    "\ufeff{}",
    "[1,]",
    "",
    " ",
]


class NumberLiteral(str):
    """The original source text of a JSON number."""


INVALID = object()


def parse(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            value.decode(),
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID


def extract_errors_and_fields(record):
    """Return the validation errors and the eleven field values of a parsed record."""

    def try_cast(value, dtype):
        if not isinstance(value, str):
            return None
        if dtype == "string":
            return str(value)
        limit = 2**63 if dtype == "bigint" else 2**31
        is_valid_int = re.fullmatch("-?[0-9]+", value) and -limit <= int(value) < limit
        return int(value) if is_valid_int else None

    if not isinstance(record, dict):
        return ("corrupt", *[None] * len(RAW_POST_SCHEMA))
    fields = {
        name: try_cast(record.get(name), RAW_POST_SCHEMA[field])
        for field, name in JSON_NAMES.items()
    }
    return (",".join(name for name in fields if fields[name] is None), *fields.values())


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)

    def generate_record():
        members = [
            (name, json.dumps(value)) for name, value in json.loads(body()).items()
        ]
        for _ in range(rng.randint(0, 2)):
            name = rng.choice(
                [*JSON_NAMES.values(), "Title", "end", "fault", ESCAPED_TITLE]
            )
            members.append((name, rng.choice(VALUES)))
        sampled_members = rng.sample(members, len(members) - rng.randint(0, 1))
        return (
            "{"
            + rng.choice([",", " ,\n"]).join(f'"{k}":{v}' for k, v in sampled_members)
            + "}"
        )

    def generate_document():
        items = [
            rng.choice([generate_record(), rng.choice(VALUES)])
            for _ in range(rng.randint(0, 3))
        ]
        text = rng.choice(
            [
                generate_record(),
                generate_record(),
                f"\n{generate_record()} ",
                f"[{','.join(items)}]",
            ]
        )
        if rng.random() < 0.4:
            pos = rng.choice(
                [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            text = (
                text[:pos]
                + rng.choice(CORRUPTION_TOKENS)
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = (
        [generate_document() for _ in range(4000)]
        + VALUES
        + EDGE_CASE_DOCUMENTS
        + [json.dumps([body()])]
    )
    return [text.encode() for text in texts] + [
        body(title="?").encode().replace(b"?", b"\xff")
    ]


def make_documents_df(spark, documents):
    records = [{"id": doc_id, "value": value} for doc_id, value in enumerate(documents)]
    return make_df(spark, records, {"id": "int", "value": "binary"})


def test_decode_messages_matches_strict_parser(spark, documents):
    expected = Counter()
    for doc_id, parsed in enumerate(map(parse, documents)):
        records = parsed if isinstance(parsed, list) else [parsed]
        expected.update(
            (doc_id, pos, *extract_errors_and_fields(record))
            for pos, record in enumerate(records)
        )
    decoded_df = decode_messages(make_documents_df(spark, documents), "value")
    assert rows(decoded_df, "id", "pos", "errors", *RAW_POST_SCHEMA) == expected


def test_decode_bodies_requires_single_object(spark, documents):
    expected = Counter(
        (doc_id, *extract_errors_and_fields(parse(value)))
        for doc_id, value in enumerate(documents)
    )
    decoded_df = decode_bodies(make_documents_df(spark, documents), "value")
    assert rows(decoded_df, "id", "errors", *RAW_POST_SCHEMA) == expected


def test_rejected_records_preserve_raw_bytes(spark):
    values = [None, b"\xff", b"[]", f'[{body()},{{"a":1}},null]'.encode()]
    decoded_df = decode_messages(
        make_documents_df(spark, values), "value", keep_empty=True
    )
    assert rows(
        decoded_df.select("id", "pos", left("errors", lit(8)), "raw_value")
    ) == multiset(
        (0, 0, "null_val", None),
        (1, 0, "corrupt", b"\xff"),
        (2, None, None, None),
        (3, 0, "", None),
        (3, 1, "category", b'{"a":1}'),
        (3, 2, "corrupt", b"null"),
    )


def test_long_strings_are_not_truncated(spark):
    text = 'a "quoted" \\ word 12 ' * 50_000
    values = [
        body(description=text, title=1.5).encode(),
        f"[{body(description=text)}]".encode(),
    ]
    assert rows(
        decode_messages(make_documents_df(spark, values), "value"), "description"
    ) == multiset(text, text)


def test_flatten_json_returns_every_leaf(spark, documents):
    def iter_leaves(value, path):
        if isinstance(value, dict):
            for name, member in value.items():
                yield from iter_leaves(member, [*path, name])
        else:
            yield (".".join(path), *describe_leaf(value))

    def describe_leaf(value):
        match value:
            case None:
                return "null", None, None, None
            case bool():
                return "boolean", json.dumps(value), None, None
            case NumberLiteral():
                return "number", None, float(value), None
            case list():
                return "array", None, None, len(value)
        return "string", value, None, None

    payloads = [*documents[:-1], b'{"a":' * 60 + b"1" + b"}" * 60]
    expected = Counter(
        (doc_id, *leaf)
        for doc_id, parsed in enumerate(map(parse, payloads))
        if isinstance(parsed, dict)
        for leaf in iter_leaves(parsed, [])
    )
    documents_df = make_documents_df(spark, payloads).withColumn(
        "value", col("value").cast("string")
    )
    assert rows(flatten_json(documents_df, "id", "value")) == expected


def test_deep_nesting_and_long_numbers_are_supported(spark):
    nested_json = '{"a":' * 1100 + "[[1], 2]" + "}" * 1100
    digits = "7" * 1200
    record = (
        body(title="NUMBER", extra="DEEP")
        .replace('"NUMBER"', digits)
        .replace('"DEEP"', nested_json)
    )
    documents_df = make_documents_df(
        spark, [record.encode(), f"[{record}, {nested_json}]".encode()]
    )
    assert rows(decode_messages(documents_df, "value"), "title") == multiset(
        digits, digits, None
    )

    leaves_df = flatten_json(
        documents_df.withColumn("value", col("value").cast("string")), "id", "value"
    )
    assert leaves_df.count() == len(RAW_POST_SCHEMA) + 1
    assert rows(leaves_df.where("n_items = 2"), "field_path") == multiset(
        "extra" + ".a" * 1100
    )


def test_structs_flatten_to_dotted_columns(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('app', named_struct('v', 2)) AS client"
    )
    assert flatten_structs(nested_df).first().asDict() == {"a.b": 1, "client.app.v": 2}


def test_wire_format_matches_json_dumps_exactly(spark):
    rng = random.Random(3)
    fragments = [
        *map(chr, range(40)),
        *'\\/,:"uAF\x7f\x80é\uffff😀',
        "\\u00E9",
        ',"title":',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    posts = [
        post(category=text, title=text, post_index=n) for n, text in enumerate(texts)
    ]
    posts.append(dict.fromkeys(RAW_POST_SCHEMA))
    expected = (
        json.dumps({JSON_NAMES[name]: record[name] for name in RAW_POST_SCHEMA})
        for record in posts
    )
    assert rows(
        make_df(spark, posts, RAW_POST_SCHEMA).select(serialize_post())
    ) == Counter(expected)
