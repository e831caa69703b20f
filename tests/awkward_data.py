"""Synthetic edge-case rows to append to the standard test tables."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postmill.functions.cleaning import NO_TAGS, STORY_VIDEO, UNKNOWN_FOLLOWERS
from postmill.schema import RAW_POST_SCHEMA
from postmill.sources.tables import TABLES
from tests.rows import (
    Record,
    arrow_table,
    at,
    body,
    event,
    landed_object,
    message,
    post,
    request,
)

_EDGE_CASE_TIMESTAMPS = [
    at(),
    at(minutes=10),
    at(minutes=10, seconds=1),
    at(minutes=30),
    at(hours=1, microseconds=1),
    datetime(2024, 1, 14, 23, 59, 59, 999999),
    datetime(2024, 1, 15),
    datetime(2024, 1, 16, 7, 59, 59),
    datetime(2024, 1, 16, 8),
    # Follows weeks of inactivity and falls in the DST gap of the test session's time zone.
    datetime(2024, 3, 10, 2, 30),
]

_EDGE_CASE_VALUES = {
    "category": ["travel", "Travel", "travel ", ""],
    "post_index": [-1, -2, 2**63 - 1],
    "unique_id": ["", "odd", "ODD", "ödd", "😀", "～"],
    "title": [
        "",
        "null",
        ' "Weekend" guide! ',
        "a,b\r\nc\\",
        "\x00\x1f\x7f 😀 \\u00E9",
    ],
    "description": [
        "",
        "\n",
        "weekends, guides",
        "WEEKEND_GUIDE",
        "true",
        '{"a": 1}',
        "1.50",
    ],
    "follower_count": [
        "7",
        " 12 k ",
        "8.2M",
        "10K",
        "0",
        "9" * 20,
        str(2**40),
        UNKNOWN_FOLLOWERS,
    ],
    "tag_list": [
        "",
        ", ,",
        NO_TAGS,
        " Travel ,ÖDD,ödd",
        "ödd,far",
        "far,farther",
        "island",
    ],
    "is_image_or_video": ["image", "video", "Video", STORY_VIDEO, ""],
    "image_src": ["", "https://img.example.com/odd.png", "no address"],
    "downloaded": [0, 1, 2],
    "save_location": [
        "/",
        "//data//odd/",
        "Local save in Local save in /x",
        "relative",
        "",
    ],
}

_MALFORMED_BODIES = [
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "{'a': 1}",
    "{} {}",
    '{"a": ',
    "[1]",
]
_FIRST_ID = 10**9


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending edge-case rows."""
    for name, edge_case_rows in _generate_edge_case_rows(random.Random(5)).items():
        base_table = pq.read_table(
            source_dir / f"{name}.parquet", columns=list(TABLES[name])
        )
        edge_case_table = arrow_table(edge_case_rows, TABLES[name])
        table = pa.concat_tables(
            [base_table.cast(edge_case_table.schema), edge_case_table]
        )
        pq.write_table(table, target_dir / f"{name}.parquet")


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[Record]]:
    def random_fields() -> Record:
        return {
            name: None if rng.random() < 0.04 else rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
        }

    def random_ts() -> datetime:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)

    def random_stored_post() -> Record:
        return random_fields() | {
            "follower_count": rng.choice([None, 0, -3, 9, 10, 2**31 - 1])
        }

    deeply_nested = {
        "a": {"b.c": {"d": {"e": {"f": {"g": [1, {}], "h": None, "": {}}}}}}
    }
    bodies = (
        [body(**random_fields()) for _ in range(40)]
        + _MALFORMED_BODIES
        + [body(extra=deeply_nested)]
    )
    bodies += [
        f" [{body(**random_fields())}, null, 3, {body(**random_fields())}, {{}}]\n"
        for _ in range(5)
    ]

    events = [
        event(_FIRST_ID + n, random_ts(), **random_fields(), arrived_at=random_ts())
        for n in range(300)
    ]
    events.append(event(_FIRST_ID - 1, **dict.fromkeys(RAW_POST_SCHEMA)))
    payloads = [*bodies, *bodies, None, b"\xff\xfe"]
    messages = [
        message(n + n // 7, payload, random_ts(), part=90)
        for n, payload in enumerate(payloads)
    ]
    batch_end_offsets = [
        (90, 0, 9),
        (90, 1, 9),
        (90, 3, 4),
        (90, 4, 30),
        (90, 5, 50),
        (91, 0, 5),
    ]
    return {
        "source_posts": [
            post(**random_fields() | {"post_index": -n}) for n in range(1, 30)
        ],
        "post_events": events + rng.sample(events, 30) + events[:1] * 2000,
        "api_requests": [
            request(_FIRST_ID + n, text, random_ts())
            for n, text in enumerate(bodies * 2)
        ],
        "topic_messages": messages + rng.sample(messages, 10) + messages[:1] * 500,
        "landed_objects": [
            landed_object(
                f"{rng.choice(['', '/', 'a/b/', 'é/'])}{n}.json", text, random_ts()
            )
            for n, text in enumerate(bodies * 3)
        ],
        "post_store": [
            random_stored_post() | {"unique_id": key, "ts": random_ts()}
            for key in _EDGE_CASE_VALUES["unique_id"]
        ],
        "appended_posts": [random_stored_post() for _ in range(20)] * 2 + [{}],
        "consumer_offsets": [
            {
                "msg_partition": partition,
                "batch_id": batch_id,
                "end_offset": end_offset,
                "planned_at": random_ts(),
                "is_committed": batch_id not in (3, 5),
            }
            for partition, batch_id, end_offset in batch_end_offsets
        ],
    }
