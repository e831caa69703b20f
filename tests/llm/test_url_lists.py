"""Tests for the as-of join against a replay of the URL lists up to each fetch. Timestamps are integers."""

import math
import random
from collections import Counter

import pytest

from postmill.llm.url_lists import ACTIONS, classify_captures
from tests.llm.corpus import check_passthrough_and_collect, with_conflicting_columns

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_at long, expires_at long"
)


def collect_verdicts(spark, captures, entries):
    captures = spark.createDataFrame(captures, "url string, fetched_at long").coalesce(
        2
    )
    entries = spark.createDataFrame(entries, ENTRY_SCHEMA).coalesce(2)
    result = check_passthrough_and_collect(
        classify_captures(
            with_conflicting_columns(captures), with_conflicting_columns(entries)
        )
    )
    return Counter((row.url, row.fetched_at, row.verdict, row.rule) for row in result)


def expected_verdict(url, fetched_at, entries):
    state = {}
    sorted_entries = sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or math.inf)
    )
    for list_name, pattern, action, listed_at, expires_at in sorted_entries:
        if listed_at <= fetched_at:
            state[list_name, pattern] = (
                action if fetched_at < (expires_at or math.inf) else "remove"
            )
    host, _, path = f"{url}/".partition("/")
    matching_rules = []
    for (list_name, pattern), action in state.items():
        domain, _, path_prefix = f"{pattern}/".partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ):
            matching_rules.append(
                (
                    -len(domain),
                    -len(path_prefix),
                    action != "block",
                    list_name,
                    action,
                    pattern,
                )
            )
    return min(matching_rules)[-2:] if matching_rules else ("unlisted", None)


@pytest.mark.usefixtures("as_if_large")
def test_handles_frequent_rule_updates_and_host_skew(spark):
    rng = random.Random(1)
    hosts = ["a.test", "b.a.test", "ba.test", "c.b.a.test"]
    paths = ["", "/x", "/xy", "/x/y"]
    urls = [host + path for host in hosts for path in paths]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(urls[:8]),
            rng.choice(ACTIONS),
            listed_at,
            expires_at,
        )
        for listed_at in rng.choices(range(5, 60), k=300)
        for expires_at in [
            rng.choice([None, listed_at - 1, listed_at + 1, listed_at + 3])
        ]
    ]
    fetches = [
        (rng.choice(urls + urls[:1] * 9), rng.randrange(70)) for _ in range(1500)
    ]
    captures = [(f"https://{url}", fetched_at) for url, fetched_at in fetches]
    assert collect_verdicts(spark, captures, entries * 2) == Counter(
        (f"https://{url}", fetched_at, *expected_verdict(url, fetched_at, entries))
        for url, fetched_at in fetches
    )


def test_handles_edge_case_urls_and_entries(spark):
    entries = [
        (None, "Bad.test", "block", 1, None),
        ("a", "http://[::1]/Ads/", "block", 1, None),
    ]
    entries += [("a", None, "block", 1, None), ("a", "ok.test", None, 1, None)]
    entries += [("a", "ok.test", "block", None, None), ("a", "ok.test", "ban", 1, None)]
    expected = [
        (" HTTP://user:x@WWW.bad.TEST.:8080?q#f", 1, "block", "bad.test"),
        ("//" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 2, "block", "bad.test"),
        ("https://[::1]:80//Ads?x", 2, "block", "[::1]/Ads"),
        ("https://[::1]/ads", 2, "unlisted", None),
        ("https://bad.test@ok.test/bad.test", 2, "unlisted", None),
        ("bad.test", 0, "unlisted", None),
        ("bad.test", None, "invalid", None),
        ("", 2, "invalid", None),
        (None, 2, "invalid", None),
    ]
    assert collect_verdicts(spark, [row[:2] for row in expected], entries) == Counter(
        expected
    )


@pytest.mark.parametrize("captures", [[], [("a.test", 1)]])
def test_empty_tables(spark, captures):
    assert collect_verdicts(spark, captures, []) == Counter(
        (*row, "unlisted", None) for row in captures
    )
