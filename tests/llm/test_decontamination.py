"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    check_passthrough_and_collect,
    random_words,
)


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def expected_overlap(text, items):
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ids_by_ngram[item_words[start : start + 13]].add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ids_by_ngram:
                hit_positions.update(range(start, start + size))
                matched_ids |= ids_by_ngram[words[start : start + size]]
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        tuple(sorted(hit_positions)),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_same_as_brute_force(spark, rows, items):
    actual = check_passthrough_and_collect(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in actual
    ) == Counter((doc_id, *expected_overlap(text, items)) for doc_id, text in rows)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_with_frequent_hash_ties(spark):
    rng = random.Random(1)
    items = [
        (n, " ".join(random_words(rng, 9 + n, vocabulary=2))) for n in range(25)
    ] + [(99, "w0 " * 15)]
    rows = [(n, " ".join(random_words(rng, 3 * n, vocabulary=2))) for n in range(150)]
    assert_same_as_brute_force(spark, [*rows, *[(-1, "w0 " * 40)] * 80], items)


def test_handles_edge_case_rows_and_short_benchmark_items(spark):
    rng = random.Random(2)
    long_text = " ".join(random_words(rng, 30))
    items = [
        (10, long_text),
        (9, long_text),
        (9, "Grüße, É!"),
        (3, "solo"),
        (None, "a b c d e"),
    ]
    items += [(4, None), (5, "?!")]
    rows = [
        (1, None),
        (2, ""),
        (None, long_text.upper()),
        (3, "grüße-É"),
        (3, "GRÜßE é"),
        (4, "SOLO_"),
    ]
    rows += [(5, "a b c d"), (6, "a b c d e"), (6, "a b c d e")]
    rows += [(7, "solo" + " x" * 19), (8, "solo" + " x" * 20)]
    rows.append((9, " ".join([*random_words(rng, 100_000), long_text])))
    assert_same_as_brute_force(spark, rows, items)


@pytest.mark.usefixtures("as_if_large")
def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, "other"), (1, "other"), (None, None), (2, "solo" + " x" * 20)]
    input_df = make_documents_df(
        spark, [*clean_rows, (1, "solo"), (None, "solo" + " x" * 19)]
    )
    actual = check_passthrough_and_collect(
        drop_contaminated(input_df, make_benchmark_df(spark, [(1, "solo")]))
    )
    assert Counter(row[:2] for row in actual) == Counter(clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_drops_nothing_when_either_input_is_empty(spark, rows, items):
    input_df = make_documents_df(spark, rows).withColumnRenamed("count", "contaminated")
    assert (
        drop_contaminated(input_df, make_benchmark_df(spark, items)).collect()
        == input_df.collect()
    )
