"""Tests for substring deduplication by de Bruijn compaction against a brute-force window index."""

import math
import random
from collections import Counter

import pytest

from postmill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    check_passthrough_and_collect,
    random_words,
)


def tokenize(text):
    return tuple((text or "").encode().split())


def brute_force_dedupe(rows, window):
    tokenized = [
        (math.inf if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            min_rank_by_window.setdefault(words[start : start + window], rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if min_rank_by_window[words[start : start + window]] < rank:
                removed_indices.update(range(start, start + window))
        yield doc_id, len(words), len(removed_indices), tuple(
            w for i, w in enumerate(words) if i not in removed_indices
        )


def assert_same_as_brute_force(spark, rows, window):
    result = check_passthrough_and_collect(
        remove_repeated_passages(make_documents_df(spark, rows), window)
    )
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tokenize(r.text)) for r in result
    )
    assert actual == Counter(brute_force_dedupe(rows, window))
    return result


def make_overlapping_rows():
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(70), vocabulary=3)))
        for n in range(80)
    ]
    rows += [(80, "w0 w1 " * 30), (81, "w1 w0 " * 9)]
    return rows + [(n, "w2 " * 20) for n in range(82, 140)]


@pytest.mark.usefixtures("as_if_large")
def test_handles_graph_with_branches_and_cycles(spark):
    assert_same_as_brute_force(spark, make_overlapping_rows(), window=7)


def test_handles_edge_case_rows_and_long_passages(spark):
    rng = random.Random(2)
    long_passage = random_words(rng, 30_000)
    passage = random_words(rng, 50)
    self_repeated = random_words(rng, 60)
    rows = [
        (1, None),
        (2, ""),
        (5, " ".join(long_passage + passage)),
        (3, " ".join(self_repeated * 2)),
    ]
    rows += [
        (3, " ".join(self_repeated)),
        (None, "\n".join(self_repeated)),
        (6, " ".join(passage[1:])),
    ]
    rows += [(7, "Start.\n" + "\t ".join(passage) + " The\nend.")] * 2
    rows += [
        (8, " ".join([*long_passage[5:9000], "edit", *long_passage[9001:]])),
        (9, " ".join(passage).upper()),
    ]
    result_by_id = {
        row.doc_id: row for row in assert_same_as_brute_force(spark, rows, window=50)
    }
    assert (result_by_id[1].text, result_by_id[7].text) == (None, "Start.\nThe\nend.")
    assert len(result_by_id[8].removed) == 2


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
