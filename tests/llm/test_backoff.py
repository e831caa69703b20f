"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from postmill.llm import backoff
from tests.llm.corpus import make_documents_df, random_words


def words_of(text):
    return tuple((text or "").lower().encode().split())


def ngram_counts(texts, order):
    """Count n-grams up to ``order``. The empty n-gram holds the total word count."""
    return Counter(
        words[i : i + n]
        for words in map(words_of, texts)
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def log_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log(score(words[max(0, i - order + 1) : i + 1])) for i in range(len(words))
    )


def assert_scores(scored_rows, input_rows, get_counts, order):
    expected = sorted(
        (str(doc_id), len(words_of(text)), log_score(text, get_counts(text), order))
        for doc_id, text in input_rows
    )
    actual = sorted(
        (str(row.doc_id), row.n_words, row.log_score) for row in scored_rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])
    assert all(sum(row.n_matched) == row.n_words for row in scored_rows)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scored_rows)


@pytest.fixture
def small_blocks(monkeypatch):
    """Force many blocks, and enough partitions that each task processes several."""
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    monkeypatch.setattr(backoff, "WORDS_PER_PARTITION", 1000)


@pytest.mark.usefixtures("small_blocks")
def test_leave_one_out_scores_match_reference(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(random_words(rng, n, vocabulary=12))) for n in range(40)]
    rows += [
        (40, None),
        (41, " \n"),
        (None, "W1 w2\tÉ"),
        (3, "é unseen"),
        rows[9],
        rows[9],
    ]
    rows.append((42, " ".join(random_words(rng, 30_000, vocabulary=30))))
    total_counts = ngram_counts((text for _, text in rows), 3)
    actual = backoff.score_leave_one_out(make_documents_df(spark, rows)).collect()
    assert_scores(actual, rows, lambda text: total_counts - ngram_counts([text], 3), 3)


@pytest.mark.usefixtures("small_blocks")
def test_scores_large_input_against_small_corpus(spark):
    rng = random.Random(2)
    corpus = [(n, " ".join(random_words(rng, 20, vocabulary=9))) for n in range(3)]
    rows = [(n, " ".join(random_words(rng, 1000, vocabulary=11))) for n in range(41)]
    counts = backoff.count_ngrams(make_documents_df(spark, corpus), order=2)
    actual = backoff.score_documents(make_documents_df(spark, rows), counts).collect()
    assert_scores(
        actual, rows, lambda _: ngram_counts((text for _, text in corpus), 2), 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    actual = backoff.score_leave_one_out(
        make_documents_df(spark, rows), order=1
    ).collect()
    assert [tuple(row) for row in actual] == [(1, 0, 0.0, [0, 0], None)] * len(rows)
