"""Test the Chosen Path similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter

import pytest

from postmill.llm.near_duplicates import blocks, links
from postmill.llm.near_duplicates.chosen_path import ChosenPath
from postmill.llm.near_duplicates.join import drop_near_duplicates, find_near_duplicates
from postmill.operators import skew
from tests.llm.corpus import (
    make_documents_df,
    check_passthrough_and_collect,
    random_words,
)


def shingles(text):
    words = tuple((text or "").lower().encode().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels, prev_labels = [
        2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows
    ], None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return Counter(zip((doc_id for doc_id, _ in rows), labels, map(len, adjacency)))


def collect_clusters(spark, rows, **kwargs):
    clusters_df = find_near_duplicates(
        make_documents_df(spark, rows), search=ChosenPath(**kwargs)
    )
    return Counter(
        (row.doc_id, row.class_id, row.n_links)
        for row in check_passthrough_and_collect(clusters_df)
    )


def replace_random_words(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def make_edge_case_rows():
    rng = random.Random(1)
    chain_words = random_words(rng, 400)
    long_doc_words = random_words(rng, 20_000)
    rows = [(n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(20)]
    rows += [
        (20, None),
        (21, None),
        (22, ""),
        (23, " "),
        (24, "Two wörds"),
        (25, "two\nWÖRDS"),
    ]
    rows += [
        (None, "two wörds"),
        (24, "other words"),
        (26, "same row"),
        (26, "same row"),
    ]
    return [
        *rows,
        (27, replace_random_words(rng, long_doc_words, 50)),
        (28, replace_random_words(rng, long_doc_words, 50)),
    ]


def test_handles_edge_case_rows_chains_and_long_texts(spark):
    assert collect_clusters(spark, make_edge_case_rows()) == brute_force_clusters(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 2000])
def test_keeps_exactly_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    actual = check_passthrough_and_collect(
        drop_near_duplicates(make_documents_df(spark, make_edge_case_rows()))
    )
    assert sorted(row.doc_id for row in actual) == [0, 20, 21, 22, 23, 24, 24, 26, 27]


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_links_with_skewed_groups_and_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_TEXTS", 40)
    rng = random.Random(2)
    base = random_words(rng, 150)
    footer = random_words(rng, 60)
    texts = [replace_random_words(rng, base, rng.randrange(5)) for _ in range(200)]
    texts += [
        " ".join(random_words(rng, rng.randrange(4, 40)) + footer) for _ in range(200)
    ]
    rows = list(enumerate(texts))
    assert collect_clusters(spark, rows, small_bucket=8) == brute_force_clusters(rows)


@pytest.fixture
def placed(monkeypatch):
    """Record the number of rows passed to ``_compare_tiles`` in each exact comparison."""
    row_counts = []
    compare_tiles = links._compare_tiles

    def compare_tiles_spy(df, *args):
        row_counts.append(df.count())
        return compare_tiles(df, *args)

    monkeypatch.setattr(links, "_compare_tiles", compare_tiles_spy)
    return row_counts


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, placed):
    template = " ".join(random_words(random.Random(4), 100))
    members = spark.range(5000).selectExpr(
        "0L AS group",
        "id AS node",
        "2L AS copies",
        f"concat(id, ' {template}') AS text",
    )
    candidate_edges = members.selectExpr("0L AS bucket", "node", "0L AS other")
    actual = (
        links.find_exact_links(members, candidate_edges, 5, 0.8)
        .groupBy("n_links", "other")
        .count()
    )
    assert actual.collect() == [(2 * 4999, 0, 5000)]
    assert placed == [0]


def test_compares_only_neighbours_in_chain_between_dense_clusters(
    spark, monkeypatch, placed
):
    """An all-pairs comparison would replicate each text to about 100 tiles."""
    monkeypatch.setattr(blocks, "BLOCK_TEXTS", 10)
    words = random_words(random.Random(5), 3300)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 3200, 4)]
    cluster_texts = [
        f"{endpoint} x{n}" for endpoint in (chain[0], chain[-1]) for n in range(100)
    ]
    rows = list(enumerate([*chain, *cluster_texts, chain[400], cluster_texts[0]]))
    assert collect_clusters(spark, rows) == brute_force_clusters(rows)
    assert placed[0] < 15 * len(rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng = random.Random(3)
    rows = []
    expected = Counter()
    for n in range(0, 3000, 2):
        words = random_words(rng, 54)
        is_linked = n % 4 == 0
        rows += [(n, " ".join(words)), (n + 1, " ".join(words[: 43 + is_linked]))]
        expected.update([(n, n, is_linked), (n + 1, n + 1 - is_linked, is_linked)])
    assert collect_clusters(spark, rows) == expected


def test_higher_recall_requires_more_runs():
    run_counts = [ChosenPath(recall=recall).n_runs() for recall in (0.5, 0.9, 0.999)]
    assert run_counts == sorted(set(run_counts))
    assert ChosenPath(threshold=1).n_runs() == 1


def test_empty_input_returns_empty_result(spark):
    assert not collect_clusters(spark, [])
