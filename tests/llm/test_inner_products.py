"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from postmill.llm import inner_products
from postmill.llm.inner_products import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid(candidates)
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        )


def assert_same_as_brute_force(spark, queries, candidates, **kwargs):
    actual = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates), 5, **kwargs
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force_top_k(queries, candidates, 5)
    )


def test_handles_many_blocks_with_varying_norms_and_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "_BLOCKS_PER_WAVE", 4)
    rng = random.Random(1)
    scales = [rng.choice([1, 3, 30, 10**8]) for _ in range(1000)]
    vectors = [
        [round(rng.gauss(0, scale / (1 + i))) for i in range(12)] for scale in scales
    ]
    vectors += [[10**9, *[1] * 11]] * 500
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    assert_same_as_brute_force(spark, rows[::5], rows, block_cells=2400)


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9]),
        (3, []),
        (4, [0, 0]),
        (5, [-2, 1, 7]),
        (6, [3]),
    ]
    assert_same_as_brute_force(spark, [*rows, rows[-1]], [*rows, rows[-1]])


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_input_returns_empty_result(spark, queries, candidates):
    assert_same_as_brute_force(spark, queries, candidates)


def test_raises_when_scores_could_overflow(spark):
    large_norm_df = make_vectors_df(spark, [(1, [2**32])])
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(large_norm_df, large_norm_df, 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    embeddings = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<float>"
    )
    actual = [row[0] for row in embeddings.select(quantize(col("x"), 256)).collect()]
    assert actual == [[128, -1], None, None, None, None, []]
