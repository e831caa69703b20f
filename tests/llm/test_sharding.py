"""Tests that sharding produces a uniform random permutation with exact shard sizes."""

import math
import random
from collections import Counter
from statistics import correlation, fmean, variance

import pytest

from postmill.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import make_documents_df, check_passthrough_and_collect

ODD = [(1, None), (None, ""), (2, "long " * 200_000), *[(3, "copy")] * 100]


@pytest.mark.parametrize("rows", [[], ODD[:3], ODD])
def test_assigns_unique_slots_with_exact_shard_sizes(spark, rows):
    result = check_passthrough_and_collect(
        shuffle_into_shards(make_documents_df(spark, rows), 5)
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert sorted(5 * row.slot + row.shard for row in result) == list(range(len(rows)))


@pytest.mark.parametrize("n_shards", [1, 32, 37])
def test_shards_are_balanced_for_any_shard_count(spark, n_shards):
    result = shuffle_into_shards(spark.range(100, numPartitions=3), n_shards).collect()
    assert sorted(n_shards * row.slot + row.shard for row in result) == list(range(100))


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def get_assignments(seed):
        result = shuffle_into_shards(
            spark.range(6000, numPartitions=5), 3, seed
        ).collect()
        return [(row.shard, row.slot) for row in sorted(result)]

    assignments = get_assignments(1)
    assert assignments == get_assignments(1) != get_assignments(2)
    for values in zip(*assignments):
        assert abs(correlation(values, range(6000))) < 0.05
        assert abs(correlation(values[1:], values[:-1])) < 0.05


def test_communication_matrix_follows_hypergeometric_distribution():
    rng, n_trials = random.Random(1), 20_000
    matrices = (communication_matrix([3, 1, 4], 2, rng) for _ in range(n_trials))
    observed_counts = Counter(tuple(row[0] for row in matrix) for matrix in matrices)
    assert len(observed_counts) == 8
    for (a, b, c), count in observed_counts.items():
        expected_probability = (
            math.comb(3, a) * math.comb(1, b) * math.comb(4, c) / math.comb(8, 4)
        )
        assert count / n_trials == pytest.approx(expected_probability, abs=0.012)


def test_communication_matrix_preserves_marginals_and_variance_at_scale():
    matrix = list(communication_matrix([10**7] * 300, 2, random.Random(2)))
    assert {sum(row) for row in matrix} == {10**7}
    first_shard_counts = [row[0] for row in matrix]
    assert fmean(first_shard_counts) == 5 * 10**6
    assert variance(first_shard_counts) == pytest.approx(10**7 / 4, rel=0.3)


def test_write_shards_writes_all_rows(spark, tmp_path):
    write_shards(spark.range(10), str(tmp_path / "shards"), 2)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.id for row in written_rows) == list(range(10))
    assert Counter(row.shard for row in written_rows) == {0: 5, 1: 5}
