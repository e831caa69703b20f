"""Test that the prefiltered join matches a plain join and avoids shuffling most texts."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col

from postmill.intermediate import measured
from postmill.llm import lookups
from postmill.llm.lookups import lookup_for_texts
from postmill.operators import skew

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_sparse_lookup(spark, end):
    return measured(spark.range(0, end, 100).withColumn("result", array("id")))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_bits", [lookups.MAX_FILTER_BITS, 1])
def test_matches_plain_join_with_null_and_hot_keys(spark, monkeypatch, how, max_bits):
    monkeypatch.setattr(lookups, "MAX_FILTER_BITS", max_bits)
    input_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 7)) AS id", "hex(id) AS text"
    )
    lookup_table = make_sparse_lookup(spark, 5000)
    expected = input_df.join(lookup_table.df, "id", how)
    actual = lookup_for_texts(input_df, lookup_table, ["id"], how)
    assert actual.dtypes == expected.dtypes
    assert Counter(map(str, actual.collect())) == Counter(map(str, expected.collect()))


def test_filters_out_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "lookup", lambda df, *_: df)
    lookup_table = make_sparse_lookup(spark, 500_000)
    shuffle_input = lookup_for_texts(
        spark.range(500_000), lookup_table, ["id"], "inner"
    )
    counts_by_match = dict(
        shuffle_input.groupBy(col("id") % 100 == 0).count().collect()
    )
    assert counts_by_match[True] == lookup_table.n_rows
    assert counts_by_match[False] < 0.01 * 500_000


def test_raises_on_mismatched_join_key_types(spark):
    input_df = spark.range(3).select(col("id").cast("int"))
    with pytest.raises(TypeError, match="same types for id"):
        lookup_for_texts(input_df, make_sparse_lookup(spark, 3), ["id"], "inner")
