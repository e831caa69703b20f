"""Tests for the row passthrough helpers shared by all operators."""

import pytest
from pyspark.sql.functions import col, lit

from postmill.intermediate import measured
from postmill.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    sanitize_text,
    unpack_rows,
)
from postmill.operators.skew import lookup_by_size


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_preserves_columns_and_results_overwrite_on_name_conflict(spark):
    columns = "7 AS doc_id", "'a' AS text", "'old' AS Score", "map('k', id) AS variant"
    keyed_df = with_document_key(spark.range(100).selectExpr(*columns))
    scores = measured(
        keyed_df.select(*DOCUMENT_KEY, lit(1.5).alias("score")).distinct()
    )
    result_df = unpack_rows(
        lookup_by_size(keyed_df, scores, DOCUMENT_KEY), score=col("score")
    )
    assert result_df.columns == ["doc_id", "text", "score", "variant"]
    assert sorted((row.variant["k"], row.score) for row in result_df.collect()) == [
        (n, 1.5) for n in range(100)
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert invalid_df.select(sanitize_text()).first().text == "a\ufffdb"
