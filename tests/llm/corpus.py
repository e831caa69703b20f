"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "digest",
    "node",
    "first",
    "count",
    "source",
    "rank",
    "found",
    "a.b",
]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame plus ``CONFLICTING_COLUMNS``, each set to its own name."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(n_partitions)
    )


def check_passthrough_and_collect(df: DataFrame) -> list:
    """Collect the rows and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
