"""Integrity audits for the ``unique_id`` and ``post_index`` keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from postmill.intermediate import checkpoint_to_storage
from postmill.operators.deliveries import select_distinct_events
from postmill.operators.skew import find_hot_keys, lookup
from postmill.operators.union import union_tables
from postmill.schema import CONTENT_FIELDS, RAW_POST_SCHEMA


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate ids in each table and report whether the duplicates conflict."""
    violation_type = (
        when(col("unique_id").isNull(), "null_key")
        .when(col("n_contents") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        union_tables(tables, RAW_POST_SCHEMA, "table_name")
        .groupBy("table_name", "unique_id", *CONTENT_FIELDS)
        .count()
        .groupBy("table_name", "unique_id")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_contents"))
        .where((col("n_rows") > 1) | col("unique_id").isNull())
        .withColumn("problem", violation_type)
    )


def find_conflicting_keys(events: DataFrame) -> DataFrame:
    """Find ``(unique_id, post_index)`` pairs that violate a one-to-one mapping."""
    keyed_events = events.dropna(subset=["unique_id", "post_index"])
    pairs = checkpoint_to_storage(
        select_distinct_events(keyed_events, "unique_id", "post_index", "ts")
        .groupBy("unique_id", "post_index")
        .agg(
            count("*").alias("n_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    pairs_with_counts = pairs
    for key, count_column in (("unique_id", "n_indexes"), ("post_index", "n_ids")):
        conflicts = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_column))
            .where(col(count_column) > 1)
        )
        pairs_with_counts = lookup(
            pairs_with_counts, conflicts, [key], hot=find_hot_keys(pairs, [key])
        )
    return (
        pairs_with_counts.dropna(how="all", subset=["n_indexes", "n_ids"])
        .fillna(1, ["n_indexes", "n_ids"])
        .select(
            "unique_id",
            "post_index",
            "n_indexes",
            "n_ids",
            "n_events",
            "first_ts",
            "last_ts",
        )
    )
