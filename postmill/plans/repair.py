"""Repair invalid posts by backfilling values from the source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct

from postmill.functions import cleaning
from postmill.operators.clean import clean, is_complete
from postmill.operators.keyed import first_per_key, newest_first
from postmill.operators.skew import lookup
from postmill.schema import (
    CLEAN_POST_SCHEMA,
    KEYED_POST_SCHEMA,
    RAW_POST_SCHEMA,
    RECORD_ID_SCHEMA,
    omit_fields,
)
from postmill.sinks.tables import AppendTable, SnapshotTable

REPAIRED_RECORD_SCHEMA = (
    RECORD_ID_SCHEMA | {"repaired_fields": "string"} | CLEAN_POST_SCHEMA
)
REPAIRED_POST_SCHEMA = KEYED_POST_SCHEMA | {"n_copies": "bigint"}


def repair_rejects(rejects: DataFrame, source_posts: DataFrame) -> DataFrame:
    """Backfill quarantined records from the source, then clean and return the complete ones.

    Records are joined on ``post_index``; a non-null ``unique_id`` must also match the source row.
    Only missing or invalid fields are filled from the source.
    """
    fields = omit_fields(RAW_POST_SCHEMA, "post_index")
    source = source_posts.select("post_index", struct(*fields).alias("source"))
    is_same_post = col("unique_id").isNull() | (
        col("unique_id") == col("source.unique_id")
    )
    backfilled = (
        lookup(
            rejects.where(col("post_index").isNotNull()),
            source,
            ["post_index"],
            "inner",
        )
        .where(is_same_post)
        .withColumns({name: coalesce(name, f"source.{name}") for name in fields})
        .where(is_complete())
    )
    return (
        clean(backfilled)
        .withColumnRenamed("errors", "repaired_fields")
        .select(*REPAIRED_RECORD_SCHEMA)
    )


def get_unrepaired_rejects(quarantine: AppendTable, repaired: AppendTable) -> DataFrame:
    """Return the quarantined records that have not been repaired, with their errors."""
    return quarantine.read().join(repaired.read(), list(RECORD_ID_SCHEMA), "left_anti")


def redrive(
    quarantine: AppendTable, source_posts: DataFrame, repaired: AppendTable
) -> None:
    """Repair quarantined records where possible and append them to ``repaired``. Idempotent."""
    repaired.append(
        repair_rejects(get_unrepaired_rejects(quarantine, repaired), source_posts)
    )


def repair_appended_posts(appended: DataFrame, source_posts: DataFrame) -> DataFrame:
    """Backfill missing follower counts, normalize media types and deduplicate the result."""
    source_counts = first_per_key(
        source_posts.select("unique_id", "post_index", "follower_count"),
        ["unique_id"],
        newest_first("post_index"),
    ).select(
        "unique_id",
        cleaning.follower_count(col("follower_count")).alias("source_count"),
    )
    media_type = col("is_image_or_video")
    repaired_columns = {
        "follower_count": coalesce(
            col("follower_count").cast("bigint"), "source_count"
        ),
        "is_image_or_video": cleaning.media_type(media_type),
        "is_video": cleaning.is_video(media_type),
    }
    return (
        lookup(
            appended.where(col("unique_id").isNotNull()), source_counts, ["unique_id"]
        )
        .withColumns(repaired_columns)
        .groupBy(*KEYED_POST_SCHEMA)
        .agg(count("*").alias("n_copies"))
    )


def rewrite_append_table(
    appended: DataFrame,
    source_posts: DataFrame,
    repaired: SnapshotTable,
    quarantine: SnapshotTable,
) -> None:
    """Write the repaired posts to a separate table and quarantine rows with a null ``unique_id``."""
    quarantine.publish(appended.where(col("unique_id").isNull()))
    repaired.publish(repair_appended_posts(appended, source_posts))
