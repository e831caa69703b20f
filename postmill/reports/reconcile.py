"""Reconciliation reports that compare the stages of the two pipeline paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, md5, struct, when

from postmill.functions.columns import all_of
from postmill.operators.clean import is_complete
from postmill.operators.deliveries import (
    select_distinct_events,
    select_distinct_messages,
)
from postmill.operators.skew import lookup
from postmill.schema import CONTENT_FIELDS, conform_to_schema
from postmill.sources.landing import LANDING_RECORD, landed_message_bytes


def reconcile_topic_with_landing(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Find payloads whose sent and landed counts differ. Only payload hashes are shuffled."""
    non_null_messages = messages.where(col("msg_value").isNotNull())
    sent_hashes = select_distinct_messages(
        non_null_messages, md5("msg_value").alias("content_md5")
    )
    landed_hashes = conform_to_schema(lines, LANDING_RECORD).select(
        md5(landed_message_bytes()), lit(False)
    )
    n_messages = col("n_messages")
    n_objects = col("n_objects")
    status = (
        when(n_objects == 0, "lost")
        .when(n_messages == 0, "unknown")
        .when(n_objects < n_messages, "too_few")
        .otherwise("too_many")
    )
    return (
        sent_hashes.select("content_md5", lit(True).alias("is_message"))
        .union(landed_hashes)
        .groupBy("content_md5")
        .agg(
            count_if("is_message").alias("n_messages"),
            count_if(~col("is_message")).alias("n_objects"),
        )
        .where(n_messages != n_objects)
        .withColumn("status", status)
    )


def reconcile_keyed_with_appended(store: DataFrame, appended: DataFrame) -> DataFrame:
    """Count, for each post, the appended rows that match its row in the keyed table.

    Follower counts change constantly, so their mismatches are counted separately and do not
    affect ``status``.
    """

    def matches_stored(name: str) -> Column:
        return col(name).eqNullSafe(col("stored")[name])

    is_stored = col("stored").isNotNull()
    content_matches = all_of(
        matches_stored(name) for name in CONTENT_FIELDS if name != "follower_count"
    )
    stored_posts = store.select("unique_id", struct(*CONTENT_FIELDS).alias("stored"))
    comparisons = lookup(
        appended.dropna(subset="unique_id"), stored_posts, ["unique_id"]
    ).select(
        "unique_id",
        (is_stored & content_matches).alias("matches"),
        (is_stored & ~matches_stored("follower_count")).alias("count_differs"),
    )
    n_appended = col("n_appended")
    status = (
        when(n_appended == 0, "keyed_only")
        .when(n_appended == col("n_rows"), "appended_only")
        .when(n_appended == col("n_matching"), "same")
        .otherwise("differs")
    )
    return (
        comparisons.unionByName(store.select("unique_id"), allowMissingColumns=True)
        .groupBy("unique_id")
        .agg(
            count("*").alias("n_rows"),
            count("matches").alias("n_appended"),
            count_if("matches").alias("n_matching"),
            count_if("count_differs").alias("n_count_differs"),
        )
        .withColumn("status", status)
        .drop("n_rows")
    )


def reconcile_source_with_feed(source_posts: DataFrame, events: DataFrame) -> DataFrame:
    """Find source rows with no complete event, and posts in the feed with no source row."""
    indexed_events = events.dropna(subset="post_index")
    event_stats = (
        select_distinct_events(
            indexed_events, "post_index", "ts", is_complete().alias("is_usable")
        )
        .groupBy("post_index")
        .agg(
            count("*").alias("n_events"),
            F.max("ts").alias("last_ts"),
            bool_or("is_usable").alias("any_usable"),
        )
    )
    status = (
        when(col("in_source").isNull(), "not_in_source")
        .when(col("any_usable").isNull(), "never_posted")
        .when(~col("any_usable"), "only_rejected")
    )
    return (
        source_posts.select("post_index", "unique_id", lit(True).alias("in_source"))
        .join(event_stats, "post_index", "full")
        .select(
            "post_index", status.alias("status"), "unique_id", "n_events", "last_ts"
        )
        .dropna(subset="status")
        .fillna(0, ["n_events"])
    )
