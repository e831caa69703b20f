"""Operational reports for monitoring the data stores and the ingest service."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lead,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from postmill.functions.clock import (
    HOUR,
    ntz_literal,
    calendar_date,
    interval_seconds,
    seconds_between,
    time_bucket_index,
)
from postmill.functions.columns import integer_divide
from postmill.operators.feed import filter_events_with_post_id
from postmill.operators.keyed import top_n_per_key
from postmill.operators.ordered import order_within_keys, sum_after, sum_before
from postmill.operators.union import union_tables
from postmill.schema import APPENDED_POST_SCHEMA, RAW_POST_SCHEMA
from postmill.sources.landing import object_key_prefix


def profile_columns(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and empty counts and size as text for each store and shared column.

    A column with far more missing values in one store than in another indicates a faulty writer.
    """

    def build_column_stats(name: str) -> Column:
        size_bytes = octet_length(name).cast("bigint")
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("n_null"),
            count_if(size_bytes == 0).alias("n_empty"),
            F.sum(size_bytes).alias("n_bytes"),
            F.max(size_bytes).alias("max_bytes"),
        )

    column_stats = array(*map(build_column_stats, APPENDED_POST_SCHEMA))
    return (
        union_tables(stores, dict.fromkeys(APPENDED_POST_SCHEMA, "string"), "store")
        .groupBy("store")
        .agg(count("*").alias("n_rows"), column_stats.alias("figures"))
        .select("store", "n_rows", inline("figures"))
    )


def most_written_keys(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most delivered posts per arrival date, with their share of that day's writes.

    A keyed store routes all writes for a post to the same nodes, so these are its hot keys.
    """
    writes = filter_events_with_post_id(events).select(
        calendar_date("arrived_at").alias("dt"), "unique_id"
    )
    write_counts = writes.groupBy("dt", "unique_id").agg(count("*").alias("n_writes"))
    share = col("n_writes") / col("count")
    return (
        top_n_per_key(write_counts, ["dt"], [desc("n_writes"), "unique_id"], top_n)
        .join(writes.groupBy("dt").count(), "dt")
        .select("dt", "place", "unique_id", "n_writes", share.alias("share"))
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Compute the daily rate of requests that duplicate a body posted earlier the same day.

    Duplicates are republished, so this is the load that an idempotency key would save. Only
    body hashes are shuffled. A request with a null body is counted, but never as a duplicate.
    """
    body_hash = unhex(sha2("body", 256))
    null_body_key = when(isnull("body"), col("request_id"))
    return (
        requests.groupBy(
            calendar_date("received_at").alias("dt"), body_hash, null_body_key
        )
        .count()
        .groupBy("dt")
        .agg(
            F.sum("count").alias("n_requests"),
            count("*").alias("n_bodies"),
            F.max("count").alias("most_copies"),
        )
        .withColumn("repeat_share", 1 - col("n_bodies") / col("n_requests"))
    )


def find_landing_gaps(
    lines: DataFrame, threshold_seconds: int = HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which a consumer's folder received no data.

    The gap after a folder's last object is flagged ``is_ongoing``. It is measured up to ``as_of``
    (UTC), which defaults to the latest landing time across all folders.

    No such gap fits inside a time bucket of ``threshold_seconds``, so only each bucket's first and
    last landing times are sorted, regardless of the folder's volume.
    """
    time_bucket = time_bucket_index(col("landed_at"), threshold_seconds)
    cutoff = ntz_literal(as_of) if as_of else lines.agg(F.max("landed_at")).scalar()
    next_landed_at = lead("first").over(Window.partitionBy("folder").orderBy("first"))
    gap_start = col("silent_from")
    gap_end = col("silent_until")
    gap_seconds = seconds_between(gap_start, gap_end).cast("double")
    return (
        lines.groupBy(object_key_prefix().alias("folder"), time_bucket)
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("silent_from"))
        .withColumn("silent_until", coalesce(next_landed_at, cutoff))
        .withColumn("is_ongoing", next_landed_at.isNull())
        .where(gap_end - gap_start > interval_seconds(threshold_seconds))
        .select(
            "folder", gap_start, gap_end, gap_seconds.alias("n_seconds"), "is_ongoing"
        )
    )


def compute_balanced_key_ranges(posts: DataFrame, max_ranges: int = 16) -> DataFrame:
    """Split uniquely indexed posts into at most ``max_ranges`` index ranges of similar byte size.

    A new wide-row table sends all writes to one region unless it is pre-split, and the indexes
    are too sparse for evenly spaced splits. Each ``first_index`` is a split point.
    """
    size_bytes = col("size")
    post_sizes = posts.select(
        "post_index", octet_length(concat_ws("", *RAW_POST_SCHEMA)).alias("size")
    )
    running_totals = order_within_keys(post_sizes, [], ["post_index"]).with_running(
        before=sum_before(size_bytes), after=sum_after(size_bytes)
    )
    region = integer_divide(
        col("before") * max_ranges, col("before") + size_bytes + col("after")
    )
    return running_totals.df.groupBy(region.alias("region")).agg(
        F.min("post_index").alias("first_index"),
        F.max("post_index").alias("last_index"),
        count("*").alias("n_rows"),
        F.sum(size_bytes).alias("n_bytes"),
    )
