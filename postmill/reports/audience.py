"""Follower count rankings, distributions and growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
    rpad,
    struct,
    try_divide,
    when,
)

from postmill.functions.clock import DAY, seconds_between
from postmill.operators.feed import EVENT_ORDER, filter_known_follower_counts
from postmill.operators.keyed import top_n_per_key
from postmill.operators.ordered import lead, order_within_keys, sum_after, sum_before


def top_posts(store: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` posts by follower count in each category."""
    candidates = store.dropna(subset=["category", "follower_count"])
    top_n = top_n_per_key(
        candidates, ["category"], [desc("follower_count"), "unique_id"], n
    )
    return top_n.select("category", "place", "unique_id", "title", "follower_count")


def exact_percentiles(
    store: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute interpolated percentiles of the known (positive) follower counts per category.

    Spark's ``percentile`` holds a whole group in one task. This ranks a histogram across tasks
    instead, and reads each percentile from the value whose rank range covers its position.
    """
    value = col("value")
    known_count = when(col("follower_count") > 0, col("follower_count"))
    histogram = store.groupBy("category", known_count.alias("value")).count()
    frequency = when(value.isNotNull(), col("count")).otherwise(0)
    ranked = order_within_keys(histogram, ["category"], ["value"]).with_running(
        n_below=sum_before(frequency),
        next_value=lead(value),
        n_above=sum_after(frequency),
    )
    first_rank = col("n_below")
    last_rank = col("n_below") + frequency - 1

    def percentile_expr(pct: int) -> Column:
        scaled_rank = (last_rank + col("n_above")) * pct
        fraction = greatest(scaled_rank - 100 * last_rank, lit(0)) / 100
        gap_to_next = coalesce(col("next_value") - value, lit(0))
        covers_rank = (scaled_rank >= 100 * first_rank) & (
            scaled_rank < 100 * (last_rank + 1)
        )
        return F.max(when(covers_rank, value + fraction * gap_to_next)).alias(f"p{pct}")

    return ranked.df.groupBy("category").agg(
        F.sum("count").alias("n_posts"),
        F.sum(frequency).alias("n_known"),
        *map(percentile_expr, percentiles),
    )


def media_mix_by_band(store: DataFrame) -> DataFrame:
    """Count images and videos per category and power-of-ten follower band."""
    followers = col("follower_count")
    media_type = col("is_image_or_video")
    power_of_ten = rpad(lit("1"), length(followers.cast("string")), "0").cast("bigint")
    band_counts = store.groupBy(
        "category", when(followers >= 1, power_of_ten).otherwise(0).alias("band_start")
    ).agg(
        count_if(media_type == "image").alias("n_image"),
        count_if(media_type == "video").alias("n_video"),
        count("*").alias("n_posts"),
    )
    window = Window.partitionBy("category")
    cumulative_share = F.sum("n_posts").over(window.orderBy("band_start")) / F.sum(
        "n_posts"
    ).over(window)
    return (
        band_counts.withColumn(
            "n_other", col("n_posts") - col("n_image") - col("n_video")
        )
        .withColumn("cumulative_share", cumulative_share)
        .drop("n_posts")
    )


def follower_count_growth(events: DataFrame) -> DataFrame:
    """Compute each post's follower growth between its first and last readings."""
    reading = struct(*EVENT_ORDER, "follower_count")
    first_count = col("first.follower_count")
    last_count = col("last.follower_count")
    elapsed_days = seconds_between(col("first.ts"), col("last.ts")).cast("double") / DAY
    return (
        filter_known_follower_counts(events)
        .distinct()
        .groupBy("unique_id")
        .agg(
            count("*").alias("n_readings"),
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            F.max("follower_count").alias("peak_count"),
        )
        .where(col("n_readings") > 1)
        .select(
            "unique_id",
            "n_readings",
            first_count.alias("first_count"),
            last_count.alias("last_count"),
            "peak_count",
            ((last_count - first_count) / first_count).alias("growth"),
            try_divide(last_count - first_count, elapsed_days).alias("gain_per_day"),
        )
    )
