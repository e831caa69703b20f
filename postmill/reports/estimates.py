"""Approximate aggregates that use bounded-size sketches to avoid shuffling the whole feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from postmill.functions import cleaning
from postmill.functions.clock import calendar_date
from postmill.operators.feed import event_tags, filter_events_with_post_id
from postmill.session import shuffle_partitions

# 2**14 HyperLogLog registers: 16 kB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_post_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct posts per category and day."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id is a valid post.
    sketch = hll_sketch_agg(xxhash64("unique_id"), SKETCH_PRECISION)
    categorized = filter_events_with_post_id(events).where(col("category").isNotNull())
    return categorized.groupBy("category", calendar_date("ts").alias("dt")).agg(
        sketch.alias("sketch")
    )


def estimate_distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct post counts from the sketches alone."""
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("category", date_add("dt", age).alias("dt"))
        .agg(
            F.max(when(age == 0, hll_sketch_estimate("sketch"))).alias("posts_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("posts_7d"),
        )
        .dropna(subset="posts_1d")
    )


def estimate_follower_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each category's known follower counts over all deliveries."""
    follower_count = cleaning.follower_count(col("follower_count"))
    probabilities = [pct / 100 for pct in percentiles]
    return (
        events.select("category", follower_count.alias("count"))
        .where(col("category").isNotNull() & (col("count") > 0))
        .groupBy("category")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("category", "n_values", inline(arrays_zip("pct", "estimate")))
        .select("category", "pct", "n_values", "estimate")
    )


def estimate_frequent_tags(
    events: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find tags with a relative frequency of at least ``support`` using one frequent-items sketch.

    No tag below ``support - error`` is reported, and estimates are off by at most ``error`` times
    the total number of tag occurrences.
    """
    threshold = support - error / 2
    # The sketch error is below 4 / max_tracked of the total, which is half the allowed error.
    max_tracked = math.ceil(8 / error)
    top_tags = expr(
        f"approx_top_k(tag, {math.ceil(1 / (support - error))}, {max_tracked})"
    )
    return (
        events.select(explode(event_tags()).alias("tag"))
        .coalesce(shuffle_partitions(events.sparkSession))
        .agg(top_tags.alias("frequent"), count("*").alias("total"))
        .select(inline("frequent").alias("tag", "estimate"), "total")
        .where(col("estimate") >= threshold * col("total"))
    )
