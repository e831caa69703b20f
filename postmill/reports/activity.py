"""Posting volume over time.

Windows and collected sets here hold one entry per day or hour, so their size scales with the
time range rather than the number of events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    date_diff,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from postmill.functions.clock import (
    HOUR,
    calendar_date,
    time_bucket_index,
    time_bucket_start,
)
from postmill.operators.deliveries import select_distinct_events
from postmill.operators.feed import EVENT_ORDER, filter_events_with_post_id
from postmill.operators.keyed import first_per_key


def category_trend(events: DataFrame) -> DataFrame:
    """Count events, posts and new posts per category and day, with a rolling 7-day event total."""
    dated_events = filter_events_with_post_id(events).withColumn(
        "dt", calendar_date("ts")
    )
    daily_counts = (
        select_distinct_events(dated_events, "category", "dt", "unique_id")
        .groupBy("category", "dt")
        .agg(count("*").alias("n_events"), count_distinct("unique_id").alias("n_posts"))
    )
    new_post_counts = (
        first_per_key(dated_events, ["unique_id"], EVENT_ORDER)
        .groupBy(struct("category", "dt").alias("debut"))
        .agg(count("*").alias("n_new_posts"))
    )
    window_7d = (
        Window.partitionBy("category").orderBy(unix_date("dt")).rangeBetween(-6, 0)
    )
    return (
        daily_counts.join(
            new_post_counts, struct("category", "dt") == col("debut"), "left"
        )
        .drop("debut")
        .fillna(0, ["n_new_posts"])
        .withColumn("events_7d", F.sum("n_events").over(window_7d))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Group posts into cohorts by first-seen day and compute the share resent on each later day."""
    active_days = (
        filter_events_with_post_id(events)
        .groupBy("unique_id")
        .agg(collect_set(calendar_date("ts")).alias("days"))
    )
    return (
        active_days.select(
            array_min("days").alias("cohort_day"), explode("days").alias("day")
        )
        .groupBy("cohort_day", date_diff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("n_posts"))
        .withColumn(
            "cohort_size", F.max("n_posts").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("share", col("n_posts") / col("cohort_size"))
    )


def detect_volume_anomalies(
    events: DataFrame,
    lookback_hours: int = 24,
    factor: int = 4,
    min_spike: int = 3,
    min_baseline: int = 2,
) -> DataFrame:
    """Find hours in which a category's volume is ``factor`` times above or below its trailing mean.

    A spike requires at least ``min_spike`` events. A drop requires a mean of at least
    ``min_baseline`` over the preceding ``lookback_hours``. Each hourly count is exploded onto the
    following hours, which also creates a row for every empty hour that could raise an alert.
    """
    hour = time_bucket_index(col("ts"), HOUR)
    distinct_events = select_distinct_events(events, "category", hour.alias("hour"))
    hourly_counts = distinct_events.groupBy("category", "hour").count()
    bounds = events.agg(
        struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    ).scalar()
    n_events = col("n_events")
    n_before = col("n_before")
    age = col("age")
    is_spike = (n_events >= min_spike) & (lookback_hours * n_events > factor * n_before)
    is_drop = (n_before >= lookback_hours * min_baseline) & (
        factor * lookback_hours * n_events < n_before
    )
    return (
        hourly_counts.where(col("category").isNotNull())
        .withColumn("age", explode(sequence(lit(0), lit(lookback_hours))))
        .groupBy("category", (col("hour") + age).alias("hour"))
        .agg(
            F.sum(when(age == 0, col("count")).otherwise(0)).alias("n_events"),
            F.sum(when(age > 0, col("count")).otherwise(0)).alias("n_before"),
        )
        .where(
            col("hour").between(bounds["first"] + lookback_hours, bounds["last"])
            & (is_spike | is_drop)
        )
        .select(
            "category",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            n_events,
            n_before,
            when(is_spike, "spike").otherwise("drop").alias("alert"),
        )
    )
