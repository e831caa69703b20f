"""Post versions from the append-only feed: current state, history and diffs against the keyed table.

A post's events are ordered by ``ts`` and then ``event_id``; arrival order is ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from postmill.functions import cleaning
from postmill.functions.clock import start_of_week
from postmill.functions.columns import concat_matching_names
from postmill.operators.clean import clean, is_complete
from postmill.operators.feed import (
    EVENT_ORDER,
    filter_events_with_post_id,
    get_latest_events,
)
from postmill.operators.keyed import first_per_key, newest_first
from postmill.operators.ordered import (
    OrderedRows,
    apply_ordered_by_key,
    lead,
    lag,
    sum_before,
)
from postmill.schema import (
    CLEAN_POST_SCHEMA,
    CONTENT_FIELDS,
    RAW_POST_SCHEMA,
    omit_fields,
)

TRACKED_FIELDS = ("category", "title", "follower_count", "tag_list", "image_src")


def current_versions(events: DataFrame) -> DataFrame:
    """Return each post's latest event, cleaned, with the post's distinct event count."""
    version_counts = (
        filter_events_with_post_id(events)
        .groupBy("unique_id")
        .agg(count_distinct("event_id").alias("n_versions"))
    )
    current_posts = clean(get_latest_events(events)).join(version_counts, "unique_id")
    return current_posts.select(*CLEAN_POST_SCHEMA, "event_id", "ts", "n_versions")


def pending_changes(store: DataFrame, events: DataFrame) -> DataFrame:
    """Preview the change type and changed fields of upserting each post's latest complete event."""
    stored_posts = store.select(
        "unique_id", struct("ts", *CONTENT_FIELDS).alias("stored")
    )
    stored_ts = col("stored.ts")
    changed_fields = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in CONTENT_FIELDS}
    )
    change_type = (
        when(stored_ts.isNull(), "insert")
        .when(stored_ts > col("ts"), "stale")
        .when(col("changed_fields") != "", "update")
        .otherwise("unchanged")
    )
    return (
        clean(get_latest_events(events.where(is_complete())))
        .join(stored_posts, "unique_id", "left")
        .withColumn(
            "changed_fields", when(stored_ts <= col("ts"), changed_fields).otherwise("")
        )
        .withColumns({"stored_ts": stored_ts, "change_type": change_type})
        .select("unique_id", "event_id", "stored_ts", "change_type", "changed_fields")
    )


def version_history(
    events: DataFrame, tracked_fields: tuple[str, ...] = TRACKED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history: one period per run of events with unchanged tracked fields."""
    clean_events = clean(filter_events_with_post_id(events)).select(
        "unique_id", *EVENT_ORDER, *tracked_fields
    )
    return apply_ordered_by_key(
        clean_events,
        ["unique_id"],
        EVENT_ORDER,
        lambda rows: _build_validity_periods(rows, tracked_fields),
    )


def _build_validity_periods(
    ordered_events: OrderedRows, tracked_fields: tuple[str, ...]
) -> DataFrame:
    """Extend each version to its post's next boundary: the next version's start or the last event."""
    state, one = struct(*tracked_fields), lit(1)
    is_version_start = ~state.eqNullSafe(col("state_before"))
    period_end = when(is_version_start, struct("ts", "position")).otherwise(
        struct(lit(None).alias("ts"), (col("position") + 1).alias("position"))
    )
    numbered_events = ordered_events.with_running(
        state_before=lag(state), position=sum_before(one), more=lead(one)
    )
    boundaries = numbered_events.where(
        is_version_start | col("more").isNull()
    ).with_running(n_earlier=sum_before(one), end=lead(period_end))
    return boundaries.df.where(is_version_start).select(
        "unique_id",
        (col("n_earlier") + 1).alias("version_no"),
        *tracked_fields,
        col("ts").alias("valid_from"),
        col("end.ts").alias("valid_to"),
        coalesce(col("end.position") - col("position"), one).alias("n_events"),
    )


def week_end_states(events: DataFrame) -> DataFrame:
    """Reconstruct end-of-week snapshots of a keyed table, by category, for each week with events.

    States with the same validity period are pre-aggregated before being exploded into weeks.
    """
    weekly_events = filter_events_with_post_id(events).withColumn(
        "since", start_of_week("ts")
    )
    next_event_week = F.lead("since").over(
        Window.partitionBy("unique_id").orderBy("since")
    )
    periods = (
        first_per_key(weekly_events, ["unique_id", "since"], newest_first(*EVENT_ORDER))
        .withColumn("until", next_event_week)
        .groupBy("category", "since", "until")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("downloaded") == 1).alias("n_downloaded"),
            F.max(cleaning.follower_count(col("follower_count"))).alias(
                "max_followers"
            ),
        )
        .withColumn("weeks", weekly_events.agg(collect_set("since")).scalar())
    )
    valid_from = col("since")
    valid_to = col("until")
    covered_weeks = F.filter(
        "weeks",
        lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
    )
    return (
        periods.withColumn("week_start", explode(covered_weeks))
        .groupBy("week_start", "category")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_downloaded").alias("n_downloaded"),
            F.max("max_followers").alias("max_followers"),
        )
    )


def merge_latest_non_null(events: DataFrame) -> DataFrame:
    """Merge events into one raw row per post index, taking each field's latest non-null value."""
    fields = list(omit_fields(RAW_POST_SCHEMA, "post_index"))
    sort_key = struct(*EVENT_ORDER)
    n_null = sum(col(name).isNull().cast("int") for name in fields)
    merged = (
        events.dropna(subset="post_index")
        .groupBy("post_index")
        .agg(
            *(
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in fields
            ),
            F.max("ts").alias("ts"),
            max_by(n_null, sort_key).alias("n_null_in_latest"),
        )
    )
    n_inherited = col("n_null_in_latest") - n_null
    return merged.select(*RAW_POST_SCHEMA, "ts", n_inherited.alias("n_inherited"))
