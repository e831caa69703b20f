"""Data quality reports on incoming data and the results of cleaning and validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    find_in_set,
    inline,
    lit,
    split,
    struct,
    when,
)

from postmill.functions import cleaning, json_text
from postmill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    calendar_date,
    interval_seconds,
    seconds_between,
)
from postmill.functions.columns import concat_matching_names
from postmill.operators.deliveries import select_distinct_events
from postmill.operators.ordered import order_within_keys, max_before
from postmill.operators.records import decode_bodies, is_valid
from postmill.schema import JSON_NAMES, RAW_POST_SCHEMA

PROFILED_COLUMNS = ("follower_count", "is_image_or_video", "tag_list")


def profile_values(
    events: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS
) -> DataFrame:
    """List each distinct raw value with its cleaned form, to spot cases that the rules miss."""
    raw_value = col("raw_value")
    clean_value = coalesce(
        *(
            when(
                col("column_name") == name,
                cleaning.CLEANING_RULES[name](raw_value).cast("string"),
            )
            for name in columns
        )
    )
    return (
        select_distinct_events(events, *columns)
        .unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(clean_value.alias("clean_value"), count("*").alias("n_events"))
    )


def field_metrics(events: DataFrame) -> DataFrame:
    """Count nulls, empty strings and values changed or nulled by cleaning, per arrival date and field.

    Each event is reduced to the names of its affected fields before the shuffle.
    """
    raw = {name: col(name) for name in RAW_POST_SCHEMA}
    cleaned = {name: col("cleaned")[name] for name in cleaning.CLEANING_RULES}
    metric_checks = {
        "n_null": {name: raw[name].isNull() for name in raw},
        "n_empty": {
            name: raw[name] == "" for name in raw if RAW_POST_SCHEMA[name] == "string"
        },
        "n_changed": {name: cleaned[name] != raw[name] for name in cleaned},
        "n_lost": {
            name: cleaned[name].isNull() & raw[name].isNotNull() for name in cleaned
        },
    }
    cleaned_strings = (
        rule(raw[name]).cast("string").alias(name)
        for name, rule in cleaning.CLEANING_RULES.items()
    )
    check_results = select_distinct_events(
        events.withColumn("cleaned", struct(*cleaned_strings)),
        calendar_date("arrived_at").alias("dt"),
        *(
            concat_matching_names(checks).alias(metric)
            for metric, checks in metric_checks.items()
        ),
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        check_results.groupBy("dt", *metric_checks)
        .count()
        .withColumn("field_name", explode(lit(list(RAW_POST_SCHEMA))))
        .groupBy("dt", "field_name")
        .agg(
            F.sum("count").alias("n_events"),
            count_events_if(col("n_null") != "").alias("n_rejected"),
            *(
                count_events_if(find_in_set("field_name", metric) > 0).alias(metric)
                for metric in metric_checks
            ),
        )
    )


def reject_rates(requests: DataFrame) -> DataFrame:
    """Compute the daily count and share of requests accepted, and rejected for each reason."""
    validation_counts = (
        decode_bodies(
            requests.select(calendar_date("received_at").alias("dt"), "body"), "body"
        )
        .groupBy("dt", "errors")
        .count()
        .withColumn("of_day", F.sum("count").over(Window.partitionBy("dt")))
    )
    outcomes = split(when(is_valid(), "accepted").otherwise(col("errors")), ",")
    return (
        validation_counts.withColumn("outcome", explode(outcomes))
        .groupBy("dt", "outcome")
        .agg(
            F.sum("count").alias("n_requests"),
            (F.sum("count") / F.max("of_day")).alias("share"),
        )
    )


def profile_request_fields(requests: DataFrame) -> DataFrame:
    """Profile top-level request fields by JSON type, with first and last use and schema conformance."""
    field_name = col("field_name")
    json_type = col("json_type")
    integer_fields = [
        JSON_NAMES[column]
        for column in RAW_POST_SCHEMA
        if RAW_POST_SCHEMA[column] != "string"
    ]
    expected_type = when(field_name.isin(integer_fields), "number").otherwise("string")
    status = (
        when(~field_name.isin(*JSON_NAMES.values()), "extra")
        .when(json_type == expected_type, "declared")
        .otherwise("other_type")
    )
    entries = json_text.parse_object_entries(json_text.mark_strings(col("body")))
    return (
        requests.select("received_at", inline(entries).alias("field_name", "value"))
        .withColumn("json_type", json_text.json_type(col("value")))
        .groupBy("field_name", "json_type")
        .agg(
            status.alias("status"),
            count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def lateness_metrics(events: DataFrame, watermark_seconds: int = HOUR) -> DataFrame:
    """Compute event lateness metrics per arrival date.

    ``n_behind`` counts the events that a watermark of ``watermark_seconds`` could drop: their
    ``ts`` is more than that far behind the maximum ``ts`` of earlier arrivals.
    """
    ts, arrived_at = col("ts"), col("arrived_at")
    # Break ties by event time so that simultaneous arrivals cannot make each other late.
    order_by = ["arrived_at", "ts", "event_id"]
    arrivals = order_within_keys(
        select_distinct_events(events, ts, arrived_at), [], order_by
    )
    delay = arrived_at - ts
    return (
        arrivals.with_running(newest=max_before(ts))
        .df.groupBy(calendar_date(arrived_at).alias("dt"))
        .agg(
            count("*").alias("n_events"),
            count_if(arrived_at < ts).alias("n_early"),
            count_if(delay > interval_seconds(MINUTE)).alias("n_over_minute"),
            count_if(delay > interval_seconds(HOUR)).alias("n_over_hour"),
            count_if(delay > interval_seconds(DAY)).alias("n_over_day"),
            count_if(calendar_date(ts) < calendar_date(arrived_at)).alias(
                "n_earlier_day"
            ),
            F.max(seconds_between(ts, arrived_at))
            .cast("double")
            .alias("max_delay_seconds"),
            count_if(col("newest") - ts > interval_seconds(watermark_seconds)).alias(
                "n_behind"
            ),
        )
    )
