"""Views of the raw event feed shared by reports and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from postmill.functions import cleaning, text
from postmill.operators.keyed import first_per_key, newest_first

EVENT_ORDER = ("ts", "event_id")


def filter_events_with_post_id(events: DataFrame) -> DataFrame:
    """Keep the events with a non-null post id (``unique_id``)."""
    return events.where(col("unique_id").isNotNull())


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each post."""
    return first_per_key(
        filter_events_with_post_id(events), ["unique_id"], newest_first(*EVENT_ORDER)
    )


def filter_known_follower_counts(events: DataFrame) -> DataFrame:
    """Keep the events with a post id and a positive follower count. Zero means unknown."""
    count = cleaning.follower_count(col("follower_count")).alias("follower_count")
    post_events = filter_events_with_post_id(events).select(
        "event_id", "unique_id", "ts", count
    )
    return post_events.where(col("follower_count") > 0)


def event_tags() -> Column:
    """Clean and parse the raw ``tag_list`` column into an array of tags."""
    return text.parse_tags(cleaning.tag_list(col("tag_list")))
