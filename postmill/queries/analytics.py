"""Analytical queries on posts, audiences, media and tags."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postmill.operators.bloom import build_filter, probe_filter
from postmill.operators.feed import filter_events_with_post_id
from postmill.plans.adhoc import query_follower_counts, run_sql
from postmill.queries.workspace import Workspace
from postmill.reports import (
    activity,
    audience,
    estimates,
    identity,
    media,
    search,
    tags,
    versions,
)
from postmill.sinks.tables import publish_result
from postmill.sources.tables import read_table, read_tables

SQL_VIEWS = ("post_store", "appended_posts", "source_posts")

POSTS_PER_CATEGORY_AND_TABLE_SQL = """
SELECT category,
       count(*) FILTER (WHERE origin = 'keyed') AS n_keyed,
       count(*) FILTER (WHERE origin = 'appended') AS n_appended,
       count(*) FILTER (WHERE origin = 'source') AS n_source,
       count(*) FILTER (WHERE follower_count >= :popular_from) AS n_popular_keyed
FROM (
    SELECT 'keyed' AS origin, category, follower_count FROM post_store
    UNION ALL SELECT 'appended', category, NULL FROM appended_posts
    UNION ALL SELECT 'source', category, NULL FROM source_posts
)
GROUP BY category
"""


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad hoc SQL on the keyed, append and source tables; by default, compare them by category."""
    if text is None:
        text = POSTS_PER_CATEGORY_AND_TABLE_SQL
        parameters = parameters or {"popular_from": 10_000}
    views = {name: read_table(spark, data_dir, name) for name in SQL_VIEWS}
    return run_sql(spark, text, views, parameters)


def travel_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower count of every travel post in the keyed table."""
    return query_follower_counts(
        read_table(spark, data_dir, "post_store"), "travel"
    ).drop("unique_id")


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every post in the feed."""
    return versions.current_versions(read_table(spark, data_dir, "post_events"))


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed's posts as inserts, updates or no-ops against the keyed table."""
    return versions.pending_changes(
        *read_tables(spark, data_dir, "post_store", "post_events")
    )


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of every post version with its validity interval."""
    workspace = Workspace(spark, data_dir, "history")
    return publish_result(
        versions.version_history(workspace.read("post_events")), workspace.folder
    )


def weekly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-week snapshots of posts per category."""
    return versions.week_end_states(read_table(spark, data_dir, "post_events"))


def merge_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per index with the latest non-null value of each column."""
    return versions.merge_latest_non_null(read_table(spark, data_dir, "post_events"))


def category_media_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the keyed table by category and media type, with subtotals and a grand total."""
    return media.category_cube(read_table(spark, data_dir, "post_store"))


def storage_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up downloads and duplicate copies through the folder hierarchy."""
    return media.folder_usage(read_table(spark, data_dir, "post_store"))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that have not been downloaded yet."""
    return media.find_missing_downloads(
        *read_tables(spark, data_dir, "post_events", "post_store")
    )


def top_posts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by follower count in each category."""
    return audience.top_posts(read_table(spark, data_dir, "post_store"))


def follower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of follower counts per category."""
    return audience.exact_percentiles(read_table(spark, data_dir, "post_store"))


def follower_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down images and videos by follower count bucket in each category."""
    return audience.media_mix_by_band(read_table(spark, data_dir, "post_store"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last observed follower count of each post."""
    return audience.follower_count_growth(read_table(spark, data_dir, "post_events"))


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, new posts and the rolling seven-day total per category."""
    return activity.category_trend(read_table(spark, data_dir, "post_events"))


def repost_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repost retention for each daily cohort of new posts."""
    return activity.cohort_retention(read_table(spark, data_dir, "post_events"))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in hourly volume per category."""
    return activity.detect_volume_anomalies(read_table(spark, data_dir, "post_events"))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that match both 'weekend' and 'guide', with a relevance score."""
    return search.search(
        read_table(spark, data_dir, "post_store"), ["weekend", "guide"]
    )


def post_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are linked, directly or transitively, by a shared source index or image."""
    return identity.resolve_identity_groups(read_table(spark, data_dir, "post_events"))


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return tags.top_tags(read_table(spark, data_dir, "post_store"))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty tags with the largest increase in post count each week."""
    return tags.rising_tags(read_table(spark, data_dir, "post_events"))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar tags for each tag."""
    return tags.similar_tags(read_table(spark, data_dir, "post_store"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return tags.common_combinations(read_table(spark, data_dir, "post_store"))


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each tag in the tag co-occurrence graph."""
    return tags.tag_page_rank(read_table(spark, data_dir, "post_store"))


def tag_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's distance in hops from the travel tag."""
    return tags.tag_distances(read_table(spark, data_dir, "post_store"), "travel")


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct post counts per category from persisted sketches."""
    workspace = Workspace(spark, data_dir, "sketches")
    sketches = publish_result(
        estimates.daily_post_sketches(workspace.read("post_events")), workspace.folder
    )
    return estimates.estimate_distinct_posts(sketches)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles per category in the feed."""
    return estimates.estimate_follower_quantiles(
        read_table(spark, data_dir, "post_events")
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: tags with at least 0.5% of all tag occurrences in the feed."""
    return estimates.estimate_frequent_tags(read_table(spark, data_dir, "post_events"))


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed's posts that may already be stored, using only a persisted Bloom filter."""
    workspace = Workspace(spark, data_dir, "key-filter")
    bloom_filter = publish_result(
        build_filter(workspace.read("post_store"), "unique_id"), workspace.folder
    )
    incoming_ids = (
        filter_events_with_post_id(workspace.read("post_events"))
        .select("unique_id")
        .distinct()
    )
    return probe_filter(incoming_ids, "unique_id", bloom_filter, "maybe_stored")
