"""Tests comparing sketch estimates with exact results, on enough rows to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, col

from postmill.operators.bloom import build_filter, probe_filter
from postmill.queries import analytics
from postmill.reports import estimates
from postmill.sinks.tables import publish_result
from tests.rows import multiset, rows


@pytest.fixture(scope="module")
def events(spark):
    """Generate synthetic events with a hot post, a hot tag, a long tail, nulls and a one-day gap."""
    return spark.range(60_000).selectExpr(
        "CASE WHEN id = 1 THEN 'rare' WHEN id % 50 > 0 THEN 'travel' END AS category",
        "CASE WHEN id % 3 = 1 THEN '' WHEN id % 41 > 0 THEN string(id % 25013) END AS unique_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 10 + id % 10 DIV 5)) AS ts",
        "if(id % 7 = 0, 'User Info Error', string(id * id % 99991 DIV (1 + id % 9)))"
        " AS follower_count",
        "if(id % 11 = 0, NULL, concat('Hot, hot,t', 60000 DIV (id + 1), ',u', id)) AS tag_list",
    )


def test_distinct_post_estimates_are_within_five_percent(events):
    post_ids = defaultdict(set)
    for row in events.dropna(subset=["category", "unique_id"]).collect():
        post_ids[row.category, row.ts.date()].add(row.unique_id)
    results = estimates.estimate_distinct_posts(
        estimates.daily_post_sketches(events)
    ).collect()
    assert sorted((row.category, row.dt) for row in results) == sorted(post_ids)
    for category, day, posts_1d, posts_7d in results:
        window_id_sets = [
            ids
            for (c, d), ids in post_ids.items()
            if c == category and 0 <= (day - d).days < 7
        ]
        assert posts_1d == pytest.approx(len(post_ids[category, day]), rel=0.05)
        assert posts_7d == pytest.approx(len(set().union(*window_id_sets)), rel=0.05)


def test_quantile_rank_error_is_within_one_percent(events):
    raw_values = rows(events.where("category = 'travel'"), "follower_count").elements()
    values = sorted(
        int(text) for text in raw_values if text.isdigit() and int(text) > 0
    )
    results = (
        estimates.estimate_follower_quantiles(events)
        .where("category = 'travel'")
        .collect()
    )
    assert [row.pct for row in results] == [25, 50, 75, 90, 99]
    for _, pct, n_values, estimate in results:
        assert n_values == len(values)
        assert estimate in values
        assert 100 * bisect_left(values, estimate) <= (pct + 1) * n_values
        assert 100 * bisect_right(values, estimate) >= (pct - 1) * n_values


def test_frequent_tags_include_all_heavy_hitters_and_exclude_rare_tags(events):
    tag_lists = rows(events.dropna(subset="tag_list"), "tag_list").elements()
    counts = multiset(
        *(
            tag
            for text in tag_lists
            for tag in {t.strip() for t in text.lower().split(",")}
        )
    )
    total = counts.total()
    results = estimates.estimate_frequent_tags(events).collect()
    assert {row.tag for row in results} >= {
        tag for tag in counts if counts[tag] >= 0.005 * total
    }
    for tag, estimate, reported_total in results:
        assert reported_total == total
        assert counts[tag] >= 0.004 * total
        assert abs(estimate - counts[tag]) <= 0.001 * total


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, folder):
    keys_df = spark.range(200_000).selectExpr(
        "id < 100000 AS is_stored", "string(id) AS key"
    )
    filter_df = publish_result(build_filter(keys_df.where("is_stored"), "key"), folder)
    grouped_probes = probe_filter(keys_df, "key", filter_df, "maybe").groupBy(
        "is_stored"
    )
    positive_rates = dict(grouped_probes.agg(avg(col("maybe").cast("int"))).collect())
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.02
    assert folder.size() <= 4 * 100_000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = spark.range(3)
    result_df = probe_filter(
        keys_df, "id", build_filter(keys_df.limit(0), "id"), "maybe"
    )
    assert rows(result_df, "maybe") == multiset(False, False, False)


def test_approx_known_keys_flags_every_stored_post(spark, awkward_data):
    result_df = analytics.approx_known_keys(spark, awkward_data)
    stored_df = analytics.adhoc_sql(
        spark, awkward_data, "SELECT unique_id FROM post_store"
    )
    assert rows(result_df.join(stored_df, "unique_id"), "maybe_stored").keys() == {True}
    unmatched_counts = rows(
        result_df.join(stored_df, "unique_id", "left_anti"), "maybe_stored"
    )
    assert unmatched_counts[True] <= 0.02 * unmatched_counts.total() + 3
