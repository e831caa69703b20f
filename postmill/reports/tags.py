"""Reports on tag popularity, trends and co-occurrence."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    size,
    struct,
    when,
)

from postmill.functions.clock import start_of_week
from postmill.functions.text import parse_tags
from postmill.operators import item_graph
from postmill.operators.baskets import (
    find_frequent_itemsets,
    count_pairs,
    to_baskets,
    filter_frequent_items,
)
from postmill.operators.feed import event_tags, filter_events_with_post_id
from postmill.operators.keyed import top_n_per_key


def top_tags(store: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most used tags per category, with their share of the category's posts."""
    posts = store.where(col("category").isNotNull())
    tag_counts = (
        posts.select("category", explode(parse_tags(col("tag_list"))).alias("tag"))
        .groupBy("category", "tag")
        .agg(count("*").alias("n_posts"))
    )
    share = col("n_posts") / col("count")
    return (
        top_n_per_key(tag_counts, ["category"], [desc("n_posts"), "tag"], top_n)
        .join(posts.groupBy("category").count(), "category")
        .select("category", "place", "tag", "n_posts", share.alias("share"))
    )


def rising_tags(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top tags by week-over-week gain in posts, for each week except the first."""
    week = col("week_start")
    weekly_events = filter_events_with_post_id(events).withColumn(
        "week_start", start_of_week("ts")
    )
    prev_usage = lag(struct(week, "n_posts")).over(
        Window.partitionBy("tag").orderBy(week)
    )
    prev_week_count = when(
        prev_usage["week_start"] == date_sub(week, 7), prev_usage["n_posts"]
    )
    gains = (
        weekly_events.select(week, "unique_id", explode(event_tags()).alias("tag"))
        .groupBy(week, "tag")
        .agg(count_distinct("unique_id").alias("n_posts"))
        .withColumn("n_posts_before", prev_week_count.otherwise(0))
        .withColumn("gain", col("n_posts") - col("n_posts_before"))
        .where((col("gain") > 0) & (week > weekly_events.agg(F.min(week)).scalar()))
    )
    top_gains = top_n_per_key(gains, ["week_start"], [desc("gain"), "tag"], top_n)
    return top_gains.select(week, "place", "tag", "n_posts", "n_posts_before", "gain")


def similar_tags(store: DataFrame, top_n: int = 5, min_posts: int = 2) -> DataFrame:
    """Return each tag's most similar tags by Jaccard similarity.

    A pair must co-occur in at least ``min_posts`` posts. Tags used in fewer posts cannot qualify
    and are pruned before pairs are generated.
    """
    pairs = count_pairs(filter_frequent_items(_tag_baskets(store), min_posts))
    n_both = col("n_both")
    similarity = n_both / (col("low.n_rows") + col("high.n_rows") - n_both)

    def build_directed_pair(tag_col: str, related_col: str) -> Column:
        return expr(f"struct({tag_col}.name AS tag, {related_col}.name AS related_tag)")

    directed_pairs = inline(
        array(build_directed_pair("low", "high"), build_directed_pair("high", "low"))
    )
    scored_pairs = pairs.where(n_both >= min_posts).select(
        directed_pairs, n_both, similarity.alias("similarity")
    )
    top_pairs = top_n_per_key(
        scored_pairs, ["tag"], [desc("similarity"), "related_tag"], top_n
    )
    return top_pairs.select("tag", "place", "related_tag", "n_both", "similarity")


def common_combinations(
    store: DataFrame,
    max_size: int = 4,
    min_posts: int = 3,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent tag sets used in at least ``min_posts`` posts.

    Support among tagged posts must also be at least ``1 / support_denominator``. ``lift`` is the
    ratio of a set's support to the support expected if its tags were independent.
    """
    baskets = _tag_baskets(store)
    n_tagged = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets, max_size, max(min_posts, math.ceil(n_tagged / support_denominator))
    )
    support = col("n_rows") / n_tagged
    expected_support = aggregate(
        "itemset", lit(1.0), lambda acc, tag: acc * (tag["n_rows"] / n_tagged)
    )
    return itemsets.select(
        array_join("itemset.name", ",").alias("tag_set"),
        size("itemset").alias("set_size"),
        col("n_rows").alias("n_posts"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def tag_page_rank(
    store: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the tag co-occurrence graph, excluding isolated tags."""
    baskets = _tag_baskets(store)
    scores = item_graph.page_rank(baskets, iterations, damping)
    neighbour_counts = item_graph.count_neighbours(baskets)
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "tag")


def tag_distances(store: DataFrame, start_tag: str = "travel") -> DataFrame:
    """Compute each tag's hops from ``start_tag`` in the co-occurrence graph; null if unreachable."""
    return item_graph.breadth_first_search(_tag_baskets(store), start_tag).toDF(
        "tag", "hops", "via_tag"
    )


def _tag_baskets(store: DataFrame) -> DataFrame:
    return to_baskets(store, parse_tags(col("tag_list")))
