"""Graph algorithms on items that are neighbours when they share a basket.

Scores and distances propagate over the bipartite item-basket graph. That costs one row per
membership, whereas materializing item-item edges would cost one row per pair.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from postmill.intermediate import Measured, cached, materialized, measured
from postmill.operators.baskets import count_items, explode_baskets, count_pairs
from postmill.operators.skew import lookup_by_size

ITERATIONS_PER_CHECKPOINT = 5


def count_neighbours(baskets: DataFrame) -> DataFrame:
    """Return the exact degree of each non-isolated item as (item, n_neighbours).

    An item in a single basket has no duplicate neighbours, so its degree follows from the basket
    size. Pairs are generated only among items in multiple baskets, which need deduplication.
    """
    shared_items = measured(
        count_items(baskets).where(col("n_baskets") > 1).drop("n_rows")
    )
    is_shared = col("n_baskets").isNotNull()
    split_baskets = materialized(
        lookup_by_size(explode_baskets(baskets), shared_items, ["item"])
        .groupBy("basket", "weight")
        .agg(
            sort_array(collect_list(when(is_shared, col("item")))).alias("items"),
            collect_list(when(~is_shared, col("item"))).alias("own"),
        )
    )
    contributions = [
        split_baskets.select(explode("own"), size("items") + size("own") - 1),
        split_baskets.select(explode("items"), size("own")),
        count_pairs(split_baskets).select(explode(array("low", "high")), lit(1)),
    ]
    return (
        reduce(DataFrame.union, contributions)
        .toDF("item", "count")
        .groupBy("item")
        .agg(F.sum("count").alias("n_neighbours"))
        .where(col("n_neighbours") > 0)
    )


def page_rank(baskets: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return PageRank as (item, score), weighting edges by the number of rows with both items."""
    memberships = explode_baskets(
        baskets.where(size("items") > 1).withColumn("size", size("items"))
    )
    strength = F.sum(col("weight") * (col("size") - 1)).alias("strength")
    # Scores start at 1 and are normalized by the number of items at the end.
    scores = measured(
        memberships.groupBy("item").agg(strength, lit(1.0).alias("score"))
    )

    # Within a basket, each item receives the contributions of all members except itself.
    contribution = col("score") / col("strength")
    received = col("weight") * (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    )
    new_score = (1 - damping + damping * F.sum("received")).alias("score")

    # As long as the scores can be broadcast, this layout saves a shuffle and a sort per iteration.
    by_basket = (
        memberships.drop("size").repartition("basket").sortWithinPartitions("basket")
    )
    with cached(by_basket):
        # The planner only sees a cache's partitioning and ordering once it is materialized.
        by_basket.count()
        for iteration in range(1, iterations + 1):
            updated_scores = (
                lookup_by_size(by_basket, scores, ["item"], "inner")
                .withColumn("received", received)
                .groupBy("item", "strength")
                .agg(new_score)
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                updated_scores = materialized(updated_scores)
            scores = replace(scores, df=updated_scores)
    return scores.df.select("item", (col("score") / scores.n_rows).alias("score"))


def breadth_first_search(baskets: DataFrame, start: str) -> DataFrame:
    """Search from ``start`` until the frontier is empty; return (item, hops, via) for every item.

    ``via`` is the smallest neighbour that is one hop closer. Each hop scans the memberships, but
    shuffles and writes only the baskets adjacent to its frontier. A layer's neighbours lie in that
    layer or the two adjacent ones, so no hop needs the full set of visited items. Visited baskets
    are pruned once they make up half of the remaining baskets.
    """
    item = col("item")
    null_via = lit(None).cast("string").alias("via")
    memberships = explode_baskets(baskets).select("basket", "item")
    source = memberships.where(item == start).select(
        "item", lit(0).alias("hops"), null_via
    )
    layers, visited_baskets, n_remaining = (
        [measured(source.distinct())],
        [],
        baskets.count(),
    )
    while layers[-1].n_rows:
        frontier_memberships = lookup_by_size(
            memberships, layers[-1], ["item"], "left_semi"
        )
        visited_baskets.append(
            measured(
                frontier_memberships.groupBy("basket").agg(F.min(item).alias("via"))
            )
        )
        neighbours = (
            lookup_by_size(memberships, visited_baskets[-1], ["basket"], "inner")
            .groupBy("item", lit(len(layers)).alias("hops"))
            .agg(F.min("via").alias("via"))
        )
        layers.append(measured(_anti_join_parts(neighbours, layers[-2:], "item")))
        # Each basket is visited by at most two frontiers.
        if (
            layers[-1].n_rows
            and sum(part.n_rows for part in visited_baskets) >= n_remaining
        ):
            remaining = measured(_anti_join_parts(baskets, visited_baskets, "basket"))
            baskets, visited_baskets, n_remaining = remaining.df, [], remaining.n_rows
            memberships = explode_baskets(baskets).select("basket", "item")
    unreachable = _anti_join_parts(
        memberships.select("item").distinct(), layers, "item"
    )
    return _union_measured(layers).df.unionByName(unreachable, allowMissingColumns=True)


def _union_measured(parts: Sequence[Measured]) -> Measured:
    dfs, n_rows, n_bytes = zip(
        *((part.df, part.n_rows, part.n_bytes) for part in parts)
    )
    return Measured(reduce(DataFrame.union, dfs), sum(n_rows), sum(n_bytes))


def _anti_join_parts(rows: DataFrame, parts: Sequence[Measured], key: str) -> DataFrame:
    return lookup_by_size(rows, _union_measured(parts), [key], "left_anti")
