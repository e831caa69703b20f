"""Market basket analysis of co-occurring items, such as the tags of a post.

A basket is one distinct item set: ``basket`` is its id, ``items`` is sorted ascending and
``weight`` is its input row count. Even a set shared by a third of all rows takes only one row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from postmill.intermediate import materialized, measured
from postmill.operators.skew import lookup_by_size
from postmill.session import shuffle_partitions

PAIRING_CHUNK = 256


def to_baskets(df: DataFrame, items: Column) -> DataFrame:
    """Build baskets from the non-empty arrays in ``items``, whose elements must be distinct."""
    itemsets = df.select(sort_array(items).alias("items"), lit(1).alias("weight"))
    return _merge_duplicate_sets(itemsets).where(F.size("items") > 0)


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode to one row per basket and ``item``."""
    return baskets.withColumn("item", explode("items")).drop("items")


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the input rows (``n_rows``) and baskets (``n_baskets``) that contain each item."""
    return (
        explode_baskets(baskets)
        .groupBy("item")
        .agg(F.sum("weight").alias("n_rows"), count("*").alias("n_baskets"))
    )


def count_pairs(itemsets: DataFrame) -> DataFrame:
    """Count co-occurring pairs as (low, high, n_both), given sorted ``items`` and a ``weight``.

    The cost is quadratic in set size, so callers should filter out irrelevant items first.
    Sets larger than ``PAIRING_CHUNK`` are split into chunks and distributed across tasks.
    """
    items, size = col("items"), F.size("items")
    chunk_starts = sequence(lit(1), size, lit(PAIRING_CHUNK))
    suffixes = (
        itemsets.where(size > PAIRING_CHUNK)
        .withColumn("start", explode(chunk_starts))
        .select(F.slice(items, col("start"), size).alias("items"), "weight")
        .repartition(shuffle_partitions(itemsets.sparkSession), "items")
    )
    chunk_items = posexplode(F.slice(items, 1, PAIRING_CHUNK)).alias("position", "low")
    later_items = F.slice(items, col("position") + 2, size)
    return (
        itemsets.where(size <= PAIRING_CHUNK)
        .select("items", "weight")
        .union(suffixes)
        .select("items", "weight", chunk_items)
        .select("low", explode(later_items).alias("high"), "weight")
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("n_both"))
    )


def collect_baskets(basket_items: DataFrame, *extra_keys: str) -> DataFrame:
    """Invert ``explode_baskets``. Each group is a single basket, so it always fits in one row."""
    items = sort_array(collect_list("item")).alias("items")
    return (
        basket_items.groupBy("basket", "weight", *extra_keys).agg(items).drop("basket")
    )


def filter_frequent_items(baskets: DataFrame, min_rows: int) -> DataFrame:
    """Keep the items found in at least ``min_rows`` rows, each as a (name, n_rows) struct."""
    counts = measured(count_items(baskets).where(col("n_rows") >= min_rows))
    basket_items = lookup_by_size(explode_baskets(baskets), counts, ["item"], "inner")
    with_counts = basket_items.withColumn(
        "item", struct(col("item").alias("name"), "n_rows")
    )
    return _merge_duplicate_sets(collect_baskets(with_counts))


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_rows: int
) -> DataFrame:
    """Return (itemset, n_rows) for sets of 2 to ``max_size`` items in at least ``min_rows`` rows.

    Itemsets grow one item at a time. A frequent itemset is only extended with later items that
    were also frequent with the same prefix, which avoids enumerating all subsets of a large basket.
    Items are structs as in ``filter_frequent_items``.
    """
    size = F.size("items")
    projected = filter_frequent_items(baskets, min_rows).withColumn(
        "prefix", F.slice("items", 1, 0)
    )
    levels = []
    for length in range(2, max_size + 1):
        extended = projected.select(
            "*", posexplode("items").alias("position", "item")
        ).select(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("items", col("position") + 2, size).alias("items"),
            "weight",
        )
        candidates = explode_baskets(_merge_duplicate_sets(extended.where(size > 0)))
        counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("n_rows")
        )
        levels.append(measured(counts.where(col("n_rows") >= min_rows)))
        if length < max_size:
            frequent = lookup_by_size(
                candidates, levels[-1], ["prefix", "item"], "left_semi"
            )
            projected = collect_baskets(frequent, "prefix")
    itemset = array_append("prefix", col("item")).alias("itemset")
    return reduce(DataFrame.union, (level.df for level in levels)).select(
        itemset, "n_rows"
    )


def _merge_duplicate_sets(itemsets: DataFrame) -> DataFrame:
    """Merge duplicate sets and assign basket ids, materialized as they are non-deterministic."""
    merged = itemsets.groupBy(*itemsets.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    return materialized(merged.withColumn("basket", monotonically_increasing_id()))
