"""Compare distributed operators with reference implementations, including on skewed data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from postmill.intermediate import materialized, measured
from postmill.operators import baskets, item_graph, ordered, skew
from postmill.operators.components import connected_components
from postmill.operators.keyed import DataQualityError, check_primary_key
from postmill.operators.picking import hash_sample, select_rows_by_position
from postmill.operators.union import union_tables
from tests.rows import multiset, make_df, rows


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame where half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 > 0 THEN id % 97 END AS key"
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", key_expr, "nullif(id * 7 % 11, 3) AS value"
    )


def max_partition_fraction(df):
    partition_sizes = rows(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def make_baskets(spark, itemsets):
    items_df = make_df(
        spark,
        [{"items": list(items)} for items in itemsets],
        {"items": "array<string>"},
    )
    return baskets.to_baskets(items_df, col("items"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    salted_df = skew.lookup(make_skewed_df(spark), lookup_df, ["key"], how)
    assert rows(salted_df) == rows(make_skewed_df(spark).join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_reduces_partition_skew(spark):
    lookup_df = spark.range(97).toDF("key")
    assert max_partition_fraction(make_skewed_df(spark).join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(skew.lookup(make_skewed_df(spark), lookup_df, ["key"]))
        < 0.3
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", [["key"], []])
def test_running_values_match_window_functions(spark, key):
    value = col("value")
    window = Window.partitionBy(*key).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = make_skewed_df(spark).select(
        "*",
        lag(value).over(window),
        lead(value).over(window),
        coalesce(F.sum(value).over(preceding), lit(0)),
        coalesce(F.sum(value).over(following), lit(0)),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    result = ordered.order_within_keys(make_skewed_df(spark), key, ["id"]).with_running(
        a=ordered.lag(value),
        b=ordered.lead(value),
        c=ordered.sum_before(value),
        d=ordered.sum_after(value),
        e=ordered.max_before(value),
        f=ordered.min_after(value),
    )
    assert rows(result.df) == rows(expected_df)
    assert max_partition_fraction(result.df) < 0.25


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(2000)] + [(5000, 5000 + n) for n in range(2000)]
    edges += [
        (rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000))
        for _ in range(500)
    ]
    components = {}
    for a, b in edges:
        if a != b:
            smaller, larger = sorted(
                [components.setdefault(a, {a}), components.setdefault(b, {b})], key=len
            )
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)

    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "int", "b": "int"}
    )
    actual = {}
    for node, component_id in connected_components(edges_df).collect():
        actual.setdefault(component_id, []).append(node)
    expected = {frozenset(nodes) for nodes in components.values()}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_materialization_bounds_size_estimates_across_iterations(spark):
    df = spark.range(10)
    for _ in range(3):
        df = materialized(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_measured_reports_row_count_and_byte_size(spark):
    table = measured(
        spark.range(100).selectExpr("id", "array(repeat('é', 500)) AS texts")
    )
    assert table.n_rows == 100
    assert 100_000 < table.n_bytes < 110_000
    assert measured(spark.range(100).where("id < 0")).n_rows == 0


def test_chunked_pair_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRING_CHUNK", 3)
    itemsets = ["abcdefghij", "abc", "abc", "bcde", "a", ""]
    expected = Counter(pair for items in itemsets for pair in combinations(items, 2))
    actual_df = baskets.count_pairs(make_baskets(spark, itemsets))
    assert rows(actual_df) == Counter(
        (*pair, count) for pair, count in expected.items()
    )


def test_bfs_returns_null_hops_when_start_node_is_missing(spark):
    distances_df = item_graph.breadth_first_search(
        make_baskets(spark, ["ab", "bc"]), "z"
    )
    assert rows(distances_df) == multiset(
        ("a", None, None), ("b", None, None), ("c", None, None)
    )


@pytest.mark.usefixtures("as_if_large")
def test_bfs_breaks_ties_by_smallest_predecessor(spark):
    distances_df = item_graph.breadth_first_search(
        make_baskets(spark, ["acb", "cd", "bd", "x"]), "a"
    )
    assert rows(distances_df) == multiset(
        ("a", 0, None), ("b", 1, "a"), ("c", 1, "a"), ("d", 2, "b"), ("x", None, None)
    )


def test_bfs_on_long_chain_does_not_rewrite_unreachable_nodes(spark, monkeypatch):
    written_tables = []
    original_measured = item_graph.measured

    def spy_on_measured(df):
        written_tables.append(original_measured(df))
        return written_tables[-1]

    monkeypatch.setattr(item_graph, "measured", spy_on_measured)
    chain_edges = [[f"c{n}", f"c{n + 1}"] for n in range(30)]
    unreachable_edges = [["hub", f"x{n}"] for n in range(1000)]
    hops = rows(
        item_graph.breadth_first_search(
            make_baskets(spark, chain_edges + unreachable_edges), "c0"
        ),
        "hops",
    )
    assert hops == Counter([*range(31), *[None] * 1001])
    assert sum(table.n_rows for table in written_tables) < 100


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_primary_key_check_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(DataQualityError):
        check_primary_key(
            make_df(spark, [{"k": key} for key in keys], {"k": "string"}), ["k"]
        )


def test_row_positions_ignore_key_gaps_and_input_order(spark):
    df = spark.range(100).selectExpr("1000 - id * 3 AS key")
    assert rows(
        select_rows_by_position(df, "key", lambda pos: pos.isin(0, 2, 100))
    ) == multiset((0, 703), (2, 709))


def test_hash_sample_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = rows(hash_sample(df, "id", 0.1, seed=100))
    assert 400 < sample.total() < 600
    assert rows(hash_sample(df.repartition(3), "id", 0.1, seed=100)) == sample
    assert rows(hash_sample(df, "id", 0.1, seed=101)) != sample


def test_union_tables_aligns_columns_by_name(spark):
    tables = {
        "x": spark.sql("SELECT 1 AS b, 'p' AS a"),
        "y": spark.sql("SELECT 2 AS a"),
    }
    union_df = union_tables(tables, {"a": "string", "b": "bigint"})
    assert rows(union_df) == multiset(("x", "p", 1), ("y", "2", None))
