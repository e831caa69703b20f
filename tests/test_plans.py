"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from postmill.intermediate import measured
from postmill.operators import skew
from postmill.operators.deliveries import deduplicate_events
from postmill.operators.records import decode_bodies, decode_messages, is_valid
from postmill.plans.adhoc import query_follower_counts
from postmill.plans.daily import Ledger
from postmill.plans.post_store import post_store
from postmill.queries.registry import QUERIES
from postmill.session import CHECKPOINT_SETTING, shared_folder
from postmill.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    ["clean_posts", "flatten_objects", "sample_posts", "search_posts", "union_feeds"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_data, explain, name
):
    assert not re.search(
        "Exchange|Python|Pandas|Arrow", explain(QUERIES[name](spark, small_data))
    )


def test_category_filter_and_projection_are_pushed_down(spark, small_data, explain):
    plan = explain(QUERIES["travel_follower_counts"](spark, small_data))
    assert "EqualTo(category,travel)" in plan
    assert "ReadSchema: struct<category:string,follower_count:bigint>" in plan


@pytest.mark.parametrize(
    "name", ["download_backlog", "weekly_snapshots", "top_posts_per_category"]
)
def test_top_n_queries_use_partial_window_limit_and_column_pruning(
    spark, small_data, explain, name
):
    plan = explain(QUERIES[name](spark, small_data))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert "description" not in plan


@pytest.mark.parametrize("decode", [decode_bodies, decode_messages])
def test_filtering_records_does_not_reparse_json(spark, small_data, explain, decode):
    records_df = decode(read_table(spark, small_data, "api_requests"), "body")
    filtered_df = records_df.where(is_valid()).where("category = 'travel'")
    assert explain(filtered_df).count("from_json") == explain(records_df).count(
        "from_json"
    )
    assert "Python" not in explain(filtered_df)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_respects_broadcast_threshold(spark, explain, monkeypatch):
    lookup_table = measured(spark.range(100))
    for threshold, expect_broadcast in (
        (lookup_table.n_bytes, True),
        (lookup_table.n_bytes - 1, False),
    ):
        monkeypatch.setattr(skew, "BROADCAST_BYTES", threshold)
        plan = explain(skew.lookup_by_size(spark.range(1000), lookup_table, ["id"]))
        assert ("Broadcast" in plan) == expect_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_and_anti_join_shuffle_events_once(spark, small_data, explain):
    events_df = deduplicate_events(read_table(spark, small_data, "post_events"))
    plan = explain(
        events_df.join(spark.range(9).toDF("event_id"), "event_id", "left_anti")
    )
    assert len(re.findall(r"Exchange\nInput .*description", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_large_upsert_avoids_merge_on_read(spark, folder, explain, monkeypatch):
    def make_posts(num_rows):
        return spark.range(num_rows).selectExpr(
            "id AS unique_id", "'travel' AS category"
        )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 5000)
    store = post_store(folder)
    for _ in range(2):
        store.upsert(make_posts(2000))
        plan = explain(query_follower_counts(store.read()))
        assert "EqualTo(category,travel)" in plan
        assert "Exchange" not in plan

    store.upsert(make_posts(9))
    plan = explain(query_follower_counts(store.read()))
    assert "EqualTo(category,travel)" in plan
    assert re.findall(r"\w+Join (Left\w+)", plan) == ["LeftAnti", "LeftSemi"]
    assert "SortMergeJoin" not in plan


def test_ledger_filters_stored_keys_before_shuffle(spark, folder, explain):
    store = post_store(folder / "store")
    store.create(spark.range(1000).toDF("unique_id"))
    columns = "string(id) unique_id", "'' errors", "0 pos", "DATE '2024-01-01' run_date"
    records_df = spark.range(998, 1001).selectExpr(*columns)
    metrics_df = Ledger(folder / "ledger").figures(records_df, store)
    plan_above_scan = explain(metrics_df).split("Scan parquet")[0].split("Exchange")[-1]
    assert "BroadcastHashJoin LeftSemi" in plan_above_scan
    assert metrics_df.select("n_new_keys", "table_rows").first() == (1, 1001)


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    assert shared_folder(spark) == spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        shared_folder(spark) in path
        for path in measured(spark.range(9)).df.inputFiles()
    )
