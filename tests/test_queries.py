"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postmill.queries.definitions import list_sql_queries, load_query_sql
from postmill.queries.registry import QUERIES
from postmill.sources import replay
from postmill.sources.tables import TABLES
from tests.compare import assert_same_table, connect
from tests.rows import arrow_table, at, multiset, event, rows

# Queries that salt hot keys or split them into blocks when the input is large enough.
SIZE_DEPENDENT = [
    "consumer_lag",
    "follower_percentiles",
    "frequent_tag_sets",
    "key_conflicts",
    "late_arrivals",
    "post_history",
    "reconcile_stores",
    "region_splits",
    "related_tags",
    "rows_at_offsets",
    "stream_dedupe_events",
    "stream_follower_changes",
    "stream_landing_delay",
    "stream_post_sessions",
    "stream_sliding_tags",
    "stream_store_lookup",
    "tag_rank",
    "topic_offset_audit",
]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        pq.write_table(arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_definition(spark, name, data_dir):
    expected = connect(data_dir).sql(load_query_sql(name)).to_arrow_table()
    assert_same_table(QUERIES[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_code_paths_match_sql_definitions(spark, awkward_data, name):
    assert_matches_definition(spark, name, awkward_data)


def mark_exhaustive_except(names, *always_run):
    marks = dict.fromkeys(always_run, ())
    return [
        pytest.param(name, marks=marks.get(name, pytest.mark.exhaustive))
        for name in names
    ]


STREAMING_QUERIES = [name for name in list_sql_queries() if name.startswith("stream")]
REPRESENTATIVE_QUERIES = [
    "load_keyed_store",
    "stream_restart",
    "tag_hops",
    "predict_category",
]


@pytest.mark.parametrize(
    "name",
    mark_exhaustive_except(
        STREAMING_QUERIES, "stream_follower_changes", "stream_hourly_counts"
    ),
)
def test_streaming_results_are_independent_of_arrival_order(
    spark, awkward_data, monkeypatch, name
):
    """Scramble arrival order so that even duplicates of a row arrive in different batches."""
    monkeypatch.setattr(
        replay, "arrival_number", lambda *_: F.hash(col("_metadata.row_index"))
    )
    assert_matches_definition(spark, name, awkward_data)


def test_multi_file_table_is_streamed_in_place(spark, small_data, tmp_path):
    events_df = spark.read.parquet(f"{small_data}/post_events.parquet")
    events_df.union(events_df).repartition(4).write.parquet(
        f"{tmp_path}/post_events.parquet"
    )
    expected = (
        connect(small_data).sql(load_query_sql("stream_dedupe_events")).to_arrow_table()
    )
    assert_same_table(QUERIES["stream_dedupe_events"](spark, str(tmp_path)), expected)


@pytest.mark.parametrize("n_files", [1, 4])
def test_watermark_deduplication_is_independent_of_file_layout(
    spark, tmp_path, n_files
):
    """Resend one post every ten minutes, with stale events around the first batch boundary."""
    records = [event(n, at(minutes=10 * n)) for n in range(900)]
    for n in range(290, 310):
        records[n] |= {"ts": at(), "unique_id": f"stale {n}"}
    records.append(event(900, unique_id="b") | {"arrived_at": None})
    random.Random(n_files).shuffle(records)
    table_dir = tmp_path / "post_events.parquet"
    table_dir.mkdir()
    for n in range(n_files):
        pq.write_table(
            arrow_table(records[n::n_files], TABLES["post_events"]),
            table_dir / f"{n}.parquet",
        )

    result_df = QUERIES["stream_watermark_dedupe"](spark, str(tmp_path))
    on_time_ids = multiset(
        *range(0, 290, 7), *range(290, 300), *range(310, 900, 7), 900
    )
    assert rows(result_df.where("NOT is_late"), "event_id") == on_time_ids
    assert rows(result_df.where("is_late"), "event_id") == multiset(*range(300, 310))


@pytest.mark.parametrize(
    "name", mark_exhaustive_except(QUERIES, *REPRESENTATIVE_QUERIES)
)
def test_empty_input_returns_empty_result(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).isEmpty()
