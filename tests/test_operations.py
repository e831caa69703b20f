"""Tests for the monitoring reports, using hand-built inputs."""

from postmill.reports.operations import find_landing_gaps, repeated_requests
from postmill.schema import LANDED_OBJECT_SCHEMA, REQUEST_SCHEMA
from tests.rows import at, multiset, make_df, landed_object, request, rows


def test_inactive_consumer_is_reported_as_ongoing_outage(spark):
    objects = [
        landed_object("dead/1", ""),
        landed_object("alive/1", ""),
        landed_object("alive/2", "", at(days=7)),
    ]
    objects_df = make_df(spark, objects, LANDED_OBJECT_SCHEMA)
    columns = ("folder", "silent_until", "is_ongoing")
    assert rows(find_landing_gaps(objects_df), *columns) == multiset(
        ("alive", at(days=7), False), ("dead", at(days=7), True)
    )
    assert rows(
        find_landing_gaps(objects_df, as_of=at(days=8)).where("is_ongoing"), *columns
    ) == multiset(("alive", at(days=8), True), ("dead", at(days=8), True))


def test_null_body_requests_are_counted_but_not_as_duplicates(spark):
    requests_df = make_df(
        spark, map(request, range(5), ["a", "a", None, None, None]), REQUEST_SCHEMA
    )
    report_df = repeated_requests(requests_df)
    assert rows(report_df, "n_requests", "n_bodies", "most_copies") == multiset(
        (5, 4, 2)
    )
