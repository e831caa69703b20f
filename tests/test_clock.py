"""Tests for timestamp arithmetic, which must not depend on the session time zone."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from postmill.functions import clock
from tests.rows import make_df


def evaluate(spark, expression, ts):
    return (
        make_df(spark, [{"ts": ts}], {"ts": "timestamp_ntz"})
        .select(expression)
        .first()[0]
    )


@pytest.mark.parametrize(
    ("ts", "hours", "start"),
    [
        (datetime(2024, 1, 5, 17, 59, 59, 999999), 6, datetime(2024, 1, 5, 12)),
        (datetime(2024, 1, 5, 18), 6, datetime(2024, 1, 5, 18)),
        (datetime(1969, 12, 31, 23, 59, 59, 999999), 6, datetime(1969, 12, 31, 18)),
        # Daylight saving skips this hour in the tests' time zone.
        (datetime(2024, 3, 10, 2, 30), 1, datetime(2024, 3, 10, 2)),
    ],
)
def test_truncates_timestamp_to_interval_start(spark, ts, hours, start):
    assert (
        evaluate(spark, clock.truncate_timestamp(col("ts"), hours * clock.HOUR), ts)
        == start
    )


def test_ntz_timestamp_round_trips_through_instant(spark):
    ts = datetime(2024, 3, 10, 2, 30, 0, 7)
    assert (
        evaluate(spark, clock.instant_to_ntz(clock.ntz_to_instant(col("ts"))), ts) == ts
    )


@pytest.mark.parametrize(
    ("days", "expected"), [([], False), ([4, 6], False), ([5, 9], True)]
)
def test_is_on_days_matches_only_listed_days(spark, days, expected):
    condition = clock.is_on_days("ts", [date(2024, 1, day) for day in days])
    assert evaluate(spark, condition, datetime(2024, 1, 5, 23)) is expected
