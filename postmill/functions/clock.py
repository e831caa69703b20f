"""Date and time arithmetic on ``timestamp_ntz`` columns holding UTC values.

``date_trunc`` and similar functions first convert to the session time zone, which shifts timestamps
that fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_micros,
)

from postmill.functions.columns import integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a UTC datetime. ``F.lit`` would assume local time."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int | Column) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from year 1."""
    return integer_divide(ts - expr(_MIN_TIMESTAMP), interval_seconds(bucket_seconds))


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from ``time_bucket_index``."""
    return expr(_MIN_TIMESTAMP) + interval_seconds(bucket_index * bucket_seconds)


def truncate_timestamp(ts: Column, bucket_seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``bucket_seconds``."""
    return time_bucket_start(time_bucket_index(ts, bucket_seconds), bucket_seconds)


def calendar_date(ts: Column | str) -> Column:
    """Return the date part of ``ts``."""
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def is_on_days(ts: Column | str, days: Sequence[date]) -> Column:
    """Return whether ``ts`` falls on one of ``days``. The extra range check enables predicate pushdown."""
    if not days:
        return lit(False)
    return calendar_date(ts).between(min(days), max(days)) & calendar_date(ts).isin(
        *days
    )


def start_of_week(ts: Column | str) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return trunc(calendar_date(ts), "week")


def format_timestamp(ts: Column) -> Column:
    """Format ``ts`` like '2024-01-05 17:49:11', truncating fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)


def ntz_to_instant(ts: Column) -> Column:
    """Convert ``ts`` to the time-zone-aware timestamp required by watermarks and brokers."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), ts))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. Inverse of ``ntz_to_instant``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
