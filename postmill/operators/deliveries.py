"""Deduplicate redelivered rows within a batch.

Rows with the same key are exact duplicates, so any one of them can be kept. Each task
deduplicates locally before the shuffle, so a heavily duplicated key does not cause skew.
"""

from pyspark.sql import Column, DataFrame

from postmill.operators.keyed import first_per_key
from postmill.schema import MESSAGE_ID_SCHEMA


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per partition and offset. A join on these keys needs no further shuffle."""
    return first_per_key(messages, list(MESSAGE_ID_SCHEMA), ["msg_ts"])


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``. A join on this key needs no further shuffle."""
    return first_per_key(events, ["event_id"], ["ts"])


def select_distinct_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of partition, offset and ``columns``, shuffling only those columns."""
    return messages.select("msg_partition", "msg_offset", *columns).distinct()


def select_distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of ``event_id`` and ``columns``, shuffling only those columns."""
    return events.select("event_id", *columns).distinct()
