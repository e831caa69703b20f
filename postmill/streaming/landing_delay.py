"""Flag messages that miss their landing deadline.

A stream-stream join would be many-to-many on frequently repeated payloads, and its watermarks
would drop rows when one stream runs ahead. Instead, both streams are unioned into one job that
maintains a status table. A message is overdue until its match is seen, however late that is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import (
    DAY,
    MINUTE,
    calendar_date,
    time_bucket_index,
    time_bucket_start,
)
from postmill.intermediate import cached
from postmill.operators.skew import lookup
from postmill.schema import MESSAGE_ID_SCHEMA, conform_to_schema
from postmill.sinks.keyed_table import KeyedTable
from postmill.sinks.tables import DayTable
from postmill.sources.landing import LANDING_RECORD, landed_message_bytes
from postmill.streaming.run import Batch, StreamRun

_MATCH_KEY = {"digest": "binary", "second": "bigint"}
_MATCH = {"landed_at": "timestamp_ntz", "object_key": "string"}
_OBSERVATION = _MATCH_KEY | {"day": "date"} | MESSAGE_ID_SCHEMA | _MATCH


@dataclass(frozen=True)
class LandingDelays:
    """Match messages to objects with the same payload that landed within ``limit`` seconds."""

    folder: Folder
    limit: int = 10 * MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.limit <= DAY:
            raise ValueError("the limit must lie between one second and one day")

    def start(
        self, messages: DataFrame, landing_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start monitoring the topic and landed objects. Payloads are stored only as hashes."""
        sent = messages.where(isnotnull("msg_value")).select(
            *_match_key_columns(col("msg_value"), "msg_ts"), *MESSAGE_ID_SCHEMA
        )
        landed = conform_to_schema(landing_df, LANDING_RECORD).select(
            *_match_key_columns(landed_message_bytes(), "landed_at"), *_MATCH
        )
        return run.for_each_batch(
            sent.unionByName(landed, allowMissingColumns=True), self._update
        )

    def read(self) -> DataFrame:
        """Return each message with its earliest match so far and an ``is_overdue`` flag."""
        is_overdue = isnull("object_key").alias("is_overdue")
        return self._verdicts.read().select(
            *MESSAGE_ID_SCHEMA, "object_key", "landed_at", is_overdue
        )

    @property
    def _sightings(self) -> DayTable:
        """Table of payload hashes for all observed messages and landed objects."""
        return DayTable(self.folder / "sightings", _OBSERVATION, dated_by="day")

    @property
    def _verdicts(self) -> KeyedTable:
        order_by = [asc_nulls_last(name) for name in _MATCH]
        schema = MESSAGE_ID_SCHEMA | _MATCH
        keys = list(MESSAGE_ID_SCHEMA)
        return KeyedTable(self.folder / "verdicts", schema, keys, order_by)

    def _update(self, batch: Batch) -> None:
        min_second, max_second = batch.rows.agg(
            F.min("second"), F.max("second")
        ).first()
        in_range = col("second").between(
            min_second - self.limit, max_second + self.limit
        )
        stored = batch.part_of(
            self._sightings.read_around(batch.rows).where(in_range), "digest"
        )
        # The upsert keeps the earliest match, so it is safe to reprocess an old message.
        with cached(stored):
            self._verdicts.put(self._match(stored.unionByName(batch.rows)), batch.name)
        self._sightings.append(batch.rows, batch.name)

    def _match(self, observations: DataFrame) -> DataFrame:
        """Forward as-of join messages to objects with the same payload, within ``limit`` seconds.

        Rows are pre-aggregated by digest and second, then split into buckets of ``limit`` seconds.
        Each bucket also includes the next bucket's objects, so a window partition holds at most
        two buckets of one digest.
        """
        second, match = col("second"), col("match")
        bucket = floor(second / self.limit)
        buckets = when(match.isNull(), array(bucket)).otherwise(
            array(bucket, bucket - 1)
        )
        lookahead_window = Window.partitionBy("digest", "slot").orderBy(second.desc())
        deadline = time_bucket_start(second + self.limit, 1)
        matches = (
            observations.groupBy(*_MATCH_KEY)
            .agg(F.min(when(isnotnull("object_key"), struct(*_MATCH))).alias("match"))
            .withColumn("slot", explode(buckets))
            .withColumn("match", F.min(match).over(lookahead_window))
            .where((col("slot") == bucket) & (match["landed_at"] <= deadline))
            .select(*_MATCH_KEY, "match.*")
        )
        messages = observations.where(isnotnull("msg_offset")).select(
            *_MATCH_KEY, *MESSAGE_ID_SCHEMA
        )
        return lookup(messages, matches, list(_MATCH_KEY))


def _match_key_columns(payload: Column, ts_col: str) -> list[Column]:
    return [
        unhex(sha2(payload, 256)).alias("digest"),
        time_bucket_index(col(ts_col), 1).alias("second"),
        calendar_date(ts_col).alias("day"),
    ]
