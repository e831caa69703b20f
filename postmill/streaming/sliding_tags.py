"""Count distinct posts per tag in 24-hour windows that slide every six hours.

Counts are exact for arbitrarily late data. A windowed distinct count would keep every
(window, tag, post) in Spark's state indefinitely, so observations go to a table partitioned by day
instead. Each batch reads only the days around its own, filtered to its posts, to find the windows
in which a (post, tag) pair is new.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import (
    HOUR,
    time_bucket_index,
    time_bucket_start,
    truncate_timestamp,
)
from postmill.functions.columns import integer_divide
from postmill.intermediate import cached
from postmill.operators.feed import event_tags, filter_events_with_post_id
from postmill.operators.keyed import top_n_per_key
from postmill.sinks.tables import DayTable
from postmill.streaming.run import Batch, StreamRun

SLIDE = 6 * HOUR
SLIDES_PER_WINDOW = 4

_WINDOWS_PER_MASK = 32

_OBSERVATION = {
    "slot_start": "timestamp_ntz",
    "unique_id": "string",
    "tag_list": "string",
}
_INCREMENT = {"window_start": "timestamp_ntz", "tag": "string", "n_posts": "bigint"}


@dataclass(frozen=True)
class SlidingTags:
    """Stores post observations and each batch's increments to the per-window tag counts."""

    folder: Folder

    def start(self, events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start updating the counts from a stream of raw events."""
        bucket_start = truncate_timestamp(col("ts"), SLIDE).alias("slot_start")
        observations = filter_events_with_post_id(events).select(
            bucket_start, "unique_id", "tag_list"
        )
        return run.for_each_batch(observations, self._update)

    def top(self, n: int = 10, days: Iterable[date] | None = None) -> DataFrame:
        """Return the current top ``n`` tags for all windows, or for those starting on ``days``."""
        counts = (
            self._increments.read(days)
            .groupBy("window_start", "tag")
            .sum()
            .toDF(*_INCREMENT)
        )
        top_tags = top_n_per_key(counts, ["window_start"], [desc("n_posts"), "tag"], n)
        return top_tags.select("window_start", "place", "tag", "n_posts")

    @property
    def _sightings(self) -> DayTable:
        return DayTable(self.folder / "sightings", _OBSERVATION, dated_by="slot_start")

    @property
    def _increments(self) -> DayTable:
        return DayTable(self.folder / "counts", _INCREMENT, dated_by="window_start")

    def _update(self, batch: Batch) -> None:
        with cached(batch.rows.distinct()) as new_df:
            existing_df = batch.part_of(
                self._sightings.read_around(new_df), "unique_id"
            )
            # Write counts first: once stored, a replay skips them whichever observations it reads.
            self._increments.append(_increments(existing_df, new_df), batch.name)
            self._sightings.append(new_df, batch.name)


def _increments(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the posts per window and tag that are in ``new_df`` but not in ``existing_df``."""
    mask = col("mask")
    observations = _with_window_masks(existing_df).withColumn("old_mask", mask)
    observations = observations.unionByName(
        _with_window_masks(new_df).withColumn("old_mask", lit(0))
    )
    window_index = col("run") * _WINDOWS_PER_MASK + col("bit")
    return (
        observations.withColumn("tag", explode(event_tags()))
        .groupBy("unique_id", "tag", "run")
        .agg(bit_or(mask).bitwiseXOR(bit_or("old_mask")).alias("gained"))
        .withColumn("bit", explode(sequence(lit(0), lit(_WINDOWS_PER_MASK - 1))))
        .where(getbit("gained", "bit") == 1)
        .groupBy(time_bucket_start(window_index, SLIDE).alias("window_start"), "tag")
        .agg(count("*").alias("n_posts"))
    )


def _with_window_masks(observations: DataFrame) -> DataFrame:
    """Add a bitmask of each observation's windows. Bitmasks are far cheaper to union than sets.

    Each ``mask`` covers one ``run`` of consecutive windows, so an observation whose windows cross
    a run boundary produces two rows.
    """
    last_window = time_bucket_index(col("slot_start"), SLIDE)
    first_window = last_window - SLIDES_PER_WINDOW + 1
    run_indices = sequence(
        integer_divide(first_window, _WINDOWS_PER_MASK),
        integer_divide(last_window, _WINDOWS_PER_MASK),
    )
    mask_sql = (
        f"shiftleft({2**SLIDES_PER_WINDOW - 1}L, last_bit) >> {SLIDES_PER_WINDOW - 1}"
    )
    return (
        observations.withColumn("run", explode(run_indices))
        .withColumn(
            "last_bit", (last_window - col("run") * _WINDOWS_PER_MASK).cast("int")
        )
        .withColumn("mask", expr(mask_sql))
    )
