"""Streaming counts by hour and category, updated whenever a late event arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import HOUR, truncate_timestamp
from postmill.operators.clean import clean
from postmill.operators.keyed import newest_first
from postmill.sinks.keyed_table import KeyedTable
from postmill.streaming.run import Batch, StreamRun

HOURLY_COUNTS = {
    "hour_start": "timestamp_ntz",
    "category": "string",
    "n_events": "bigint",
    "n_videos": "bigint",
    "n_downloaded": "bigint",
    "max_followers": "bigint",
}


def hourly_counts_table(folder: Folder) -> KeyedTable:
    """Return the hourly counts table. ``n_events`` only increases, so it is the row version."""
    keys = ["hour_start", "category"]
    return KeyedTable(
        folder, HOURLY_COUNTS, keys, newest_first("n_events"), nullable_key=True
    )


def start_hourly_counts(
    events: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch's new events into the stored hourly aggregates.

    The table holds all aggregation state. There is no watermark, so windows are never finalised.
    """
    hour_start = col("hour_start")
    sum_cols = ["n_events", "n_videos", "n_downloaded"]
    event_metrics = clean(events).select(
        "event_id",
        truncate_timestamp(col("ts"), HOUR).alias("hour_start"),
        "category",
        lit(1).alias("n_events"),
        col("is_video").eqNullSafe(True).cast("int").alias("n_videos"),
        col("downloaded").eqNullSafe(1).cast("int").alias("n_downloaded"),
        col("follower_count").alias("max_followers"),
    )

    def upsert_batch(batch: Batch) -> None:
        in_range = hour_start >= batch.rows.agg(F.min(hour_start)).scalar()
        counts = (
            batch.rows.unionByName(table.read_part(lambda df: df.where(in_range)), True)
            .groupBy("hour_start", "category")
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                F.max("max_followers").alias("max_followers"),
                count("event_id").alias("n_new"),
            )
        )
        table.put(counts.where("n_new > 0"), batch.name)

    return run.for_each_new(event_metrics, ["event_id"], "hour_start", upsert_batch)
