"""Enrich incoming posts with their stored state from the keyed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from postmill.operators.clean import clean
from postmill.operators.skew import lookup
from postmill.sinks.tables import Appendable
from postmill.streaming.run import Batch, StreamRun

ENRICHED_EVENT = {
    "event_id": "bigint",
    "unique_id": "string",
    "is_known": "boolean",
    "stored_category": "string",
    "category_changed": "boolean",
    "follower_change": "bigint",
}


def enrich(posts: DataFrame, store: DataFrame) -> DataFrame:
    """Compare each cleaned post with its stored row. A follower count of 0 means unknown."""
    lookup_df = store.select(
        "unique_id", struct("category", "follower_count").alias("stored")
    )
    is_known = col("stored").isNotNull()
    stored_category = col("stored.category")
    count = col("follower_count")
    stored_count = col("stored.follower_count")
    comparisons = {
        "is_known": is_known,
        "stored_category": stored_category,
        "category_changed": when(
            is_known, ~stored_category.eqNullSafe(col("category"))
        ),
        "follower_change": when((count > 0) & (stored_count > 0), count - stored_count),
    }
    return (
        lookup(posts, lookup_df, ["unique_id"])
        .withColumns(comparisons)
        .select(*ENRICHED_EVENT)
    )


def start_enrichment(
    events: DataFrame,
    read_store: Callable[[], DataFrame],
    table: Appendable,
    run: StreamRun,
) -> StreamingQuery:
    """Append one enriched row per delivery, re-reading the keyed table for each micro-batch."""

    def write_batch(batch: Batch) -> None:
        table.append(
            enrich(batch.rows, batch.part_of(read_store(), "unique_id")), batch.name
        )

    posts = clean(events).select("event_id", "unique_id", "category", "follower_count")
    return run.for_each_batch(posts, write_batch)
