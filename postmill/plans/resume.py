"""Resume stopped consumers from the last committed offsets in their progress log."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from postmill.functions.clock import instant_to_ntz
from postmill.intermediate import measured
from postmill.operators.deliveries import deduplicate_messages
from postmill.operators.skew import lookup_by_size
from postmill.schema import MESSAGE_SCHEMA
from postmill.sinks.tables import AppendTable

OUTSTANDING_MESSAGE_SCHEMA = MESSAGE_SCHEMA | {"maybe_written": "boolean"}

# For up to this many partitions, offset ranges are pushed down so the scan skips committed messages.
MAX_PUSHED_RANGES = 128


def get_offset_ranges(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the resume offset and the latest available offset for each partition.

    ``unsure_below`` is the exclusive end offset of the batches started but never committed.
    """
    end_offset = col("end_offset")
    is_committed = col("is_committed")
    logged_offsets = progress.groupBy("msg_partition").agg(
        F.max(when(is_committed, end_offset)).alias("done_below"),
        F.max(when(~is_committed, end_offset)).alias("unsure_below"),
    )
    topic_offsets = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("earliest"), F.max("msg_offset").alias("to_offset")
    )
    from_offset = coalesce("done_below", "earliest").alias("from_offset")
    return topic_offsets.join(logged_offsets, "msg_partition", "left").select(
        "msg_partition", from_offset, "to_offset", "unsure_below"
    )


def get_outstanding_messages(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the deduplicated messages whose offsets have not been committed.

    ``maybe_written`` flags messages that the previous consumer may have written before it stopped.
    """
    ranges = measured(get_offset_ranges(messages, progress))
    if ranges.n_rows <= MAX_PUSHED_RANGES:
        messages = messages.where(_build_range_predicate(ranges.df.collect()))
    offset = col("msg_offset")
    return deduplicate_messages(
        lookup_by_size(messages, ranges, ["msg_partition"], "inner")
        .where(offset.between(col("from_offset"), col("to_offset")))
        .withColumn("maybe_written", coalesce(offset < col("unsure_below"), lit(False)))
        .select(*OUTSTANDING_MESSAGE_SCHEMA)
    )


def resume_consumers(
    messages: DataFrame,
    old_progress: DataFrame,
    output: AppendTable,
    new_progress: AppendTable,
) -> None:
    """Write the outstanding messages, then commit their end offsets.

    The offsets are read back from the written files. If a run fails between the write and the
    commit, the next run finds those files and commits them without writing duplicates.
    """
    progress = old_progress.unionByName(new_progress.read())
    batch = f"resume-{len(new_progress.batches()):06d}"
    output.append(get_outstanding_messages(messages, progress), batch)

    last_batches = progress.groupBy("msg_partition").agg(
        F.max("batch_id").alias("last_batch")
    )
    offset_commits = (
        output.read(batch)
        .groupBy("msg_partition")
        .agg((F.max("msg_offset") + 1).alias("end_offset"))
        .join(last_batches, "msg_partition", "left")
        .withColumn("batch_id", coalesce(col("last_batch") + 1, lit(0)))
        .withColumn("planned_at", instant_to_ntz(current_timestamp()))
        .withColumn("is_committed", lit(True))
    )
    new_progress.append(offset_commits, batch)


def _build_range_predicate(ranges: list[Row]) -> str:
    conditions = (
        f"msg_partition = {partition} AND msg_offset >= {from_offset} AND msg_offset <= {to_offset}"
        for partition, from_offset, to_offset, _ in ranges
        if from_offset <= to_offset
    )
    return " OR ".join(conditions) or "false"
