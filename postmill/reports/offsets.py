"""Topic and consumer health reports. Messages may be heavily skewed toward one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by

from postmill.functions.clock import seconds_between
from postmill.operators.deliveries import select_distinct_messages
from postmill.operators.ordered import (
    order_within_keys,
    max_before,
    min_after,
    lag,
    sum_before,
)

_PARTITION_KEY = ["msg_partition"]
_BATCH_KEY = ["msg_partition", "batch_id"]


def find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find contiguous offset ranges per partition, with redelivery counts and preceding gaps."""
    offset = col("msg_offset")
    delivery_counts = messages.groupBy("msg_partition", "msg_offset").count()
    offsets = order_within_keys(
        delivery_counts, _PARTITION_KEY, ["msg_offset"]
    ).with_running(position=sum_before(lit(1)), before=lag(offset))
    return (
        offsets.df.groupBy("msg_partition", (offset - col("position")).alias("run"))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum(col("count") - 1).alias("n_redelivered"),
            min_by(offset - col("before") - 1, offset).alias("n_missing_before"),
        )
        .drop("run")
    )


def batch_lag(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer batch's size, offset lag and interval since the previous batch.

    Batches are unioned with the messages and sorted, once by offset and once by time, to avoid
    joining each batch to every message in its partition.
    """
    batch_offsets = _count_messages_below_end_offset(progress, messages).join(
        _get_log_end_offsets(progress, messages), _BATCH_KEY
    )
    batches = order_within_keys(
        batch_offsets, _PARTITION_KEY, ["batch_id"]
    ).with_running(
        taken_earlier=max_before(col("n_below")), last_planned=lag(col("planned_at"))
    )
    n_new_messages = col("n_below") - coalesce("taken_earlier", lit(0))
    interval = seconds_between(col("last_planned"), col("planned_at"))
    return batches.df.select(
        *_BATCH_KEY,
        greatest(n_new_messages, lit(0)).alias("n_messages"),
        greatest(col("head") - col("end_offset"), lit(0)).alias("offset_lag"),
        interval.cast("double").alias("interval_seconds"),
    )


def _count_messages_below_end_offset(
    progress: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count the distinct messages below each batch's end offset in its partition."""
    end_offsets = progress.select(*_BATCH_KEY, col("end_offset").alias("msg_offset"))
    distinct_messages = select_distinct_messages(messages, lit(1).alias("one"))
    combined = end_offsets.unionByName(distinct_messages, allowMissingColumns=True)
    # Nulls sort first, so a batch row precedes the message at its end offset.
    return (
        order_within_keys(combined, _PARTITION_KEY, ["msg_offset", "one", "batch_id"])
        .with_running(n_below=sum_before(col("one")))
        .df.dropna(subset="batch_id")
        .select(*_BATCH_KEY, col("msg_offset").alias("end_offset"), "n_below")
    )


def _get_log_end_offsets(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the log end offset (the first offset not yet sent) when each batch was planned."""
    offset = col("msg_offset")
    batch_times = progress.select(*_BATCH_KEY, col("planned_at").alias("msg_ts"))
    message_offsets = messages.select("msg_partition", "msg_ts", offset)
    combined = batch_times.unionByName(
        message_offsets.distinct(), allowMissingColumns=True
    )
    # Nulls sort first, so a batch row follows any messages with the same timestamp.
    return (
        order_within_keys(
            combined, _PARTITION_KEY, ["msg_ts", "batch_id", "msg_offset"]
        )
        .with_running(first_unsent=min_after(offset), last_sent=max_before(offset))
        .df.dropna(subset="batch_id")
        .select(
            *_BATCH_KEY,
            col("msg_ts").alias("planned_at"),
            coalesce("first_unsent", col("last_sent") + 1).alias("head"),
        )
    )
