"""Per-batch metrics for the real-time job, stored in tables for dashboards and alerts."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from postmill.folders import Folder
from postmill.operators.records import is_rejected, is_valid
from postmill.sinks.tables import AppendTable
from postmill.streaming.run import Batch, batch_name

PARTITION_METRICS = {
    "batch_name": "string",
    "batch_id": "bigint",
    "msg_partition": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "n_valid": "bigint",
    "n_rejected": "bigint",
}

BATCH_TIMING = {
    "batch_name": "string",
    "batch_id": "bigint",
    "started_at": "timestamp_ntz",
    "n_input_rows": "bigint",
    "duration_ms": "bigint",
    "rows_per_second": "double",
    "state_bytes": "bigint",
    "source_position": "string",
}


@dataclass(frozen=True)
class ProgressLog:
    """Record offsets, counts and timings for each micro-batch.

    Offsets and counts are written as part of each batch, so they are never lost. Timings are only
    available once a batch completes, and ``follow`` copies them from Spark's progress reports.
    After a crash, they may be missing for the most recent batches.
    """

    folder: Folder

    def record_offsets(self, batch: Batch) -> None:
        """Record a batch's offset range and record counts per topic partition.

        Pass this as ``after_write`` to ``start_clean_append``.
        """
        metrics = batch.rows.groupBy("msg_partition").agg(
            lit(batch.name).alias("batch_name"),
            lit(batch.number).alias("batch_id"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(is_valid()).alias("n_valid"),
            count_if(is_rejected()).alias("n_rejected"),
        )
        self.partitions.append(metrics, batch.name)

    def follow(self, query: StreamingQuery, poll_seconds: int = 10) -> None:
        """Poll the query until it terminates, storing the timings of completed batches."""
        last_batch_id = -1
        is_terminated = False
        while not is_terminated:
            try:
                is_terminated = query.awaitTermination(poll_seconds)
            finally:
                last_batch_id = self._store_timings(query, last_batch_id)

    def report(self) -> DataFrame:
        """Return one row of metrics per batch.

        ``offsets`` lists each partition's offset range, e.g. '0:17-42,1:5-9'.
        """
        offset_range = format_string(
            "%d:%d-%d", "msg_partition", "first_offset", "last_offset"
        )
        ranges = sort_array(
            collect_list(struct("msg_partition", offset_range.alias("span")))
        )
        batch_metrics = (
            self.partitions.read()
            .groupBy("batch_name", "batch_id")
            .agg(
                F.sum("n_valid").alias("n_valid"),
                F.sum("n_rejected").alias("n_rejected"),
                array_join(ranges["span"], ",").alias("offsets"),
            )
        )
        batches = self.timings.read().join(
            batch_metrics, ["batch_name", "batch_id"], "full"
        )
        return batches.drop("batch_name")

    @property
    def partitions(self) -> AppendTable:
        """Offsets and record counts per batch and topic partition."""
        return AppendTable(self.folder / "partitions", PARTITION_METRICS)

    @property
    def timings(self) -> AppendTable:
        """Duration, throughput and state size per batch."""
        return AppendTable(self.folder / "timings", BATCH_TIMING)

    def _store_timings(self, query: StreamingQuery, last_batch_id: int) -> int:
        # Skip idle triggers, which report progress without running a batch.
        reports = [
            progress
            for progress in query.recentProgress
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs
        ]
        if not reports:
            return last_batch_id
        arrow_table = pa.Table.from_pylist(
            [_extract_batch_timing(report) for report in reports]
        )
        self.timings.append(self.folder.spark.createDataFrame(arrow_table).coalesce(1))
        return reports[-1].batchId


def _extract_batch_timing(progress: StreamingQueryProgress) -> dict[str, object]:
    return {
        "batch_name": batch_name(str(progress.id), progress.batchId),
        "batch_id": progress.batchId,
        "started_at": progress.timestamp.removesuffix("Z"),
        "n_input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "rows_per_second": progress.processedRowsPerSecond,
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
        "source_position": progress.sources[0].endOffset,
    }
