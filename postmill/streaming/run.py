"""Shared streaming job configuration: checkpointing, triggers, state and deduplication."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postmill.folders import Folder
from postmill.intermediate import cached
from postmill.operators.keyed import first_per_key
from postmill.operators.skew import prefilter_by_batch_keys
from postmill.schema import MESSAGE_ID_SCHEMA, schema_of
from postmill.session import session_settings
from postmill.sinks.tables import DayTable

_log = logging.getLogger(__name__)

# Defaults that the session config can override. RocksDB keeps state on executor disks instead of
# the heap, changelog checkpointing uploads only changes, and row tracking is off because it costs
# a read per write. No-data micro-batches are off because no job emits output on time alone.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local file system, the default checkpoint file manager spawns several processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# Small batches are coalesced to avoid writing one small file per partition.
_MIN_ROWS_PER_TASK = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A replayed batch has the same number, name and rows."""

    rows: DataFrame
    n_rows: int
    number: int
    name: str

    def part_of(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter a large table by this batch's keys. Non-matching rows may remain."""
        return prefilter_by_batch_keys(df, self.rows, key, self.n_rows)


def batch_name(query_id: str, batch_id: int) -> str:
    """Build a batch name. The query ID keeps a fresh job from being mistaken for a replay."""
    return f"{query_id}-{batch_id:010d}"


@dataclass(frozen=True)
class StreamRun:
    """Streaming job settings. By default, batches run back to back until the job is stopped.

    Attributes:
        progress: The job's dedicated checkpoint location on shared storage.
        every: Processing-time trigger interval, such as '10 seconds'.
        until_caught_up: Stop after processing all data that was available at startup.
        offsets_repeat: False if the source delivers each offset once, as the Kafka source does.
        forget_after: Retention period for deduplication state, such as '14 days'. See
            ``for_each_new``. This and the next two settings cannot change after the first run.
        copy_splits: Number of salt buckets to spread a row's duplicates over, if
            ``forget_after`` is set.
        state_partitions: Overrides the session's shuffle partition count.
    """

    progress: str
    every: str | None = None
    until_caught_up: bool = False
    offsets_repeat: bool = True
    forget_after: str | None = None
    copy_splits: int = 64
    state_partitions: int | None = None

    def stage(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint location, for one query of a multi-query job."""
        return replace(self, progress=f"{self.progress.rstrip('/')}/{name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's trigger, checkpoint location and state settings."""
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        elif self.every:
            writer = writer.trigger(processingTime=self.every)
        is_local = Folder(spark, self.progress).is_local()
        defaults = _STREAM_DEFAULTS | (_LOCAL_CHECKPOINT_CONF if is_local else {})
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return writer.option("checkpointLocation", self.progress).start()

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` for each non-empty batch, caching its rows for all outputs."""
        return self._start_calling(
            stream, lambda df, batch_id: self._deliver(df, batch_id, write_batch)
        )

    def for_each_new(
        self,
        stream: DataFrame,
        key_cols: Sequence[str],
        timestamp_col: str,
        write_batch: Callable[[Batch], None],
        transform: Transform = lambda df: df,
    ) -> StreamingQuery:
        """Like ``for_each_batch``, but deduplicate rows within and across batches.

        Duplicates share the same ``key_cols`` and ``timestamp_col``. Keys are therefore logged by
        day under the checkpoint location, and each batch reads only the days it covers. This is
        exact for arbitrarily late data and needs no state store. With ``forget_after``, keys go to
        Spark's state store instead, which suits frequent small batches, and expire by processing
        time. Neither mode drops rows for being late. ``transform`` is applied after deduplication.
        """
        if self.forget_after:
            return self.for_each_batch(
                transform(self._drop_recent_copies(stream, key_cols)), write_batch
            )
        log_schema = schema_of(stream.select(*key_cols, timestamp_col)) | {
            "batch_id": "bigint"
        }

        def process_batch(df: DataFrame, batch_id: int) -> None:
            key_log = DayTable(
                Folder(df.sparkSession, self.progress) / "delivered",
                log_schema,
                timestamp_col,
            )
            with cached(
                first_per_key(df, key_cols, [timestamp_col]), compressed=False
            ) as deduped:
                days = key_log.append(
                    deduped.withColumn("batch_id", lit(batch_id)), str(batch_id)
                )
                if batch_id:
                    seen_keys = key_log.read(days).where(col("batch_id") < batch_id)
                    candidates = prefilter_by_batch_keys(
                        seen_keys, deduped, key_cols[-1], deduped.count()
                    )
                    deduped = deduped.join(candidates, list(key_cols), "left_anti")
                self._deliver(transform(deduped), batch_id, write_batch)

        return self._start_calling(stream, process_batch)

    def for_each_new_message(
        self,
        messages: DataFrame,
        write_batch: Callable[[Batch], None],
        transform: Transform = lambda df: df,
    ) -> StreamingQuery:
        """Process each (partition, offset) once. Keys are logged only if offsets can repeat."""
        if not self.offsets_repeat:
            return self.for_each_batch(transform(messages), write_batch)
        return self.for_each_new(
            messages, list(MESSAGE_ID_SCHEMA), "msg_ts", write_batch, transform
        )

    def _start_calling(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        return self.start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch)
        )

    def _drop_recent_copies(
        self, stream: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        stream = stream.withColumn("_read_at", current_timestamp())
        stream = stream.withWatermark("_read_at", self.forget_after)
        if self.copy_splits > 1:
            salted = stream.withColumn(
                "_split", spark_partition_id() % self.copy_splits
            )
            stream = salted.dropDuplicatesWithinWatermark([*key_cols, "_split"])
        return stream.dropDuplicatesWithinWatermark(list(key_cols)).drop(
            "_read_at", "_split"
        )

    def _deliver(
        self, df: DataFrame, batch_id: int, write_batch: Callable[[Batch], None]
    ) -> None:
        spark = df.sparkSession
        name = batch_name(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with cached(df, compressed=False):
            # The count also commits any state, which requires reading every row, even on replay.
            n_rows = df.count()
            _log.info("batch %d of %s has %d rows", batch_id, self.progress, n_rows)
            if n_rows == 0:
                return
            coalesced = df.coalesce(math.ceil(n_rows / _MIN_ROWS_PER_TASK))
            # Stateful queries disable AQE, but jobs run inside the batch can still use it.
            with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                write_batch(Batch(coalesced, n_rows, batch_id, name))
