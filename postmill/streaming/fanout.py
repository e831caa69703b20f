"""Fan out a single read of the topic to the landing folder, clean table and quarantine."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import calendar_date
from postmill.intermediate import cached
from postmill.operators.keyed import DataQualityError
from postmill.operators.records import (
    NULL_VALUE,
    decode_messages,
    is_first_of_value,
    is_rejected,
    is_valid,
)
from postmill.schema import REJECTED_MESSAGE_SCHEMA
from postmill.sinks.tables import AppendTable, DayTable
from postmill.sources.landing import landing_table, to_landing_records
from postmill.streaming.append import STREAMED_POST, clean_valid_records
from postmill.streaming.run import Batch, StreamRun

_COUNT_COLUMNS = ("n_messages", "n_landed", "n_clean", "n_quarantined")
BATCH_COUNTS = (
    {"batch_id": "bigint", "msg_partition": "bigint", "dt": "date"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    | {"last_offset": "bigint"}
)


@dataclass(frozen=True)
class Fanout:
    """Write one stream to three sinks and record per-batch row counts in a metrics table."""

    landing: DayTable
    table: AppendTable
    quarantine: AppendTable
    metrics: AppendTable

    @classmethod
    def below(cls, folder: Folder) -> "Fanout":
        """Create a fanout with all four tables in subfolders of ``folder``."""
        return cls(
            landing_table(folder / "landing"),
            AppendTable(folder / "posts", STREAMED_POST),
            AppendTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA),
            AppendTable(folder / "metrics", BATCH_COUNTS),
        )

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the query. Each sink skips batches it already has, so replays are idempotent."""
        return run.for_each_new_message(messages, self._write)

    def totals(self) -> DataFrame:
        """Aggregate the counts of all batches by topic partition and date."""
        sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        last_offset = F.max("last_offset").alias("last_offset")
        return (
            self.metrics.read().groupBy("msg_partition", "dt").agg(*sums, last_offset)
        )

    def check(self) -> None:
        """Reconcile the metrics with sink row counts, raising ``DataQualityError`` on mismatch."""
        sinks = {
            "n_landed": (self.landing, "landed_at"),
            "n_clean": (self.table, "ts"),
            "n_quarantined": (self.quarantine, "msg_ts"),
        }
        expected = self.metrics.read().unpivot(
            ["msg_partition", "dt"], list(sinks), "output", "n"
        )
        actual = (
            table.read().select(
                "msg_partition", calendar_date(ts_col), lit(metric), lit(-1)
            )
            for metric, (table, ts_col) in sinks.items()
        )
        mismatch = (
            reduce(DataFrame.union, actual, expected)
            .groupBy("msg_partition", "dt", "output")
            .agg(F.sum("n").alias("missing"))
            .where(col("missing") != 0)
            .first()
        )
        if mismatch is not None:
            raise DataQualityError(f"counts and outputs differ: {mismatch.asDict()}")

    def _write(self, batch: Batch) -> None:
        self.landing.append(to_landing_records(batch.rows), batch.name)
        with cached(
            decode_messages(batch.rows, "msg_value", keep_empty=True)
        ) as records:
            self.table.append(clean_valid_records(records), batch.name)
            self.quarantine.append(records.where(is_rejected()), batch.name)
            counts = _aggregate_counts(records).withColumn(
                "batch_id", lit(batch.number)
            )
            self.metrics.append(counts, batch.name)


def _aggregate_counts(records: DataFrame) -> DataFrame:
    n_messages = count_if(is_first_of_value())
    return records.groupBy("msg_partition", calendar_date("msg_ts").alias("dt")).agg(
        n_messages.alias("n_messages"),
        (n_messages - count_if(col("errors") == NULL_VALUE)).alias("n_landed"),
        count_if(is_valid()).alias("n_clean"),
        count_if(is_rejected()).alias("n_quarantined"),
        F.max("msg_offset").alias("last_offset"),
    )
