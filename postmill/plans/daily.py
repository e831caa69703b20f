"""Daily loads. Each run processes objects landed in the 24 hours before 08:00 on its run date.

The loads are scheduler-agnostic. A date can be rerun, and a date range can be backfilled in one
pass, with the same result as running each date in order.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, when

from postmill.folders import Folder
from postmill.functions.clock import HOUR, calendar_date, interval_seconds
from postmill.intermediate import cached
from postmill.operators.keyed import first_per_key, newest_first
from postmill.operators.records import is_first_of_value, is_rejected, is_valid
from postmill.operators.skew import prefilter_by_batch_keys
from postmill.plans.post_store import (
    OBJECT_RECORD_KEY,
    to_landed_posts,
    decode_object_records,
)
from postmill.plans.wide_rows import HBasePosts
from postmill.schema import REJECTED_OBJECT_SCHEMA
from postmill.sinks.keyed_table import KeyedTable, Upsertable
from postmill.sinks.tables import AppendTable, DayTable

_log = logging.getLogger(__name__)

RUN_HOUR = 8

LEDGER_SCHEMA = {
    "run_date": "date",
    "n_objects": "bigint",
    "n_valid": "bigint",
    "n_rejected": "bigint",
    "n_keys": "bigint",
    "n_new_keys": "bigint",
    "table_rows": "bigint",
}

# A run date gets a new entry only if late objects have arrived since it was last run.
_LEDGER_KEY = ["run_date", "n_objects"]


def run_date(landed_at: Column) -> Column:
    """Return the date of the run that processes an object landed at ``landed_at``."""
    return calendar_date(landed_at + interval_seconds((24 - RUN_HOUR) * HOUR))


def last_due_date(now: datetime) -> date:
    """Return the latest run date whose 24-hour window has closed."""
    return (now.astimezone(UTC) - timedelta(hours=RUN_HOUR)).date()


def daily_quarantine_table(folder: Folder) -> DayTable:
    """Return the table of records rejected by the daily runs, partitioned by run date."""
    return DayTable(
        folder, REJECTED_OBJECT_SCHEMA | {"run_date": "date"}, dated_by="run_date"
    )


@dataclass(frozen=True)
class Ledger:
    """An audit log of each run's load metrics.

    New keys can only be identified before the upsert, so metrics are staged first and committed
    afterwards. A retry between the two steps reuses the staged metrics.
    """

    folder: Folder

    def read(self) -> DataFrame:
        """Return the latest entry for each completed run date."""
        return first_per_key(
            self._finished.read(), ["run_date"], newest_first("n_objects")
        )

    def covers(self, objects: DataFrame, start_date: date, end_date: date) -> bool:
        """Return whether completed runs have processed all of this date range's ``objects``."""
        entries = self.read().where(col("run_date").between(start_date, end_date))
        n_processed = entries.agg(F.sum("n_objects")).first()[0]
        return n_processed is not None and n_processed == objects.count()

    def begin(self, records: DataFrame, store: Upsertable) -> None:
        """Stage the metrics for ``records`` before they are upserted."""
        self._begun.append_missing(self.figures(records, store), _LEDGER_KEY)

    def confirm(self, start_date: date, end_date: date) -> None:
        """Commit the staged metrics for the date range once its records have been upserted."""
        entries = self._begun.read().where(
            col("run_date").between(start_date, end_date)
        )
        self._finished.append_missing(entries, _LEDGER_KEY)

    def figures(self, records: DataFrame, store: Upsertable) -> DataFrame:
        """Compute ledger entries for upserting ``records``. Other stored keys are only scanned."""
        counts = records.groupBy("run_date").agg(
            count_if(is_first_of_value()).alias("n_objects"),
            count_if(is_valid()).alias("n_valid"),
            count_if(is_rejected()).alias("n_rejected"),
            count_distinct(when(is_valid(), col("unique_id"))).alias("n_keys"),
        )
        valid_records = records.where(is_valid())
        first_seen = valid_records.groupBy("unique_id").agg(
            F.min("run_date").alias("run_date")
        )
        existing_keys = prefilter_by_batch_keys(
            store.keys(), first_seen, "unique_id", first_seen.count()
        )
        new_key_counts = (
            first_seen.join(existing_keys, "unique_id", "left_anti")
            .groupBy("run_date")
            .count()
        )
        previous_counts = self.read().select(
            "run_date", col("n_new_keys").alias("earlier")
        )
        # An unpartitioned window is safe here because there is only one row per date.
        table_rows = store.count() + F.sum("count").over(Window.orderBy("run_date"))
        return (
            counts.join(new_key_counts, "run_date", "left")
            .join(previous_counts, "run_date", "left")
            .fillna(0, ["count", "earlier"])
            .withColumns(
                {"n_new_keys": expr("count + earlier"), "table_rows": table_rows}
            )
        )

    @property
    def _begun(self) -> AppendTable:
        return AppendTable(self.folder / "begun", LEDGER_SCHEMA)

    @property
    def _finished(self) -> AppendTable:
        return AppendTable(self.folder / "finished", LEDGER_SCHEMA)


def load_keyed_daily(
    landing: DayTable,
    store: Upsertable,
    quarantine: DayTable,
    ledger: Ledger,
    start_date: date,
    end_date: date | None = None,
) -> None:
    """Upsert the objects for one run date, or an inclusive range of run dates, by ``unique_id``."""
    end_date = end_date or start_date
    objects = _read_objects_for_runs(landing, start_date, end_date)
    if _warn_if_empty(objects, start_date, end_date):
        return
    if ledger.covers(objects, start_date, end_date):
        _log.info(
            "the runs of %s to %s have already taken all their objects",
            start_date,
            end_date,
        )
        return
    with cached(_records_with_run_date(objects)) as records:
        _keep_rejects(records, quarantine, start_date, end_date)
        ledger.begin(records, store)
        store.upsert(to_landed_posts(records))
    ledger.confirm(start_date, end_date)


def load_wide_rows_daily(
    landing: DayTable,
    table: KeyedTable | HBasePosts,
    quarantine: DayTable,
    start_date: date,
    end_date: date | None = None,
) -> None:
    """Upsert the objects for the run dates by index. The first run creates the table."""
    end_date = end_date or start_date
    objects = _read_objects_for_runs(landing, start_date, end_date)
    if _warn_if_empty(objects, start_date, end_date):
        return
    with cached(_records_with_run_date(objects)) as records:
        _keep_rejects(records, quarantine, start_date, end_date)
        table.upsert(to_landed_posts(records))


def _read_objects_for_runs(
    landing: DayTable, start_date: date, end_date: date
) -> DataFrame:
    """Read the objects for the run dates, scanning only the day partitions they overlap."""
    if end_date < start_date:
        raise ValueError(
            f"the last run date, {end_date}, lies before the first, {start_date}"
        )
    days = landing.days_between(start_date - timedelta(days=1), end_date)
    return landing.read(days).where(
        run_date(col("landed_at")).between(start_date, end_date)
    )


def _warn_if_empty(objects: DataFrame, start_date: date, end_date: date) -> bool:
    """Warn and return True if empty: not an error, but usually a sign the landing job is down."""
    is_empty = objects.isEmpty()
    if is_empty:
        _log.warning(
            "no objects have landed for the runs of %s to %s", start_date, end_date
        )
    return is_empty


def _records_with_run_date(objects: DataFrame) -> DataFrame:
    records = decode_object_records(objects, keep_empty=True)
    return records.withColumn("run_date", run_date(col("landed_at")))


def _keep_rejects(
    records: DataFrame, quarantine: DayTable, start_date: date, end_date: date
) -> None:
    existing_dates = quarantine.days_between(start_date, end_date)
    quarantine.append_missing(
        records.where(is_rejected()), OBJECT_RECORD_KEY, existing_dates
    )
