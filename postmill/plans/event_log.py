"""Cleaned event log, partitioned by event date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postmill.folders import Folder
from postmill.functions.clock import calendar_date
from postmill.operators.clean import clean, is_complete, missing_fields
from postmill.operators.deliveries import deduplicate_events
from postmill.schema import CLEAN_POST_SCHEMA, EVENT_SCHEMA
from postmill.sinks.tables import DayTable

CLEAN_EVENT_SCHEMA = {"event_id": "bigint", "ts": "timestamp_ntz"} | CLEAN_POST_SCHEMA


@dataclass(frozen=True)
class EventLog:
    """Deduplicated log of complete events. Events with a null field are quarantined."""

    folder: Folder

    @property
    def table(self) -> DayTable:
        """Date-partitioned table of cleaned events."""
        return DayTable(self.folder / "events", CLEAN_EVENT_SCHEMA, dated_by="ts")

    @property
    def quarantine(self) -> DayTable:
        """Table of raw incomplete events, with their missing fields listed in ``errors``."""
        return DayTable(
            self.folder / "quarantine",
            EVENT_SCHEMA | {"errors": "string"},
            dated_by="ts",
        )

    def load(self, events: DataFrame) -> None:
        """Append events not yet in the log. Late events add new files to their date partition."""
        days = self.table.days_of(events)
        self._keep_rejects(events, days)
        self.table.append_missing(_clean_complete_events(events), ["event_id"], days)

    def reload_day(self, events: DataFrame, day: date) -> None:
        """Overwrite only the partition for ``day`` from ``events``, e.g. after a rule change."""
        day_events = events.where(calendar_date("ts") == lit(day))
        self._keep_rejects(day_events, [day])
        self.table.replace_days([day], _clean_complete_events(day_events))

    def _keep_rejects(self, events: DataFrame, days: list[date]) -> None:
        rejected = deduplicate_events(events.where(~is_complete()))
        rejected_with_errors = rejected.withColumn("errors", missing_fields())
        self.quarantine.append_missing(rejected_with_errors, ["event_id"], days)


def _clean_complete_events(events: DataFrame) -> DataFrame:
    return clean(deduplicate_events(events.where(is_complete())))
