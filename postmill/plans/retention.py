"""Retention policy for the landing folder. Objects needed for loads or repairs are preserved."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from postmill.intermediate import materialized
from postmill.operators.keyed import first_per_key, newest_first
from postmill.operators.records import is_rejected, is_valid
from postmill.plans.post_store import decode_object_records
from postmill.sinks.tables import DayTable


def get_retention_reasons(objects: DataFrame, retention: timedelta) -> DataFrame:
    """Return (object_key, landed_at, reason) per object. The reason is null for expired objects.

    'recent' objects landed within ``retention`` of the latest one. 'current' objects contain the
    latest valid record for a ``unique_id`` or ``post_index``. 'rejected' objects contain an
    invalid record.
    """
    columns = ["object_key", "landed_at", "unique_id", "post_index", "errors"]
    records = materialized(
        decode_object_records(objects, keep_empty=True).select(columns)
    )
    latest_by_id, latest_by_index = (
        first_per_key(
            records.where(is_valid()), [key], newest_first("landed_at", "object_key")
        )
        for key in ("unique_id", "post_index")
    )
    current = latest_by_id.union(latest_by_index).withColumn("is_current", lit(True))
    cutoff = records.agg(F.max("landed_at") - lit(retention)).scalar()
    reason = (
        when(bool_or("is_recent"), "recent")
        .when(bool_or("is_current"), "current")
        .when(bool_or(is_rejected()), "rejected")
    )
    return (
        records.withColumn("is_recent", col("landed_at") >= cutoff)
        .unionByName(current, allowMissingColumns=True)
        .groupBy("object_key", "landed_at")
        .agg(reason.alias("reason"))
    )


def expire_objects(landing: DayTable, retention: timedelta) -> DataFrame:
    """Delete expired objects from the table and return (object_key, reason) for those retained.

    Only date partitions with expired objects are rewritten. Each switches to its new generation
    atomically, so an interrupted run loses no data. Storage is reclaimed when the old generations
    are removed.
    """
    reasons = materialized(get_retention_reasons(landing.read(), retention))
    retained = reasons.dropna(subset="reason").drop("landed_at")
    expired = reasons.where(isnull("reason"))
    if days := landing.days_of(expired):
        landing.replace_days(
            days, landing.read(days).join(expired, "object_key", "left_anti")
        )
    return retained
