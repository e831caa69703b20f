"""Compact small landed objects into a few large files per day, and verify that none were lost."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    md5,
    octet_length,
    substring,
)

from postmill.folders import Folder
from postmill.functions.clock import calendar_date
from postmill.operators.keyed import DataQualityError
from postmill.schema import conform_to_schema
from postmill.sinks.tables import DayTable, SnapshotTable
from postmill.sources.landing import (
    LANDING_RECORD,
    object_key_prefix,
    landed_message_bytes,
)

MANIFEST_SCHEMA = {
    "dt": "date",
    "folder": "string",
    "n_objects": "bigint",
    "n_bytes": "bigint",
    "first_key": "string",
    "last_key": "string",
    "checksum": "bigint",
}


def build_manifest(objects: DataFrame) -> DataFrame:
    """Compute the count, size, key range and order-independent checksum per day and key prefix."""
    key = col("object_key")
    digest = md5(concat(key.cast("binary"), landed_message_bytes()))
    fingerprint = conv(substring(digest, 1, 8), 16, 10).cast("decimal(10,0)")
    # Wrap instead of failing on overflow, which takes over two billion objects per prefix and day.
    checksum = (F.sum(fingerprint) % expr(str(2**63))).cast("bigint")
    return objects.groupBy(
        calendar_date("landed_at").alias("dt"), object_key_prefix().alias("folder")
    ).agg(
        count("*").alias("n_objects"),
        F.sum(octet_length(landed_message_bytes())).alias("n_bytes"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        checksum.alias("checksum"),
    )


@dataclass(frozen=True)
class Archive:
    """Landed objects stored as Parquet partitioned by day, with a manifest of the contents."""

    folder: Folder

    @property
    def objects(self) -> DayTable:
        """The table of archived objects, each with its key, landing time and unparsed body."""
        return DayTable(self.folder / "objects", LANDING_RECORD, dated_by="landed_at")

    @property
    def manifest(self) -> SnapshotTable:
        """The ``build_manifest`` output for all archived days."""
        return SnapshotTable(self.folder / "manifest", MANIFEST_SCHEMA)

    def add(self, landed_objects: DataFrame) -> None:
        """Archive complete days of objects, skipping objects that are already archived.

        The new manifest is computed from the archived files and published only if, for these
        days, it matches the manifest of ``landed_objects``. The source objects are left in place.
        """
        landed_objects = conform_to_schema(landed_objects, LANDING_RECORD)
        days = self.objects.days_of(landed_objects)
        self.objects.append_missing(landed_objects, ["object_key"], days)
        is_affected_day = col("dt").isin(days)

        def validate_manifest(new_manifest: DataFrame) -> None:
            combined = new_manifest.where(is_affected_day).unionByName(
                build_manifest(landed_objects)
            )
            mismatch = (
                combined.groupBy(*MANIFEST_SCHEMA)
                .count()
                .where(col("count") != 2)
                .first()
            )
            if mismatch is not None:
                raise DataQualityError(f"archive and input differ: {mismatch.asDict()}")

        unchanged_entries = self.manifest.read().where(~is_affected_day)
        self.manifest.publish(
            unchanged_entries.unionByName(build_manifest(self.objects.read(days))),
            validate_manifest,
        )
