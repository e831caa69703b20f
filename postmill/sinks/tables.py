"""File-based tables whose writes can be retried after any failure.

Each write is staged as a folder of ordinary Spark files and committed by a rename. A write with a
batch ID is applied at most once, which turns the at-least-once calls of ``foreachBatch`` into
exactly-once output. Committed files are never modified or deleted. A table supports one writer at
a time and any number of readers.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays

from postmill.folders import Folder
from postmill.functions.clock import calendar_date, is_on_days
from postmill.schema import Schema, conform_to_schema, to_ddl, schema_of

_log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 64 * 1024**3


class Appendable(Protocol):
    """An append-only table backed by files or a database."""

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append the rows. Idempotent for the same batch ID and rows."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the options that its writers and readers must share."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a configured writer. The caller supplies the output path."""
        return df.write.format(self.name).options(**self.options)

    def read(
        self, folders: Sequence[Folder], schema: Schema, **options: str
    ) -> DataFrame:
        """Read the files in one or more folders. ``options`` apply to this read only."""
        reader = folders[0].spark.read.format(self.name).schema(to_ddl(schema))
        return reader.options(**self.options, **options).load(
            [f.pattern for f in folders]
        )

    def read_stream(
        self, folder: Folder, schema: Schema, max_batch_bytes: int
    ) -> DataFrame:
        """Stream the folder recursively, reading each file once as it arrives."""
        folder.create()
        return (
            folder.spark.readStream.format(self.name)
            .schema(to_ddl(schema))
            .options(
                **self.options,
                recursiveFileLookup=True,
                maxBytesPerTrigger=max_batch_bytes,
            )
            # By default, Spark skips files that arrive more than a week after they were written.
            .option("maxFileAge", "36500d")
            .load(folder.pattern)
        )


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "mode": "FAILFAST"}
)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def _batch_folder_name(batch_id: str | None) -> str:
    return f"batch={batch_id or uuid.uuid4().hex}"


def _partition_value(folder_name: str) -> str:
    return folder_name.partition("=")[2]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored as ``<folder>/batch=<id>/``."""

    folder: Folder
    schema: Schema
    format: FileFormat = PARQUET

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append the rows atomically, skipping the write if the batch is already committed."""
        target = self.folder / _batch_folder_name(batch_id)
        if target.exists():
            _log.info("skipped %s, which is already stored", target.path)
            return
        with self.folder.staging() as staging_dir:
            self.format.writer(conform_to_schema(df, self.schema)).save(
                staging_dir.path
            )
            staging_dir.rename_to(target)
        _log.info("wrote %s", target.path)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(df.join(self.read(), list(key_cols), "left_anti"))

    def folder_of(self, batch_id: str) -> Folder:
        """Return the folder containing the batch's files."""
        return self.folder / _batch_folder_name(batch_id)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch is committed. Partial batches are never visible."""
        return self.folder_of(batch_id).exists()

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        return [_partition_value(name) for name in self.folder.names("batch=")]

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        folder = self.folder_of(batch_id) if batch_id else self.folder
        if not folder.exists():
            return empty_dataframe(folder.spark, self.schema)
        return self.format.read([folder], self.schema, recursiveFileLookup="true")

    def read_stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream rows as they are appended, starting from the first batch."""
        return self.format.read_stream(self.folder, self.schema, max_batch_bytes)


@dataclass(frozen=True)
class DayTable:
    """A date-partitioned table stored as ``<folder>/dt=<day>/generation=<n>/batch=<id>/``.

    ``dt`` is the date of the ``dated_by`` column. Only the latest generation of a partition is
    read; overwriting the partition starts a new generation.
    """

    folder: Folder
    schema: Schema
    dated_by: str
    format: FileFormat = PARQUET

    def append(self, df: DataFrame, batch_id: str | None = None) -> list[date]:
        """Append rows and return their dates, skipping partitions that already have the batch."""
        batch_dir = _batch_folder_name(batch_id)
        with self.folder.staging() as staging_dir:
            self._write_by_day(df, staging_dir)
            day_dirs = staging_dir.names("dt=")
            generations = self._generations(day_dirs)
            for day_dir in day_dirs:
                target = (self.folder / day_dir).generation(
                    generations.get(day_dir, 0)
                ) / batch_dir
                if not target.exists():
                    (staging_dir / day_dir).rename_to(target)
        _log.info(
            "wrote %s to %d days of %s", batch_dir, len(day_dirs), self.folder.path
        )
        return [date.fromisoformat(_partition_value(day_dir)) for day_dir in day_dirs]

    def append_missing(
        self, df: DataFrame, key_cols: Sequence[str], days: Iterable[date]
    ) -> None:
        """Append only rows with new keys, checking just the partitions for ``days``."""
        self.append(
            df.join(self.read(days).select(*key_cols), list(key_cols), "left_anti")
        )

    def replace_days(self, days: Sequence[date], df: DataFrame) -> None:
        """Overwrite the partitions for ``days`` with the matching rows. Atomic per partition."""
        with self.folder.staging() as staging_dir:
            self._write_by_day(
                df.where(is_on_days(self.dated_by, days)), staging_dir / "rows"
            )
            for day_dir in (f"dt={day}" for day in days):
                data_dir, generation_dir = (
                    staging_dir / "rows" / day_dir,
                    staging_dir / day_dir,
                )
                generation_dir.create()
                if data_dir.exists():
                    data_dir.rename_to(generation_dir / _batch_folder_name(None))
                generation_dir.rename_to((self.folder / day_dir).next_generation())
        _log.info("replaced %d days of %s", len(days), self.folder.path)

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of ``df``."""
        return [
            day
            for (day,) in df.select(calendar_date(self.dated_by)).distinct().collect()
        ]

    def days_between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """Return the existing partition dates from ``start_date`` to ``end_date``, inclusive."""
        days = (
            date.fromisoformat(_partition_value(name))
            for name in self.folder.names("dt=")
        )
        return [day for day in days if start_date <= day <= end_date]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table, including ``dt``. If given, ``days`` prunes partitions before listing."""
        schema = {**self.schema, "dt": "date"}
        day_dirs = ["dt=*"] if days is None else [f"dt={day}" for day in {*days}]
        folders = (
            [self.folder] if days is None else [self.folder / name for name in day_dirs]
        )
        folders = [folder for folder in folders if folder.exists()]
        if not folders:
            return empty_dataframe(self.folder.spark, schema)
        partition_schema = {"generation": "int", "batch": "string"}
        df = self.format.read(
            folders, schema | partition_schema, basePath=self.folder.path
        )
        return df.where(self._is_current(day_dirs)).select(*schema)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates in ``df``, plus one day before and after each."""
        if not self.folder.exists():
            return empty_dataframe(self.folder.spark, self.schema)
        days = (
            day + timedelta(days=offset)
            for day in self.days_of(df)
            for offset in (-1, 0, 1)
        )
        return self.read(days).drop("dt")

    def read_stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream all rows ever written. Use only if partitions are never overwritten."""
        return self.format.read_stream(self.folder, self.schema, max_batch_bytes)

    def _write_by_day(self, df: DataFrame, folder: Folder) -> None:
        """Write by date, rebalancing so small partitions get one file and large ones are split."""
        dated_df = conform_to_schema(df, self.schema).withColumn(
            "dt", calendar_date(self.dated_by)
        )
        self.format.writer(dated_df.hint("rebalance", "dt")).partitionBy("dt").save(
            folder.path
        )

    def _generations(self, day_dirs: Sequence[str]) -> dict[str, int]:
        """Return the current generation of each given partition that has been overwritten."""
        if not day_dirs:
            return {}
        overwritten = self.folder.matches(
            "{" + ",".join(day_dirs) + "}/generation=*[1-9]*"
        )
        return dict(
            sorted(
                (day, int(_partition_value(gen_dir))) for day, gen_dir in overwritten
            )
        )

    def _is_current(self, day_dirs: Sequence[str]) -> Column:
        generations = self._generations(day_dirs)
        if not generations:
            return col("generation") == 0
        days = lit([_partition_value(day_dir) for day_dir in generations])
        gen_by_day = map_from_arrays(days, lit(list(generations.values())))
        return col("generation") == coalesce(
            gen_by_day[col("dt").cast("string")], lit(0)
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table of full snapshots stored as ``<folder>/generation=<n>/``. The highest is current."""

    folder: Folder
    schema: Schema

    def generation(self) -> int:
        """Return the current snapshot generation, or 0 if none has been published."""
        return self.folder.last_generation()

    def version(self) -> str:
        """Return a version identifier that changes with every write."""
        return str(self.generation())

    def publish(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Stage a snapshot and commit it unless ``validate`` raises. Older snapshots are kept."""
        target = self.folder.next_generation()
        with self.folder.staging() as staging_dir:
            snapshot_dir = staging_dir / "snapshot"
            PARQUET.writer(conform_to_schema(df, self.schema)).save(snapshot_dir.path)
            if validate:
                validate(PARQUET.read([snapshot_dir], self.schema))
            snapshot_dir.rename_to(target)
        _log.info("published %s", target.path)

    def read(self, generation: int | None = None) -> DataFrame:
        """Read the given snapshot generation, defaulting to the current one."""
        generation = self.generation() if generation is None else generation
        if generation == 0:
            return empty_dataframe(self.folder.spark, self.schema)
        return PARQUET.read([self.folder.generation(generation)], self.schema)


def publish_result(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as the folder's next snapshot and read it back."""
    table = SnapshotTable(folder, schema_of(df))
    table.publish(df)
    return table.read()
