"""A sink that appends to an existing plain Parquet folder without changing its layout."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from postmill.folders import Folder
from postmill.schema import Schema, check_columns, conform_to_schema, schema_of
from postmill.sinks.tables import AppendTable


@dataclass(frozen=True)
class ExistingParquetTable:
    """A flat, unpartitioned folder of Parquet files with at least the columns in ``schema``.

    Each batch is fully staged under ``_batches``, which readers ignore. Its files are then moved
    into the table, and its empty folder remains as a commit marker. A replay only finishes the
    move. The move is not atomic, so readers may see a partial batch until it completes.
    """

    folder: Folder
    schema: Schema

    def check(self) -> None:
        """Validate that the table exists and has the required columns."""
        check_columns(self.folder.path, self._stored_schema, self.schema)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append the rows once per batch, in the table's column order."""
        batch = batch or uuid.uuid4().hex
        staging_table = AppendTable(self.folder / "_batches", self._stored_schema)
        staging_table.append(conform_to_schema(df, self.schema), batch)
        batch_folder = staging_table.folder_of(batch)
        for file_name in batch_folder.names("part-"):
            (batch_folder / file_name).rename_to(self.folder / file_name)

    def read(self) -> DataFrame:
        """Read the folder as a plain Parquet table."""
        return self.folder.spark.read.parquet(self.folder.pattern)

    @cached_property
    def _stored_schema(self) -> Schema:
        return schema_of(self.read())
