"""Idempotent JDBC sinks that write each row exactly once, even when a batch is replayed.

Executors load a staging table in parallel. A single transaction then copies it into the target,
so each batch becomes visible atomically and task retries leave no duplicates.
"""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postmill.schema import Schema, check_columns, conform_to_schema, schema_of
from postmill.sinks.tables import empty_dataframe
from postmill.sources.jdbc import get_identifier_quoter

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table that skips rows whose key already exists.

    ``key`` lists the columns that identify a delivery, such as partition and offset.

    ``options`` are Spark's JDBC options, including credentials. The ``numPartitions`` option
    limits the number of connections that a write opens.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: Schema
    key: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def check(self) -> None:
        """Create the table with an index on its key if it is missing, then validate its columns."""
        if self._columns_of(self.name) is None:
            self._write(
                empty_dataframe(self.spark, self.schema), self.name, "errorifexists"
            )
            index_name = f"{self.name.rpartition('.')[2]}_key"
            self._execute(
                f"CREATE INDEX {index_name} ON {self.name} ({self._listed(self.key)})"
            )
        self._check_columns()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert the rows that are not already in the table, matching columns by name."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        statements = self.copy_statements(staging_table, batch or uuid.uuid4().hex)
        df = conform_to_schema(df, schema_of(df.select(*self.key)) | dict(self.schema))
        self._write(df.limit(0), staging_table, "errorifexists")
        try:
            self._write(df, staging_table, "append")
            n_inserted = self._execute(*statements)
        finally:
            self._execute(f"DROP TABLE {staging_table}")
        _log.info("added %d rows to %s", n_inserted, self.name)

    def copy_statements(self, staging_table: str, batch: str) -> list[str]:
        """Build the SQL that inserts staged rows with new keys into the target.

        The key makes replays idempotent, so ``batch`` is unused.
        """
        quote = get_identifier_quoter(self.spark, self.url)
        key_conditions = (
            f"t.{quote(self._spelling[name])} = s.{quote(name)}" for name in self.key
        )
        return [
            f"{self._insert()} SELECT DISTINCT {self._listed(self.schema)} FROM {staging_table} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} t WHERE {' AND '.join(key_conditions)})"
        ]

    def read(self) -> DataFrame:
        """Read the table over a single connection, unless ``options`` sets a partition column."""
        return conform_to_schema(self._read(self.name), self.schema)

    @cached_property
    def _spelling(self) -> dict[str, str]:
        """Check the table, then map lowercase column names to their casing in the database."""
        self.check()
        return {name.lower(): name for name in self._columns_of(self.name)}

    def _insert(self) -> str:
        return f"INSERT INTO {self.name} ({self._listed(map(self._spelling.get, self.schema))})"

    def _listed(self, columns: Iterable[str]) -> str:
        return ", ".join(map(get_identifier_quoter(self.spark, self.url), columns))

    def _check_columns(self) -> None:
        actual_schema = {
            name.lower(): dtype
            for name, dtype in (self._columns_of(self.name) or {}).items()
        }
        check_columns(self.name, actual_schema, self.schema)

    def _columns_of(self, table: str) -> Schema | None:
        """Return the table's schema, or None if the table does not exist."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        write_options = jdbc.JdbcOptionsInWrite(self.url, table, scala_options)
        with closing(self._connect()) as connection:
            exists = jdbc.JdbcUtils.tableExists(connection, write_options)
        return schema_of(self._read(table)) if exists else None

    def _read(self, table: str) -> DataFrame:
        options = {"preferTimestampNTZ": "true", **self.options}
        return self.spark.read.jdbc(self.url, table, properties=options)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, dict(self.options))

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _execute(self, *statements: str) -> int:
        """Run the statements in one transaction and return the first one's affected row count."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                update_counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
                connection.commit()
            finally:
                connection.rollback()
        return update_counts[0]


@dataclass(frozen=True)
class KeylessJdbcTable(JdbcTable):
    """An existing JDBC table that is written to without adding key columns.

    ``key`` is written only to the staging table, where it distinguishes legitimately identical rows
    from task retry duplicates. Committed batches are recorded in a ``<name>_batches`` table.
    """

    def check(self) -> None:
        """Validate that the table exists with the required columns; create the batch log if missing."""
        self._check_columns()
        if self._columns_of(f"{self.name}_batches") is None:
            self._execute(
                f"CREATE TABLE {self.name}_batches (batch VARCHAR(200) PRIMARY KEY)"
            )

    def copy_statements(self, staging_table: str, batch: str) -> list[str]:
        """Build the SQL that inserts the staged rows and records the batch.

        Both statements are no-ops if the batch is already recorded.
        """
        batch_literal = "'" + batch.replace("'", "''") + "'"
        batch_log_table = f"{self.name}_batches"
        new_batch_filter = f"WHERE NOT EXISTS (SELECT 1 FROM {batch_log_table} WHERE batch = {batch_literal})"
        dedup_subquery = f"(SELECT DISTINCT {self._listed([*self.key, *self.schema])} FROM {staging_table}) s"
        return [
            f"{self._insert()} SELECT {self._listed(self.schema)} FROM {dedup_subquery} {new_batch_filter}",
            f"INSERT INTO {batch_log_table} (batch) SELECT DISTINCT {batch_literal} FROM {staging_table} {new_batch_filter}",
        ]
