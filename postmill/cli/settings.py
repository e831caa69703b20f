"""Resolve command-line arguments into the topics and tables that jobs read and write."""

import argparse
import os
import tomllib
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from postmill.folders import Folder
from postmill.plans.daily import last_due_date
from postmill.plans.ingest import read_source_posts
from postmill.plans.post_store import cassandra_post_store, post_store
from postmill.plans.wide_rows import HBasePosts, daily_wide_row_table, wide_row_table
from postmill.schema import Schema
from postmill.sinks.existing_files import ExistingParquetTable
from postmill.sinks.jdbc import JdbcTable, KeylessJdbcTable
from postmill.sinks.keyed_table import KeyedTable, Upsertable
from postmill.sinks.stores import CASSANDRA_FORMAT, HBASE_FORMAT
from postmill.sinks.tables import (
    MAX_BATCH_BYTES,
    PARQUET,
    Appendable,
    AppendTable,
    DayTable,
)
from postmill.sources.connectors import Connector
from postmill.sources.landing import landing_table
from postmill.sources.topic import FolderTopic, KafkaTopic, Topic
from postmill.streaming.run import StreamRun

CONNECTION_PREFIX = "@"


def read_connection(config_path: str, name: str) -> Connector:
    """Read a named connection from a TOML file: a Spark ``format`` and its options.

    ``${NAME}`` in a value is expanded from the environment, so secrets can stay out of the file.
    """
    connections = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    if name not in connections:
        raise ValueError(f"{config_path} has no connection named {name}")
    options = {
        key: Template(str(value)).substitute(os.environ)
        for key, value in connections[name].items()
    }
    return Connector(options.pop("format"), options)


@dataclass(frozen=True)
class Settings:
    """The session and arguments of one invocation. Methods take the name of the option to read."""

    spark: SparkSession
    args: argparse.Namespace

    def require(self, name: str) -> None:
        """Raise unless the option names a connection or an existing folder."""
        if not self._is_connection(name) and not self.folder(name).exists():
            raise FileNotFoundError(
                f"--{name}: there is no folder {self.folder(name).path}"
            )

    def folder(self, name: str) -> Folder:
        """Return the folder specified by the option."""
        if self._is_connection(name):
            raise ValueError(f"--{name} takes a folder, not a connection")
        return Folder(self.spark, getattr(self.args, name))

    def connector(self, name: str) -> Connector:
        """Return a connector for the data source specified by the option."""
        return self.connector_at(getattr(self.args, name))

    def connector_at(self, location: str) -> Connector:
        """Return a connector for a named connection or for Parquet files at a path."""
        if not location.startswith(CONNECTION_PREFIX):
            return Connector("parquet", {"path": location})
        if not self.args.connections:
            raise ValueError(f"{location} needs --connections")
        return read_connection(
            self.args.connections, location.removeprefix(CONNECTION_PREFIX)
        )

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read all rows from the option's data source."""
        return self.connector(name).read(self.spark, schema)

    def stream(self, name: str, schema: Schema) -> DataFrame:
        """Read the Parquet files in the option's folder as a stream."""
        return PARQUET.read_stream(self.folder(name), schema, MAX_BATCH_BYTES)

    def source_posts(self) -> DataFrame:
        """Read the posts from the ``--source`` table."""
        source = self.connector("source")
        return read_source_posts(
            self.spark, source, self.args.index_column, self.args.readers
        )

    def run_dates(self) -> tuple[date, date]:
        """Return a daily job's first and last run dates, defaulting to the latest due date."""
        if self.args.through and not self.args.date:
            raise ValueError("--through needs --date")
        start_date = self.args.date or last_due_date(datetime.now(UTC))
        return start_date, self.args.through or start_date

    def topic(self) -> Topic:
        """Return a Kafka topic if ``--topic`` names a connection, else a file-backed topic."""
        if not self._is_connection("topic"):
            return FolderTopic(self.folder("topic"))
        options = self._options_of("topic", "kafka")
        return KafkaTopic(self.spark, options.pop("topic"), options)

    def landing(self) -> DayTable:
        """Return the table specified by ``--landing``."""
        return landing_table(self.folder("landing"))

    def file_table(self, name: str, schema: Schema) -> AppendTable:
        """Return an append table in the option's folder."""
        return AppendTable(self.folder(name), schema)

    def append_target(self, schema: Schema, key_cols: list[str]) -> Appendable:
        """Return the append sink specified by ``--table``.

        A JDBC table is validated first and uses ``key_cols`` to detect replayed rows.
        """
        if not self._is_connection("table"):
            return self.file_table("table", schema)
        table = self._database_table(JdbcTable, schema, key_cols)
        table.check()
        return table

    def existing_target(
        self, schema: Schema, key_cols: list[str]
    ) -> ExistingParquetTable | KeylessJdbcTable:
        """Return the user-managed table specified by ``--table``. It does not store ``key_cols``."""
        if not self._is_connection("table"):
            return ExistingParquetTable(self.folder("table"), schema)
        return self._database_table(KeylessJdbcTable, schema, key_cols)

    def upsert_target(self) -> Upsertable:
        """Return the ``--store`` keyed table: Cassandra for a connection, else file-backed."""
        if not self._is_connection("store"):
            return post_store(self.folder("store"))
        options = self._options_of("store", CASSANDRA_FORMAT)
        return cassandra_post_store(self.spark, Connector(CASSANDRA_FORMAT, options))

    def wide_row_target(self) -> KeyedTable | HBasePosts:
        """Return the ``--table`` wide-row table: HBase for a connection, else file-backed."""
        if not self._is_connection("table"):
            return daily_wide_row_table(self.folder("table"))
        options = self._options_of("table", HBASE_FORMAT)
        return HBasePosts(wide_row_table(self.spark, Connector(HBASE_FORMAT, options)))

    def run(self) -> StreamRun:
        """Build the run configuration for a streaming job."""
        reads_kafka = "topic" in self.args and self._is_connection("topic")
        return StreamRun(
            progress=self.args.progress,
            every=self.args.every,
            until_caught_up=self.args.until_caught_up,
            forget_after=self.args.forget_after,
            copy_splits=self.args.copy_splits,
            state_partitions=self.args.state_partitions,
            offsets_repeat=not reads_kafka,
        )

    def _database_table(
        self, table_cls: type[JdbcTable], schema: Schema, key_cols: list[str]
    ) -> JdbcTable:
        options = self._options_of("table", "jdbc")
        url = options.pop("url")
        table_name = options.pop("dbtable")
        return table_cls(self.spark, url, table_name, schema, key_cols, options)

    def _is_connection(self, name: str) -> bool:
        return getattr(self.args, name).startswith(CONNECTION_PREFIX)

    def _options_of(self, name: str, expected_format: str) -> dict[str, str]:
        connector = self.connector(name)
        if connector.format != expected_format:
            raise ValueError(
                f"--{name} takes a folder or a connection of format {expected_format}"
            )
        return dict(connector.options)
