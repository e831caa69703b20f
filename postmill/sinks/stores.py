"""Keyed and wide-row stores accessed through Spark connectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from postmill.functions.clock import ntz_to_instant
from postmill.operators.keyed import first_per_key
from postmill.schema import Schema, conform_to_schema, omit_fields
from postmill.sources.connectors import Connector

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
HBASE_FORMAT = "org.apache.hadoop.hbase.spark"

# The wide-row table uses a single column family.
COLUMN_FAMILY = "Incoming_Data"

# Mappings from Spark SQL types to each store's types, where the names differ.
_CASSANDRA_TYPES = {"string": "text", "timestamp_ntz": "timestamp"}
_HBASE_TYPES = {"string": "STRING", "bigint": "long"}

_WRITE_TIME = "write_time"


def cassandra_ddl(table_name: str, schema: Schema, key_cols: Sequence[str]) -> str:
    """Build the CQL ``CREATE TABLE`` statement for a schema and primary key."""
    columns = (
        f"{name} {_CASSANDRA_TYPES.get(dtype, dtype)}" for name, dtype in schema.items()
    )
    return f"CREATE TABLE {table_name} ({', '.join(columns)}, PRIMARY KEY ({', '.join(key_cols)}))"


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table with native upserts: writing to an existing key replaces the row.

    ``ts`` is used as the cell write timestamp, so a late batch cannot overwrite a newer row.
    Ties on ``ts`` across batches are left to Cassandra's own conflict resolution.
    """

    spark: SparkSession
    connector: Connector
    schema: Schema
    key: Sequence[str]
    precedence: Sequence[Column]
    version_schema: Schema

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert only the latest version of each key, so a hot key is written once per batch."""
        versioned_df = conform_to_schema(df, {**self.schema, **self.version_schema})
        latest_df = (
            first_per_key(versioned_df, self.key, self.precedence)
            .withColumn("ts", ntz_to_instant(col("ts")))
            .select(*self.schema, unix_micros("ts").alias(_WRITE_TIME))
        )
        self.connector.with_options({"writetime": _WRITE_TIME}).write(
            latest_df, "append"
        )

    def load(self, df: DataFrame) -> None:
        """Bulk load the rows with a regular upsert."""
        self.upsert(df)

    def keys(self) -> DataFrame:
        return self.connector.read_as_stored(self.spark).select(*self.key)

    def count(self) -> int:
        return self.keys().count()


def column_mapping(schema: Schema, key: str, family: str = COLUMN_FAMILY) -> str:
    """Build the HBase column mapping string: the row key, then one qualifier per column."""
    targets = {key: ":key"} | {
        name: f"{family}:{name}" for name in omit_fields(schema, key)
    }
    return ",".join(
        f"{name} {_HBASE_TYPES.get(schema[name], schema[name])} {target}"
        for name, target in targets.items()
    )


@dataclass(frozen=True)
class WideRowTable:
    """A table with a row key and one column family, backed by HBase or any file format."""

    spark: SparkSession
    connector: Connector
    schema: Schema
    key: str
    family: str = COLUMN_FAMILY

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The connector raises an error if it already exists."""
        self._mapped().write(conform_to_schema(df, self.schema), "errorifexists")

    def put(self, df: DataFrame, version_millis: int) -> None:
        """Write rows to an HBase table, which keeps the highest version of each cell."""
        options = {"hbase.spark.query.timestamp": str(version_millis)}
        self._mapped().with_options(options).write(
            conform_to_schema(df, self.schema), "append"
        )

    def read(self) -> DataFrame:
        return self._mapped().read(self.spark, self.schema)

    def cells(self) -> DataFrame:
        """Unpivot to one row per cell, with values cast to string. Null values are omitted."""
        qualifiers = list(omit_fields(self.schema, self.key))
        return (
            self.read()
            .select(
                col(self.key).alias("row_key"),
                lit(self.family).alias("family"),
                *(col(name).cast("string") for name in qualifiers),
            )
            .unpivot(["row_key", "family"], qualifiers, "qualifier", "cell_value")
            .where(col("cell_value").isNotNull())
        )

    def _mapped(self) -> Connector:
        return self.connector.with_options(
            {
                "hbase.columns.mapping": column_mapping(
                    self.schema, self.key, self.family
                ),
                "hbase.spark.pushdown.columnfilter": "true",
                "hbase.spark.use.hbasecontext": "false",
            }
        )
