"""Configuration for any Spark data source. Hosts and credentials always come from the caller."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from postmill.schema import Schema, conform_to_schema, to_ddl

_FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}


@dataclass(frozen=True)
class Connector:
    """A Spark data source format and its options, including ``path`` for file sources."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def with_options(self, defaults: Mapping[str, str]) -> "Connector":
        """Return a copy with default options added. Existing options take precedence."""
        return Connector(self.format, {**defaults, **self.options})

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read file sources with ``schema``, or load other sources and conform them to it."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format in _FILE_FORMATS:
            return reader.schema(to_ddl(schema)).load()
        return conform_to_schema(reader.load(), schema)

    def read_as_stored(self, spark: SparkSession) -> DataFrame:
        """Read all columns using the source's native schema."""
        return spark.read.format(self.format).options(**self.options).load()

    def write(self, df: DataFrame, mode: str) -> None:
        """Write with one of Spark's save modes, such as 'append' or 'errorifexists'."""
        df.write.format(self.format).options(**self.options).mode(mode).save()
