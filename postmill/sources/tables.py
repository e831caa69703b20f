"""Readers for the post tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postmill import schema
from postmill.folders import Folder, escape_glob
from postmill.sinks.tables import MAX_BATCH_BYTES
from postmill.sources.connectors import Connector

TABLES = {
    "source_posts": schema.RAW_POST_SCHEMA,
    "post_events": schema.EVENT_SCHEMA,
    "api_requests": schema.REQUEST_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "landed_objects": schema.LANDED_OBJECT_SCHEMA,
    "post_store": schema.STORED_POST_SCHEMA,
    "appended_posts": schema.APPENDED_POST_SCHEMA,
    "consumer_offsets": schema.CONSUMER_BATCH_SCHEMA,
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024**2
# Parsing this much compressed post data takes a few tenths of a second.
_PARSING_TASK_BYTES = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_size(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the table's files in bytes."""
    return Folder(spark, table_path(data_dir, name)).size()


def table_connector(data_dir: str, name: str) -> Connector:
    """Return a connector to the table, for jobs that can also read from a database."""
    return Connector("parquet", {"path": escape_glob(table_path(data_dir, name))})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return table_connector(data_dir, name).read(spark, TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several of ``TABLES`` and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-bound work, such as parsing JSON.

    Only small tables whose input splits would use at most half the cores are repartitioned.
    """
    df = read_table(spark, data_dir, name)
    n_bytes = table_size(spark, data_dir, name)
    n_tasks = min(n_bytes // _PARSING_TASK_BYTES, spark.sparkContext.defaultParallelism)
    n_splits = n_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(n_tasks) if 2 * n_splits <= n_tasks else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the table's files in size-limited micro-batches, without copying them."""
    # The streaming reader only accepts a single file if its path is a glob pattern.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema.to_ddl(TABLES[name]))
    return reader.option(
        "maxBytesPerTrigger", min(batch_bytes, MAX_BATCH_BYTES)
    ).parquet(pattern)
