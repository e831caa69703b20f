"""Register the keyed table as a named table in the session catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postmill.folders import Folder
from postmill.operators.clean import clean, is_complete, missing_fields
from postmill.operators.keyed import (
    DataQualityError,
    check_primary_key,
    first_per_key,
    newest_first,
)
from postmill.schema import (
    KEYED_POST_SCHEMA,
    RAW_POST_SCHEMA,
    Schema,
    conform_to_schema,
    to_ddl,
)
from postmill.sinks.tables import SnapshotTable

REJECTED_SOURCE_ROW_SCHEMA = RAW_POST_SCHEMA | {"errors": "string"}


def drop_table(
    spark: SparkSession, table_name: str, replace_managed: bool = False
) -> None:
    """Drop a table from the catalog if it exists.

    An external table's files are kept. Dropping a managed table also deletes its files, so it
    requires ``replace_managed``.
    """
    table_type = (
        spark.catalog.getTable(table_name).tableType
        if spark.catalog.tableExists(table_name)
        else None
    )
    if table_type == "MANAGED" and not replace_managed:
        raise ValueError(
            f"dropping the managed table {table_name} would delete its files"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})


def create_table(
    table_name: str, schema: Schema, primary_key: str, folder: Folder
) -> None:
    """Create an empty external table in a subfolder unused by any earlier table of that name."""
    location = folder.next_generation()
    location.create()
    folder.spark.catalog.createTable(
        table_name,
        path=location.path,
        source="parquet",
        schema=StructType.fromDDL(to_ddl(schema)),
        description=f"Primary key: {primary_key}",
    )


def rebuild_store_table(
    source_posts: DataFrame,
    table_name: str,
    folder: Folder,
    quarantine: SnapshotTable,
    replace_managed: bool = False,
) -> None:
    """Drop and recreate the table, then load the latest complete source row for each post."""
    spark = source_posts.sparkSession
    quarantine.publish(
        source_posts.where(~is_complete()).withColumn("errors", missing_fields())
    )
    drop_table(spark, table_name, replace_managed)
    create_table(table_name, KEYED_POST_SCHEMA, "unique_id", folder)
    complete_posts = source_posts.where(is_complete())
    latest_posts = clean(
        first_per_key(complete_posts, ["unique_id"], newest_first("post_index"))
    )
    conform_to_schema(latest_posts, KEYED_POST_SCHEMA).write.insertInto(table_name)

    stored_posts = spark.table(table_name)
    if stored_posts.dtypes != list(KEYED_POST_SCHEMA.items()):
        raise DataQualityError(
            f"table {table_name} has the columns {stored_posts.dtypes}"
        )
    check_primary_key(stored_posts, ["unique_id"])
