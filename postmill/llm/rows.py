"""Helpers for preserving input columns across an operator's joins.

Each input row is packed into a struct to avoid name collisions with the operator's own columns.
The struct is unpacked at the end, and result columns replace input columns of the same name.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from postmill.session import session_settings

# Composite key that identifies a document even if its id is null or shared by different texts.
DOCUMENT_KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1


def row_struct() -> Column:
    """Pack all input columns into a struct named ``row``."""
    return struct("*").alias("row")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return (id, variant, row), where ``id`` is ``doc_id`` with nulls mapped to sort last."""
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("variant"),
        row_struct(),
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand ``row`` and append ``results``, replacing columns of the same name in place."""
    field_names = rows.schema["row"].dataType.names
    input_cols = {name.lower(): col("row")[name].alias(name) for name in field_names}
    result_cols = {name: value.alias(name) for name, value in results.items()}
    return rows.select(*(input_cols | result_cols).values())


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python: replace null with '' and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest. Texts with equal digests are treated as equal."""
    return unhex(sha2(text, 256))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a step's shuffle files once its table is written.

    Otherwise they remain until garbage collection, and the disk must hold every step's files.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})
