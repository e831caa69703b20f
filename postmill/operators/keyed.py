"""Primary-key semantics on plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, first, struct

from postmill.functions.columns import any_of


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that a job guarantees, such as key uniqueness."""


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1 in the ``place`` column.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a hot key
    shuffles at most ``n`` rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Safe for hot keys, like ``top_n_per_key``."""
    return top_n_per_key(df, key, order, 1).drop("place")


def newest_first(*version_columns: str) -> list[Column]:
    """Return a descending sort order on the version columns, treating null as the oldest."""
    return [desc_nulls_last(name) for name in version_columns]


def check_primary_key(
    df: DataFrame, key: Sequence[str], nullable: bool = False
) -> None:
    """Raise ``DataQualityError`` on duplicate keys, or on null keys unless ``nullable`` is set."""
    is_violation = col("count") > 1
    if not nullable:
        is_violation |= any_of(col(name).isNull() for name in key)
    violation = (
        df.groupBy(*key).count().where(is_violation).agg(first(struct("*"))).first()[0]
    )
    if violation is not None:
        raise DataQualityError(
            f"key ({', '.join(key)}) is null or repeated: {violation.asDict()}"
        )
