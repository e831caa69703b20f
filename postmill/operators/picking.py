"""Positional row selection and deterministic sampling, independent of partitioning."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from postmill.operators.ordered import order_within_keys, sum_before


def every(step: int, start: int = 0) -> Callable[[Column], Column]:
    """Return a ``select_rows_by_position`` predicate matching ``start``, ``start + step``, etc."""
    return lambda position: (position >= start) & ((position - start) % step == 0)


def select_rows_by_position(
    df: DataFrame, key: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Select rows whose zero-based position, ordered by a unique ``key``, matches ``predicate``.

    Only the key is sorted and numbered; the other columns are joined back for the selected rows.
    """
    numbered_keys = order_within_keys(df.select(key), [], [key]).with_running(
        row_offset=sum_before(lit(1))
    )
    selected_keys = numbered_keys.df.where(predicate(col("row_offset")))
    return selected_keys.join(df, key).select("row_offset", *df.columns)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample rows deterministically, based only on their key and the seed.

    Unlike ``DataFrame.sample``, the result is the same under any partitioning and in any SQL
    engine: a row is kept if the MD5 of '<key>-<seed>', scaled to [0, 1), is below ``fraction``.
    """
    digest = md5(concat(col(key).cast("string"), lit(f"-{seed}")))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.where(hash_value < fraction * 16**8)
