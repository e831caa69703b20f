"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from postmill.intermediate import Measured
from postmill.session import shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024

# Below this row count, processing a key in one task is faster than splitting it.
MIN_HOT_ROWS = 10_000

# Size of one 64-bit hash in a broadcast join's hash table.
_HASH_BYTES = 48

_MAX_HOT_KEYS = 1000
_TRACKED_PER_HOT_KEY = 32

# Splits are hash-partitioned, so keep them small enough that a collision does not cause skew.
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, and the number of salt buckets."""

    hashes: tuple[int, ...] = ()
    splits: int = 1


def has_key_hash(key: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the row's ``xxhash64(*key)`` is in ``hashes``."""
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    columns = ", ".join(f"`{name}`" for name in key)
    return (
        expr(f"xxhash64({columns}) IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition, using a fixed-size sketch."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    top_k = min(n_partitions, _MAX_HOT_KEYS)
    n_rows, frequent_keys = (
        rows.select(xxhash64(*key).alias("hash"))
        .coalesce(n_partitions)
        .selectExpr(
            "count(*)", f"approx_top_k(hash, {top_k}, {_TRACKED_PER_HOT_KEY * top_k})"
        )
        .first()
    )
    threshold = max(n_rows / top_k, MIN_HOT_ROWS)
    counts = {
        entry["item"]: entry["count"]
        for entry in frequent_keys
        if entry["count"] > threshold
    }
    if not counts:
        return HotKeys()
    skew_factor = n_partitions * max(counts.values()) / n_rows
    return HotKeys(tuple(counts), math.ceil(_SPLITS_PER_PARTITION * skew_factor))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has one row per key.

    Rows with a hot key are salted, and only the table's rows for those keys are replicated. The
    salt is a hash of the row and its input partition ID, which spreads even identical rows and is
    stable across task retries. ``how`` is inner, left, left_semi or left_anti. Finding the hot
    keys costs one pass over the join key, unless ``hot`` is given.
    """
    hot = hot or find_hot_keys(rows, key)
    if not hot.hashes:
        return rows.join(table, list(key), how)
    if rows.select(*key).dtypes != table.select(*key).dtypes:
        raise TypeError(
            f"both sides of a lookup need the same types for {', '.join(key)}"
        )
    n_buckets = when(has_key_hash(key, hot.hashes), hot.splits).otherwise(1)
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"map<|variant\b(?!:)", dtype)
    )
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), n_buckets)
    salted = rows.withColumn(
        "_salt", when(n_buckets > 1, salt.cast("int")).otherwise(0)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def lookup_by_size(
    rows: DataFrame, table: Measured, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join ``table`` if it fits in ``BROADCAST_BYTES``; otherwise use ``lookup``."""
    if table.n_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table.df), list(key), how)
    return lookup(rows, table.df, key, how)


def can_broadcast_hashes(n_rows: int) -> bool:
    """Return whether ``n_rows`` key hashes fit in ``BROADCAST_BYTES``, regardless of key length."""
    return n_rows * _HASH_BYTES <= BROADCAST_BYTES


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, n_batch_rows: int
) -> DataFrame:
    """Prefilter a large table to avoid shuffling rows whose key is not in ``batch``.

    Uses a broadcast semi-join if the batch's key hashes fit in ``BROADCAST_BYTES``. For a larger
    batch the filter would itself need a shuffle, so the table is returned unfiltered.
    """
    if not can_broadcast_hashes(n_batch_rows):
        return table
    hashes = broadcast(batch.select(xxhash64(key).alias("_hash")).distinct())
    return table.join(hashes, xxhash64(key) == col("_hash"), "left_semi")
