"""Lookup joins that avoid shuffling the text of unmatched documents.

When a lookup table is too large to broadcast, its join keys are summarized in a blocked Bloom
filter. Documents are filtered map-side, and only possible matches are shuffled for the join.

Only Spark's built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from postmill.functions.columns import all_of
from postmill.intermediate import Measured, materialized
from postmill.operators import skew

# The filter is broadcast, and takes at most 32 MB.
MAX_FILTER_BITS = 2**28

# Each block is a single bitmap as produced by Spark's bitmap functions.
_ADDRESS_BITS = 15
_BLOCK_BITS = 2**_ADDRESS_BITS
_N_PROBES = 3
# Bits per key, giving false positive rates of 0.5% and 25% respectively.
_AMPLE_BITS, _LEAST_BITS = 16, 3


def lookup_for_texts(
    rows: DataFrame, table: Measured, key: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per key; ``how`` is inner, left or left_anti.

    The join key must have the same types on both sides. Above about 90 million keys the filter
    would be too saturated to help, so all rows are shuffled. The result does not depend on the
    join strategy.
    """
    if (
        table.n_bytes <= skew.BROADCAST_BYTES
        or table.n_rows * _LEAST_BITS > MAX_FILTER_BITS
    ):
        return skew.lookup_by_size(rows, table, key, how)
    if rows.select(*key).dtypes != table.df.select(*key).dtypes:
        raise TypeError(
            f"both sides of a lookup need the same types for {', '.join(key)}"
        )
    blocks, may_match = _build_bloom_filter(table, key)
    joined = skew.lookup(rows.join(blocks, may_match, "left_semi"), table.df, key, how)
    if how == "inner":
        return joined
    unmatched_cols = (
        col(name) if name in rows.columns else lit(None) for name in joined.columns
    )
    return joined.union(
        rows.join(blocks, may_match, "left_anti").select(*unmatched_cols)
    )


def _build_bloom_filter(
    table: Measured, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the filter's blocks and the join condition that tests a row's key for membership."""
    n_blocks = -(-min(table.n_rows * _AMPLE_BITS, MAX_FILTER_BITS) // _BLOCK_BITS)
    block = pmod(xxhash64(*key, lit("block")), lit(n_blocks))
    bits = [
        shiftright(xxhash64(*key), _ADDRESS_BITS * probe).bitwiseAND(_BLOCK_BITS - 1)
        for probe in range(_N_PROBES)
    ]
    blocks = materialized(
        table.df.select(block.alias("_block"), explode(array(*bits)).alias("bit"))
        .groupBy("_block")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )
    bit_checks = (_is_bit_set(col("_bitmap"), bit.cast("int")) for bit in bits)
    return broadcast(blocks), all_of([block == col("_block"), *bit_checks])


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
