"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): a key sets two bits in each of the four
words of one block. Building is an aggregation and probing is a join on the block index. At 16
keys per 40-byte block, it uses 2.5 bytes per key and has a false positive rate of about 0.2%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from postmill.functions.columns import all_of

KEYS_PER_BLOCK = 16
_WORDS = ("word0", "word1", "word2", "word3")


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build the blocks of a Bloom filter containing every value of column ``key``."""
    n_blocks = math.ceil(df.count() / KEYS_PER_BLOCK)
    words = (bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS)
    blocks = df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*words)
    return blocks.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def probe_filter(
    df: DataFrame, key: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the filter might contain the key, false if definitely not."""
    first_block = blocks.select("n_blocks").first()
    n_blocks = first_block["n_blocks"] if first_block else 0
    might_contain = all_of(
        col(word).bitwiseAND(_bit_mask(key, word)).eqNullSafe(_bit_mask(key, word))
        for word in _WORDS
    )
    joined = df.join(blocks, _block_index(key, n_blocks) == col("block"), "left")
    return joined.select(*df.columns, might_contain.alias(output_col))


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(max(n_blocks, 1)))


def _bit_mask(key: str, word: str) -> Column:
    """Return the key's two-bit mask for a word. Each position uses six bits of a second hash."""
    offset = 12 * _WORDS.index(word)
    positions = (
        f"int(shiftright(xxhash64(`{key}`, 1), {shift}) & 63)"
        for shift in (offset, offset + 6)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
