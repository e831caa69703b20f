"""Partition large groups into blocks and select the blocks each text is compared against.

If only a few blocks lie outside a group's core, each of them is compared against all blocks. That
would be quadratic for a large, sparse group, such as a long chain of versions. Such groups are
blocked by regions of neighbouring texts instead, and a text is compared only against the regions
it shares a candidate set with.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from postmill.intermediate import Measured, resize_partitions, materialized, measured
from postmill.operators.skew import lookup_by_size

BLOCK_TEXTS = 256
BLOCK_BYTES = 4 * 1024**2
# Groups with more than this many blocks outside their core are blocked by region.
MAX_SMALL_GROUP_BLOCKS = 16

_MEMBER_COLUMNS = ["group", "node", "copies", "text"]


def find_large_groups(members: DataFrame, n_blocks: int) -> Measured:
    """Return the groups whose texts need more than ``n_blocks`` blocks."""
    block_counts = members.groupBy("group").agg(
        _n_blocks(col("text")).alias("n_blocks")
    )
    return measured(block_counts.where(col("n_blocks") > n_blocks).select("group"))


def tile_all_pairs(members: DataFrame, n_groups: int, cores: Measured) -> DataFrame:
    """Assign each text a ``block`` and emit one row per block to compare against (``facing``).

    Core blocks are numbered last.
    """
    in_core = isnotnull("core")
    n_outer = col("n_outer")
    n_core = col("n_core")
    with_core = _with_core(members, cores)
    block_counts = with_core.groupBy("group").agg(
        _n_blocks(when(~in_core, col("text"))).alias("n_outer"),
        _n_blocks(when(in_core, col("text"))).alias("n_core"),
    )
    node_hash = xxhash64("node")
    block = when(in_core, n_outer + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_targets = when(in_core, n_outer).otherwise(n_outer + n_core)
    target_block = explode(when(n_targets > 0, sequence(lit(0), n_targets - 1)))
    with_counts = lookup_by_size(
        with_core, measured(resize_partitions(block_counts, n_groups)), ["group"]
    )
    return with_counts.select(
        *_MEMBER_COLUMNS, block.alias("block"), target_block.alias("facing")
    )


def build_candidate_sets(members: DataFrame, ties: DataFrame) -> DataFrame:
    """Return (meeting, leader, node) rows.

    ``meeting`` identifies a candidate set: the texts connected to the same leader in one bucket.
    """
    set_id = xxhash64("bucket", "other").alias("meeting")
    leader = col("other").alias("leader")
    memberships = ties.select(
        set_id, leader, explode(array("node", "other")).alias("node")
    )
    return materialized(memberships.distinct().join(members, "node", "left_semi"))


def assign_regions(members: DataFrame, candidate_sets: DataFrame) -> DataFrame:
    """Add ``region``, derived from the minimum leader across a text's candidate sets.

    Unlike group ids, region ids are negative.
    """
    regions = candidate_sets.groupBy("node").agg((-1 - F.min("leader")).alias("region"))
    return materialized(members.join(regions, "node"))


def tile_neighbour_pairs(
    members: DataFrame, candidate_sets: DataFrame, cores: Measured
) -> DataFrame:
    """Build tiles like ``tile_all_pairs``, for the output of ``assign_regions``.

    Two texts in the same candidate set still share a tile. An ``area`` is either a core or the
    non-core part of a region, and is identified by its first block id.
    """
    in_core = isnotnull("core")
    area = shiftright(xxhash64(coalesce("core", "region"), in_core), 1)
    with_area = _with_core(members, cores).withColumns(
        {"area": area, "in_core": in_core}
    )
    block_counts = with_area.groupBy("area").agg(
        _n_blocks(col("text")).alias("n_blocks")
    )
    with_counts = lookup_by_size(with_area, measured(block_counts), ["area"])

    node_areas = with_counts.select("node", "area", "in_core", "n_blocks")
    memberships = materialized(candidate_sets.join(node_areas, "node"))
    set_areas = measured(memberships.select("meeting", "area", "n_blocks").distinct())
    target_areas = (
        lookup_by_size(
            memberships,
            set_areas.renamed("meeting", "faced", "n_faced"),
            ["meeting"],
            "inner",
        )
        .where("faced <> area OR NOT in_core")
        .select("node", "faced", "n_faced")
        .distinct()
    )
    block = col("area") + pmod(xxhash64("node"), col("n_blocks"))
    target_block = explode(sequence("faced", col("faced") + col("n_faced") - 1)).alias(
        "facing"
    )
    return with_counts.join(target_areas, "node").select(
        *_MEMBER_COLUMNS, block.alias("block"), target_block
    )


def _n_blocks(text: Column) -> Column:
    fractional_blocks = greatest(
        count(text) / BLOCK_TEXTS, F.sum(octet_length(text)) / BLOCK_BYTES
    )
    return ceil(fractional_blocks)


def _with_core(members: DataFrame, cores: Measured) -> DataFrame:
    return lookup_by_size(
        members, cores.renamed("core", "node", "core_copies"), ["node"]
    )
