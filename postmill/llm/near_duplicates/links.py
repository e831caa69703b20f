"""Exact Jaccard verification of candidate groups. Counts links without materializing the pairs.

Large groups are split into ``blocks`` and compared two at a time (a tile) to bound task memory.

Dense clusters of near-duplicates skip pairwise comparison. Jaccard distance is a metric, so all
texts within half the maximum distance of a centroid (the group's core) are linked to each other.
They only need to be counted, and only pairs with a non-core text are compared. A very large group
may contain several dense clusters, so each of its large regions also gets a core.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from postmill.intermediate import Measured, resize_partitions, measured
from postmill.llm.near_duplicates import blocks
from postmill.llm.near_duplicates.shingles import shingle_hashes
from postmill.llm.words import slices_by_size
from postmill.operators.keyed import top_n_per_key
from postmill.operators.skew import lookup_by_size
from postmill.session import shuffle_partitions

# Sample size for a centroid, which is the set of shingles found in a majority of the sample.
# The choice of centroid does not affect the resulting links.
_CENTRE_TEXTS = 9
_SHINGLES_PER_PRODUCT = 4096


def find_exact_links(
    members: DataFrame, ties: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Map (group, node, copies, text) to (node, n_links, other), one row per text and tile or core.

    Within that tile or core, ``n_links`` is the sum of ``copies`` over the text's neighbours and
    ``other`` is the minimum node in its connected component. Two texts connected by a bucket of
    ``ties`` are covered by exactly one tile or core, and no pair is covered more than once.
    """
    large_groups = blocks.find_large_groups(members, 1)
    large_members, small_members = _split_by_groups(members, large_groups)
    placed = small_members.withColumns({"block": lit(0), "facing": lit(0)})
    if not large_groups.n_rows:
        return _compare_tiles(placed, n, threshold)

    cores = measured(_find_cores(large_members, large_groups.n_rows, n, threshold))
    oversized_groups = blocks.find_large_groups(
        _exclude_core_members(large_members, cores), blocks.MAX_SMALL_GROUP_BLOCKS
    )
    if oversized_groups.n_rows:
        oversized_members, large_members = _split_by_groups(
            large_members, oversized_groups
        )
        candidate_sets = blocks.build_candidate_sets(oversized_members, ties)
        oversized_members = blocks.assign_regions(oversized_members, candidate_sets)
        regional_cores = _find_regional_cores(
            _exclude_core_members(oversized_members, cores), n, threshold
        )
        cores = measured(cores.df.union(regional_cores))
        placed = placed.unionByName(
            blocks.tile_neighbour_pairs(oversized_members, candidate_sets, cores)
        )
    placed = placed.unionByName(
        blocks.tile_all_pairs(large_members, large_groups.n_rows, cores)
    )
    return _compare_tiles(placed, n, threshold).unionByName(_links_within_cores(cores))


def label_components(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its component. ``adjacency`` must be symmetric."""
    labels = nodes
    while True:
        neighbour_min = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (neighbour_min >= labels).all():
            return labels
        labels = np.minimum(labels, neighbour_min)


def _split_by_groups(
    members: DataFrame, groups: Measured
) -> tuple[DataFrame, DataFrame]:
    join_groups = partial(lookup_by_size, members, groups, ["group"])
    return join_groups("left_semi"), join_groups("left_anti")


def _exclude_core_members(members: DataFrame, cores: Measured) -> DataFrame:
    return lookup_by_size(members, cores, ["node"], "left_anti")


def _find_regional_cores(members: DataFrame, n: int, threshold: float) -> DataFrame:
    regions = members.withColumn("group", col("region"))
    large_regions = blocks.find_large_groups(regions, 1)
    large_members, _ = _split_by_groups(regions, large_regions)
    return _find_cores(large_members, large_regions.n_rows, n, threshold)


def _find_cores(
    members: DataFrame, n_groups: int, n: int, threshold: float
) -> DataFrame:
    """Return (group, node, copies) for the texts that are close to their group's centroid."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(sample["text"].combine_chunks(), n)
        shingles, counts = np.unique(
            np.concatenate(list(shingle_sets)), return_counts=True
        )
        centroid = shingles[2 * counts > len(sample)].tobytes()
        return pa.table({"group": sample["group"][:1], "centre": [centroid]})

    @arrow_udf("double")
    def jaccard_similarity(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        similarities = []
        for shingles, packed in zip(_shingle_sets(texts, n), centroids):
            centroid = np.frombuffer(packed.as_py(), np.uint64)
            n_shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
            similarities.append(n_shared / (len(shingles) + len(centroid) - n_shared))
        return pa.array(similarities, pa.float64())

    samples = top_n_per_key(members, ["group"], [xxhash64("node")], _CENTRE_TEXTS)
    centroids = samples.groupBy("group").applyInArrow(
        compute_centroid, "group long, centre binary"
    )
    # The epsilon defers borderline cases to the tile comparison to avoid rounding errors.
    is_close = jaccard_similarity("text", "centre") > (1 + threshold) / 2 + 1e-9
    centroids = measured(resize_partitions(centroids, n_groups * _CENTRE_TEXTS))
    with_centroids = lookup_by_size(members, centroids, ["group"], "inner")
    return with_centroids.where(is_close).select("group", "node", "copies")


def _links_within_cores(cores: Measured) -> DataFrame:
    sizes = cores.df.groupBy("group").agg(
        F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    with_sizes = lookup_by_size(
        cores.df, measured(resize_partitions(sizes, cores.n_rows)), ["group"]
    )
    return with_sizes.select("node", n_links, "other").where("n_links > 0")


def _compare_tiles(placed: DataFrame, n: int, threshold: float) -> DataFrame:
    """Compare the texts in each tile. A group's tiles go to tasks round-robin to avoid skew."""
    low = least("block", "facing")
    high = greatest("block", "facing")
    n_tasks = shuffle_partitions(placed.sparkSession)
    compare = partial(_compare_tile, n=n, threshold=threshold)
    # Compute the tile's triangular index modulo the task count to avoid overflow.
    row = pmod(high, lit(2 * n_tasks)).cast("long")
    column = pmod(low, lit(n_tasks))
    partition_key = shiftright(row * (row + 1), 1) + column + F.hash("group")
    return (
        placed.withColumns({"low": low, "high": high})
        .withColumn("task", pmod(partition_key, lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, col("task"))
        .groupBy("task", "group", "low", "high")
        .applyInArrow(lambda tile: compare(tile), "node long, n_links long, other long")
    )


def _shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    for chunk in slices_by_size(texts):
        hashes, bounds = shingle_hashes(texts[chunk], n)
        yield from (np.unique(hashes[start:end]) for start, end in pairwise(bounds))


def _compare_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    nodes, block, paired_block = (
        tile[name].to_numpy() for name in ("node", "block", "facing")
    )
    sizes, intersections = _intersection_sizes(*shingle_hashes(tile["text"], n))
    similarity = intersections / (sizes[:, None] + sizes - intersections)
    adjacency = (similarity >= threshold) & (paired_block[:, None] == block)
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ tile["copies"].to_numpy()
    columns = {
        "node": nodes,
        "n_links": n_links,
        "other": label_components(nodes, adjacency),
    }
    return pa.table({name: values[n_links > 0] for name, values in columns.items()})


def _intersection_sizes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and pairwise intersection sizes (valid only off the diagonal)."""
    n_sets = len(bounds) - 1
    shingle_ids = (
        pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    flat_indices = np.sort(
        shingle_ids * n_sets + np.repeat(np.arange(n_sets), np.diff(bounds))
    )
    shingle_ids, set_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_sets
    )
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(shingle_ids) > 1
    shingle_ids, set_ids = (
        shingle_ids[is_shared[shingle_ids]],
        set_ids[is_shared[shingle_ids]],
    )
    column_indices = (np.cumsum(is_shared) - 1)[shingle_ids]
    n_columns = is_shared.sum()
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, n_columns)
        chunk = slice(*np.searchsorted(column_indices, [start, end]))
        incidence = np.zeros((n_sets, end - start), np.float32)
        incidence[set_ids[chunk], column_indices[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return sizes, intersections
