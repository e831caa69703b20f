"""Exact top-k search by inner product (after Li, Chan, Yiu and Mamoulis, SIGMOD 2017).

Candidates are scanned in descending norm order, and a query terminates early once the product of
the norms falls below its k-th best score. Vectors are rotated onto their singular directions, so
that the leading coordinates dominate the inner product. That partial sum, plus the Cauchy-Schwarz
bound on the residual, prunes most pairs. The rest are scored in exact integer arithmetic.

The same ordering applies across the cluster: candidates are range-partitioned into blocks by
descending norm, the blocks are searched in waves, and a query is sent only to the blocks that can
still improve its result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from postmill.intermediate import materialized
from postmill.llm.rows import eager_shuffle_cleanup
from postmill.session import shuffle_partitions

# Fraction of the candidates' total squared norm that the leading coordinates must capture.
_HEAD_ENERGY_FRACTION = 0.8
# Bounds are widened by this fraction of the norm product, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_BLOCKS_PER_WAVE = 256
_QUERY_TILE, _CANDIDATE_TILE = 256, 512
_EXACT_CELLS = 2**20

_SCORES_SCHEMA = "query long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 2**21
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, 1-based rank, vec_id, score).

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    skips candidates with the same id. Ties go to the smaller ``vec_id``. Rows with a null id,
    vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate rows count as separate queries or candidates. If either input is empty, so is the
    result. Raises ``ValueError`` if the norms are so large that a score could overflow 64 bits.

    Each task holds about ``block_cells`` vector components from each input.
    """
    spark = candidates.sparkSession
    with eager_shuffle_cleanup(spark):
        indexed_queries = _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        )
        query_df = materialized(indexed_queries)
        candidate_df = materialized(_filter_valid_vectors(candidates))
        stats = [_compute_vector_stats(query_df), _compute_vector_stats(candidate_df)]
        if stats[0].longest * stats[1].longest >= 2**62:
            raise ValueError("the vectors are too long for exact 64-bit scores")
        dimension = max(1, *(side.dimension for side in stats))
        n_groups, n_blocks = (
            side.n_rows * dimension // block_cells + 1 for side in stats
        )
        n_groups = max(n_groups, min(shuffle_partitions(spark), stats[0].n_rows // 128))

        search = partial(
            _search_block, rotation=_fit_rotation(candidate_df, dimension), k=k
        )
        blocks = _assign_blocks(candidate_df, n_blocks)
        top_k = None
        for wave in pairwise([0, *range(1, n_blocks, _BLOCKS_PER_WAVE), n_blocks]):
            wave_blocks = blocks.where(col("block").between(wave[0], wave[1] - 1))
            scores = _search_wave(
                _with_score_threshold(query_df, top_k, k), wave_blocks, n_groups, search
            )
            top_k = materialized(
                _top_k_per_query(
                    scores.unionByName(top_k.drop("rank")) if top_k else scores, k
                )
            )
    query_ids = query_df.select("query", col("vec_id").alias("query_id"))
    return top_k.join(query_ids, "query").select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Rotation:
    """The candidates' right singular vectors as columns, ordered by descending singular value."""

    basis: np.ndarray
    n_head: int

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates, followed by the norm of the remaining ones.

        The inner product of two such rows is the partial sum plus the bound on the residual.
        """
        rotated = vectors @ self.basis
        residual = np.linalg.norm(rotated[:, self.n_head :], axis=1)
        return np.column_stack([rotated[:, : self.n_head], residual])


def _fit_rotation(vectors: DataFrame, dimension: int) -> _Rotation:
    """Fit the rotation by summing per-task Gram matrices, sized by the dimension alone."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimension).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dimension**2)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    _, energy, directions = np.linalg.svd(gram.reshape(dimension, dimension))
    n_head = (
        np.searchsorted(np.cumsum(energy), _HEAD_ENERGY_FRACTION * energy.sum()) + 1
    )
    return _Rotation(directions.T, int(n_head))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.withColumn("length", sqrt(squared_norm)).dropna(
        subset=["vec_id", "length"]
    )


def _compute_vector_stats(vectors: DataFrame) -> Row:
    return vectors.agg(
        count("*").alias("n_rows"),
        coalesce(F.max(size("vector")), lit(0)).alias("dimension"),
        coalesce(F.max("length"), lit(0.0)).alias("longest"),
    ).first()


def _assign_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Range-partition evenly by descending norm. The row id prevents skew from identical rows."""
    indexed = vectors.withColumn("number", monotonically_increasing_id())
    partitioned = indexed.repartitionByRange(n_blocks, desc("length"), "number")
    return materialized(
        partitioned.withColumn("block", spark_partition_id()).drop("number")
    )


def _with_score_threshold(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the k-th best score so far, below which candidates can be pruned."""
    no_threshold = lit(-math.inf)
    if top_k is None:
        return queries.withColumn("floor", no_threshold)
    kth_scores = top_k.where(col("rank") == k).select("query", "score")
    return queries.join(kth_scores, "query", "left").withColumn(
        "floor", coalesce("score", no_threshold)
    )


def _search_wave(
    queries: DataFrame,
    blocks: DataFrame,
    n_groups: int,
    search: Callable[..., pa.Table],
) -> DataFrame:
    """Search one wave of blocks, cogrouping each query group with each candidate block."""
    max_norms = blocks.groupBy("block").agg(F.max("length")).collect()
    structs = [
        struct(lit(b).alias("block"), lit(norm).alias("longest"))
        for b, norm in max_norms
    ]
    block_bounds = array(*structs).cast("array<struct<block: int, longest: double>>")
    routed_queries = (
        queries.select("*", inline(block_bounds))
        .where(col("length") * col("longest") * (1 + _BOUND_TOLERANCE) >= col("floor"))
        .withColumn("group", pmod(F.hash("query"), lit(n_groups)))
    )
    replicas = blocks.withColumn("group", explode(sequence(lit(0), lit(n_groups - 1))))
    n_tasks = max(
        1, min(n_groups * len(max_norms), shuffle_partitions(queries.sparkSession))
    )
    keys = ["block", "group"]
    query_groups, block_groups = (
        df.repartition(n_tasks, *keys).groupBy(*keys)
        for df in (routed_queries, replicas)
    )
    return query_groups.cogroup(block_groups).applyInArrow(
        lambda left, right: search(left, right), _SCORES_SCHEMA
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).where(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension), np.int64)
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


class _VectorBatch:
    """A batch of query or candidate vectors stored as NumPy arrays."""

    def __init__(self, rows: pa.Table, rotation: _Rotation):
        self.ids = rows["vec_id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self.exact = _to_matrix(rows["vector"], len(rotation.basis))
        self.split = rotation.split(self.exact)


def _search_block(
    queries: pa.Table, block: pa.Table, rotation: _Rotation, k: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries):
        candidates = _VectorBatch(block.sort_by([("length", "descending")]), rotation)
        for start in range(0, len(queries), _QUERY_TILE):
            tile = queries.slice(start, _QUERY_TILE)
            top_k = _scan_top_k(
                _VectorBatch(tile, rotation),
                tile["floor"].to_numpy().copy(),
                candidates,
                k,
            )
            top_k[0] = tile["query"].to_numpy()[top_k[0]]
            results.append(top_k)
    return pa.table(list(np.hstack(results)), ["query", "vec_id", "score"])


def _scan_top_k(
    queries: _VectorBatch, thresholds: np.ndarray, candidates: _VectorBatch, k: int
) -> np.ndarray:
    """Return the top-k matches as an array with three rows: query index, vec_id and score.

    Tiles start small so that the thresholds tighten before many pairs are evaluated.
    """
    top_k, start = np.zeros((3, 0), np.int64), 0
    while start < len(candidates.ids):
        norm_bounds = queries.lengths * candidates.lengths[start]
        cutoffs = thresholds - _BOUND_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= cutoffs)
        if not len(active):
            break
        end = start + min(max(start, 16), _CANDIDATE_TILE)
        bounds = queries.split[active] @ candidates.split[start:end].T
        rows, columns = np.nonzero(bounds >= cutoffs[active, None])
        scored = _exact_scores(queries, active[rows], candidates, start + columns)
        top_k = np.hstack(
            [top_k, *(chunk[:, chunk[2] >= thresholds[chunk[0]]] for chunk in scored)]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k, start = top_k[:, rank <= k], end
    return top_k


def _exact_scores(
    queries: _VectorBatch,
    rows: np.ndarray,
    candidates: _VectorBatch,
    columns: np.ndarray,
) -> Iterator[np.ndarray]:
    non_self = np.flatnonzero(queries.ids[rows] != candidates.ids[columns])
    for pairs in np.array_split(
        non_self, len(non_self) * queries.exact.shape[1] // _EXACT_CELLS + 1
    ):
        row, column = rows[pairs], columns[pairs]
        scores = np.einsum("ij,ij->i", queries.exact[row], candidates.exact[column])
        yield np.stack([row, candidates.ids[column], scores])
