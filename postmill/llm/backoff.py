"""Document scoring with Stupid Backoff (Brants, Popat, Xu, Och and Dean, EMNLP 2007).

A word's score is count(n-gram) / count(context) for the longest n-gram found in the corpus,
multiplied by a fixed penalty for each context word dropped.

Counts are stored in one table per order, partitioned by n-gram hash. Documents are exploded into
n-grams and joined to the table partition by partition, then the results are aggregated per
document. Two optimizations keep the shuffles smaller than the input text:

- Documents are grouped into blocks, and n-grams are deduplicated within each block. Even a very
  frequent n-gram adds only one entry per block to its partition.
- All of a block's n-grams for one partition are packed into a single row.

An n-gram is identified by its partition and 48 more hash bits. Partition size stays constant as the
corpus grows, so about one n-gram in 10^8 has a hash collision (one in 10^6 at 100 TB).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
)

from postmill.intermediate import materialized
from postmill.llm.packed import pack_fixed, pack_varints, unpack_fixed, unpack_varints
from postmill.llm.rows import sanitize_text, eager_shuffle_cleanup
from postmill.llm.words import (
    Words,
    sizes_to_bounds,
    slice_batches,
    span_hashes,
    split_words,
)
from postmill.session import shuffle_partitions

BLOCK_BYTES = 4 * 1024**2
WORDS_PER_PARTITION = 2_000_000

_KEY_BYTES = 6
# Limits memory use: a task buffers the count tables it writes, at up to 14 MB each.
_MAX_PARTITIONS_PER_TASK = 8

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, vocabulary binary, words binary"
)
_NGRAMS_SCHEMA = "block long, partition int, ngrams binary, counts binary"
_COUNT_TABLE_SCHEMA = "partition int, ngrams binary, counts binary"
_MATCHES_SCHEMA = "block long, partition int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, n_matched array<long>"


@dataclass(frozen=True)
class NgramCounts:
    """One (partition, ngrams, counts) table per n-gram order, starting with unigrams."""

    tables: tuple[DataFrame, ...]
    n_partitions: int
    n_words: int


def count_ngrams(corpus: DataFrame, order: int = 3) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in a (doc_id, text) corpus, without pruning."""
    with eager_shuffle_cleanup(corpus.sparkSession):
        return _build_count_tables(_build_blocks(corpus), order, min_count=1)


def score_documents(
    documents: DataFrame, counts: NgramCounts, penalty: float = 0.4
) -> DataFrame:
    """Score (doc_id, text) rows against counts from a reference corpus, such as a high-quality one.

    Text is lowercased and split on ASCII whitespace. A document's first words are not penalized for
    their shorter context. An out-of-vocabulary word backs off once more, to 1 / (corpus words + 1).
    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of natural logs), ``n_matched`` (the number
    of words matched at order 0, 1, ...) and ``perplexity``, which is exp(-log_score / n_words).

    Each input row produces one result, including duplicates and rows with a null id. Null or empty
    text has no words, a log score of 0 and a null perplexity. Long documents are not truncated.
    Other columns are dropped.
    """
    with eager_shuffle_cleanup(documents.sparkSession):
        return _score_blocks(_build_blocks(documents), counts, penalty, leave_out=False)


def score_leave_one_out(
    documents: DataFrame, order: int = 3, penalty: float = 0.4
) -> DataFrame:
    """Score each row like ``score_documents``, against all other rows, including its duplicates.

    A document's own n-grams are excluded because it would otherwise never back off.
    """
    with eager_shuffle_cleanup(documents.sparkSession):
        blocks = _build_blocks(documents)
        # Prune n-grams that occur only once, since their leave-one-out count is always zero.
        return _score_blocks(
            blocks,
            _build_count_tables(blocks, order, min_count=2),
            penalty,
            leave_out=True,
        )


def _build_blocks(documents: DataFrame) -> DataFrame:
    """Encode documents into blocks, materialized to keep them stable across passes and retries."""
    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    blocks = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=BLOCK_BYTES), _BLOCKS_SCHEMA
    )
    return materialized(blocks.withColumn("block", monotonically_increasing_id()))


def _total_words(blocks: DataFrame) -> int:
    return blocks.select(explode("n_words").alias("n")).agg(F.sum("n")).first()[0] or 0


def _n_tasks(spark: SparkSession, n_partitions: int) -> int:
    """Return the task count, grouping partitions beyond the session's to keep shuffle blocks large."""
    partitions_per_task = min(
        max(n_partitions // shuffle_partitions(spark), 1), _MAX_PARTITIONS_PER_TASK
    )
    return -(-n_partitions // partitions_per_task)


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    return blocks.mapInArrow(
        partial(_explode_batches, order=order, n_partitions=n_partitions),
        _NGRAMS_SCHEMA,
    )


def _build_count_tables(blocks: DataFrame, order: int, min_count: int) -> NgramCounts:
    n_words = _total_words(blocks)
    n_partitions = max(
        shuffle_partitions(blocks.sparkSession), n_words // WORDS_PER_PARTITION
    )
    tables = (
        _explode_ngrams(blocks, n, n_partitions)
        .repartitionById(_n_tasks(blocks.sparkSession, n_partitions), col("partition"))
        .groupBy("partition")
        .applyInArrow(lambda rows: _sum_counts(rows, min_count), _COUNT_TABLE_SCHEMA)
        for n in range(1, order + 1)
    )
    return NgramCounts(tuple(map(materialized, tables)), n_partitions, n_words)


def _score_blocks(
    blocks: DataFrame, counts: NgramCounts, penalty: float, leave_out: bool
) -> DataFrame:
    # If the input is much larger than the reference corpus, salt each partition across several tasks.
    n_salts = max(
        1, _total_words(blocks) // (counts.n_partitions * WORDS_PER_PARTITION)
    )
    matches = []
    for order, table in enumerate(counts.tables, start=1):
        ngrams = _explode_ngrams(blocks, order, counts.n_partitions).drop("counts")
        joined = _join_counts(ngrams, table, counts.n_partitions, n_salts)
        matches.append(materialized(joined).withColumn("order", lit(order)))

    scorer = _Scorer(len(counts.tables), penalty, counts.n_words, leave_out)
    n_tasks = _n_tasks(blocks.sparkSession, counts.n_partitions * n_salts)
    by_block = [
        side.repartition(n_tasks, "block").groupBy("block")
        for side in (blocks, reduce(DataFrame.unionByName, matches))
    ]
    scores = (
        by_block[0]
        .cogroup(by_block[1])
        .applyInArrow(lambda left, right: scorer.score(left, right), _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _join_counts(
    ngrams: DataFrame, table: DataFrame, n_partitions: int, n_salts: int
) -> DataFrame:
    n_tasks = _n_tasks(table.sparkSession, n_partitions * n_salts)
    base_key = col("partition") * n_salts
    salted_sides = (
        ngrams.withColumn("lane", base_key + pmod(F.hash("block"), lit(n_salts))),
        table.withColumn("lane", explode(sequence(base_key, base_key + n_salts - 1))),
    )
    ngram_groups, count_groups = (
        side.repartitionById(n_tasks, col("lane")).groupBy("lane")
        for side in salted_sides
    )
    return ngram_groups.cogroup(count_groups).applyInArrow(
        _lookup_counts, _MATCHES_SCHEMA
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block's words, with the vocabulary sorted by descending frequency."""
    for batch in slice_batches(batches, block_bytes):
        words = split_words(pc.utf8_lower(batch["text"]))
        encoded = pa.array(words.hashes).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        word_ids = encoded.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(word_ids))
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "n_words": pa.array([words.counts]),
                "vocabulary": pack_fixed(
                    vocabulary[by_frequency], sizes_to_bounds([len(by_frequency)]), 8
                ),
                "words": pack_varints(
                    np.argsort(by_frequency)[word_ids], sizes_to_bounds([len(word_ids)])
                ),
            }
        )


def _decode_block(block: pa.RecordBatch | pa.Table) -> Words:
    vocabulary, _ = unpack_fixed(block["vocabulary"], 8)
    n_words = pc.list_flatten(block["n_words"]).to_numpy()
    return Words(vocabulary[unpack_varints(block["words"])], sizes_to_bounds(n_words))


def _explode_batches(
    batches: Iterator[pa.RecordBatch], order: int, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts, sorted and range-partitioned by hash."""
    hashes_per_partition = np.uint64((2**64 - 1) // n_partitions)
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words = _decode_block(block)
        hashes = span_hashes(words.hashes, words.windows(order)[1], order)
        ngrams, counts = np.unique(hashes, return_counts=True)
        partition_ids = np.minimum(
            ngrams // hashes_per_partition, n_partitions - 1
        ).astype(np.int32)
        partition_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        bounds = np.append(partition_starts, len(ngrams))
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(partition_starts)),
                "partition": partition_ids[partition_starts],
                "ngrams": pack_fixed(ngrams, bounds, _KEY_BYTES),
                "counts": pack_varints(counts, bounds),
            }
        )


def _sum_counts(rows: pa.Table, min_count: int) -> pa.Table:
    ngrams, _ = unpack_fixed(rows["ngrams"], _KEY_BYTES)
    sort_idx = np.argsort(ngrams)
    ngrams = ngrams[sort_idx]
    group_starts = np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])
    totals = np.add.reduceat(unpack_varints(rows["counts"])[sort_idx], group_starts)
    frequent_idx = np.flatnonzero(totals >= min_count)
    bounds = sizes_to_bounds([len(frequent_idx)])
    return pa.table(
        {
            "partition": rows["partition"][:1],
            "ngrams": pack_fixed(
                ngrams[group_starts[frequent_idx]], bounds, _KEY_BYTES
            ),
            "counts": pack_varints(totals[frequent_idx], bounds),
        }
    )


def _lookup_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Look up n-gram counts, preserving input order so the n-grams need not be shuffled again."""
    ngrams, bounds = unpack_fixed(asked["ngrams"], _KEY_BYTES)
    table_ngrams, _ = unpack_fixed(table["ngrams"], _KEY_BYTES)
    match_idx = (
        pc.index_in(pa.array(ngrams), pa.array(table_ngrams)).fill_null(-1).to_numpy()
    )
    counts = np.append(unpack_varints(table["counts"]), 0)[match_idx]
    return asked.select(["block", "partition"]).append_column(
        "counts", pack_varints(counts, bounds)
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    penalty: float
    n_counted: int
    leave_out: bool

    def score(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Score a block's documents. Orders ascend, so longer n-gram matches overwrite shorter ones."""
        words = _decode_block(block)
        n_docs = len(words.counts)
        doc_idx, position = words.windows(1)
        context_counts = self.n_counted - self.leave_out * words.counts[doc_idx]
        ratio = 1 / (context_counts + 1)
        matched_order = np.zeros(len(doc_idx), np.int64)
        for order in range(1, self.order + 1):
            order_matches = matches.filter(pc.field("order") == order).sort_by(
                "partition"
            )
            counts = self._counts_by_last_word(
                words, order, unpack_varints(order_matches["counts"])
            )
            np.divide(
                counts, np.maximum(context_counts, counts), out=ratio, where=counts > 0
            )
            matched_order[counts > 0] = order
            context_counts = np.roll(counts, 1)

        max_order = np.minimum(position - words.bounds[doc_idx] + 1, self.order)
        log_scores = np.log(ratio) + (max_order - matched_order) * np.log(self.penalty)
        n_orders = self.order + 1
        n_matched = np.bincount(
            doc_idx * n_orders + matched_order, minlength=n_docs * n_orders
        )
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "n_words": words.counts,
                "log_score": np.bincount(doc_idx, log_scores, n_docs).astype(float),
                "n_matched": pa.ListArray.from_arrays(
                    n_orders * np.arange(n_docs + 1), n_matched
                ),
            }
        )

    def _counts_by_last_word(
        self, words: Words, order: int, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Map the count of each distinct n-gram to the word positions where it ends."""
        doc_idx, starts = words.windows(order)
        _, ngram_idx = np.unique(
            span_hashes(words.hashes, starts, order), return_inverse=True
        )
        window_counts = ngram_counts[ngram_idx]
        if self.leave_out:
            doc_ngram_keys = doc_idx * len(ngram_counts) + ngram_idx
            _, key_idx, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            window_counts = np.maximum(window_counts - in_doc_counts[key_idx], 0)
        counts = np.zeros(len(words.hashes), np.int64)
        counts[starts + order - 1] = window_counts
        return counts
