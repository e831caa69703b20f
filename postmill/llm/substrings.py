"""Exact substring deduplication using the compacted de Bruijn graph of the corpus.

Each word k-gram is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, and a text is
a walk along these edges. A node is a junction if the walks through it differ in their incoming or
outgoing edges. Splitting walks at junctions compacts each nonbranching path into one unitig (based
on Minkin, Pham and Medvedev, Bioinformatics, 2017). A walk that contains one edge of a unitig
contains all of them, so a single duplicate check covers the whole path, regardless of length.

The 64-bit hashes only generate candidates: a collision can add a walk or a split but cannot change
the result. A span is removed only if the SHA-256 of its words matches that of an earlier span.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from postmill.functions.columns import let
from postmill.intermediate import materialized, measured
from postmill.llm.lookups import lookup_for_texts
from postmill.llm.rows import (
    DOCUMENT_KEY,
    text_digest,
    with_document_key,
    sanitize_text,
    eager_shuffle_cleanup,
    unpack_rows,
)
from postmill.llm.words import mix64, slice_batches, span_hashes, split_words
from postmill.operators.skew import lookup_by_size

_RUNS_SCHEMA = "id long, variant long, minimizer long, first int, end int"
_VISITS_SCHEMA = "walk long, step int, node long, turn long"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if it is among ``window`` consecutive words found in an earlier document. Repeats within
    a document are kept. Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the
    (first, end) word offsets of the duplicate spans, which may overlap.

    All rows are returned. Null, empty and short texts are unchanged. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Texts are compared in full, regardless
    of length. Empty input gives an empty result. Other columns pass through.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    keyed_docs = with_document_key(documents)
    with eager_shuffle_cleanup(documents.sparkSession):
        walks = _find_shared_walks(
            keyed_docs.select(*DOCUMENT_KEY, sanitize_text("row.text")), window
        )
        # Walks that are exact duplicates add nothing to the graph, so they are not split.
        walks = _flag_repeats(walks)
        unitigs = _flag_repeats(
            _split_into_unitigs(walks.where(~col("is_repeat")), window)
        )
        duplicates = walks.unionByName(unitigs, allowMissingColumns=True).where(
            "is_repeat"
        )
        spans = sort_array(collect_set(struct("first", "end")))
        removed_spans = measured(
            duplicates.groupBy(*DOCUMENT_KEY).agg(spans.alias("removed"))
        )
    return _remove_paths(
        lookup_for_texts(keyed_docs, removed_spans, DOCUMENT_KEY, "left")
    )


def _find_shared_walks(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate spans whose edges may occur in another document, along with their text.

    Equal edges have the same minimizer, and adjacent edges usually share one. One row per dozen or
    more edges is thus enough to filter out unique text (most of a corpus) with no false negatives.
    """
    runs = materialized(
        texts.mapInArrow(partial(_minimizer_runs, window=window), _RUNS_SCHEMA)
    )
    shared_minimizers = measured(_keys_with_multiple_values(runs, "minimizer", "id"))
    starts = collect_set("first")
    ends = collect_set("end")
    candidate_spans = (
        lookup_by_size(runs, shared_minimizers, ["minimizer"], "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(array_except(starts, ends)).alias("firsts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    walks = lookup_for_texts(
        texts, measured(candidate_spans), DOCUMENT_KEY, "inner"
    ).select(
        *DOCUMENT_KEY,
        inline(_edge_ranges_to_paths(words, col("firsts"), col("ends"), window)),
    )
    id_cols = {
        "digest": text_digest(col("text")),
        "walk": monotonically_increasing_id(),
    }
    return materialized(walks.withColumns(id_cols))


def _split_into_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Split walks into unitigs at the graph's junctions. Walks with no junction are dropped."""
    visits = walks.select("walk", "text").mapInArrow(
        partial(_node_visits, window=window), _VISITS_SCHEMA
    )
    junctions = measured(_keys_with_multiple_values(visits, "node", "turn"))
    split_points = (
        lookup_by_size(visits.drop("turn"), junctions, ["node"], "left_semi")
        .groupBy("walk")
        .agg(collect_list("step").alias("cuts"))
    )
    walk_start = array(lit(0))
    walk_end = array(col("end") - col("first") - window + 1)
    starts = sort_array(array_except(concat(walk_start, "cuts"), walk_end))
    ends = sort_array(array_except(concat("cuts", walk_end), walk_start))
    paths = _edge_ranges_to_paths(split("text", " "), starts, ends, window)
    return materialized(
        lookup_by_size(walks, measured(split_points), ["walk"], "inner")
        .select(*DOCUMENT_KEY, col("first").alias("origin"), inline(paths))
        .select(
            *DOCUMENT_KEY,
            *((col("origin") + col(name)).alias(name) for name in ("first", "end")),
            text_digest(col("text")).alias("digest"),
        )
    )


def _keys_with_multiple_values(
    df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    has_multiple_values = (F.min(value_col) < F.max(value_col)).alias("differ")
    return df.groupBy(key_col).agg(has_multiple_values).where("differ").select(key_col)


def _edge_ranges_to_paths(
    words: Column, start_edges: Column, end_edges: Column, window: int
) -> Column:
    """Convert edge ranges to (first, end, text) structs with word offsets."""

    def build_path(word_array: Column, start: Column, end_edge: Column) -> Column:
        end = end_edge + window - 1
        text = concat_ws(" ", F.slice(word_array, start + 1, end - start))
        return struct(start.alias("first"), end.alias("end"), text.alias("text"))

    return let(
        words,
        lambda arr: zip_with(
            start_edges, end_edges, lambda a, b: build_path(arr, a, b)
        ),
    )


def _flag_repeats(paths: DataFrame) -> DataFrame:
    """Add ``is_repeat``, true if a document with a smaller id has a path with the same words."""
    first_occurrences = (
        paths.groupBy("digest")
        .agg(F.min("id").alias("owner"), F.max("id").alias("latest"))
        .where("owner < latest")
        .drop("latest")
    )
    joined = lookup_by_size(paths, measured(first_occurrences), ["digest"])
    return joined.withColumn("is_repeat", col("id") > coalesce("owner", "id")).drop(
        "owner"
    )


def _remove_paths(df: DataFrame) -> DataFrame:
    """Keep the text between ``removed`` spans. They share no edge, so their ends are sorted too."""
    text = sanitize_text("row.text")
    starts = col("removed.first")
    ends = col("removed.end")
    prev_ends = concat(array(lit(0)), ends)

    def join_remaining_words(words: Column) -> Column:
        gaps = zip_with(
            prev_ends,
            concat(starts, array(F.size(words))),
            lambda prev_end, start: F.slice(
                words, prev_end + 1, greatest(start - prev_end, lit(0))
            ),
        )
        return concat_ws("", flatten(gaps))

    def count_newly_removed(span: Column, i: Column) -> Column:
        return span["end"] - greatest(span["first"], get("removed", i - 1)["end"])

    n_removed = aggregate(
        transform("removed", count_newly_removed), lit(0), lambda acc, x: acc + x
    )
    deduped_text = let(
        regexp_extract_all(text, lit(r"\S+\s*"), 0), join_remaining_words
    )
    return unpack_rows(
        df,
        text=when(col("removed").isNull(), col("row.text")).otherwise(deduped_text),
        n_words=regexp_count(text, lit(r"\S+")).cast("long"),
        n_removed=coalesce(n_removed, lit(0)).cast("long"),
        removed=coalesce("removed", array()),
    )


def _minimizer_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive edges that share a minimizer (their smallest sub-n-gram hash)."""
    ngram_size = max(1, 2 * window // 5)
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        text_idx, edge_starts = words.windows(window)
        if not len(edge_starts):
            continue
        ngram_hashes = span_hashes(
            words.hashes, np.arange(len(words.hashes) - ngram_size + 1), ngram_size
        )
        minimizers = _sliding_minimum(
            ngram_hashes.view(np.int64), window - ngram_size + 1
        )[edge_starts]
        run_starts = np.flatnonzero(
            np.r_[
                True,
                (minimizers[1:] != minimizers[:-1]) | (text_idx[1:] != text_idx[:-1]),
            ]
        )
        first_edges = edge_starts[run_starts] - words.bounds[text_idx[run_starts]]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(text_idx[run_starts])
                    for name in DOCUMENT_KEY
                },
                "minimizer": minimizers[run_starts],
                "first": first_edges.astype(np.int32),
                "end": (
                    first_edges + np.diff(run_starts, append=len(edge_starts))
                ).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _node_visits(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per node of each walk. ``turn`` hashes its incoming and outgoing edges.

    At a given node, an edge is identified by the word it adds, or by 0 at either end of the walk.
    """
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        walk_idx, starts = words.windows(window - 1)
        steps = starts - words.bounds[walk_idx]
        ends = starts + window - 1
        edge_in = words.hashes[starts - 1] * (steps > 0)
        edge_out = words.hashes.take(ends, mode="clip") * (
            ends < words.bounds[walk_idx + 1]
        )
        yield pa.record_batch(
            {
                "walk": batch["walk"].take(walk_idx),
                "step": steps.astype(np.int32),
                "node": span_hashes(words.hashes, starts, window - 1).view(np.int64),
                "turn": (mix64(edge_in) + edge_out).view(np.int64),
            }
        )
