"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The fingerprint of each span of t words is its minimum k-gram hash. Equal spans have equal
fingerprints, so joining documents to the benchmark on fingerprint finds every shared span of t
words. Only the candidate windows around those matches are extracted and compared exactly.

The implementation uses only built-in Spark functions.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from postmill.functions.columns import let
from postmill.intermediate import Measured, materialized, measured
from postmill.llm.lookups import lookup_for_texts
from postmill.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    sanitize_text,
    eager_shuffle_cleanup,
    unpack_rows,
)
from postmill.operators.skew import lookup_by_size

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"


@dataclass(frozen=True)
class _Winnower:
    """Winnowing scheme that detects every shared span of ``guarantee`` words, for window ``sizes``."""

    guarantee: int
    sizes: tuple[int, ...]

    @property
    def gram_words(self) -> int:
        return self.guarantee // 2 + 1

    @property
    def grams_per_span(self) -> int:
        return self.guarantee - self.gram_words + 1

    def fingerprints(self, words: Column) -> Column:
        """Return each span's minimum k-gram hash, or null if the previous span chose the same k-gram."""

        def winnow(kgram_hashes: Column) -> Column:
            def mask_duplicates(min_hashes: Column) -> Column:
                return transform(
                    min_hashes,
                    lambda value, i: when(
                        (i == 0)
                        | (value != get(min_hashes, i - 1))
                        | (value == get(kgram_hashes, i - 1)),
                        value,
                    ),
                )

            return let(
                _sliding_aggregate(kgram_hashes, self.grams_per_span, _least),
                mask_duplicates,
            )

        word_hashes = transform(words, lambda word: xxhash64(word))
        return let(
            let(
                word_hashes,
                lambda hashes: _sliding_aggregate(hashes, self.gram_words, xxhash64),
            ),
            winnow,
        )

    def extensions(self) -> Column:
        """Return a fingerprint's candidate windows as (shift from its first span, size) structs."""
        return array(
            *(
                struct(lit(shift).alias("shift"), lit(size).alias("size"))
                for shift in range(self.grams_per_span)
                for size in self.sizes
            )
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate ``documents`` (doc_id, text) with their overlap with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Each
    item yields sliding windows of ``window`` words, or a single window if it is shorter. A document
    word matches if it lies inside an occurrence of a window. Adds ``n_words``, ``hit_words``
    (zero-based positions of matched words), ``item_ids`` (matched items, as sorted distinct strings)
    and ``contaminated`` (at least one word and at least ``min_percent`` percent of words match).

    All rows are returned, including duplicates and rows with a null id. Null or empty text has no
    words in either input. Items with a null id can match but are not listed. An empty benchmark
    flags no documents. Long texts are not truncated. Other columns pass through.
    """
    rows = with_document_key(documents)
    overlaps = _find_overlaps(rows, benchmark, window, min_percent)
    # Count words before the join so the text column is not shuffled if the caller drops it.
    with_word_counts = rows.withColumn(
        "n_words", regexp_count(sanitize_text("row.text"), lit(_WORD_PATTERN))
    )
    return unpack_rows(
        lookup_by_size(with_word_counts, overlaps, DOCUMENT_KEY),
        n_words=col("n_words").cast("long"),
        hit_words=_covered_positions(coalesce("spans", array())),
        item_ids=coalesce("item_ids", array()),
        contaminated=coalesce("contaminated", lit(False)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    rows = with_document_key(documents)
    overlaps = _find_overlaps(rows, benchmark, window, min_percent)
    contaminated = measured(overlaps.df.where("contaminated").select(*DOCUMENT_KEY))
    return unpack_rows(lookup_for_texts(rows, contaminated, DOCUMENT_KEY, "left_anti"))


def _find_overlaps(
    rows: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> Measured:
    """Return ``spans``, ``item_ids`` and ``contaminated`` for each document with a match."""
    texts = rows.select(*DOCUMENT_KEY, sanitize_text("row.text"))
    with eager_shuffle_cleanup(rows.sparkSession):
        items = materialized(_tokenize_benchmark(benchmark, window))
        winnowers = _build_winnowers(items, window)
        occurrences = _verify_candidates(
            texts, _candidate_windows(texts, items, winnowers), items
        )
        return measured(_aggregate_by_document(occurrences, min_percent))


def _tokenize(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _least(*values: Column) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _sliding_aggregate(
    values: Column, size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``size`` elements."""
    first_values = F.slice(values, 1, greatest(F.size(values) - size + 1, lit(0)))
    return transform(
        first_values,
        lambda first, i: combine(first, *(get(values, i + j) for j in range(1, size))),
    )


def _span_text(words: Column, start: Column, size: Column) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, size))


def _tokenize_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (item_id, words, window size) for each benchmark item with at least one word."""
    return (
        benchmark.select(
            col("item_id").cast("string"), _tokenize(sanitize_text()).alias("words")
        )
        .withColumn("size", least(F.size("words"), lit(window)))
        .where("size > 0")
    )


def _build_winnowers(items: DataFrame, window: int) -> list[_Winnower]:
    """Build one winnower for full windows, plus one per power-of-two size bucket of shorter items."""
    short_sizes = sorted(
        {size for (size,) in items.select("size").distinct().collect()} - {window}
    )
    by_guarantee = groupby(short_sizes, lambda size: 1 << (size.bit_length() - 1))
    return [
        _Winnower(window, (window,)),
        *(_Winnower(t, tuple(sizes)) for t, sizes in by_guarantee),
    ]


def _fingerprints(
    texts: DataFrame, words: Column, winnowers: Sequence[_Winnower]
) -> DataFrame:
    """Return one row per fingerprint, with its winnower index (``sieve``) and first ``span``."""
    by_winnower = let(
        words,
        lambda tokens: array(
            *(winnower.fingerprints(tokens) for winnower in winnowers)
        ),
    )
    return (
        texts.select("*", posexplode_outer(by_winnower).alias("sieve", "fingerprints"))
        .select("*", posexplode_outer("fingerprints").alias("span", "fingerprint"))
        .where(col("fingerprint").isNotNull())
    )


def _candidate_windows(
    texts: DataFrame, items: DataFrame, winnowers: Sequence[_Winnower]
) -> DataFrame:
    """Collect each document's candidate windows around fingerprints shared with the benchmark."""
    join_keys = ["sieve", "fingerprint"]
    sizes = array(*(lit(list(winnower.sizes)) for winnower in winnowers))[col("sieve")]
    covers_item_size = array_contains(sizes, col("size"))
    item_fingerprints = _fingerprints(items, col("words"), winnowers).where(
        covers_item_size
    )
    doc_fingerprints = _fingerprints(texts, _tokenize(col("text")), winnowers).select(
        *DOCUMENT_KEY, "span", *join_keys
    )
    matches = lookup_by_size(
        doc_fingerprints,
        measured(item_fingerprints.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )

    extensions = array(*(winnower.extensions() for winnower in winnowers))[col("sieve")]
    window = struct((col("span") + col("shift")).alias("first"), "size")
    return (
        matches.select(*DOCUMENT_KEY, "span", inline(extensions))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(window).alias("windows"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the candidate windows that exactly match a window of a benchmark item."""
    size = col("size")
    starts = sequence(lit(0), F.size("words") - size)
    phrases = transform(starts, lambda start: _span_text(col("words"), start, size))
    item_windows = (
        items.select("item_id", "size", explode(phrases).alias("phrase"))
        .groupBy("phrase", "size")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )

    def add_phrases(words: Column) -> Column:
        return transform(
            "windows",
            lambda window: window.withField("n_words", F.size(words)).withField(
                "phrase", _span_text(words, window["first"], window["size"])
            ),
        )

    candidate_docs = lookup_for_texts(
        texts, measured(candidates), DOCUMENT_KEY, "inner"
    )
    windows = candidate_docs.select(
        *DOCUMENT_KEY, inline(let(_tokenize(col("text")), add_phrases))
    )
    return lookup_by_size(windows, measured(item_windows), ["phrase", "size"], "inner")


def _aggregate_by_document(occurrences: DataFrame, min_percent: int) -> DataFrame:
    """Merge each document's matches into maximal spans, keeping the result small enough to broadcast."""
    window = struct("first", (col("first") + col("size")).alias("end"))
    aggregated = occurrences.groupBy(*DOCUMENT_KEY, "n_words").agg(
        _covered_positions(sort_array(collect_set(window))).alias("hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except("hit", next_positions).alias("first"),
        array_except(next_positions, "hit").alias("end"),
    )
    is_contaminated = 100 * F.size("hit").cast("long") >= min_percent * col(
        "n_words"
    ).cast("long")
    return aggregated.select(
        *DOCUMENT_KEY,
        spans.alias("spans"),
        "item_ids",
        is_contaminated.alias("contaminated")
    )


def _covered_positions(spans: Column) -> Column:
    """Expand sorted (first, end) spans into the distinct positions they cover, in order."""
    covered = transform(spans, lambda span: sequence(span["first"], span["end"] - 1))
    return array_distinct(flatten(covered))
