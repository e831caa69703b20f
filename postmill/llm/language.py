"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions
and are interleaved, with one bit per language in each cell. ANDing an n-gram's cells therefore
gives a bitmask of the languages that contain it. Hits are counted per language and corrected for
each filter's false positive rate, and the text is assigned the highest-scoring language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    greatest,
    octet_length,
    struct,
    xxhash64,
)

from postmill.intermediate import materialized
from postmill.llm.rows import sanitize_text, unpack_rows, row_struct
from postmill.llm.words import mix64, slice_batches, slices_by_size
from postmill.session import shuffle_partitions

UNDETERMINED = "und"

# Maximum n-gram length in characters; the minimum is two.
_MAX_ORDER = 5
_N_PROBES = 3
_CELLS_PER_NGRAM = 16
_MAX_FILTER_BYTES = 64 * 1024**2

# Minimum frequency of an n-gram in a language, relative to its highest frequency in any language.
# This keeps quotations and foreign boilerplate out of a filter.
_MIN_RELATIVE_RATE = 0.2

_SLICE_BYTES = 64 * 1024
_NGRAMS_PER_PART = 2**20
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit b of ``planes[p, cell]`` is for ``languages[8 * p + b]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_MASK for plane in self.planes
        ]
        fill_ratio = (
            np.concatenate(set_bits)[: len(self.languages)] / self.planes.shape[1]
        )
        return fill_ratio**_N_PROBES

    def hit_shares(self, texts: list[str]) -> np.ndarray:
        """Return the n-gram hit rate per text and language, or NaN for texts with no n-grams."""
        mask_counts = np.zeros((len(self.planes), 256 * len(texts)))
        for text_idx, ngrams in _hash_ngrams(texts):
            probes = _probe_indices(ngrams, self.planes.shape[1])
            for plane, counts in zip(self.planes, mask_counts):
                masks = np.bitwise_and.reduce([plane[cells] for cells in probes])
                counts += np.bincount(256 * text_idx + masks, minlength=len(counts))
        by_mask = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(by_mask @ _BITS_OF_MASK)[:, : len(self.languages)]
        totals = by_mask[0].sum(axis=1, keepdims=True)
        return hits / np.where(totals > 0, totals, np.nan)


def train_filters(
    labelled: DataFrame, sample_bytes: int = 2_000_000
) -> LanguageFilters:
    """Build the filters from (text, lang). Rows with no label or no letters are ignored.

    Each language is trained on a hash-based sample of distinct, untruncated texts, totalling about
    ``sample_bytes`` and containing at least one text. The filters take at most 64 MB.
    """
    counts = (
        _sample_per_language(labelled, sample_bytes)
        .mapInArrow(_count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    frequent_ngrams = materialized(_filter_frequent_ngrams(materialized(counts)))
    vocab_sizes = dict(sorted(frequent_ngrams.groupBy("lang").count().collect()))
    n_planes = max(1, -(-len(vocab_sizes) // 8))
    target_cells = 2 * _CELLS_PER_NGRAM * max(vocab_sizes.values(), default=1)
    n_cells = 1 << (min(target_cells, _MAX_FILTER_BYTES // n_planes).bit_length() - 1)

    to_bits = partial(_filter_bits, languages=list(vocab_sizes), n_cells=n_cells)
    bits = frequent_ngrams.mapInArrow(to_bits, "word long, bits long")
    merged = bits.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_planes * n_cells // 8, "<i8")
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return LanguageFilters(
        tuple(vocab_sizes), words.view(np.uint8).reshape(n_planes, n_cells)
    )


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed solely from each row's full ``text``.

    ``score``, from 0 to 1, estimates the fraction of the text's n-grams that are frequent in the
    predicted language. It is low for mixed-language text and for languages not seen in training.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the filters
    are empty. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    other columns pass through.
    """
    labels = np.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positive_rates()

    def predict(texts: list[str]) -> pa.Array:
        scores = (filters.hit_shares(texts) - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
        # Append a column for UNDETERMINED, which is selected only if no language has a score.
        scores = np.pad(
            np.nan_to_num(scores, nan=-np.inf), ((0, 0), (0, 1)), constant_values=-1e18
        )
        columns = [
            pa.array(labels[scores.argmax(axis=1)]),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(texts, _SLICE_BYTES)
        return pa.concat_arrays([predict(texts[chunk].to_pylist()) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    prediction = identify.asNondeterministic()(sanitize_text()).alias("found")
    rows = documents.select(row_struct(), prediction)
    return unpack_rows(rows, lang_pred=col("found.lang_pred"), score=col("found.score"))


def drop_unidentified(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows that score at least ``min_score`` in a trained language, unchanged."""
    predictions = identify_language(
        documents.select("text", struct("*").alias("original")), filters
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_identified).select("original.*")


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    texts = (
        labelled.select(col("lang").cast("string"), sanitize_text())
        .where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    )
    fraction = greatest(sample_bytes / F.sum(octet_length("text")), F.min("draw"))
    # Small enough to broadcast: one row per language.
    fractions = broadcast(
        materialized(texts.groupBy("lang").agg(fraction.alias("share")))
    )
    sample = (
        texts.join(fractions, "lang")
        .where("draw <= share")
        .select("lang", "text")
        .distinct()
    )
    return sample.repartition(shuffle_partitions(labelled.sparkSession), "text")


def _filter_frequent_ngrams(counts: DataFrame) -> DataFrame:
    totals = broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    rate = col("n") / col("total")
    is_frequent = rate >= _MIN_RELATIVE_RATE * F.max(rate).over(
        Window.partitionBy("ngram")
    )
    flagged = counts.join(totals, "lang").withColumn("is_usual", is_frequent)
    return flagged.where("is_usual").select("lang", "ngram")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _NGRAMS_PER_PART):
        languages = batch["lang"].dictionary_encode()
        for text_idx, ngrams in _hash_ngrams(batch["text"].to_pylist()):
            table = pa.table(
                {
                    "lang": languages.indices.take(text_idx),
                    "ngram": ngrams.view(np.int64),
                }
            )
            groups = table.group_by(["lang", "ngram"], use_threads=False)
            lang, ngram, n = groups.aggregate([([], "count_all")]).columns
            counts = pa.table(
                {"lang": languages.dictionary.take(lang), "ngram": ngram, "n": n}
            )
            yield from counts.to_batches()


def _filter_bits(
    batches: Iterator[pa.RecordBatch], languages: list[str], n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Bloom filter bits to set for each (lang, ngram), indexed by 64-bit word."""
    lang_to_index = {language: index for index, language in enumerate(languages)}
    for batch in batches:
        plane, bit = np.divmod(
            [lang_to_index[lang] for lang in batch["lang"].to_pylist()], 8
        )
        for cells in _probe_indices(batch["ngram"].to_numpy().view(np.uint64), n_cells):
            word, byte = np.divmod(plane * n_cells + cells, 8)
            yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) in chunks of bounded size, regardless of text length."""
    all_symbols, all_text_idx = _normalize_texts(texts)
    for start in range(0, len(all_symbols), _NGRAMS_PER_PART):
        chunk = slice(start, start + _NGRAMS_PER_PART + _MAX_ORDER - 1)
        symbols = all_symbols[chunk].astype(np.uint64)
        text_idx = all_text_idx[chunk]
        hashes = symbols
        for order in range(2, _MAX_ORDER + 1):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + symbols[order - 1 :]
            in_bounds = text_idx[: len(hashes)] == text_idx[order - 1 :]
            in_bounds[_NGRAMS_PER_PART:] = False
            yield text_idx[order - 1 :][in_bounds], hashes[in_bounds]


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapsing runs of non-letters into a single space."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        ord(c.lower()[0] if c.isalpha() else " ") for c in map(chr, alphabet)
    ]
    symbols = char_map[code_points]
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    is_letter = symbols != ord(" ")
    keep_mask = np.r_[
        True, is_letter[1:] | is_letter[:-1] | (text_idx[1:] != text_idx[:-1])
    ]
    return symbols[keep_mask], text_idx[keep_mask]


def _probe_indices(ngrams: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Compute each n-gram's cell indices by double hashing. ``n_cells`` must be a power of two."""
    base_hash = mix64(ngrams).view(np.int64)
    stride = (base_hash >> 32) | 1
    return [(base_hash + probe * stride) & (n_cells - 1) for probe in range(_N_PROBES)]
