"""Word n-gram shingling and MinHash sketches for estimating Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postmill.llm.words import (
    binary_column,
    sizes_to_bounds,
    column_buffers,
    mix64,
    concat_ranges,
    span_hashes,
    split_words,
)

SKETCH_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lower-cased word n-grams and each text's bounds in that array.

    A text with at least one but fewer than ``n`` words produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    shingle_sizes = np.minimum(words.counts, n)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    return span_hashes(
        words.hashes, starts, np.repeat(shingle_sizes, n_shingles)
    ), sizes_to_bounds(n_shingles)


def minhash_sketches(texts: pa.Array, n: int) -> pa.Array:
    """Compute ``SKETCH_SIZE`` 16-bit MinHash values per text. Each text must contain a word.

    Two sketches match at a given position with probability equal to the texts' Jaccard similarity.
    """
    hashes, bounds = shingle_hashes(texts, n)
    values = hashes.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(values * factor, bounds[:-1]) for factor in _MULTIPLIERS
    ]
    sketches = mix64(np.column_stack(min_hashes).astype(np.uint64)).astype("<u2")
    return binary_column(sketches.ravel(), SKETCH_SIZE * np.arange(len(texts) + 1))


def sketch_matrix(column: pa.Array) -> np.ndarray:
    """Return the output of ``minhash_sketches`` as a matrix with one row per text."""
    return column_buffers(column)[0].view("<u2").reshape(-1, SKETCH_SIZE)
