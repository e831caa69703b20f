"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15


def slices_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``max_bytes`` plus one text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with ``slices_by_size`` on their ``text`` column to bound task memory."""
    return (
        batch[part]
        for batch in batches
        for part in slices_by_size(batch["text"], max_bytes)
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def column_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one value per range of ``data``; inverse of ``column_buffers``."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each span of word hashes, in constant time per span."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_HASH_BASE), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts])
        * powers(pow(_HASH_BASE, -1, 2**64))[starts]
    )


@dataclass(frozen=True)
class Words:
    """64-bit word hashes for a batch of texts. Text i spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``hashes`` offset of each ``size``-word window in each text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace and hash each word. Texts must not be null."""
    data, text_bounds = column_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        _hash_byte_ranges(data, starts, ends), np.searchsorted(starts, text_bounds)
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - offset).astype(np.uint64)
        return mix64(
            (uint64_view[offset] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _HASH_BASE
        )

    hashes = hash_block(starts, ends)
    long_word_idx = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    block_offsets = starts[word_idx] + 8 * concat_ranges(
        np.ones_like(long_word_idx), n_extra_blocks
    )
    np.add.at(hashes, word_idx, hash_block(block_offsets, ends[word_idx]))
    return hashes
