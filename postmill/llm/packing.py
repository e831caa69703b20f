"""Harmonic bin packing of token sequences (Lee and Lee, Journal of the ACM, 1985).

A piece longer than 1/(j + 1) and at most 1/j of the capacity is in size class j, and a sequence of
that class holds exactly j pieces. Placement needs no global state, so each task packs its own
partition without a shuffle, keeping one open sequence per class.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from postmill.llm.rows import sanitize_text
from postmill.llm.tokens import TextEncoder, WordEncoder
from postmill.llm.words import slice_batches

_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_SCHEMA = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])

_ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 4 * 1024**2
_SEQUENCES_PER_BATCH = 256
# Low bits of sequence_id reserved for the per-task counter; the high bits hold the partition id.
_SEQUENCE_BITS = 40


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]),
        )


@dataclass(frozen=True)
class HarmonicSizeClasses:
    """Size classes for packing sequences of ``capacity`` tokens.

    A piece that would leave more than ``max_padding`` of its slot empty is split to fill a smaller
    slot, with a remainder of at least ``min_rest`` tokens. With ``max_padding=1``, only pieces that
    exceed the capacity are split this way. Pieces of class ``n_classes`` or higher are concatenated
    and split at sequence boundaries, as are pieces left in open sequences when the input ends.
    """

    capacity: int = 4096
    n_classes: int = 24
    max_padding: float = 0.03
    min_rest: int = 32

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack documents into sequences, yielding each as soon as it is complete."""
        open_sequences: dict[int, list[Piece]] = {}
        mixed_sequence: list[Piece] = []
        for document in documents:
            for size_class, piece in self._fitted(document):
                if size_class >= self.n_classes:
                    yield from self._lay_end_to_end(piece, mixed_sequence)
                    continue
                open_sequences.setdefault(size_class, []).append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
        for sequence in open_sequences.values():
            for piece in sequence:
                yield from self._lay_end_to_end(piece, mixed_sequence)
        if mixed_sequence:
            yield mixed_sequence

    def _fitted(self, remainder: Piece) -> Iterator[tuple[int, Piece]]:
        """Split a document into (size class, piece) pairs."""
        while length := len(remainder.ids):
            size_class = max(1, self.capacity // length)
            if size_class * length < (1 - self.max_padding) * self.capacity:
                max_length = length - self.min_rest
                size_class = (
                    self.capacity // (max_length + 1) + 1
                    if max_length > 0
                    else self.n_classes
                )
            if size_class < self.n_classes:
                length = self.capacity // size_class
            piece, remainder = remainder.split(length)
            yield size_class, piece

    def _lay_end_to_end(
        self, remainder: Piece, sequence: list[Piece]
    ) -> Iterator[list[Piece]]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(len(piece.ids) for piece in sequence)
            piece, remainder = remainder.split(free_capacity)
            sequence.append(piece)
            if len(piece.ids) == free_capacity:
                yield sequence.copy()
                sequence.clear()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    size_classes: HarmonicSizeClasses = HarmonicSizeClasses(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text), append ``eos_id`` to each document and pack the ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids``, as
    little-endian uint32 values. A sequence's rows are adjacent and in order. The tokenizer file is
    read on the driver and broadcast. For ``by_word``, see ``WordEncoder``.

    A null or empty text encodes to just ``eos_id``. A long text spans as many sequences as needed.
    Duplicate rows and null document ids are packed normally. Empty input produces no sequences.
    Other columns are dropped. Rows are sorted within partitions, so task retries are deterministic.
    """
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")
    # Broadcast the encoder so each worker loads it once. The tokenizers library retains memory for
    # every instance, and sharing one also lets later tasks reuse the cache of encoded words.
    encoder_cls = WordEncoder if by_word else TextEncoder
    encoder = documents.sparkSession.sparkContext.broadcast(encoder_cls(vocabulary))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        sequences = enumerate(
            size_classes.pack(_tokenize_batches(batches, encoder.value, eos_id))
        )
        while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _pieces_to_record_batch(sequence_batch)

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    pieces = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SCHEMA
    )
    partition_prefix = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return pieces.withColumn("sequence_id", partition_prefix + col("sequence_id"))


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicSizeClasses.capacity
) -> DataFrame:
    """Assemble ``pack_documents`` output into training sequences, one row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` token ids, right-padded with ``pad_id`` to exactly ``capacity``.
    ``offsets`` and ``doc_ids`` give each piece's start and document for attention masking. Empty
    input produces no sequences. A sequence over ``capacity`` fails the job to avoid losing tokens.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        token_ids, _ID_BYTES * capacity, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    overflow_error = raise_error(f"a sequence has more than {capacity} tokens")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        when(col("n_tokens") <= capacity, padded)
        .otherwise(overflow_error)
        .alias("ids"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[Piece]:
    for batch in slice_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, sizes = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, np.cumsum(sizes), eos_id).astype(
            "<u4", copy=False
        )
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids_with_eos, np.cumsum(sizes + 1))
        ):
            # Copy so that a piece in an open sequence does not keep the whole batch in memory.
            yield Piece(doc_id, len(token_ids), 0, token_ids.copy())


def _pieces_to_record_batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            length = len(piece.ids)
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids.tobytes())
            offset += length
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
