"""Tests that sequence packing preserves all tokens and follows the harmonic size classes."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from postmill.llm import tokens
from postmill.llm.packing import (
    HarmonicSizeClasses,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import make_documents_df, random_words


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_lengths(size_classes, lengths):
    pieces = (
        Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in sequence] for sequence in size_classes.pack(pieces)
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_pieces_reconstruct_document_token_ids(spark, name, by_word):
    rng = random.Random(1)
    path = vocabulary_path(f"{name}.json")
    rows = [(n, " ".join(random_words(rng, rng.randrange(90)))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "No id."),
        rows[7],
        (202, "é, long. " * 20_000),
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), path, 2, HarmonicSizeClasses(256), by_word
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    sequences = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4", piece.length).tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert end <= 256


def test_empty_input_produces_no_sequences(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, []), vocabulary_path("word_bpe_49k.json"), 2
    )
    assert pieces_df.isEmpty()
    assert build_padded_sequences(pieces_df, pad_id=0).isEmpty()


def test_padded_sequences_order_pieces_and_raise_on_overflow(spark):
    def pack_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [(0, 2, 1, None, pack_ids(2)), (0, 0, 2, 7, pack_ids(70_000, 2))]
    rows += [(1, 0, 5, 7, pack_ids(0, 1, 2, 3, 4))]
    schema = "sequence_id long, offset long, length long, doc_id long, ids binary"
    pieces_df = spark.createDataFrame(rows, schema)
    assert sorted(
        build_padded_sequences(pieces_df, pad_id=300, capacity=5).collect()
    ) == [
        (0, 3, [0, 2], [7, None], pack_ids(70_000, 2, 2, 300, 300)),
        (1, 5, [0], [7], pack_ids(0, 1, 2, 3, 4)),
    ]
    with pytest.raises(PySparkException, match="more than 4 tokens"):
        build_padded_sequences(pieces_df, pad_id=300, capacity=4).collect()


def test_size_class_j_packs_j_documents_per_sequence():
    lengths = [40, 30, 70, 26, 50, 33, 34]
    sequences = packed_lengths(HarmonicSizeClasses(100, max_padding=1), lengths)
    assert sequences == [[70], [40, 50], [30, 26, 33], [34]]


def test_padding_stays_within_limit_for_all_lengths():
    lengths = list(range(1, 9000))
    random.Random(2).shuffle(lengths)
    sequence_lengths = list(map(sum, packed_lengths(HarmonicSizeClasses(), lengths)))
    assert sum(sequence_lengths) == sum(lengths)
    assert 0.97 * 4096 <= min(sequence_lengths[:-1]) <= max(sequence_lengths) <= 4096


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 3000)
    vocabulary = Path(vocabulary_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    word_encoder = tokens.WordEncoder(vocabulary)
    text_encoder = tokens.TextEncoder(vocabulary)
    fragments = [
        *"abstZJ .,'!7 \t\n\x0b\x1c\x00\xa0 ́̌éİΣß語😀",
        "<|endoftext|>",
        "'ll",
    ]
    rng = random.Random(3)
    for n_texts in (1, 1000, 1000, 1000):
        texts = pa.array(
            "".join(rng.choices(fragments, k=n % 25)) for n in range(n_texts)
        )
        for actual, expected in zip(
            word_encoder.encode(texts), text_encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()
