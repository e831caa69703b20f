"""Tests for the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postmill.llm.packed import pack_fixed, pack_varints, unpack_fixed, unpack_varints
from postmill.llm.words import slices_by_size, span_hashes, split_words

TEXTS = st.lists(st.text("ab \t\n\x0b\x00\x1fé\xa0", max_size=60), max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, size):
    tokenized = [text.encode().split() for text in texts]
    expected = [
        tuple(doc_words[i : i + size])
        for doc_words in tokenized
        for i in range(len(doc_words) - size + 1)
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    hashes = span_hashes(words.hashes, words.windows(size)[1], size).tolist()
    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * 40,
        "a" * 41,
    ]
    assert len(set(split_words(pa.array(variants)).hashes)) == len(variants)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_slices_cover_all_texts_in_order(texts):
    assert [
        t
        for batch_slice in slices_by_size(pa.array(texts, pa.string()), 50)
        for t in texts[batch_slice]
    ] == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_packing_round_trips(numbers):
    values = np.array(numbers, np.int64)
    offsets = np.array([0, len(numbers) // 2, len(numbers)])
    assert unpack_varints(pack_varints(values, offsets)).tolist() == numbers
    assert (
        unpack_varints(pack_varints(values, offsets)[1:]).tolist()
        == numbers[offsets[1] :]
    )
    low_bits, unpacked_offsets = unpack_fixed(pack_fixed(values, offsets, 6), 6)
    assert (low_bits.tolist(), unpacked_offsets.tolist()) == (
        [n % 2**48 for n in numbers],
        offsets.tolist(),
    )
