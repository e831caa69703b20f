"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postmill.llm.words import (
    binary_column,
    sizes_to_bounds,
    column_buffers,
    concat_ranges,
    slices_by_size,
)

_MAX_KNOWN_WORDS = 1_000_000
_WORDS_PER_CALL = 500


class TextEncoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for text_slice in slices_by_size(texts):
            encoded = self._ids(texts[text_slice].to_pylist())
            parts.append(
                (np.fromiter(chain(*encoded), np.uint32), list(map(len, encoded)))
            )
        return _concat_encodings(parts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per distinct word, giving the same ids several times faster.

    Valid for BPE vocabularies with an end-of-word suffix, which drop whitespace and never combine
    letters and punctuation in one token.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "encoding by word needs a vocabulary that marks the ends of words"
            )
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[
            [i for token, i in token_to_id.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_bounds = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_idx = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        sizes = self._sizes[cache_idx]
        ids = self._known_ids[
            concat_ranges(sizes_to_bounds(self._sizes)[cache_idx], sizes)
        ]
        return ids, np.diff(sizes_to_bounds(sizes)[word_bounds])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids, self._sizes = super().encode(self._known)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        if len(self._known) > _MAX_KNOWN_WORDS:
            self._forget()
        cache_idx = (
            pc.index_in(unique_words, self._known).fill_null(-1).to_numpy().copy()
        )
        is_alpha = pc.utf8_is_alpha(unique_words).to_numpy(zero_copy_only=False)
        alpha_idx, other_idx = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        uncached_idx = np.concatenate([alpha_idx, other_idx])
        cache_idx[uncached_idx] = len(self._known) + np.arange(len(uncached_idx))
        parts = [(self._known_ids, self._sizes)]
        for start in range(0, len(alpha_idx), _WORDS_PER_CALL):
            parts.append(
                self._encode_plain(
                    unique_words.take(alpha_idx[start : start + _WORDS_PER_CALL])
                )
            )
        parts.append(super().encode(unique_words.take(other_idx)))
        self._known_ids, self._sizes = _concat_encodings(parts)
        self._known = pa.concat_arrays([self._known, unique_words.take(uncached_idx)])
        return cache_idx

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one joined text, or separately if normalization splits any."""
        ids = np.array(self._ids([" ".join(words.to_pylist())])[0], np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return super().encode(words)
        return ids, np.diff(word_ends, prepend=-1)


def _concat_encodings(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = zip(*parts)
    return np.concatenate(ids), np.concatenate(sizes)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and before a period or comma that follows a letter a-z."""
    data, text_bounds = column_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_start = in_word & ~np.roll(in_word, 1) | is_punctuation & np.roll(is_letter, 1)
    word_bytes = data[in_word]
    words = binary_column(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words.view(pa.string()), np.searchsorted(
        np.flatnonzero(is_start), text_bounds
    )
