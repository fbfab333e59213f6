"""Tokenize text with a `tokenizers` vocabulary and split the token ids into bounded-length chunks."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playledger.llm.arrays import sizes_to_offsets, offsets_to_group_ids
from playledger.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    select_texts,
)
from playledger.llm.texts import (
    Words,
    to_binary_array,
    split_batches,
    byte_view,
    is_any_of,
    dictionary_encode,
)

_WORD_CACHE_SIZE = 400_000
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
# Covers several kinds of words, separated by every kind of whitespace.
_PROBE_TEXT = (
    f"It's  a\ttest,\n\nof 12 34\vNaïve\f(words.)\r\n- end... {_LATIN_LETTERS} x.'s "
)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `max_length` ids.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (packed as little-endian uint32).
    A null or empty text yields only the EOS id, and long texts are never truncated. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the maximum text. No other
    column is read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in split_batches(batches):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, offsets = encoder.encode(block["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            yield _split_into_pieces(
                block["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    texts = select_texts(deduplicate_by_key(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-doc_lengths // max_length))
    doc_idx = offsets_to_group_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] - piece_idx * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": to_binary_array(ids, sizes_to_offsets(piece_lengths)),
        }
    )


class Encoder:
    """Per-task tokenizer with a word-level cache.

    Many tokenizers drop whitespace and split words from punctuation. For those, each distinct word
    is encoded only once, and words of plain Latin letters go directly to the subword model. A probe
    text checks that this fast path matches the tokenizer's ids; if not, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._subwords = self._tokenizer.model.tokenize
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self._known: dict[str, bytes] = {}
        self._by_words = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array, without adding special tokens."""
        if self._by_words:
            data, byte_offsets = self._encode_words(texts)
        else:
            data, byte_offsets = byte_view(
                pa.array(map(self._ids, texts.fill_null("").to_pylist()))
            )
        return data.view(np.uint32), byte_offsets // 4

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts))
        word_ids, dictionary = dictionary_encode(words.values)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        distinct_words = dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [self._known.get(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        data, byte_offsets = byte_view(encoded.take(word_ids))
        return data, byte_offsets[words.offsets]

    def _learn(self, word: str) -> bytes:
        if word.strip(_LATIN_LETTERS):
            ids = self._ids(word)
        else:
            tokens = self._subwords(word.translate(self._spellings))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self._known[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spelling(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter for input to the subword model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a comma or period to reduce distinct words."""
    data, byte_offsets = byte_view(texts)
    punct_idx = np.flatnonzero(is_any_of(data[1:], b",.")) + 1
    punct_idx = punct_idx[is_any_of(data[punct_idx - 1], ascii_lowercase.encode())]
    return to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        byte_offsets + np.searchsorted(punct_idx, byte_offsets),
    )
