"""Byte- and word-level operations on Arrow text columns, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playledger.llm.arrays import sizes_to_offsets, run_offsets

WHITESPACE = b" \t\n\v\f\r"
BLOCK_SIZE = 3 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_size: int = BLOCK_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so `column` holds at most `target_size` elements plus one more row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(lengths)[:-1] // target_size)
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array as a ragged array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each group's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Convert an Arrow list array to a ragged array, treating nulls as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    """Return `values` with nulls wherever `source` is null."""
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that occur in `byte_set`."""
    lookup_table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def content_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    raw_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the word `values`, per-text `offsets` and each word's byte offset."""

    values: pa.StringArray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        """Split texts on runs of ASCII separators. Null text has no words."""
        data, byte_offsets = byte_view(texts)
        is_word_byte = ~is_any_of(data, separators)
        follows_word_byte = np.zeros(len(data) + 1, bool)
        follows_word_byte[1:] = is_word_byte
        follows_word_byte[byte_offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = data[is_word_byte]
        values = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        word_starts = np.flatnonzero(is_word_start)
        return cls(
            values.view(pa.string()),
            np.searchsorted(word_starts, byte_offsets),
            word_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return each word's content hash."""
        word_ids, vocabulary = dictionary_encode(self.values)
        return content_hashes(vocabulary)[word_ids]
