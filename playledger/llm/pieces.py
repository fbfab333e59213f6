"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Training on varying segmentations of the same text makes a model robust to spelling variation.
Sampling is seeded by the row's key, so the output is deterministic across task retries,
repartitioning and reruns. Encoding and decoding each take a single scan with no shuffle.

As in SentencePiece, a space is prepended to each text. No normalization is applied. Characters
outside the vocabulary fall back to bytes, as does a literal SentencePiece whitespace marker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from playledger.llm.arrays import group_counts, sizes_to_offsets
from playledger.llm.frames import Columns, block_udf_column, with_fields
from playledger.llm.piece_lattice import NO_PIECE, Sampler, Vocabulary
from playledger.llm.texts import (
    to_binary_array,
    byte_view,
    flatten_lists,
    to_list_array,
    propagate_nulls,
)

_SPACE = ord(" ")


def with_sampled_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.3,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add each text's `piece_ids`, `n_pieces`, and a `lossless` flag from a round-trip check.

    A lower `alpha` gives more varied segmentations; use a different `seed` for each epoch. Null
    text yields null ids and empty text an empty array, both with 0 pieces. Texts are never
    truncated. The row count is preserved; rows with the same text and key (including a null key)
    get the same pieces. Other columns pass through; those named like an output are overwritten.
    """
    encoded = block_udf_column(
        _Encoder(vocabulary, alpha),
        "piece_ids array<int>, n_pieces long, lossless boolean",
        text=col("text").cast("string"),
        seed=xxhash64(lit(seed), col(key).cast("string")),
    )
    return with_fields(docs, encoded)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids` into `text`, overwriting any existing column of that name.

    A null array yields null text. Control ids, null elements and out-of-range ids are skipped.
    """

    def decode(block: pa.RecordBatch) -> Columns:
        return {"text": _decode_pieces(vocabulary, block["piece_ids"])}

    ids = col("piece_ids").cast("array<int>")
    return with_fields(df, block_udf_column(decode, "text string", piece_ids=ids))


class _Encoder:
    """Encodes record batches. The sampler has large tables, so it is built lazily in the task."""

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        self._vocabulary, self._alpha = vocabulary, alpha
        self._sampler: Sampler | None = None

    def __call__(self, block: pa.RecordBatch) -> Columns:
        self._sampler = self._sampler or Sampler(self._vocabulary, self._alpha)
        texts = block["text"]
        data, offsets = byte_view(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + sizes_to_offsets(non_empty)
        sampled_ids = np.empty(0, np.int32)
        if non_empty.any():
            sampled_ids = self._sampler.sample(data, offsets, block["seed"].to_numpy())
        is_piece_end = sampled_ids != NO_PIECE
        counts = group_counts(is_piece_end, offsets)
        ids = propagate_nulls(
            to_list_array(sampled_ids.compress(is_piece_end), sizes_to_offsets(counts)),
            texts,
        )
        lossless = pc.equal(_decode_pieces(self._vocabulary, ids), texts).fill_null(
            True
        )
        return {"piece_ids": ids, "n_pieces": counts, "lossless": lossless}


def _decode_pieces(vocabulary: Vocabulary, piece_ids: pa.ListArray) -> pa.StringArray:
    ids, list_offsets = flatten_lists(piece_ids)
    piece_bytes = pa.array([b"", *vocabulary.spellings, b""], pa.binary())
    indices = (
        np.clip(ids.fill_null(NO_PIECE).to_numpy(), NO_PIECE, len(vocabulary.spellings))
        + 1
    )
    data, byte_offsets = byte_view(piece_bytes.take(indices))
    byte_offsets = byte_offsets[list_offsets]
    has_prefix = np.diff(byte_offsets) > 0
    has_prefix[has_prefix] = data[byte_offsets[:-1][has_prefix]] == _SPACE
    texts = to_binary_array(
        np.delete(data, byte_offsets[:-1][has_prefix]),
        byte_offsets - sizes_to_offsets(has_prefix),
    )
    return propagate_nulls(texts.view(pa.string()), piece_ids)
