"""Document quality filters based on word statistics and compression ratios.

Prose has a predictable compression ratio. Text that compresses much further is repetitive, and text
that barely compresses is encoded or random. Short texts compress worse than long ones, so the
thresholds depend on length. Fixed-size chunks are checked as well, because a repetitive section and
a random section can average out to a normal overall ratio.

Each document is evaluated independently, in a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playledger.llm.arrays import (
    span_mask,
    group_equal_windows,
    group_counts,
    group_sums,
    sizes_to_offsets,
    offsets_to_group_ids,
    window_starts,
)
from playledger.llm.frames import Columns, block_udf_column, with_fields
from playledger.llm.texts import Words, byte_view, is_any_of, dictionary_encode

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, rejection_reason string, compression_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A band is (bytes, min ratio, max ratio); other sizes are interpolated."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.25),
        (256, 0.40, 0.88),
        (1024, 0.30, 0.72),
        (4096, 0.24, 0.62),
        (16384, 0.19, 0.56),
        (65536, 0.15, 0.53),
    )
    compression_level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 35

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratio for texts of these sizes."""
        knots, min_ratios, max_ratios = np.transpose(self.bands)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(knots), min_ratios), np.interp(
            log_sizes, np.log(knots), max_ratios
        )


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each text's word statistics, compression metrics, `kept` and `rejection_reason`.

    `base_failed` flags texts with too few words, or too many words in repeated trigrams. Null and
    empty texts get zero counts and a null ratio, and are rejected. Texts are never truncated, and a
    value exactly at a threshold passes. All rows are preserved, including duplicates and rows with
    a null id. Other columns pass through; those named like an output are overwritten.
    """
    return with_fields(docs, _quality_column(rules))


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that `with_quality` keeps, with all their columns unchanged."""
    return docs.filter(_quality_column(rules)["kept"])


def _quality_column(rules: QualityRules) -> Column:
    return block_udf_column(
        partial(_evaluate_quality, rules), _SCHEMA, text=col("text").cast("string")
    )


def _evaluate_quality(rules: QualityRules, block: pa.RecordBatch) -> Columns:
    data, offsets = byte_view(block["text"])
    metrics = {
        "n_symbols": group_counts(is_any_of(data, SYMBOLS), offsets),
        **_word_statistics(block["text"]),
        **_chunk_statistics(rules, data, offsets),
    }
    sizes = np.diff(offsets)
    ratio = _compression_ratios(rules, data, offsets[:-1], offsets[1:])
    min_ratio, max_ratio = rules.band(sizes)
    too_short = metrics["n_words"] < rules.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    n_outlier_chunks = (
        metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
    )
    violations = {
        "too_few_words": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": 100 * n_outlier_chunks
        > rules.max_odd_chunk_percent * metrics["n_chunks"],
    }
    reason = np.select(list(violations.values()), list(violations), "")
    return metrics | {
        "base_failed": too_short | too_many_repeats,
        "kept": reason == "",
        "rejection_reason": pa.array(reason, mask=reason == ""),
        "compression_ratio": pa.array(ratio, mask=sizes == 0),
    }


def _word_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    word_ids, distinct_words = dictionary_encode(words.values)
    doc_word_ids = offsets_to_group_ids(words.offsets) * len(distinct_words) + word_ids
    starts = window_starts(words.offsets, REPEAT_WINDOW)
    order, group_offsets = group_equal_windows(doc_word_ids, starts, REPEAT_WINDOW)
    repeat_starts = starts[
        order[np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))]
    ]
    repeat_mask = span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_ids))
    return {
        "n_words": words.counts,
        "word_chars": group_sums(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_repeat_words": group_counts(repeat_mask, words.offsets),
        "n_dup_lines": _count_duplicate_lines(*byte_view(texts)),
    }


def _count_duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    counts = []
    for start, end in pairwise(offsets):
        lines = [
            line for line in data[start:end].tobytes().split(b"\n") if line.strip()
        ]
        counts.append(len(lines) - len(set(lines)))
    return counts


def _chunk_statistics(
    rules: QualityRules, data: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Count each text's total, repetitive and incompressible chunks.

    All chunks are full size, so the last may overlap the previous one to cover the end of the text.
    """
    sizes = np.diff(offsets)
    chunk_size = rules.chunk_bytes
    chunk_offsets = sizes_to_offsets(
        np.where(sizes >= chunk_size, -(-sizes // chunk_size), 0)
    )
    text_indices = offsets_to_group_ids(chunk_offsets)
    chunk_indices = np.arange(len(text_indices)) - chunk_offsets[text_indices]
    ends = np.minimum(
        offsets[text_indices] + (chunk_indices + 1) * chunk_size,
        offsets[text_indices + 1],
    )
    ratio = _compression_ratios(rules, data, ends - chunk_size, ends)
    min_ratio, max_ratio = rules.band(chunk_size)
    return {
        "n_chunks": np.diff(chunk_offsets),
        "n_repetitive_chunks": group_counts(ratio < min_ratio, chunk_offsets),
        "n_incompressible_chunks": group_counts(ratio > max_ratio, chunk_offsets),
    }


def _compression_ratios(
    rules: QualityRules, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        rules.compression_level, write_content_size=False
    ).compress
    compressed_sizes = [
        len(compress(data[start:end])) for start, end in zip(starts, ends)
    ]
    return np.array(compressed_sizes) / np.maximum(ends - starts, 1)
