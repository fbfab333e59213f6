"""Suffix-array deduplication: remove every long byte string that occurs more than once.

A suffix array of the whole corpus does not fit on one machine, so identical substrings are first
routed to the same shard. Each byte window has an *anchor*, its short substring with the minimum
hash, and consecutive windows with the same anchor form a *segment*. Identical windows have
identical anchors.

- A segment with a unique anchor contains no duplicates, so its bytes are never shuffled.
- Identical segments, detected by a 128-bit digest, are marked as duplicates in full, and only one
  representative is processed further.
- A skewed anchor, one with many distinct segments, is widened with surrounding bytes to split it.
- The remaining segments are sharded by the position of their anchor's first occurrence, so most
  overlapping segments are co-located and can be merged. Each shard's suffixes are sorted by
  external induced sorting, and adjacent suffixes with a long enough common prefix are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, floor, log, struct

from playledger.llm.arrays import (
    span_mask,
    gram_hashes,
    group_sums,
    merge_overlapping_spans,
    mix,
    sizes_to_offsets,
    offsets_to_group_ids,
    group_ids_at,
    concat_ranges,
    run_offsets,
    sliding_window_min,
)
from playledger.llm.frames import (
    Columns,
    remove_spans,
    map_blocks,
    deduplicate_by_key,
    hash_partition_id,
    count_partitions_needed,
    to_absolute_spans,
    stored,
    get_max_tasks,
    select_texts,
)
from playledger.llm.induced_sorting import sort_suffixes
from playledger.llm.spill import MemoryBudget, AppendOnlyArray
from playledger.llm.texts import to_binary_array, byte_view, to_list_array
from playledger.operators.frames import lookup, union_all

# `lead` is the byte offset of the anchor within its segment.
_SEGMENT_SCHEMA = (
    "anchor long, digest binary, doc_id long, start int, size int, lead int"
)
_SPAN_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
_SEPARATOR = 256
_MAX_SHARD_BYTES = 1 << 30
_WINDOW_BATCH_SIZE = 1 << 15
_ANCHOR_WIDENING = 8


@dataclass(frozen=True)
class ShardConfig:
    """Partitioning settings for the duplicate search. They do not affect the result.

    `shard_bytes` is the target shard size; shards grow up to a gigabyte if it would create too many
    tasks. `memory_bytes` limits each array and queue used to sort a shard, whatever the shard size.
    """

    anchor_bytes: int = 96
    max_anchor_segments: int = 4096
    shard_bytes: int = 3 << 20
    memory_bytes: int = 16 << 20


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shards: ShardConfig = ShardConfig()
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, the maximal `removed` spans and the `kept` bytes, which may be cut
    mid-character. All occurrences are removed, including overlapping ones within a document.
    Duplicates are detected on the original input and never cross document boundaries.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest text is kept. Other columns pass
    through, but added columns overwrite existing ones with the same name.
    """
    if not 1 <= shards.anchor_bytes <= length:
        raise ValueError("an anchor takes between one byte and a whole string")
    docs = deduplicate_by_key(docs)
    duplicate_spans, candidates = _prefilter_segments(
        select_texts(docs), length, shards
    )
    find_repeats = partial(
        _find_repeats_in_shard, length, MemoryBudget(shards.memory_bytes)
    )
    matched_spans = _partition_by_shard(candidates, shards.shard_bytes).mapInArrow(
        find_repeats, _SPAN_SCHEMA
    )
    return remove_spans(
        docs,
        stored(matched_spans).unionByName(stored(duplicate_spans)),
        _remove_byte_spans,
        _RESULT_SCHEMA,
    )


def _partition_by_shard(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Create one partition per shard, grouping anchors with many segments into fewer shards."""
    total_bytes = segments.agg(F.sum("size")).first()[0]
    num_shards = min(
        count_partitions_needed(total_bytes, shard_bytes), get_max_tasks(segments)
    )
    num_shards = max(num_shards, count_partitions_needed(total_bytes, _MAX_SHARD_BYTES))
    range_bytes = shard_bytes / 16 / F.pow(8, ceil(log(8.0, "variants")))
    partition_key = struct("home.doc_id", floor(col("home.start") / range_bytes))
    partitioned = segments.repartitionById(
        num_shards, hash_partition_id(partition_key, num_shards).cast("int")
    )
    return partitioned.select("doc_id", "start", "data").sortWithinPartitions(
        "doc_id", "start"
    )


def _prefilter_segments(
    texts: DataFrame, length: int, shards: ShardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments, and the candidates for suffix sorting."""
    segments = stored(
        map_blocks(
            texts,
            partial(_extract_segments, length, shards.anchor_bytes),
            _SEGMENT_SCHEMA,
        )
    )
    span_dfs = []
    candidate_dfs = []
    offsets = length - shards.anchor_bytes + 1
    while True:
        duplicates, candidates = _compare_by_anchor(segments)
        span_dfs.append(duplicates.selectExpr("doc_id", "start", "start + size AS end"))
        has_bytes = "data" in candidates.columns
        candidates = stored(
            candidates if has_bytes else _with_segment_bytes(candidates, texts)
        )
        is_skewed = col("variants") > shards.max_anchor_segments
        if offsets == 1 or candidates.filter(is_skewed).isEmpty():
            return union_all(span_dfs), union_all([*candidate_dfs, candidates])
        candidate_dfs.append(candidates.filter(~is_skewed))
        offsets = count_partitions_needed(offsets, _ANCHOR_WIDENING)
        widen = partial(_widen_anchors, length, offsets)
        schema = f"{_SEGMENT_SCHEMA}, data binary"
        segments = stored(
            map_blocks(candidates.filter(is_skewed), widen, schema, sized_by="data")
        )


def _compare_by_anchor(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicates, and one segment per digest for anchors with multiple digests."""
    repeated_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    matched_segments = stored(
        segments.join(stored(repeated_anchors), "anchor", "left_semi")
    )
    segment_struct = struct(
        *[name for name in segments.columns if name not in ("anchor", "digest")]
    )
    distinct_segments = stored(
        matched_segments.groupBy("anchor", "digest").agg(
            count("*").alias("n"), F.min(segment_struct).alias("first")
        )
    )
    first_occurrence = F.min(struct("first.doc_id", "first.start")).alias("home")
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        count("*").alias("variants"), first_occurrence
    )
    candidates = lookup(
        distinct_segments, anchor_stats.filter("variants > 1"), "anchor", "inner"
    )
    return (
        matched_segments.join(
            distinct_segments.filter("n > 1"), ["anchor", "digest"], "left_semi"
        ),
        candidates.select("variants", "home", "first.*"),
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as `data`, grouping by document so each text is joined only once."""
    segments_by_doc = segments.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("wanted")
    )
    slice_expr = "transform(wanted, s -> struct(s, substring(bytes, s.start + 1, s.size) AS data))"
    joined = texts.selectExpr("doc_id", "binary(text) AS bytes").join(
        segments_by_doc, "doc_id"
    )
    return joined.selectExpr(f"inline({slice_expr})").select("s.*", "data")


def _extract_segments(length: int, anchor_bytes: int, block: pa.RecordBatch) -> Columns:
    data, byte_offsets = byte_view(block["text"])
    change_positions, anchor_starts = _find_anchor_changes(data, length, anchor_bytes)
    starts = np.union1d(change_positions, byte_offsets[byte_offsets < len(data)])
    row_indices = group_ids_at(byte_offsets, starts)
    ends = np.minimum(
        np.append(starts[1:], len(data)) + length - 1, byte_offsets[row_indices + 1]
    )
    has_full_window = ends - starts >= length
    starts, ends, row_indices = (
        starts[has_full_window],
        ends[has_full_window],
        row_indices[has_full_window],
    )
    anchor_starts = anchor_starts[group_ids_at(change_positions, starts)]
    return {
        "anchor": _hash_windows(data, anchor_starts, anchor_bytes),
        "digest": [
            xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)
        ],
        "doc_id": block["doc_id"].take(row_indices),
        "start": starts - byte_offsets[row_indices],
        "size": ends - starts,
        "lead": anchor_starts - starts,
    }


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window positions where the anchor changes, and the start of each new anchor."""
    batch_changes = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        batch_data = data[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1
        ].astype(np.uint64)
        hashes = mix(gram_hashes(batch_data, anchor_bytes))
        # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
        packed_hashes = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_starts = sliding_window_min(
            packed_hashes, length - anchor_bytes + 1
        ).astype(np.uint32)
        run_starts = run_offsets(anchor_starts)[:-1]
        batch_changes.append(
            np.array([run_starts, anchor_starts[run_starts]]) + batch_start
        )
    changes = np.concatenate(batch_changes, axis=1)
    return changes[:, run_offsets(changes[1])[:-1]]


def _widen_anchors(length: int, offsets: int, block: pa.RecordBatch) -> Columns:
    """Split segments by the anchor's offset within each window, in bins of width `offsets`.

    The new anchor is the byte range shared by all windows in a bin. Identical windows still get the
    same anchor, and with a bin width of 1 the anchor is the whole window.
    """
    data, byte_offsets = byte_view(block["data"])
    anchor_starts = block["lead"].to_numpy()
    last_window_starts = np.diff(byte_offsets) - length
    first_bins = (anchor_starts - last_window_starts) // offsets
    bin_counts = anchor_starts // offsets - first_bins + 1
    row_indices = offsets_to_group_ids(sizes_to_offsets(bin_counts))
    widened_starts = (
        anchor_starts[row_indices] - concat_ranges(first_bins, bin_counts) * offsets
    )
    starts = np.maximum(widened_starts - offsets + 1, 0)
    ends = np.minimum(widened_starts, last_window_starts[row_indices]) + length
    subsegments = [
        data[start:end].tobytes()
        for start, end in zip(
            byte_offsets[row_indices] + starts, byte_offsets[row_indices] + ends
        )
    ]
    return {
        "anchor": _hash_windows(
            data, byte_offsets[row_indices] + widened_starts, length - offsets + 1
        ),
        "digest": [xxhash.xxh3_128_digest(subsegment) for subsegment in subsegments],
        "doc_id": block["doc_id"].take(row_indices),
        "start": block["start"].to_numpy()[row_indices] + starts,
        "size": ends - starts,
        "lead": anchor_starts[row_indices] - starts,
        "data": subsegments,
    }


def _hash_windows(data: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    hashes = (
        xxhash.xxh3_64_intdigest(data[start : start + window_size])
        for start in starts.tolist()
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _find_repeats_in_shard(
    length: int, budget: MemoryBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text, segment_offsets, doc_ids, source_starts = _concatenate_segments(
        batches, budget
    )
    suffix_array, lcp = sort_suffixes(text, _SEPARATOR + 1, length, budget)
    is_repeat = budget.zeros(len(text), bool)
    for chunk in budget.parts(len(text)):
        match_ranks = np.flatnonzero(lcp[chunk] >= length) + chunk.start
        is_repeat[suffix_array[match_ranks]] = is_repeat[
            suffix_array[match_ranks - 1]
        ] = True

    for chunk in budget.parts(len(text)):
        starts = np.flatnonzero(is_repeat[chunk]) + chunk.start
        # Drop matches that cross a separator, since they are not substrings of any document.
        starts = starts[
            starts + length < segment_offsets[group_ids_at(segment_offsets, starts) + 1]
        ]
        starts, ends = merge_overlapping_spans(starts, starts + length)
        segment_indices = group_ids_at(segment_offsets, starts)
        shift = source_starts[segment_indices] - segment_offsets[segment_indices]
        spans = {
            "doc_id": doc_ids[segment_indices],
            "start": starts + shift,
            "end": ends + shift,
        }
        yield pa.record_batch(spans)


def _concatenate_segments(
    batches: Iterator[pa.RecordBatch], budget: MemoryBudget
) -> list[np.ndarray]:
    """Merge overlapping sorted segments and concatenate the results, each after a separator.

    Returns the concatenated text and, for each merged segment, its offset in that text, its
    document id and its start in the source document.
    """
    text = AppendOnlyArray(budget, np.int16)
    segment_offsets, doc_ids, source_starts = (
        AppendOnlyArray(budget, np.int64) for _ in range(3)
    )
    prev_id, prev_end = 0, -1
    for batch in batches:
        data, byte_offsets = byte_view(batch["data"])
        ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        ends = starts + np.diff(byte_offsets)
        overlaps = np.append(prev_end, ends[:-1]) - starts
        is_new_segment = (ids != np.append(prev_id, ids[:-1])) | (overlaps < 0)
        new_byte_counts = np.diff(byte_offsets) - np.where(is_new_segment, 0, overlaps)
        merged = data[
            span_mask(byte_offsets[1:] - new_byte_counts, byte_offsets[1:], len(data))
        ].astype(np.int16)
        separator_positions = sizes_to_offsets(new_byte_counts)[:-1][is_new_segment]
        segment_offsets.append(
            text.size + separator_positions + np.arange(len(separator_positions)) + 1
        )
        doc_ids.append(ids[is_new_segment])
        source_starts.append(starts[is_new_segment])
        text.append(np.insert(merged, separator_positions, _SEPARATOR))
        prev_id, prev_end = ids[-1], ends[-1]
    segment_offsets.append(np.array([text.size + 1]))
    return [array.finish() for array in (text, segment_offsets, doc_ids, source_starts)]


def _remove_byte_spans(block: pa.RecordBatch) -> Columns:
    data, byte_offsets = byte_view(block["text"])
    # Pad texts and spans by one byte so adjacent spans merge within a text but not across texts.
    padded_offsets = byte_offsets + np.arange(len(byte_offsets))
    starts, ends = to_absolute_spans(block["spans"], padded_offsets)
    starts, ends = merge_overlapping_spans(starts, ends + 1)
    span_offsets = np.searchsorted(starts, padded_offsets)
    row_indices = offsets_to_group_ids(span_offsets)
    starts = starts - padded_offsets[row_indices]
    ends = ends - 1 - padded_offsets[row_indices]
    n_removed = group_sums(ends - starts, span_offsets)
    is_removed = span_mask(
        starts + byte_offsets[row_indices], ends + byte_offsets[row_indices], len(data)
    )
    return {
        "n_bytes": np.diff(byte_offsets),
        "n_removed": n_removed,
        "removed": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        "kept": to_binary_array(
            data[~is_removed], byte_offsets - sizes_to_offsets(n_removed)
        ),
    }
