"""Substring deduplication by super-k-mer partitioning.

Identical word windows must be co-located to be counted, but shuffling every window would multiply
the corpus size by the window length. Windows are therefore partitioned by their minimiser: the
minimum hash of their word n-grams. Adjacent windows usually share a minimiser, and each such run, a
super-k-mer, is shuffled as one string. Each bucket unpacks its strings and sorts their windows,
comparing actual words rather than hashes.
(Li et al., "Memory Efficient Minimum Substring Partitioning"; Deorowicz et al., "KMC 2".)

Two measures limit bucket skew from very common passages. A task emits identical super-k-mers only
for the first document that contains them, and windows with a hot minimiser are partitioned by the
hash of the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from playledger.llm.arrays import (
    span_mask,
    group_equal_windows,
    gram_hashes,
    group_counts,
    group_sums,
    merge_overlapping_spans,
    mix,
    sizes_to_offsets,
    offsets_to_group_ids,
    group_ids_at,
    concat_ranges,
    run_offsets,
    sliding_window_min,
    window_starts,
)
from playledger.llm.frames import (
    Columns,
    remove_spans,
    partition_groups_round_robin,
    map_blocks,
    deduplicate_by_key,
    count_partitions_needed,
    to_absolute_spans,
    stored,
    get_max_tasks,
    select_texts,
)
from playledger.llm.texts import (
    Words,
    to_binary_array,
    byte_view,
    to_list_array,
    propagate_nulls,
    dictionary_encode,
)

# A minimiser is hot if it accounts for at least 1/N of all shuffled words, so at most N can be hot.
_MAX_HOT_MINIMISERS = 4096
_MIN_HOT_WORDS = 1000

# A payload (the `parcel` column) is compressed text with one record per super-k-mer: doc_id, start
# word index, word count and the words, each terminated by a tab. A record without words marks a
# span that is already known to be a duplicate.
_NUM_FIELDS = 4


@dataclass(frozen=True)
class Routing:
    """Settings for assigning windows to buckets. A window's bucket depends only on its words."""

    window: int
    minimiser: int
    hot: tuple[int, ...] = ()
    buckets: int = 1

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, start word index and word count of each super-k-mer."""
        hashes = words.hashes()
        starts = window_starts(words.offsets, self.window)
        ngram_hashes = gram_hashes(hashes, self.minimiser)
        keys = sliding_window_min(ngram_hashes, self.window - self.minimiser + 1)[
            starts
        ].view(np.int64)
        is_hot = np.isin(keys, np.array(self.hot, np.int64))
        if is_hot.any():
            keys[is_hot] = gram_hashes(hashes, self.window)[starts[is_hot]].view(
                np.int64
            )
        run_bounds = run_offsets(keys, offsets_to_group_ids(words.offsets)[starts])
        return (
            keys[run_bounds[:-1]],
            starts[run_bounds[:-1]],
            np.diff(run_bounds) + self.window - 1,
        )


def remove_repeated_words(
    docs: DataFrame, window: int = 13, minimiser: int = 3, bucket_words: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns the documents with the remaining `text`, plus `n_words` and `n_removed`. Duplicates are
    detected on the original input, and repeats within a single document are kept. Words are removed
    with their trailing whitespace; all other formatting is preserved. `minimiser` and
    `bucket_words` tune partitioning and do not affect the result.

    Null text stays null and, like empty text, has no words. Long texts are never truncated. Rows
    with a null id are dropped, and for duplicate ids the row with the greatest text is kept. Other
    columns pass through, but added columns overwrite existing ones with the same name.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("a minimiser takes between one word and a whole window")
    docs = deduplicate_by_key(docs)
    texts = select_texts(docs)
    routing = plan_routing(texts, Routing(window, minimiser), bucket_words)
    num_partitions = min(
        routing.buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    spans = partition_groups_round_robin(
        build_bucket_payloads(texts, routing), "bucket", num_partitions
    ).applyInArrow(
        lambda bucket: _repeats(bucket, window), "doc_id long, start long, end long"
    )
    return remove_spans(
        docs,
        stored(spans),
        _remove_word_spans,
        "text string, n_words long, n_removed long",
    )


def plan_routing(texts: DataFrame, routing: Routing, bucket_words: int) -> Routing:
    """Profile the corpus to choose the number of buckets and identify hot minimisers."""
    word_counts = map_blocks(
        texts, partial(_count_words_by_minimiser, routing), "minimiser long, words long"
    )
    word_counts = stored(
        word_counts.groupBy("minimiser").agg(F.sum("words").alias("words"))
    )
    total_words = word_counts.agg(F.sum("words")).first()[0] or 0
    is_hot = col("words") >= max(total_words / _MAX_HOT_MINIMISERS, _MIN_HOT_WORDS)
    hot_rows = word_counts.filter(is_hot & isnotnull("minimiser")).collect()
    num_buckets = max(
        count_partitions_needed(total_words, bucket_words),
        min(get_max_tasks(texts), count_partitions_needed(total_words, 10_000)),
    )
    return replace(
        routing, hot=tuple(row.minimiser for row in hot_rows), buckets=num_buckets
    )


def build_bucket_payloads(texts: DataFrame, routing: Routing) -> DataFrame:
    """Pack each block's super-k-mers into one compressed payload (`parcel`) per `bucket`."""
    return map_blocks(
        texts, partial(_pack_block, routing), "bucket long, parcel binary"
    )


def _count_words_by_minimiser(routing: Routing, block: pa.RecordBatch) -> Columns:
    """Count words per minimiser, aggregating minimisers that are rare in this block under null."""
    keys, _, sizes = routing.super_kmers(Words.of(block["text"]))
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    word_counts = np.bincount(key_indices, sizes).astype(np.int64)
    is_frequent = word_counts * 4 * _MAX_HOT_MINIMISERS >= word_counts.sum()
    return {
        "minimiser": [*distinct_keys[is_frequent].tolist(), None],
        "words": np.append(word_counts[is_frequent], word_counts[~is_frequent].sum()),
    }


def _pack_block(routing: Routing, block: pa.RecordBatch) -> Columns:
    words = Words.of(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    keys, starts, sizes = routing.super_kmers(words)
    kmer_texts = pc.binary_join(
        to_list_array(
            words.values.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
        ),
        " ",
    )

    kmer_ids, distinct_kmers = dictionary_encode(kmer_texts)
    kmer_doc_ids = doc_ids[group_ids_at(words.offsets, starts)]
    min_doc_ids = np.full(len(distinct_kmers), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, kmer_ids, kmer_doc_ids)
    in_first_doc = kmer_doc_ids == min_doc_ids[kmer_ids]
    duplicate_starts, duplicate_ends = merge_overlapping_spans(
        starts[~in_first_doc], (starts + sizes)[~in_first_doc]
    )
    duplicate_sizes = duplicate_ends - duplicate_starts

    starts = np.append(starts[in_first_doc], duplicate_starts)
    row_indices = group_ids_at(words.offsets, starts)
    numeric_fields = (
        doc_ids[row_indices],
        starts - words.offsets[row_indices],
        np.append(sizes[in_first_doc], duplicate_sizes),
    )
    text_field = pa.concat_arrays(
        [kmer_texts.filter(in_first_doc), pa.repeat("", len(duplicate_starts))]
    )
    fields = [
        *(pa.array(field).cast(pa.string()) for field in numeric_fields),
        text_field,
    ]
    bucket_ids = (
        mix(np.append(keys[in_first_doc], duplicate_starts)) % routing.buckets
    ).astype(np.int64)
    return _compress_by_bucket(
        pc.binary_join_element_wise(*fields, "", "\t"), bucket_ids
    )


def _compress_by_bucket(records: pa.StringArray, bucket_ids: np.ndarray) -> Columns:
    order = np.argsort(bucket_ids, kind="stable")
    (data, byte_offsets), bucket_offsets = byte_view(records.take(order)), run_offsets(
        bucket_ids[order]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "bucket": bucket_ids[order[bucket_offsets[:-1]]],
        "parcel": [
            compress(data[start:end])
            for start, end in pairwise(byte_offsets[bucket_offsets].tolist())
        ],
    }


def _unpack_payloads(bucket: pa.Table) -> list[pa.Array]:
    """Decompress a bucket's payloads and return one array per record field."""
    text = b"".join(
        map(zstandard.ZstdDecompressor().decompress, bucket["parcel"].to_pylist())
    )
    fields = pc.split_pattern(pa.array([text[:-1]]), "\t").flatten()
    return [fields[field_index::_NUM_FIELDS] for field_index in range(_NUM_FIELDS)]


def _repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Return the duplicate word spans found in this bucket."""
    *numeric_fields, text_field = _unpack_payloads(bucket)
    doc_ids, source_starts, sizes = (
        field.cast(pa.int64()).to_numpy() for field in numeric_fields
    )
    words = Words.of(text_field)
    word_rows = offsets_to_group_ids(words.offsets)
    starts = window_starts(words.offsets, window)

    order, group_offsets = group_equal_windows(
        dictionary_encode(words.values)[0], starts, window
    )
    window_doc_ids = doc_ids[word_rows[starts[order]]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(window_doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_starts = starts[order[window_doc_ids > min_doc_ids]]
    span_starts, span_ends = merge_overlapping_spans(
        duplicate_starts, duplicate_starts + window
    )

    matched_rows = word_rows[span_starts]
    known_duplicate_rows = np.flatnonzero(words.counts == 0)
    shift = source_starts[matched_rows] - words.offsets[matched_rows]
    return pa.table(
        {
            "doc_id": doc_ids[np.append(matched_rows, known_duplicate_rows)],
            "start": np.append(
                span_starts + shift, source_starts[known_duplicate_rows]
            ),
            "end": np.append(
                span_ends + shift, (source_starts + sizes)[known_duplicate_rows]
            ),
        }
    )


def _remove_word_spans(block: pa.RecordBatch) -> Columns:
    words, (data, byte_offsets) = Words.of(block["text"]), byte_view(block["text"])
    span_starts, span_ends = merge_overlapping_spans(
        *to_absolute_spans(block["spans"], words.offsets)
    )
    word_byte_offsets = np.append(words.first_bytes, len(data))
    text_ends = byte_offsets[group_ids_at(words.offsets, span_starts) + 1]
    is_removed = span_mask(
        word_byte_offsets[span_starts],
        np.minimum(word_byte_offsets[span_ends], text_ends),
        len(data),
    )
    remaining_bytes = to_binary_array(
        data[~is_removed],
        byte_offsets - sizes_to_offsets(group_counts(is_removed, byte_offsets)),
    )
    return {
        "text": propagate_nulls(remaining_bytes.view(pa.string()), block["text"]),
        "n_words": words.counts,
        "n_removed": group_sums(
            span_ends - span_starts, np.searchsorted(span_starts, words.offsets)
        ),
    }
