"""Bin packing of document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing plan is built from the length histogram,
which has at most `capacity` rows. Each piece is then assigned a slot by its rank among pieces of
the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    row_number,
    struct,
)

from playledger.llm.configurations import Configuration, plan_packing
from playledger.llm.frames import hash_partition_id, stored

# Frequent lengths are salted for ranking. This is the approximate total number of extra partitions,
# on top of one per length.
_MAX_RANK_PARTITIONS = 1 << 16
_MIN_PARTITION_ROWS = 200
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to the document pieces produced by `token_pieces`.

    Pieces in a sequence are contiguous from offset 0 and total at most `capacity` token ids. Among
    pieces of equal length, slots depend only on `doc_id` and `piece`. Rows with a null in either
    key or in `length` are dropped, and rows with duplicate keys share a slot sized for the longest.
    Other columns pass through; existing `sequence_id` and `offset` columns are overwritten.
    """
    required_not_null = (
        "doc_id IS NOT NULL AND piece IS NOT NULL AND length IS NOT NULL"
    )
    pieces = stored(pieces.filter(required_not_null).drop("sequence_id", "offset"))
    piece_lengths = stored(
        pieces.groupBy("doc_id", "piece").agg(F.max("length").alias("length"))
    )
    length_counts = stored(piece_lengths.groupBy("length").count())
    histogram = dict(length_counts.collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slots(plan_packing(histogram, capacity))
    )
    assignments = (
        _with_rank(piece_lengths, length_counts, sum(histogram.values()))
        .join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and its piece offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "reduce(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _build_slots(plan: Mapping[Configuration, int]) -> pa.Table:
    """Assign a rank range to each (configuration, length). The plan size bounds the row count."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, copies in configuration:
            first_rank = next_rank[length]
            next_rank[length] += n_sequences * copies
            rows.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += length * copies
        first_sequence += n_sequences
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)


def _with_rank(
    piece_lengths: DataFrame, length_counts: DataFrame, n_pieces: int
) -> DataFrame:
    """Add a zero-based `rank` within each length, salting frequent lengths to avoid skew."""
    partition_rows = max(n_pieces // _MAX_RANK_PARTITIONS, _MIN_PARTITION_ROWS)
    salt = hash_partition_id(
        struct("doc_id", "piece"), ceil(col("count") / partition_rows)
    )
    salted = piece_lengths.join(broadcast(length_counts), "length").select(
        *piece_lengths.columns, salt.alias("part")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    )
    with_offsets = salted.join(broadcast(stored(rank_offsets)), ["length", "part"])
    return with_offsets.select(
        *piece_lengths.columns, (col("before") + local_rank - 1).alias("rank")
    )
