"""Scoring documents by a log-bilinear language model that is trained on the corpus itself.

Tokens are the words of a text, with A to Z lower-cased, and one end. Their counts stay a
distributed table. The network has a symbol for each of the commonest words, and one for each
*shape* of the others, which is a hash of how they begin and end. A shape's probability is shared
out among its words by their counts, with one more share for any unseen word. Every word thus has a
normalized probability.

All training tokens are learned from. They are dealt by document to shards of bounded size, and the
shards are trained side by side in waves of growing width, after each of which the weights are
averaged. Shards and their order follow from the data alone, not from its partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, log10

from playledger.llm.arrays import group_counts, group_sums, mix, sizes_to_offsets
from playledger.llm.frames import (
    Columns,
    partition_groups_round_robin,
    map_blocks,
    deduplicate_by_key,
    hash_partition_id,
    count_partitions_needed,
    stored,
    get_max_tasks,
)
from playledger.llm.log_bilinear import LogBilinear
from playledger.llm.texts import (
    Words,
    to_binary_array,
    byte_view,
    to_list_array,
    dictionary_encode,
)
from playledger.operators.frames import lookup

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_WAVE_GROWTH = 8
_MERGE_FAN_IN = 16
_WEIGHTS_SCHEMA = "shard long, tokens long, parameters binary"
_COUNTS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_listed long, listed_logs double"
)
_ENCODED_SCHEMA = (
    f"{_COUNTS_SCHEMA}, symbols binary, shaped_logs double, unlisted array<string>"
)


@dataclass(frozen=True)
class ModelSize:
    """Network dimensions and sharding settings.

    The counts of the `listed_words` most frequent tokens are broadcast; all others are joined.
    """

    words: int = 8192
    shapes: int = 2048
    context: int = 3
    dimensions: int = 16
    listed_words: int = 1 << 18
    shard_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words + self.shapes > 1 << 16 or self.words > self.listed_words:
            raise ValueError(
                "symbols must fit 16 bits, and the network's words must be listed"
            )
        if self.dimensions % 2:
            raise ValueError("the number of dimensions must be even")


def language_model_scores(
    docs: DataFrame, held_out: Column | None = None, size: ModelSize = ModelSize()
) -> DataFrame:
    """Train on the documents that aren't `held_out`, then score all documents.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities of the text: `base_score` from an add-one unigram baseline, and
    `score` from the model.

    A null or empty text has only the end token, and long texts are never truncated. Without
    training rows the baseline is 0 and the model is untrained. A null `held_out` is treated as
    false. Ties in word frequency are broken lexicographically. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. No other column is read.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = deduplicate_by_key(docs).select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        is_held_out.alias("held_out"),
    )
    partial_counts = map_blocks(
        texts.filter("NOT held_out"),
        partial(_count_tokens, size),
        "token string, shape int, n long",
    )
    counts = stored(partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n")))
    vocabulary = _Vocabulary.of(counts, size)
    encoded = stored(map_blocks(texts, vocabulary.encode, _ENCODED_SCHEMA))
    parameters = _train(encoded.filter("NOT held_out"), vocabulary)

    scored = map_blocks(
        encoded.drop("unlisted"),
        partial(_score, vocabulary, parameters),
        f"{_COUNTS_SCHEMA}, own double",
        sized_by="symbols",
    )
    rare_tokens = encoded.select("doc_id", explode("unlisted").alias("token"))
    rare_by_doc = lookup(rare_tokens, counts.drop("shape"), "token", "inner").groupBy(
        "doc_id"
    )
    # Decimal sums are exact, so the result doesn't depend on row order.
    log_sum = F.sum(log10(col("n") + 1).cast("decimal(18, 15)")).cast("double")
    rare_totals = stored(
        rare_by_doc.agg(count("*").alias("n_rare"), log_sum.alias("rare_logs"))
    )
    smoothed_total = vocabulary.tokens + vocabulary.distinct + 1
    return (
        scored.join(rare_totals, "doc_id", "left")
        .fillna(0, ["n_rare", "rare_logs"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_listed + n_rare AS n_known",
            f"{vocabulary.tokens}L AS train_tokens",
            f"listed_logs + rare_logs - n_tokens * log10({smoothed_total}) AS base_score",
            "own + rare_logs AS score",
        )
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A bounded-size summary of token counts: the broadcast top tokens and per-shape totals."""

    size: ModelSize
    listed: Broadcast
    symbol_counts: np.ndarray
    shape_shares: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, size: ModelSize) -> _Vocabulary:
        """Rank tokens by frequency, end token first. Aggregate those without a symbol by shape."""
        words = counts.filter(col("token") != _END_TOKEN)
        top_words = (
            words.orderBy(desc("n"), "token").limit(size.listed_words - 1).toArrow()
        )
        n_ends = (
            counts.filter(col("token") == _END_TOKEN).agg(F.sum("n")).first()[0] or 0
        )
        by_shape = np.zeros((size.shapes, 2), np.int64)
        for shape, *totals in (
            words.groupBy("shape").agg(F.sum("n"), count("*")).collect()
        ):
            by_shape[shape] = totals
        n_tokens, n_distinct = (by_shape.sum(axis=0) + (n_ends, n_ends > 0)).tolist()

        model_words = top_words.slice(0, size.words - 1)
        np.subtract.at(
            by_shape[:, 0], model_words["shape"].to_numpy(), model_words["n"].to_numpy()
        )
        np.subtract.at(by_shape[:, 1], model_words["shape"].to_numpy(), 1)
        listed_tokens = pa.concat_arrays(
            [pa.array([_END_TOKEN]), *top_words["token"].chunks]
        )
        listed_counts = np.append(n_ends, top_words["n"].to_numpy())
        listed = counts.sparkSession.sparkContext.broadcast(
            (listed_tokens, listed_counts)
        )
        symbol_counts = np.append(listed_counts[: size.words], by_shape[:, 0])
        return cls(
            size, listed, symbol_counts, by_shape.sum(axis=1) + 1, n_tokens, n_distinct
        )

    def network(self, parameters: bytes | None = None) -> LogBilinear:
        """Build the network for this vocabulary, untrained unless `parameters` are given."""
        return LogBilinear(
            self.symbol_counts, self.size.context, self.size.dimensions, parameters
        )

    def encode(self, block: pa.RecordBatch) -> Columns:
        """Encode texts as symbols, and sum the broadcast counts' contribution to each score."""
        listed_tokens, listed_counts = self.listed.value
        ids, offsets, tokens = _tokenize(block["text"])
        ranks = (
            pc.index_in(tokens, listed_tokens).fill_null(len(listed_tokens)).to_numpy()
        )
        counts = np.append(listed_counts, 0)[ranks]
        log_counts = np.log10(counts + 1)
        shapes = _hash_token_shapes(tokens, self.size)
        shape_offset = len(self.symbol_counts) - self.size.shapes
        symbols = np.where(ranks < shape_offset, ranks, shape_offset + shapes).astype(
            np.uint16
        )
        shape_log_probs = np.where(
            ranks < shape_offset, 0, log_counts - np.log10(self.shape_shares)[shapes]
        )
        is_unlisted = (counts == 0)[ids]
        n_unlisted = group_counts(is_unlisted, offsets)
        return {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(offsets),
            "symbols": to_binary_array(symbols[ids], offsets),
            "n_listed": np.diff(offsets) - n_unlisted,
            "listed_logs": group_sums(log_counts[ids], offsets),
            "shaped_logs": group_sums(shape_log_probs[ids], offsets),
            "unlisted": to_list_array(
                tokens.take(ids[is_unlisted]), sizes_to_offsets(n_unlisted)
            ),
        }


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return flat token ids, per-text offsets, and the distinct tokens indexed by id."""
    words = Words.of(pc.ascii_lower(texts))
    ids, distinct_words = dictionary_encode(words.values)
    terminated_ids = np.insert(ids, words.offsets[1:], len(distinct_words))
    tokens = pa.concat_arrays([distinct_words, pa.array([_END_TOKEN])])
    return terminated_ids, sizes_to_offsets(words.counts + 1), tokens


def _hash_token_shapes(tokens: pa.StringArray, size: ModelSize) -> np.ndarray:
    """Hash the first two bytes and the last byte's class, to capture language and punctuation."""
    data, offsets = byte_view(tokens)
    data = np.append(data, np.zeros(2, np.uint8))
    first = data[offsets[:-1]].astype(np.int64)
    last = data[offsets[1:] - 1]
    second = np.where(np.diff(offsets) > 1, data[offsets[:-1] + 1], 0)
    shape_keys = (first << 8 | second) << 8 | np.minimum(last, ord("a"))
    return np.where(np.diff(offsets) > 0, mix(shape_keys) % size.shapes, 0).astype(
        np.int32
    )


def _count_tokens(size: ModelSize, block: pa.RecordBatch) -> Columns:
    ids, _, tokens = _tokenize(block["text"])
    return {
        "token": tokens,
        "shape": _hash_token_shapes(tokens, size),
        "n": np.bincount(ids),
    }


def _train(encoded: DataFrame, vocabulary: _Vocabulary) -> bytes:
    """Train for one epoch over `encoded` and return the weights."""
    n_shards = count_partitions_needed(vocabulary.tokens, vocabulary.size.shard_tokens)
    sharded = encoded.select(
        hash_partition_id("doc_id", n_shards).alias("shard"), "doc_id", "symbols"
    )
    parameters = vocabulary.network().parameters.tobytes()
    first_shard = 0
    wave_size = 1
    seen = 0
    while first_shard < n_shards:
        wave_size = min(wave_size, n_shards - first_shard)
        wave = sharded.filter(
            col("shard").between(first_shard, first_shard + wave_size - 1)
        )
        train_fn = partial(_train_shard, vocabulary, parameters, seen)
        parameters = _train_wave(wave, wave_size, train_fn) or parameters
        first_shard = first_shard + wave_size
        wave_size = wave_size * _WAVE_GROWTH
        seen += vocabulary.tokens // n_shards
    return parameters


def _train_wave(
    wave: DataFrame, n_groups: int, train_fn: Callable[[pa.Table], pa.Table]
) -> bytes | None:
    """Train shards in parallel and average their weights by tree reduction with bounded fan-in."""
    shards = partition_groups_round_robin(
        wave, "shard", min(n_groups, get_max_tasks(wave))
    )
    weights = shards.applyInArrow(lambda shard: train_fn(shard), _WEIGHTS_SCHEMA)
    while n_groups > 1:
        n_groups = count_partitions_needed(n_groups, _MERGE_FAN_IN)
        groups = weights.withColumn("group", col("shard") % n_groups).groupBy("group")
        weights = groups.applyInArrow(_average_weights, _WEIGHTS_SCHEMA)
    return next((bytes(row.parameters) for row in weights.collect()), None)


def _train_shard(
    vocabulary: _Vocabulary, parameters: bytes, seen: int, texts: pa.Table
) -> pa.Table:
    shard_id = texts["shard"][0].as_py()
    network = vocabulary.network(parameters)
    data, offsets = byte_view(texts.sort_by("doc_id")["symbols"].combine_chunks())
    network.train(data.view(np.uint16), offsets // 2, seen, seed=shard_id)
    weights = network.parameters.tobytes()
    return pa.table(
        {"shard": [shard_id], "tokens": [len(data) // 2], "parameters": [weights]}
    )


def _average_weights(group: pa.Table) -> pa.Table:
    group = group.sort_by("shard")
    weights = byte_view(group["parameters"].combine_chunks())[0].view(np.float32)
    n_tokens = group["tokens"].to_numpy()
    mean = np.average(weights.reshape(len(group), -1), axis=0, weights=n_tokens).astype(
        np.float32
    )
    return pa.table(
        {
            "shard": group["group"][:1],
            "tokens": [n_tokens.sum()],
            "parameters": [mean.tobytes()],
        }
    )


def _score(
    vocabulary: _Vocabulary, parameters: bytes, block: pa.RecordBatch
) -> Columns:
    data, offsets = byte_view(block["symbols"])
    log_probs = vocabulary.network(parameters).log_probabilities(
        data.view(np.uint16), offsets // 2
    )
    scores = (
        group_sums(log_probs, offsets // 2) / np.log(10)
        + block["shaped_logs"].to_numpy()
    )
    return dict(zip(block.column_names, block.columns), own=scores)
