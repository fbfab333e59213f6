"""Exact top-k inner product search using M-trees.

Vectors are hash-partitioned into shards and queries into blocks by id, so duplicate vectors do not
cause skew. Each task builds a tree for one shard, which is cheap relative to the search, and runs
one block of queries against it. It emits at most k rows per query and shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, desc, expr

from playledger.llm.frames import (
    deduplicate_by_key,
    hash_partition_id,
    count_partitions_needed,
    stored,
)
from playledger.llm.metric_tree import BestFirstSearch, MetricTree
from playledger.llm.texts import flatten_lists
from playledger.operators.ranking import top_k

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_VALID_EMBEDDING_FILTER = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Drop invalid vectors and quantize each component x to floor(scale * x) for exact scores."""
    quantize_expr = f"transform(embedding, x -> floor({scale:d} * double(x)))"
    return vectors.filter(_VALID_EMBEDDING_FILTER).withColumn(
        "embedding", expr(quantize_expr)
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    page_size: int = 64,
) -> DataFrame:
    """Return the top `k` vectors for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both DataFrames must have `vec_id` and `embedding`; other columns are ignored. A query never
    matches its own id, ties are broken by the smaller id, and fewer than `k` rows are returned if
    there are not enough candidates. Scores are doubles, exact for integers up to 2 ** 53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. For duplicate
    ids the greatest vector is kept. Shorter vectors are zero-padded.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "k must be at least 1, and a page must hold at least 2 entries"
        )
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    num_blocks = count_partitions_needed(queries.count(), block_rows)
    num_shards = count_partitions_needed(vectors.count(), shard_rows)
    grouped_queries = _group_by_shard_and_block(
        queries,
        block=hash_partition_id("vec_id", num_blocks),
        shard=_explode_partition_ids(num_shards),
    )
    grouped_vectors = _group_by_shard_and_block(
        vectors,
        block=_explode_partition_ids(num_blocks),
        shard=hash_partition_id("vec_id", num_shards),
    )
    hits = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, page_size),
        "query_id long, vec_id long, score double",
    )
    top_hits = top_k(hits, k, [desc("score"), "vec_id"], per=["query_id"])
    return top_hits.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return deduplicate_by_key(
        stored(typed.filter(_VALID_EMBEDDING_FILTER)), "vec_id", "embedding"
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return expr(f"explode(sequence(0L, {num_partitions - 1}))")


def _group_by_shard_and_block(
    df: DataFrame, block: Column, shard: Column
) -> GroupedData:
    return df.withColumns({"block": block, "shard": shard}).groupBy("shard", "block")


def _search_shard(block: pa.Table, shard: pa.Table, k: int, page_size: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    embeddings = _matrix(
        pa.concat_arrays([*block["embedding"].chunks, *shard["embedding"].chunks])
    )
    query_ids = block["vec_id"].to_numpy()
    tree = MetricTree(shard["vec_id"].to_numpy(), embeddings[len(block) :], page_size)
    results = BestFirstSearch(tree, query_ids, embeddings[: len(block)], k).run()
    is_hit = results.scores > -np.inf
    columns = [
        np.repeat(query_ids, is_hit.sum(axis=1)),
        results.ids[is_hit],
        results.scores[is_hit],
    ]
    return pa.table(columns, schema=_HITS_SCHEMA)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    return matrix
