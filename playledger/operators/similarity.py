"""Audience overlap and vector similarity between titles, using block matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array

from playledger.operators.ranking import top_k

_PAIR_COLUMNS = ["content_id", "other_content_id"]


def count_shared_viewers(
    audiences: DataFrame, block_size: int = 2_000_000
) -> DataFrame:
    """Compute exact shared viewer counts per title pair, given distinct customers per title.

    Returns `content_id`, a greater `other_content_id` and `shared_viewers` for overlapping pairs.

    This is the co-occurrence matrix of the sparse customer-by-title matrix. Spark distributes one
    basket of titles per customer, bounded by the catalog size. Each task multiplies blocks of about
    `block_size` entries in memory and emits one count per title pair and block, so the pairs in a
    customer's history are never exploded into rows, however long that history is.
    """

    def iter_cooccurrence_rows(
        title_codes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each title code, how often every code follows it within a basket."""
        title_counts = np.bincount(title_codes)
        num_following = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(title_codes)) - 1
        )
        for positions in np.split(
            np.argsort(title_codes), np.cumsum(title_counts)[:-1]
        ):
            row = np.zeros_like(title_counts)
            for chunk in np.array_split(
                positions, 1 + num_following[positions].sum() // block_size
            ):
                # Index all entries that follow one of these positions in the same basket.
                spans = num_following[chunk]
                offsets = np.repeat(chunk + 1 - (np.cumsum(spans) - spans), spans)
                row += np.bincount(
                    title_codes[offsets + np.arange(len(offsets))], minlength=len(row)
                )
            yield row

    def count_pairs(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
        encoded = baskets.flatten().dictionary_encode()
        content_ids = encoded.dictionary
        rows = iter_cooccurrence_rows(
            encoded.indices.to_numpy(), baskets.value_lengths().to_numpy()
        )
        for code, row in enumerate(rows):
            other_codes = np.flatnonzero(row)
            columns = [
                pa.repeat(content_ids[code], len(other_codes)),
                content_ids.take(other_codes),
                row[other_codes],
            ]
            yield pa.record_batch(columns, [*_PAIR_COLUMNS, "viewers"])

    def count_pairs_in_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_entries = [], 0
        for batch in batches:
            block.append(batch["titles"])
            num_entries += len(batch["titles"].flatten())
            if num_entries >= block_size:
                yield from count_pairs(pa.concat_arrays(block))
                block, num_entries = [], 0
        if num_entries:
            yield from count_pairs(pa.concat_arrays(block))

    baskets = audiences.groupBy("customer_id").agg(
        sort_array(collect_list("content_id")).alias("titles")
    )
    output_schema = "content_id STRING, other_content_id STRING, viewers BIGINT"
    block_counts = baskets.select("titles").mapInArrow(
        count_pairs_in_blocks, output_schema
    )
    return block_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("viewers").alias("shared_viewers")
    )


def find_nearest_titles(
    vectors: DataFrame, k: int, block_size: int = 2_048
) -> DataFrame:
    """Find each title's exact `k` nearest neighbors by dot product, given `content_id` and `vector`.

    Returns `content_id`, `other_content_id`, `similarity` and `position`. The similarity matrix is
    split into tiles of about `block_size` titles per side. Each tile is computed in one task, which
    emits only the top-k candidates per title. `vectors` is read more than once.
    """

    def find_tile_neighbors(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("content_id")
        top_indices = np.empty((len(queries), 0), dtype=int)
        scores = np.empty((len(queries), 0))
        if len(queries) and len(targets):
            left, right = (
                np.stack(table["vector"].to_numpy()) for table in (queries, targets)
            )
            scores = left @ right.T
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        return pa.table(
            {
                "content_id": queries["content_id"].take(
                    np.arange(len(queries)).repeat(top_indices.shape[1])
                ),
                "other_content_id": targets["content_id"].take(top_indices.ravel()),
                "similarity": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )

    num_blocks = 1 + vectors.count() // block_size
    block_id = f"pmod(hash(content_id), {num_blocks})"
    all_block_ids = f"explode(sequence(0, {num_blocks - 1}))"
    query_blocks, target_blocks = (
        vectors.selectExpr("content_id", "vector", f"{i} AS i", f"{j} AS j").groupBy(
            "i", "j"
        )
        for i, j in ((block_id, all_block_ids), (all_block_ids, block_id))
    )
    candidates = query_blocks.cogroup(target_blocks).applyInArrow(
        find_tile_neighbors,
        "content_id STRING, other_content_id STRING, similarity DOUBLE",
    )
    neighbors = candidates.filter("content_id <> other_content_id")
    return top_k(
        neighbors, k, [desc("similarity"), "other_content_id"], per=["content_id"]
    )
