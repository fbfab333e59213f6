"""Title embeddings learned from consecutive plays within sessions.

The embeddings are the leading eigenvectors of the co-occurrence graph. Unlike the optimum of a
matrix factorization, they are determined by the data; random initialization only affects how they
converge. The graph is stored and multiplied in Spark. Only per-title vectors live on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, log, sort_array, struct

from playledger.operators.frames import lookup
from playledger.operators.ranking import with_running_total
from playledger.reports.playback import title_transitions
from playledger.session import materialize

_KRYLOV_STEPS = 20
_RANK_TOLERANCE = 1e-10
# Quantizing makes dot products exact, so identical vectors tie regardless of summation order.
_QUANTIZATION_STEP = 2.0**-24


def learn_title_vectors(
    views: DataFrame, dimensions: int = 16, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `vector` for each title played directly before or after another.

    Regularization weakly links all titles (Qin and Rohe, "Regularized Spectral Clustering").
    This keeps a few rare titles from dominating a dimension and prevents zero vectors.
    """
    titles, graph = _build_association_graph(views)
    content_ids = titles.toArrow().sort_by("node")["content_id"]
    if not len(content_ids):
        return titles.select(
            "content_id", array().cast("array<double>").alias("vector")
        )

    degrees = _multiply_graph(graph, np.ones((len(content_ids), 1)))
    regularization = degrees.mean() or 1.0
    scale = 1 / np.sqrt(degrees + regularization)

    def multiply(block: np.ndarray) -> np.ndarray:
        return scale * (
            _multiply_graph(graph, scale * block)
            + regularization * (scale * block).mean(axis=0)
        )

    initial_block = np.random.default_rng(seed).normal(
        size=(len(content_ids), 2 * dimensions)
    )
    vectors = _leading_eigenvectors(multiply, initial_block, dimensions)
    vectors = (
        np.round(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )
    return views.sparkSession.createDataFrame(
        pa.table({"content_id": content_ids, "vector": list(vectors)})
    )


def _build_association_graph(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index titles by `node` and build adjacency lists weighted by smoothed positive PMI."""
    symmetric_edges = title_transitions(views).selectExpr(
        "stack(2, source, target, target, source) AS (content_id, context_id)", "weight"
    )
    grouped_pairs = symmetric_edges.groupBy("content_id", "context_id")
    counts = materialize(grouped_pairs.agg(F.sum("weight").alias("weight")))
    totals = counts.groupBy("content_id").agg(F.sum("weight").alias("plays"))
    indexed = with_running_total(totals, ["content_id"], "plays")
    titles = materialize(
        indexed.selectExpr("content_id", "position - 1 AS node", "plays")
    )

    contexts = titles.toDF("context_id", "other", "context_plays")
    pairs = lookup(lookup(counts, titles, "content_id"), contexts, "context_id")
    # Keep only pairs above their expected count, since popular titles co-occur with everything.
    expected_count = (
        col("plays") / titles.agg(F.sum("plays")).scalar() * col("context_plays")
    )
    scored = pairs.withColumn(
        "evidence", log((col("weight") + 1) / (expected_count + 1))
    )
    links = sort_array(collect_list(struct("other", "evidence"))).alias("links")
    return titles, materialize(scored.filter("evidence > 0").groupBy("node").agg(links))


def _multiply_graph(graph: DataFrame, block: np.ndarray) -> np.ndarray:
    """Multiply the adjacency matrix by `block`. Each row is summed in one task, in fixed order."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [map(np.asarray, links.values.flatten()) for links in batch["links"]]
            sums = [
                (weights[:, None] * block[neighbours]).sum(axis=0)
                for neighbours, weights in rows
            ]
            yield pa.record_batch({"node": batch["node"], "sums": sums})

    collected = graph.mapInArrow(
        multiply_batches, "node long, sums array<double>"
    ).toArrow()
    result = np.zeros_like(block)
    sums = collected["sums"].combine_chunks().flatten().to_numpy()
    result[collected["node"].to_numpy()] = sums.reshape(-1, block.shape[1])
    return result


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, k: int
) -> np.ndarray:
    """Compute the top `k` eigenvectors by block Krylov iteration (Musco and Musco).

    Each is scaled by the square root of its eigenvalue's gap to the largest discarded one. This
    downweights eigenvectors near the cutoff, where a few plays could change which are selected.
    """
    basis = products = block[:, :0]
    for _ in range(_KRYLOV_STEPS):
        # Orthogonalize against the basis twice; one pass doesn't reach machine precision.
        for _ in range(2):
            block = block - basis @ (basis.T @ block)
            gram_eigenvalues, eigenvectors = np.linalg.eigh(block.T @ block)
            rank_mask = gram_eigenvalues > _RANK_TOLERANCE
            block = (
                block
                @ eigenvectors[:, rank_mask]
                / np.sqrt(gram_eigenvalues[rank_mask])
            )
        if not block.size:
            break
        basis = np.hstack([basis, block])
        block = multiply(block)
        products = np.hstack([products, block])
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
    eigengaps = eigenvalues[-k:] - eigenvalues[:-k].max(initial=0)
    return basis @ eigenvectors[:, -k:] * np.sqrt(np.maximum(eigengaps, 0))
