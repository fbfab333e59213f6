"""Test top-k inner product search against a brute-force reference."""

import numpy as np

from playledger.definitions import render_definition
from playledger.llm.metric_tree import BestFirstSearch, MetricTree
from playledger.llm.queries import nearest_embeddings
from playledger.llm.search import quantize_vectors, top_inner_products
from tests.comparing import assert_tables_equal, run_sql

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force_top_k(vectors, query_id, k):
    scores = {
        n: sum(a * b for a, b in zip(vectors[query_id], vector))
        for n, vector in vectors.items()
    }
    top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
    return [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    random_vectors = (
        np.random.default_rng(0).integers(-3, 4, (400, 4)).astype(float).tolist()
    )
    vectors = dict(
        enumerate(
            [[0.0] * 4, [], [5.0], *random_vectors, *[[3.0, 3.0, 3.0, 3.0]] * 200]
        )
    )
    invalid_vectors = [
        None,
        [9.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf")],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 1000),
        (None, [9.0]),
        (2, [5.0]),
        (2, [4.0]),
    ]
    df = spark.createDataFrame(
        [(*row, "other") for row in [*vectors.items(), *edge_case_rows]], SCHEMA
    )
    queries_df = df.filter("vec_id < 20 OR vec_id > 600")
    result_df = top_inner_products(
        queries_df, df, k=5, shard_rows=250, block_rows=10, page_size=4
    )
    expected = [
        hit for n in [*range(20), 601, 602] for hit in brute_force_top_k(vectors, n, 5)
    ]
    assert sorted(result_df.collect()) == expected


def test_handles_few_or_no_candidates(spark):
    df = quantize_vectors(
        spark.createDataFrame([(0, [-0.001, 1.0], ""), (1, [0.5, -0.5], "")], SCHEMA)
    )
    assert top_inner_products(df.filter("vec_id = 0"), df).collect() == [
        (0, 1, 1, -32896)
    ]
    assert top_inner_products(df, df.limit(0)).collect() == []
    assert top_inner_products(df.limit(0), df).collect() == []


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (50, 8))
    vectors = np.round(
        centroids[rng.integers(50, size=8000)] + rng.normal(0, 5, (8000, 8))
    )
    ids = np.arange(len(vectors))
    search = BestFirstSearch(
        MetricTree(ids, vectors, 32), ids[:100] - 100, vectors[:100], 5
    ).run()
    scores = vectors[:100] @ vectors.T
    assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert search.products < 0.25 * scores.size


def test_query_matches_sql_definition(spark, sample_tables):
    expected = run_sql(render_definition("nearest_embeddings"), sample_tables)
    assert_tables_equal(nearest_embeddings(spark, sample_tables), expected)
