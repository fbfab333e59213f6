"""Test word n-gram deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playledger.definitions import render_definition
from playledger.llm import arrays
from playledger.llm.queries import repeated_word_windows
from playledger.llm.repeated_words import (
    Routing,
    build_bucket_payloads,
    plan_routing,
    remove_repeated_words,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    words_of,
)


def assert_matches_reference(spark, texts, window=13, **kwargs):
    rows = collect_sorted_by_doc_id(
        remove_repeated_words(create_documents_df(spark, texts), window, **kwargs)
    )
    seen = set()
    for row, words in zip(rows, map(words_of, texts), strict=True):
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


def test_deduplicates_shared_passages_near_duplicates_and_edge_cases(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 600_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"{passage} {passage}",
        *[
            f"{generate_text(seed, 30)} {passage}\n{generate_text(-seed - 100, 30)}"
            for seed in range(2, 150)
        ],
        *[replace_random_words(passage, 2, seed) for seed in range(5)],
        *[" ".join(words_of(passage)[:size]) for size in (12, 13)],
        passage.upper(),
        long_text,
        long_text[-500:],
    ]
    assert_matches_reference(spark, texts, bucket_words=20_000)


@pytest.mark.parametrize(("window", "minimiser"), [(6, 2), (4, 4), (1, 1)])
def test_handles_ties_with_small_vocabulary(spark, window, minimiser):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(200)]
    assert_matches_reference(
        spark, texts, window, minimiser=minimiser, bucket_words=500
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_documents_df(
        spark, ["b c d", " a\tb  c\nd e\n\nf", "g b c d\n", None]
    )
    rows = collect_sorted_by_doc_id(remove_repeated_words(docs, window=3, minimiser=1))
    assert [row.text for row in rows] == ["b c d", " a\te\n\nf", "g ", None]


def test_boilerplate_does_not_skew_buckets(spark):
    boilerplate = "all rights are reserved by the made up publisher"
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(n, 8)} {boilerplate} {generate_text(n + 5000, 8)}"
            for n in range(2000)
        ],
    )
    routing = plan_routing(docs, Routing(13, 3), bucket_words=3000)
    bucket_sizes = (
        build_bucket_payloads(docs, routing)
        .groupBy("bucket")
        .agg(F.sum(length("parcel")))
    )
    bucket_sizes = [size for _, size in bucket_sizes.collect()]
    assert routing.hot and len(bucket_sizes) > 20
    assert max(bucket_sizes) < 2 * sum(bucket_sizes) / len(bucket_sizes)


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    hash_functions = iter(
        [lambda values, width: np.zeros_like(values), arrays.gram_hashes]
    )
    monkeypatch.setattr(
        arrays, "gram_hashes", lambda *args: next(hash_functions)(*args)
    )
    order, group_offsets = arrays.group_equal_windows(
        np.array([1, 2, 1, 2, 3]), np.arange(4), 2
    )
    assert sorted(sorted(group) for group in np.split(order, group_offsets[1:-1])) == [
        [0, 2],
        [1],
        [3],
    ]


def test_query_matches_sql_definition(spark, sample_tables, tmp_path):
    edge_case_table = pa.table(
        {"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}
    )
    pq.write_table(edge_case_table, tmp_path / "documents.parquet")
    for tables_dir in (sample_tables, str(tmp_path)):
        expected = run_sql(render_definition("repeated_word_windows"), tables_dir)
        assert_tables_equal(repeated_word_windows(spark, tables_dir), expected)
