"""Tests that operators return the same rows when Spark recomputes lost shuffle output."""

import pytest

from playledger.llm.language_model import ModelSize, language_model_scores
from playledger.llm.near_copies import near_copy_groups
from playledger.llm.packing import pack
from playledger.llm.queries import tokenize_documents
from playledger.llm.repeated_bytes import remove_repeated_bytes
from playledger.llm.repeated_words import remove_repeated_words
from playledger.llm.search import top_inner_products
from playledger.llm.sharding import with_shards
from playledger.session import materialize
from tests.faults import run_with_shuffle_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def nearest(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id % 7, doc_id % 5 - 2) AS embedding"
    )
    return top_inner_products(vectors, vectors, shard_rows=10)


OPERATORS = {
    "near copies": near_copy_groups,
    "repeated words": remove_repeated_words,
    "repeated bytes": remove_repeated_bytes,
    "language model": lambda docs: language_model_scores(
        docs, size=ModelSize(shard_tokens=1000)
    ),
    "packing": lambda docs: pack(tokenize_documents(docs), 4096),
    "sharding": lambda docs: with_shards(docs, max_bytes=8000),
    "search": nearest,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            replace_random_words(generate_text(seed % 5, 200), seed % 4, seed)
            for seed in range(20)
        ],
    ]
    docs = materialize(create_documents_df(spark, texts))

    def run_operator():
        return sorted(OPERATORS[name](docs).collect())

    assert run_with_shuffle_loss(spark, run_operator) == run_operator()
