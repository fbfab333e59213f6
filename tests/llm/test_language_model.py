"""The language model: exact counts, proper probabilities, and what it learns."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playledger.llm.language_model import ModelSize, language_model_scores
from playledger.llm.log_bilinear import LogBilinear
from playledger.llm.queries import document_likelihoods
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    lowered_words,
    generate_text,
)


def test_counts_are_exact_and_scores_are_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(seed, 200) for seed in range(60)],
        generate_text(99, 20_000),
    ]
    tokenized_docs = [[*lowered_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 4
        for token in tokens
    )
    size = ModelSize(words=30, shapes=16, listed_words=100, shard_tokens=1000)
    docs = create_documents_df(spark, texts)
    is_held_out = expr("doc_id % 4 = 0")
    rows = collect_sorted_by_doc_id(language_model_scores(docs, is_held_out, size))
    for doc_id, (row, tokens) in enumerate(zip(rows, tokenized_docs, strict=True)):
        in_vocab_count = sum(token in counts for token in tokens)
        assert row[:5] == (
            doc_id,
            doc_id % 4 == 0,
            len(tokens),
            in_vocab_count,
            counts.total(),
        )
        smoothed_total = counts.total() + len(counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
        )
    repartitioned_rows = collect_sorted_by_doc_id(
        language_model_scores(docs.repartition(3), is_held_out, size)
    )
    assert [row.score for row in repartitioned_rows] == pytest.approx(
        [row.score for row in rows], rel=1e-6
    )


def test_next_token_probabilities_sum_to_one():
    token_ids = np.random.default_rng(0).zipf(1.5, 20_000) % 90
    model = LogBilinear(np.bincount(token_ids, minlength=100), context=2, dimensions=8)
    model.train(token_ids, np.array([0, len(token_ids)]), seen=0, seed=0)
    sequences = np.array([[3, 7, token_id] for token_id in range(100)])
    log_probs = model.log_probabilities(sequences.ravel(), np.arange(101) * 3)
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_learns_word_order_without_leaking_held_out_documents(spark):
    rng = random.Random(0)
    sequences = [[f"w{(start + n) % 40}" for n in range(300)] for start in range(400)]
    training_texts = [" ".join(words) for words in sequences]
    shuffled_text = " ".join(rng.sample(sequences[0], 300))

    def train_and_score(held_out_texts):
        docs = create_documents_df(spark, [*held_out_texts, *training_texts])
        return collect_sorted_by_doc_id(language_model_scores(docs, expr("doc_id < 2")))

    ordered_row, shuffled_row, *training_rows = train_and_score(
        [training_texts[0], shuffled_text]
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score < 0
    retrained_rows = train_and_score(["quite other", "words"])[2:]
    assert [row.score for row in retrained_rows] == pytest.approx(
        [row.score for row in training_rows], rel=1e-5
    )


def test_base_score_is_zero_without_training_data(spark):
    (row,) = language_model_scores(
        create_documents_df(spark, ["two words"]), lit(True)
    ).collect()
    assert row[:6] == (0, True, 3, 0, 0, 0.0) and row.score < 0


def test_document_likelihoods_exceed_baseline_on_held_out_documents(
    spark, sample_tables
):
    held_out = document_likelihoods(spark, sample_tables).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
