"""Test the distribution, determinism and round-trip decoding of sampled segmentations."""

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from playledger.llm.piece_lattice import NO_PIECE, Sampler, Vocabulary
from playledger.llm.pieces import with_decoded_text, with_sampled_pieces
from playledger.llm.queries import (
    PIECE_MODEL,
    sampled_segmentations,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(raw, piece_to_id):
    if not raw:
        yield ()
    for size in range(1, len(raw) + 1):
        if raw[:size] in piece_to_id:
            yield from (
                (piece_to_id[raw[:size]], *rest)
                for rest in enumerate_segmentations(raw[size:], piece_to_id)
            )


def test_sample_frequencies_match_segmentation_probabilities(vocabulary):
    raw, n_samples, alpha = b" then it", 40_000, 0.2
    piece_to_id = {
        text: n
        for n, text in enumerate(vocabulary.spellings)
        if not vocabulary.is_byte[n]
    }
    weights = {
        ids: np.exp(alpha * vocabulary.log_chances[list(ids)].sum())
        for ids in enumerate_segmentations(raw, piece_to_id)
    }
    data = np.frombuffer(raw * n_samples, np.uint8)
    offsets = np.arange(n_samples + 1) * len(raw)
    sampled_ids = Sampler(vocabulary, alpha).sample(data, offsets, np.arange(n_samples))
    counts = Counter(
        tuple(row[row != NO_PIECE].tolist())
        for row in sampled_ids.reshape(n_samples, -1)
    )
    assert len(counts) > 20 and counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * np.sqrt(expected) + 3


def test_decoding_restores_original_text(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 40 + "<s> <0x41> </s>",
        "𓂀\U0010ffff",
        generate_text(0, 600_000),
    ]
    encoded_df = with_sampled_pieces(create_documents_df(spark, texts), vocabulary)
    rows = collect_sorted_by_doc_id(
        with_decoded_text(encoded_df.drop("text"), vocabulary)
    )
    assert [row.text for row in rows] == texts
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in rows
    )
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    comparable_rows = [row for row in rows if row.text and "▁" not in row.text]
    assert all(processor.decode(row.piece_ids) == row.text for row in comparable_rows)


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    def sample_piece_ids(docs, seed=0):
        return [
            row.piece_ids
            for row in collect_sorted_by_doc_id(
                with_sampled_pieces(docs, vocabulary, seed=seed)
            )
        ]

    docs = create_documents_df(
        spark,
        [generate_text(0, 100)] * 2
        + [generate_text(seed, 100) for seed in range(1, 9)],
    )
    baseline = sample_piece_ids(docs)
    assert baseline[0] != baseline[1]
    assert sample_piece_ids(docs.filter("doc_id >= 3").repartition(3)) == baseline[3:]
    assert all(old != new for old, new in zip(baseline, sample_piece_ids(docs, seed=1)))


def test_decoding_skips_special_and_invalid_ids(spark, vocabulary):
    ids = [1, vocabulary.spellings.index(b" the"), None, -5, 10**6, 2]
    df = spark.createDataFrame(
        [(ids, "old"), (None, "old")], "piece_ids array<int>, text string"
    )
    assert [row.text for row in with_decoded_text(df, vocabulary).collect()] == [
        "the",
        None,
    ]


def test_query_is_lossless(spark, sample_tables):
    result_df = sampled_segmentations(spark, sample_tables)
    assert result_df.select("lossless").distinct().collect() == [(True,)]
