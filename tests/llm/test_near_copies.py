"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from playledger.llm import near_copies
from playledger.llm.minhash import draw_permutations, compute_signatures
from playledger.llm.near_copies import SimilarityConfig, near_copy_groups
from playledger.llm.queries import near_copy_components, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    replace_random_words,
    lowered_words,
    generate_text,
)


def brute_force_near_duplicates(texts):
    shingle_sets = [
        {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {""}
        for words in map(lowered_words, texts)
    ]
    labels = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 3 * len(left) <= 4 * len(right) and 3 * len(right) <= 4 * len(left):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 75 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("block_members", [3, 256])
def test_near_duplicate_groups_match_brute_force(spark, block_members):
    original = generate_text(0, 150)
    long_text = generate_text(1, 600_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Few Words", "few\twords", "words few", "É", "é"],
        *[numbered_words("at", 0, 104), numbered_words("at", 0, 79)],
        *[numbered_words("under", 0, 104), numbered_words("under", 0, 78)],
        *[
            numbered_words("chain", 9 * (7 * n % 30), 9 * (7 * n % 30) + 100)
            for n in range(30)
        ],
        *[replace_random_words(original, 1 + seed % 6, seed) for seed in range(60)],
        long_text,
        long_text[200_000:],
        long_text[:100_000] + generate_text(2, 30_000),
    ]
    actual = near_copy_groups(
        create_documents_df(spark, texts), SimilarityConfig(block_members=block_members)
    )
    assert collect_sorted_by_doc_id(actual) == brute_force_near_duplicates(texts)


def test_finds_near_duplicates_in_hot_bucket_with_shared_passage(spark, monkeypatch):
    passage, tile_counts = generate_text(0, 60), []
    texts = [f"{passage} {generate_text(seed, 40)}" for seed in range(1, 200)]
    texts += [replace_random_words(text, 1, 0) for text in texts[100:110]]
    original_verify = near_copies._verified_links
    monkeypatch.setattr(
        near_copies,
        "_verified_links",
        lambda tiles, *args: tile_counts.append(tiles.count())
        or original_verify(tiles, *args),
    )
    # A hash space of size 1 forces all documents into the same bucket.
    single_bucket_config = SimilarityConfig(universe=1, block_members=10)
    assert collect_sorted_by_doc_id(
        near_copy_groups(create_documents_df(spark, texts), single_bucket_config)
    ) == brute_force_near_duplicates(texts)
    assert len(tile_counts) == 2 and sum(tile_counts) < 2 * len(texts)


def test_minhash_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    initial_permutation, circulant = permutations = draw_permutations(4096, seed=1)
    shingle_sets = [
        np.arange(0, 300, dtype=np.uint64),
        np.arange(100, 400, dtype=np.uint64),
    ]
    left, right = compute_signatures(shingle_sets, permutations, 1000)
    assert left.tolist() == [
        np.roll(circulant, -k)[initial_permutation[:300]].min() for k in range(1000)
    ]
    assert np.mean(left == right) == pytest.approx(0.5, abs=0.06)


def test_near_duplicate_query_matches_brute_force(spark, sample_tables):
    texts = [
        row.text
        for row in collect_sorted_by_doc_id(
            read_table(spark, sample_tables, "documents")
        )
    ]
    assert collect_sorted_by_doc_id(
        near_copy_components(spark, sample_tables)
    ) == brute_force_near_duplicates(texts)
