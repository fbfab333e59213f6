"""Suffix sorting and the removal of repeated byte strings, against plain searches."""

import hashlib
import os.path
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.induced_sorting import sort_suffixes
from playledger.llm.queries import read_table, repeated_byte_strings
from playledger.llm.repeated_bytes import ShardConfig, remove_repeated_bytes
from playledger.llm.spill import MemoryBudget, PriorityQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def reference_byte_dedup(texts, min_length):
    """Yield each text's byte count, removed byte count, removed span count and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(raw[n : n + min_length]) for n in range(len(raw) - min_length + 1)]
        for raw in encoded
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    for raw, doc_hashes in zip(encoded, hashes):
        removed_mask = np.zeros(len(raw), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed_mask[start : start + min_length] = True
        n_spans = sum(removed for removed, _ in groupby(removed_mask.tolist()))
        yield len(raw), removed_mask.sum(), n_spans, np.frombuffer(raw, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(spark, texts, min_length, shard_config):
    rows = collect_sorted_by_doc_id(
        remove_repeated_bytes(
            create_documents_df(spark, texts), min_length, shard_config
        )
    )
    actual = [(row.n_bytes, row.n_removed, len(row.removed), row.kept) for row in rows]
    assert actual == list(reference_byte_dedup(texts, min_length))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 6),
    st.sampled_from([128, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, memory_bytes):
    text = bytes(pattern * repeats)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    actual = sort_suffixes(
        np.frombuffer(text, np.uint8), 4, 25, MemoryBudget(memory_bytes)
    )
    assert actual.positions.tolist() == expected
    assert actual.common[1:].tolist() == [min(length, 25) for length in expected_lcp]


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory_budget():
    text = generate_text(0, 250_000).encode()
    tracemalloc.start()
    positions = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, 400, MemoryBudget(1 << 17)
    ).positions
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < positions.nbytes
    assert np.array_equal(np.sort(positions), np.arange(len(text)))
    assert all(
        text[a : a + 60] < text[b : b + 60] for a, b in pairwise(positions.tolist())
    )


def test_priority_queue_pops_in_order_across_spilled_runs():
    queue = PriorityQueue(MemoryBudget(999))
    popped = []
    for batch in np.split(np.random.default_rng(0).permutation(60_000), 200):
        queue.push(np.array([np.sort(batch), -np.sort(batch)]))
    while (entries := queue.peek(7000)).size:
        popped += entries[1].tolist()
        queue.drop(entries.shape[1])
    assert popped == [-key for key in range(60_000)]


def test_deduplicates_shared_passages_near_duplicates_and_edge_cases(spark):
    passage = generate_text(0, 300)
    long_text = generate_text(1, 100_000)
    ascii_text = "".join(random.Random(0).choices("abcdefgh", k=800))
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(seed, 40)} {passage} {generate_text(seed + 100, 40)}"
            for seed in range(2, 30)
        ],
        *[replace_random_words(passage, 2, seed) for seed in range(5)],
        *[
            f"{delimiter}{ascii_text[:400]}{delimiter}{ascii_text[401:]}{delimiter}"
            for delimiter in "<>"
        ],
        generate_text(200, 90) * 2,
        long_text,
        long_text[-450:],
    ]
    assert_matches_reference(
        spark, texts, 400, ShardConfig(max_anchor_segments=10, shard_bytes=20_000)
    )


@pytest.mark.parametrize("max_anchor_segments", [3, 1000])
def test_handles_ties_with_small_alphabet(spark, max_anchor_segments):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_reference(
        spark, texts, 12, ShardConfig(3, max_anchor_segments, 4000, 2000)
    )


def test_query_matches_reference(spark, sample_tables):
    texts = [
        row.text
        for row in collect_sorted_by_doc_id(
            read_table(spark, sample_tables, "documents")
        )
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3]).hexdigest())
        for row in reference_byte_dedup(texts, 400)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_doc_id(repeated_byte_strings(spark, sample_tables))
    ] == expected
