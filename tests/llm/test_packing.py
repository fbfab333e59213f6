"""Test packing plans against known optima and packed token chunks against the tokenizer."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm.configurations import solve_knapsack, plan_packing, solve_relaxation
from playledger.llm.packing import pack, assemble_sequences
from playledger.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    read_table,
    get_tokenizer_path,
)
from playledger.llm.tokens import Encoder, token_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    generate_text,
)

DETERMINISTIC_SETTINGS = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)


def reference_token_chunks(texts, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def validate_sequence_lengths(rows):
    """Assert that chunks have no gaps or overlaps, and return the length of each sequence."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@DETERMINISTIC_SETTINGS
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 99), min_size=1),
    st.integers(0, 90),
)
def test_knapsack_solution_is_optimal(value_by_size, max_capacity):
    best = [0]
    for capacity in range(1, max_capacity + 1):
        candidates = [
            best[capacity - size] + value
            for size, value in value_by_size.items()
            if size <= capacity
        ]
        best.append(max(candidates, default=0))
    sizes, values = np.array(sorted(value_by_size.items())).T
    selected = solve_knapsack(sizes, values, max_capacity)
    assert (
        sizes[selected].sum() <= max_capacity
        and values[selected].sum() == best[max_capacity]
    )


@DETERMINISTIC_SETTINGS
@given(
    st.dictionaries(st.integers(1, 50), st.sampled_from([1, 2, 7, 10**10]), max_size=8)
)
def test_packing_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for configuration, count in plan_packing(histogram, 50).items():
        assert sum(length * copies for length, copies in configuration) <= 50
        for length, copies in configuration:
            packed_counts[length] += copies * count
    assert packed_counts == histogram


def test_linear_program_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(solve_relaxation(histogram, 100).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert sum(plan_packing(histogram, 100).values()) <= 9090


def test_per_word_encoding_matches_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    fragments = [
        *"aZsſµªÿßÉİΣ1²'.,<|> \t\n\x1c\x85\xa0\u0301\u0338日",
        "'ll",
        "<|endoftext|>",
        "ENDOFTEXT",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = Encoder(tokenizer.to_str())
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder._by_words
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids(spark, name):
    boundary_texts = ["a " * size for size in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *["the same text"] * 700,
        generate_text(0, 20_000),
    ]
    packed_df = pack(
        token_pieces(
            create_documents_df(spark, texts), get_tokenizer_path(name), 64, 1
        ),
        64,
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == list(
        reference_token_chunks(texts, name, 64)
    )
    assert max(validate_sequence_lengths(rows)) <= 64
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_pack_drops_chunks_with_nulls_and_assigns_duplicates_same_position(spark):
    rows = [
        (1, 0, 6),
        (1, 0, 6),
        (1, 0, 5),
        (2, 0, 4),
        (None, 0, 1),
        (3, None, 1),
        (4, 0, None),
    ]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    expected = [(1, 0, 5, 0, 0), (1, 0, 6, 0, 0), (1, 0, 6, 0, 0), (2, 0, 4, 0, 6)]
    assert sorted(pack(chunks_df, 10).collect()) == expected


def test_query_packs_within_one_sequence_of_lower_bound(spark, sample_tables):
    texts = [
        row.text
        for row in collect_sorted_by_doc_id(
            read_table(spark, sample_tables, "documents")
        )
    ]
    rows = packed_pieces(spark, sample_tables).collect()
    expected = reference_token_chunks(texts, PACKING_TOKENIZER, 4096)
    assert sorted(row[:5] for row in rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = validate_sequence_lengths(rows)
    assert max(lengths) <= 4096 and len(lengths) <= -(-sum(lengths) // 4096) + 1
