"""Test word statistics against a reference implementation, and compression-ratio filtering."""

import base64
import random
import textwrap
from collections import Counter

from playledger.llm.quality import QualityRules, keep_quality, with_quality
from playledger.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
    generate_text,
    words_of,
)


def generate_noise_text(seed, n_bytes):
    return " ".join(
        textwrap.wrap(
            base64.b64encode(random.Random(seed).randbytes(n_bytes)).decode(), 20
        )
    )


def reference_quality_stats(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_statistics_match_reference(spark):
    distinct = [f"w{number}" for number in range(50)]
    boundary_cases = [
        distinct,
        distinct[1:],
        distinct + ["a"] * 50,
        distinct + ["a"] * 51,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a b c",
        "a b c",
        generate_text(1, 700_000),
    ]
    rows = collect_sorted_by_doc_id(with_quality(create_documents_df(spark, texts)))
    for row, text in zip(rows, texts, strict=True):
        expected = reference_quality_stats(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)
    assert [row.base_failed for row in rows[len(EDGE_CASE_TEXTS) :][:4]] == [
        False,
        True,
        False,
        True,
    ]


def test_compression_filters_reject_with_expected_reason(spark):
    repetitive_text = " ".join(
        f"the_same_long_field_name_{number}" for number in range(300)
    )
    expected_reasons = {
        generate_text(1, 60): None,
        generate_text(2, 600): None,
        generate_text(3, 20_000): None,
        repetitive_text: "repetitive",
        generate_noise_text(4, 3000): "incompressible",
        repetitive_text + " " + generate_noise_text(5, 6000): "odd_chunks",
    }
    docs = create_documents_df(spark, expected_reasons)
    assert [
        row.rejection_reason for row in collect_sorted_by_doc_id(with_quality(docs))
    ] == list(expected_reasons.values())
    assert [row.doc_id for row in collect_sorted_by_doc_id(keep_quality(docs))] == [
        0,
        1,
        2,
    ]


def test_compression_ratio_bounds_decrease_with_length():
    (short_low, short_high), (long_low, long_high) = map(
        QualityRules().band, (300, 30_000)
    )
    assert long_low < short_low < long_high < short_high


def test_keeps_documents_labelled_high_quality(spark, sample_tables):
    high_quality_df = read_table(spark, sample_tables, "labels").filter("quality = 1")
    scored_df = (
        document_quality(spark, sample_tables)
        .join(high_quality_df, "doc_id")
        .filter("n_words >= 50")
    )
    assert {row.kept for row in scored_df.collect()} == {True}
