"""Test every operator on empty tables, null and duplicate ids, and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from playledger.llm import frames
from playledger.llm.language_model import language_model_scores
from playledger.llm.near_copies import near_copy_groups
from playledger.llm.packing import pack
from playledger.llm.piece_lattice import Vocabulary
from playledger.llm.pieces import with_sampled_pieces
from playledger.llm.quality import with_quality
from playledger.llm.queries import PIECE_MODEL, tokenize_documents, get_tokenizer_path
from playledger.llm.repeated_bytes import remove_repeated_bytes
from playledger.llm.repeated_words import remove_repeated_words
from playledger.llm.sharding import with_shards
from playledger.llm.toxicity import with_toxicity
from tests.llm.corpus import create_documents_df

CONFLICTING_COLUMN_NAMES = """rank fields listed_spans start end count n bits entry_2 kept score n_words n_bytes
    length ids seed shard_id component_id held_out piece_ids""".split()
ALL_ROWS, ONE_PER_ID = [None, 1, 1, 1, 2], [1, 2]


def with_pieces(docs):
    return with_sampled_pieces(docs, Vocabulary.load(get_tokenizer_path(PIECE_MODEL)))


def packed(docs):
    return pack(tokenize_documents(docs), 4096)


# (operator, expected ids, whether extra columns pass through, column to check, expected values)
CASES = [
    (with_quality, ALL_ROWS, True, "n_words", [1, 1, 2, 2, 0]),
    (with_toxicity, ALL_ROWS, True, "n_words", [1, 1, 2, 2, 0]),
    (with_pieces, ALL_ROWS, True, "lossless", [True] * 5),
    (with_shards, ALL_ROWS, True, "n_bytes", [4, 1, 3, 3, 0]),
    (remove_repeated_words, ONE_PER_ID, True, "n_words", [2, 0]),
    (remove_repeated_bytes, ONE_PER_ID, True, "kept", [b"b c", b""]),
    (near_copy_groups, ONE_PER_ID, False, "component_id", [1, 2]),
    (language_model_scores, ONE_PER_ID, False, "n_tokens", [3, 1]),
    (packed, ONE_PER_ID, False, "length", [3, 1]),
]


@pytest.mark.parametrize(("operator", "ids", "passes", "column", "values"), CASES)
def test_null_ids_duplicates_and_column_conflicts(
    spark, operator, ids, passes, column, values
):
    rows = [(None, "none"), (1, "a"), (1, "b c"), (1, "b c"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    extra_columns = {
        name: lit("other") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    actual = operator(
        docs.withColumns(extra_columns | {"lang": lit(None).cast("string")})
    ).collect()
    pairs = sorted((row.doc_id or 0, row[column]) for row in actual)
    assert pairs == [(doc_id or 0, value) for doc_id, value in zip(ids, values)]
    assert len(actual[0].asDict()) == len(actual[0])
    if passes:
        passthrough_columns = (
            "rank",
            "fields",
            "listed_spans",
            "start",
            "entry_2",
            "odd.name",
        )
        assert {row[name] for row in actual for name in passthrough_columns} == {
            "other"
        }


@pytest.mark.parametrize("operator", [case[0] for case in CASES])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_split_by_ids_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", words)
    docs = spark.range(-50, 250).selectExpr("int(id) AS doc_id", "'other' AS sieve")
    matched_df, unmatched_df = frames.split_by_ids(
        docs, spark.range(-50, 400, 7).toDF("doc_id")
    )
    assert sorted(matched_df.collect()) == [(n, "other") for n in range(-50, 250, 7)]
    assert sorted(unmatched_df.collect()) == [
        (n, "other") for n in range(-50, 250) if (n + 50) % 7
    ]
