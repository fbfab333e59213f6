"""Queries that apply each corpus operator to a full table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from playledger.llm.language_model import language_model_scores
from playledger.llm.near_copies import near_copy_groups
from playledger.llm.packing import pack
from playledger.llm.piece_lattice import Vocabulary
from playledger.llm.pieces import with_sampled_pieces
from playledger.llm.quality import with_quality
from playledger.llm.repeated_bytes import remove_repeated_bytes
from playledger.llm.repeated_words import remove_repeated_words
from playledger.llm.search import quantize_vectors, top_inner_products
from playledger.llm.sharding import with_shards, write_shards
from playledger.llm.tokens import token_pieces
from playledger.llm.toxicity import ToxicityModel, with_toxicity
from playledger.llm.toxicity_training import fit_toxicity
from playledger.session import new_temp_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and `kept` flag."""
    return with_quality(_read_texts(spark, data_dir)).drop("text")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; return counts and a hash of the rest."""
    text = coalesce("text", lit(""))
    normalized_text = regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fold in five from training."""
    docs = _read_texts(spark, data_dir)
    flagged_docs = docs.select("doc_id", _toxicity_holdout().alias("held_out"), "text")
    return with_toxicity(flagged_docs, train_toxicity_model(docs, data_dir)).drop(
        "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for each vector whose id is divisible by 50."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    top_matches = top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return top_matches.withColumn("score", col("score").try_cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack(
        tokenize_documents(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document, with a round-trip decoding check."""
    vocabulary = Vocabulary.load(get_tokenizer_path(PIECE_MODEL))
    return with_sampled_pieces(_read_texts(spark, data_dir), vocabulary).drop("text")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and `kept` flag."""
    return near_copy_groups(_read_texts(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out one fold in seven from training."""
    return language_model_scores(_read_texts(spark, data_dir), held_out=_fold(7) == 2)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings; return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of at most 32 MiB of text and read back each document's shard assignment."""
    sharded = with_shards(read_table(spark, data_dir, "documents"))
    return write_shards(sharded, new_temp_path(spark, "shards")).select(
        "doc_id", "n_bytes", "shard_id", "depth", "prefix", "shard_bytes", "oversized"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled `docs`, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_toxicity_holdout()))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most `SEQUENCE_LENGTH` tokens, each with a checksum."""
    pieces = token_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _toxicity_holdout() -> Column:
    return _fold(5) == 0


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
