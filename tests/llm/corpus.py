"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

SYLLABLES = "an ber cho dul en fi gor ha is jen ka lo mir nu os pa que ré st tü un ve wo ñ".split()
COMMON_WORDS = "the of and to in a is that for it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  padded   words \r\n",
    "no break space \x1c \x85 stays\x00inside",
    "ÄÖÜ Ünïcode 日本語 😀 é ΟΔΟΣ ▁marked <|endoftext|> it's 12,5",
    "a#b *c $ % & | <tag>\nsame line\n \n \nsame line\nsame line \n",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with occasional line breaks and a compression ratio similar to prose."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choice(" " * 19 + "\n") for _ in range(n_words)
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new tokens."""
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace and lowercase only ASCII letters."""
    return [word.encode().lower().decode() for word in words_of(text)]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_sorted_by_doc_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
