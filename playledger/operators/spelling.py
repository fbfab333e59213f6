"""Exact edit-distance and prefix joins on strings, measured in code points.

Candidate pairs come from equi-joins on substrings that matching strings are guaranteed to share, so
no match is missed and no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    startswith,
    xxhash64,
)

from playledger.operators.ranking import build_group_window, top_k


def fuzzy_join_names(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, edits: int
) -> DataFrame:
    """Join `texts` to `names` within a Levenshtein distance of `edits`, adding `distance`.

    Each name is split into `edits + 1` segments, so at least one appears unchanged in a matching
    text, near its original position (Li et al., "Pass-Join"). A pair may be returned more than once.
    """
    num_segments = edits + 1

    def build_segment_key(
        column: str, name_length: str, segment: int, shift: int
    ) -> str:
        start, end = (
            f"({name_length}) * {i} DIV {num_segments}" for i in (segment, segment + 1)
        )
        substring = f"substr({column}, {start} + {shift + 1}, {end} - {start})"
        return f"xxhash64({name_length}, {segment}, {substring})"

    name_keys = [
        build_segment_key(name_col, "_length", segment, 0)
        for segment in range(num_segments)
    ]
    text_keys = [
        build_segment_key(text_col, f"_length - {length_diff}", segment, shift)
        for length_diff in range(-edits, edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= edits - segment
    ]

    def explode_join_keys(
        df: DataFrame, column: str, key_exprs: list[str]
    ) -> DataFrame:
        keys = expr(f"explode(array_distinct(array({', '.join(key_exprs)})))")
        return (
            df.withColumn("_length", length(column))
            .withColumn("_key", keys)
            .drop("_length")
        )

    candidates = (
        explode_join_keys(texts, text_col, text_keys)
        .join(explode_join_keys(names, name_col, name_keys), "_key")
        .drop("_key")
    )
    scored = candidates.withColumn("distance", levenshtein(text_col, name_col, edits))
    return scored.filter("distance >= 0")


def join_best_prefix_match(
    texts: DataFrame,
    text_col: str,
    names: DataFrame,
    name_col: str,
    best: Sequence[Column | str],
) -> DataFrame:
    """Join each text to the first name, ordered by `best`, of which it is a proper prefix."""
    prefixes = (
        names.filter(length(name_col) > 1)
        .withColumn("_length", explode(sequence(lit(1), length(name_col) - 1)))
        .withColumn("_key", xxhash64(left(name_col, "_length")))
    )
    best_per_prefix = top_k(prefixes, 1, best, per=["_key"]).drop("position", "_length")
    candidates = (
        texts.withColumn("_key", xxhash64(text_col))
        .join(best_per_prefix, "_key")
        .drop("_key")
    )
    return candidates.filter(startswith(name_col, text_col))


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges over a column of distinct texts so that any two one edit apart are connected.

    Texts with the same deletion variant at the same position differ by one substitution. Each is
    linked only to the minimum of its group, whose size is bounded by the alphabet. A text that
    equals a variant is one deletion away. Long variants are shuffled as their SHA-256 digests.
    """
    variant_key = "IF(length(rest) < 64, rest, sha2(rest, 256)) AS rest"
    texts = texts.toDF("text")
    variants = (
        texts.filter("text <> ''")
        .selectExpr("text", "explode(sequence(1, length(text))) AS dropped")
        .selectExpr("text", "dropped", "overlay(text, '', dropped, 1) AS rest")
        .selectExpr("text", "dropped", variant_key)
    )
    group_min = F.min("text").over(build_group_window("rest", "dropped"))
    substitutions = variants.select("text", group_min.alias("other")).filter(
        "text <> other"
    )
    deletions = variants.join(
        texts.toDF("rest").selectExpr("rest AS other", variant_key), "rest"
    )
    return substitutions.unionByName(deletions.select("text", "other"))
