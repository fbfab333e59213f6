"""Shared join and union helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playledger.schemas import FEEDS, Feed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(
    build_df: Callable[[Feed], DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Union one DataFrame per feed, adding a leading `feed` column."""
    return union_all(
        build_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in feeds
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_all(totals)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast threshold, without running a job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with few rows per key.

    There is no broadcast hint, because lookup tables grow: Spark broadcasts them below
    `spark.sql.autoBroadcastJoinThreshold` and shuffles above it. Adaptive query execution then
    splits a hot key across tasks, but only if no adjacent operator shares the join's partitioning.
    Adding a hash of the join key to the condition ensures this, and speeds up the sort.
    """
    key_aliases = {
        key: f"_entry_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    lookup_df = table.withColumnsRenamed(key_aliases)
    conditions = [
        f"{_fingerprint_sql(key_aliases)} = {_fingerprint_sql(key_aliases.values())}",
        *[f"{key} = {alias}" for key, alias in key_aliases.items()],
        f"({where})",
    ]
    return rows.join(lookup_df, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` occur in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` don't occur in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*[f"{key} AS _other_{key}" for key in keys])
    return rows.join(
        other_keys, expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def _fingerprint_sql(columns: Iterable[str]) -> str:
    """Return SQL that hashes the columns as strings, so equal numbers of different widths match."""
    string_casts = ", ".join(f"string({column})" for column in columns)
    return f"xxhash64({string_casts})"
