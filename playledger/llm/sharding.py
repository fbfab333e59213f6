"""Sharding by extendible hashing (Fagin et al.), using only DataFrame operations.

A shard holds the rows whose key hash starts with its prefix. All rows start in one bucket, and a
bucket over the byte limit splits on the next bit while the others are unchanged. As the corpus
grows, a row therefore only moves from a split shard to one of its two children.

Splits are computed in bulk. Bytes are summed per directory slot, a prefix a few bits longer than a
uniform distribution would need, and rolled up to all shorter prefixes. A slot that is still too
large gets its own directory over additional bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from playledger.llm.frames import (
    count_partitions_needed,
    stored,
    unique_column_name,
    with_fields,
)

# One bit fewer than a positive long has, which leaves room for the leading 1 bit of a shard id.
HASH_BITS = 62
_SPARE_BITS = 2
_DEPTH_STEP_BITS = 10


def with_shards(
    rows: DataFrame,
    max_bytes: int = 32 << 20,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add `n_bytes` and the shard columns `shard_id`, `depth`, `prefix` and `shard_bytes`.

    `prefix` is the first `depth` bits of the key hash, and `shard_id` is the prefix with a leading
    1 bit. `size` is the row size in bytes and defaults to that of `text`; null counts as 0.

    A shard exactly at the limit is not split. Rows with the same key, including null, always share
    a shard: if they exceed the limit, as a single very long text can, they get a dedicated shard
    flagged `oversized`. The row count is preserved. Other columns pass through, but added columns
    overwrite existing ones with the same name.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    n_bytes = coalesce(
        (octet_length("text") if size is None else size).cast("long"), lit(0)
    )
    key_hash = _hash_key(key)
    directories = _build_directories(
        stored(rows.select(key_hash.alias("bits"), n_bytes.alias("n"))), max_bytes
    )

    joined = rows
    entry_cols = [unique_column_name(rows, f"entry_{depth}") for depth in directories]
    for entry_col, (depth, directory) in zip(entry_cols, directories.items()):
        entries = directory.select(struct("slot", "shard").alias(entry_col))
        joined = joined.join(
            entries, _hash_prefix(key_hash, depth) == entries[entry_col]["slot"], "left"
        )
    shard = coalesce(*[col(entry_col)["shard"] for entry_col in entry_cols])
    fields = [
        shard[field].alias(field)
        for field in ("shard_id", "depth", "prefix", "shard_bytes")
    ]
    is_oversized = (shard["shard_bytes"] > max_bytes).alias("oversized")
    return with_fields(
        joined, struct(n_bytes.alias("n_bytes"), *fields, is_oversized)
    ).drop(*entry_cols)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write `with_shards` output to a new `path`, partitioned by `shard_id`, and read it back."""
    rebalanced = sharded.hint("rebalance", "shard_id")
    rebalanced.write.partitionBy("shard_id").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def find_in_shards(shards: DataFrame, value: object, key: str = "doc_id") -> DataFrame:
    """Return the rows of written shards whose `key` equals `value`, which may be null.

    At most one prefix of the value's hash is a shard, so partition pruning reads only its files.
    """
    lookup_key = lit(value).cast(shards.schema[key].dataType)
    shard_ids = [
        _hash_prefix(_hash_key(lookup_key), depth) + (1 << depth)
        for depth in range(HASH_BITS + 1)
    ]
    return shards.filter(
        col("shard_id").isin(shard_ids) & col(key).eqNullSafe(lookup_key)
    )


def _build_directories(row_sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Map each depth to its non-empty slots and their `shard`, null if assigned at a deeper one."""
    total_bytes = row_sizes.agg(F.sum("n")).first()[0]
    directories, min_depth = {}, 0
    depth = min(
        (count_partitions_needed(total_bytes, max_bytes) - 1).bit_length()
        + _SPARE_BITS,
        HASH_BITS,
    )
    while True:
        directories[depth] = stored(
            _build_directory(row_sizes, min_depth, depth, max_bytes)
        )
        unassigned_slots = directories[depth].filter("shard IS NULL")
        if unassigned_slots.isEmpty():
            return directories
        join_condition = (
            _hash_prefix(row_sizes["bits"], depth) == unassigned_slots["slot"]
        )
        row_sizes = stored(
            row_sizes.join(unassigned_slots, join_condition, "left_semi")
        )
        min_depth = depth + 1
        depth = min(depth + _DEPTH_STEP_BITS, HASH_BITS)


def _build_directory(
    row_sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix whose bucket fits in `max_bytes` or cannot be split."""
    slots = row_sizes.groupBy(_hash_prefix(col("bits"), depth).alias("slot")).agg(
        F.sum("n").alias("n"), F.min("bits").alias("low"), F.max("bits").alias("high")
    )
    slot_prefixes = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {depth})) AS depth"
    )
    slot_prefixes = slot_prefixes.withColumn(
        "prefix", expr(f"shiftright(slot, {depth} - depth)")
    )
    buckets = slot_prefixes.groupBy("depth", "prefix").agg(
        F.sum("n").alias("shard_bytes"),
        expr(f"sum(n) <= {max_bytes:d} OR min(low) = max(high) AS settled"),
    )
    shard_expr = (
        "struct(shiftleft(1L, depth) + prefix AS shard_id, depth, prefix, shard_bytes)"
    )
    return (
        slot_prefixes.join(
            stored(buckets.filter("settled")), ["depth", "prefix"], "left"
        )
        .groupBy("slot")
        .agg(expr(f"min({shard_expr}) FILTER (WHERE settled) AS shard"))
    )


def _hash_key(key: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)


def _hash_prefix(key_hash: Column, depth: int) -> Column:
    return shiftright(key_hash, HASH_BITS - depth)
