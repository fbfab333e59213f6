"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.llm.arrays import offsets_to_group_ids
from playledger.llm.texts import BLOCK_SIZE, split_batches, flatten_lists
from playledger.session import materialize

Columns = Mapping[str, Any]
BlockFunction = Callable[[pa.RecordBatch], Columns]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SIEVE_WORDS = 1 << 21


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up the shuffle files used to compute it.

    The table survives executor loss, and a job's peak disk usage is that of its largest step rather
    than the sum of all steps.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write inside this context finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name` with underscores appended until it collides with no column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate on `key`, for operators whose results reference rows by that key.

    Rows with a null key are dropped. For duplicate keys, the row with the highest `order_col` value
    is kept. Only the key column is shuffled unless duplicates exist.
    """
    keyed_df = rows.where(col(key).isNotNull())
    if keyed_df.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_df
    rank_col = unique_column_name(rows, "rank")
    window = Window.partitionBy(key).orderBy(
        desc(order_col), F.struct("*").cast("string")
    )
    return (
        keyed_df.withColumn(rank_col, row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def count_partitions_needed(total: int | None, partition_size: int) -> int:
    """Return how many partitions of at most `partition_size` hold `total`; at least one."""
    return max(1, -(-(total or 0) // partition_size))


def get_max_tasks(df: DataFrame) -> int:
    """Return the maximum useful task count for a compute-heavy step on a small input."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_partition_id(key: Column | str, num_partitions: Column | int) -> Column:
    """Hash `key` to a deterministic, evenly distributed id in `[0, num_partitions)`."""
    return pmod(xxhash64(key), lit(num_partitions))


def partition_groups_round_robin(
    rows: DataFrame, number: str, num_tasks: int
) -> GroupedData:
    """Assign groups to tasks round-robin by their `number` column.

    Hash partitioning would be skewed, and its partitions might be coalesced.
    """
    assigned_df = rows.withColumn("task", expr(f"int({number} % {num_tasks})"))
    return assigned_df.repartitionById(num_tasks, "task").groupBy("task", number)


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into matched and unmatched rows, by whether `doc_id` occurs in `ids`.

    A fixed-size Bloom filter of the ids is broadcast, so most unmatched rows avoid a shuffle. Only
    rows that pass the filter go through the exact join.
    """
    word_index = hash_partition_id(col("doc_id").cast("long"), _SIEVE_WORDS)
    bit_mask = expr("shiftleft(1L, pmod(hash(bigint(doc_id)), 64))")
    temp_col = unique_column_name(docs, "sieve")
    bitmap_df = ids.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    bloom_df = broadcast(
        stored(bitmap_df).select(F.struct("word", "bits").alias(temp_col))
    )
    bloom_match = (col(temp_col)["word"] == word_index) & (
        col(temp_col)["bits"].bitwiseAND(bit_mask) != 0
    )
    candidates_df = docs.join(bloom_df, bloom_match, "left_semi")
    keys_df = ids.select(col("doc_id").alias(temp_col))
    exact_match = col("doc_id") == col(temp_col)
    unmatched_df = docs.join(bloom_df, bloom_match, "left_anti").union(
        candidates_df.join(keys_df, exact_match, "left_anti")
    )
    return candidates_df.join(keys_df, exact_match, "left_semi"), unmatched_df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one block, for the rest of the session.

    The default batch is 10,000 texts, and both the JVM and the Python worker hold off-heap copies.
    """
    spark.conf.set(_BATCH_BYTES_CONF, BLOCK_SIZE)


def map_blocks(
    rows: DataFrame, block_fn: BlockFunction, schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply `block_fn` to each block of `rows`, producing any number of output rows."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, sized_by):
            yield pa.record_batch(dict(block_fn(block)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def block_udf_column(block_fn: BlockFunction, schema: str, **inputs: Column) -> Column:
    """Compute a struct column with an Arrow UDF that applies `block_fn` to blocks of `inputs`.

    Blocks are sized by the first input.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    sized_by = next(iter(inputs))

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_batches(
            map(pa.RecordBatch.from_struct_array, structs), sized_by
        ):
            yield pa.record_batch(
                dict(block_fn(block)), schema=arrow_schema
            ).to_struct_array()

    input_struct = F.struct(*[column.alias(name) for name, column in inputs.items()])
    return arrow_udf(process_batches, schema)(input_struct)


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any columns with the same names."""
    struct_col = unique_column_name(rows, "fields")
    # The generator blocks pushdown of later filters, which would evaluate the struct twice.
    extended_df = rows.withColumn(struct_col, explode_outer(array(struct)))
    fields = extended_df.schema[struct_col].dataType.names
    return extended_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def remove_spans(
    docs: DataFrame, spans: DataFrame, remove_fn: BlockFunction, schema: str
) -> DataFrame:
    """Apply `remove_fn` to each document's `text` and spans, and add its output as columns.

    `spans` has the columns `doc_id`, `start` and `end`.
    """
    spans_col = unique_column_name(docs, "listed_spans")
    doc_spans_df = spans.groupBy("doc_id").agg(
        collect_list(F.struct("start", "end")).alias(spans_col)
    )
    result = block_udf_column(
        remove_fn, schema, text=col("text").cast("string"), spans=col(spans_col)
    )
    joined_df = docs.join(doc_spans_df, "doc_id", "left").select(docs["*"], spans_col)
    return with_fields(joined_df, result).drop(spans_col)


def to_absolute_spans(
    spans: pa.ListArray, row_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert row-relative spans to absolute starts and ends by adding each row's start offset."""
    values, offsets = flatten_lists(spans)
    shift = row_starts[offsets_to_group_ids(offsets)]
    return (
        values.field("start").to_numpy() + shift,
        values.field("end").to_numpy() + shift,
    )
