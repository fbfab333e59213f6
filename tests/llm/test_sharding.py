"""Test extendible hashing against a reference that splits buckets recursively."""

from pyspark.sql.functions import shiftrightunsigned, xxhash64

from playledger.llm.queries import document_shards, read_table
from playledger.llm.sharding import HASH_BITS, find_in_shards, with_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    create_documents_df,
)
from tests.plans import get_physical_plan


def reference_shards(rows, max_bytes, depth=0, prefix=0):
    total_bytes = sum(row.n_bytes for row in rows)
    if total_bytes <= max_bytes or len({row.bits for row in rows}) == 1:
        return {
            row.bits: (
                2**depth + prefix,
                depth,
                prefix,
                total_bytes,
                total_bytes > max_bytes,
            )
            for row in rows
        }
    shards = {}
    for bit in (0, 1):
        child_rows = [
            row for row in rows if row.bits >> HASH_BITS - depth - 1 & 1 == bit
        ]
        shards |= reference_shards(child_rows, max_bytes, depth + 1, 2 * prefix + bit)
    return shards


def test_only_oversized_buckets_split(spark):
    texts = [*EDGE_CASE_TEXTS, "é" * 250, *["x" * (n * 37 % 480) for n in range(600)]]
    docs = create_documents_df(spark, texts).union(
        spark.createDataFrame([(None, "y" * 9)] * 300, "a long, b string")
    )
    sharded_df = with_shards(docs, max_bytes=500)
    rows = sharded_df.withColumn(
        "bits", shiftrightunsigned(xxhash64("doc_id"), 2)
    ).collect()
    expected = reference_shards(rows, 500)
    assert len(rows) == len(texts) + 300
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)
    assert all(row[3:8] == expected[row.bits] for row in rows)
    assert {row.doc_id for row in rows if row.oversized} == {
        None,
        texts.index("x" * 3000),
    }
    assert max(row.depth for row in rows) > 12
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_physical_plan(sharded_df)
    ]


def test_shard_at_size_limit_is_not_split(spark):
    docs = create_documents_df(spark, ["ab", "cd", None])
    assert {row.depth for row in with_shards(docs, max_bytes=4).collect()} == {0}
    assert 0 not in {row.depth for row in with_shards(docs, max_bytes=3).collect()}


def test_adding_documents_moves_rows_only_to_descendant_shards(spark, tmp_path):
    docs = create_documents_df(spark, ["x" * 10] * 300)
    before = collect_sorted_by_doc_id(
        with_shards(docs.where("doc_id < 200"), max_bytes=500)
    )
    after = collect_sorted_by_doc_id(
        write_shards(with_shards(docs, max_bytes=500), f"{tmp_path}/shards")
    )
    assert all(
        new.prefix >> new.depth - old.depth == old.prefix
        for old, new in zip(before, after)
    )
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard_id=*")}
    assert partition_dirs == {f"shard_id={row.shard_id}" for row in after}


def test_key_lookup_prunes_other_shards(spark, tmp_path):
    docs = spark.range(40).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "string(id) AS text"
    )
    sharded_df = write_shards(with_shards(docs, max_bytes=10), f"{tmp_path}/shards")
    target_rows = sharded_df.where("doc_id IS NULL OR doc_id = 17").collect()
    target_partitions = {f"shard_id={row.shard_id}" for row in target_rows}
    assert find_in_shards(sharded_df, 40).collect() == []
    # Corrupt the other shards so that reading any of them fails the test.
    for path in tmp_path.glob("shards/*/*.parquet"):
        if path.parent.name not in target_partitions:
            path.write_bytes(b"spoiled")
    assert [
        find_in_shards(sharded_df, row.doc_id).collect() for row in target_rows
    ] == [[r] for r in target_rows]


def test_query_assigns_every_document_to_a_shard(spark, sample_tables):
    docs = collect_sorted_by_doc_id(read_table(spark, sample_tables, "documents"))
    actual = [
        row[:2]
        for row in collect_sorted_by_doc_id(document_shards(spark, sample_tables))
    ]
    assert actual == [(row.doc_id, len((row.text or "").encode())) for row in docs]
