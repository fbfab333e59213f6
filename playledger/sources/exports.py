"""Sorted CSV exports for dashboard tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

# Escape quotes by doubling them (RFC 4180), preserve whitespace, and write nulls as empty cells.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_export(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite `path` with CSV part files that are sorted by `sort_cols` when read in name order.

    Output is partitioned by `partition_cols` and sorted within each partition. `keep_others`
    enables dynamic partition overwrite, which preserves partitions that receive no rows.
    """
    writer = (
        df.orderBy(*partition_cols, *sort_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
    )
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode=overwrite_mode).csv(path)


def read_export(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read an export, adding a `place` sort key that reproduces the write order.

    The read fails if any part file's header or values don't match `schema`.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    records = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    sort_key = struct(
        "_metadata.file_name", monotonically_increasing_id().alias("record")
    )
    return records.withColumn("place", sort_key)
