"""Parquet tables and their write operations.

`overwrite` and `replace` take rows computed from other tables, so an interrupted job can simply be
rerun. `rewrite` takes rows computed from the table itself, so it stages them first.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playledger.schemas import DOUBLE
from playledger.session import TABLE_CODEC
from playledger.sources.files import Folder

Partitions = Mapping[str, Iterable[object]]
"""Values for the leading partition columns. Selects every combination of those values."""

_REWRITE_MARKER_FILE = "rewrite.json"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_BUCKETS_PER_CORE = 4
_FILE_BYTES_UPPER_BOUND = 1 << 40


class ChecksumMismatchError(RuntimeError):
    """The rewritten rows do not match the originals, so the original files were kept."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def overwrite_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = ParquetTable(rows.sparkSession, path, rows.schema, partition_by)
    table.overwrite(rows)
    return table.read()


def write_empty(spark: SparkSession, path: str) -> None:
    """Truncate the table or partition at `path` without writing a data file."""
    empty_df = spark.range(0).withColumn("part", col("id"))
    empty_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "part"
    )


class ParquetTable:
    """A single-writer Parquet table with an explicit schema.

    Args:
        partition_by: the partition columns. Values must be non-null dates, integers or plain
            words.
        rebalance: shuffle rows into evenly sized files per partition. A large partition is split
            across tasks. Disable it if the rows are already grouped by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.rebalance = rebalance

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Return the stored rows; a table that was never written has none.

        With `partitions`, only those folders are listed, however long the table's history is.
        """
        if partitions is None:
            paths = [self.path] if self._folder.holds() else []
        else:
            existing_dirs = self._folder.subfolders(self._folder_names(partitions))
            paths = [f"{self.path}/{name}" for name in existing_dirs]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.recover()
        self._write(self._arranged(rows), "static")

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files."""
        self.recover()
        # Use a new attempt ID: a commit includes all its finished tasks, even a killed job's.
        writer = self._arranged(rows).write.option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.parquet(self.path, "append", self.partition_by or None, TABLE_CODEC)

    def replace(self, rows: DataFrame, partitions: Partitions | None = None) -> None:
        """Dynamically overwrite the partitions present in `rows`, leaving the others untouched.

        Spark skips partitions that receive no rows. Those in `partitions` are truncated instead.
        """
        self.recover()
        self._replace(rows, partitions)

    def read_for_update(self, partitions: Partitions | None = None) -> DataFrame:
        """Finish any interrupted rewrite, then return the rows to base a new `rewrite` on."""
        self.recover()
        return self.read(partitions)

    def rewrite(
        self, rows: DataFrame, partitions: Partitions, step: str | None = None
    ) -> None:
        """Overwrite `partitions` with `rows` derived from `read_for_update`.

        All rows are staged before any partition changes, so an interruption loses no data.
        Repeating the latest `step` is a no-op, which makes incremental aggregation safe to retry.
        """
        marker = self._staging_folder.read_json(_REWRITE_MARKER_FILE)
        if step is None or marker is None or marker["step"] != step:
            self._staging.overwrite(rows)
            self._record_staged(partitions, step=step, files=None)
        self.recover()

    def compact(self, files: Mapping[object, int]) -> None:
        """Compact partitions. `files` maps values of the only partition column to file counts.

        Raises:
            ChecksumMismatchError: a partition's staged copy has a different row count or checksum.
        """
        (column,) = self.partition_by
        files = {str(value): count for value, count in files.items()}
        original = self.read_for_update({column: files})
        self._staging.overwrite(self._in_files(original, files))
        if _compute_checksums(self._staging.read(), column) != _compute_checksums(
            original, column
        ):
            write_empty(self.spark, self._staging.path)
            raise ChecksumMismatchError(self.path)
        self._record_staged({column: files}, step=None, files=files)
        self.recover()

    def file_sizes(self) -> DataFrame:
        """List each data file's partition and `length`, without opening it."""
        schema = StructType([self.schema[name] for name in self.partition_by]).add(
            "length", "long"
        )
        if not self._folder.any_name("*/" * len(self.partition_by) + "*.parquet"):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(self.path, "binaryFile").to(schema)

    def recover(self) -> None:
        """Apply any pending staged rewrite and clear the staging table."""
        marker = self._staging_folder.read_json(_REWRITE_MARKER_FILE)
        if marker and not marker["applied"]:
            if marker["files"]:
                self._write(self._staged_file_by_file(), "dynamic")
            else:
                self._replace(self._staging.read(), marker["partitions"])
            self._staging_folder.put_json(
                _REWRITE_MARKER_FILE, marker | {"applied": True}
            )
        if self._staging_folder.any_name("rows/{part-*,_temporary}"):
            write_empty(self.spark, self._staging.path)

    def _record_staged(self, partitions: Partitions, **metadata: object) -> None:
        partition_values = {
            column: list(values) for column, values in partitions.items()
        }
        marker = {"partitions": partition_values, "applied": False, **metadata}
        self._staging_folder.put_json(_REWRITE_MARKER_FILE, marker)

    def _staged_file_by_file(self) -> DataFrame:
        """Read the staged data with one task per file, so the write preserves the file layout."""
        spark = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        spark.conf.unset("spark.sql.files.maxPartitionNum")
        for setting in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.set(f"spark.sql.files.{setting}", _FILE_BYTES_UPPER_BOUND)
        return ParquetTable(spark, self._staging.path, self.schema).read()

    def _in_files(self, rows: DataFrame, files: Mapping[str, int]) -> DataFrame:
        """Repartition rows read from a file source evenly, with one task per target file."""
        position = array_position(
            lit(list(files)), col(self.partition_by[0]).cast("string")
        )
        offsets = list(accumulate(files.values(), initial=0))
        start, end = (lit(offsets)[position.cast("int") + shift] for shift in (-1, 0))
        metadata = rows.metadataColumn("_metadata")
        task_id = start + pmod(
            xxhash64(metadata["file_path"], metadata["row_index"]), end - start
        )
        return rows.repartitionById(offsets[-1], task_id.cast("int"))

    def _replace(self, rows: DataFrame, partitions: Partitions | None) -> None:
        target_dirs = (
            self._folder_names(partitions)
            if partitions and self._folder.holds()
            else []
        )
        old_files = {
            name: self._folder.any_name(f"{name}/*.parquet") for name in target_dirs
        }
        self._write(self._arranged(rows, partitions), "dynamic")
        # File names are unique per write, so a partition that still has an old file got no rows.
        for name, file in old_files.items():
            if file and self._folder.holds(f"{name}/{file}"):
                write_empty(self.spark, f"{self.path}/{name}")

    def _arranged(
        self, rows: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        rows = rows.to(self.schema)
        if not (self.partition_by and self.rebalance):
            return rows
        salted = rows.withColumn("_lane", self._lane(partitions))
        return salted.hint("rebalance", *self.partition_by, "_lane").drop("_lane")

    def _lane(self, partitions: Partitions | None) -> Column:
        """Return a salt column that spreads a write to only a few partitions across all cores."""
        num_partitions = len(self._folder_names(partitions)) if partitions else 0
        num_buckets = (
            num_partitions
            and _BUCKETS_PER_CORE
            * self.spark.sparkContext.defaultParallelism
            // num_partitions
        )
        # Skip doubles: floating-point sums can differ on a task retry and change a row's bucket.
        hash_columns = [field.name for field in self.schema if field.dataType != DOUBLE]
        return (
            pmod(xxhash64(*hash_columns), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(
            self.path, partitionBy=self.partition_by or None, compression=TABLE_CODEC
        )

    def _folder_names(self, partitions: Partitions) -> list[str]:
        columns = self.partition_by[: len(partitions)]
        levels = [
            sorted({f"{name}={value}" for value in partitions[name]})
            for name in columns
        ]
        return ["/".join(segments) for segments in product(*levels)]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _staging(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self._staging_folder.path}/rows", self.schema
        )

    @cached_property
    def _staging_folder(self) -> Folder:
        return Folder(self.spark, f"{self.path}.staging")


def _compute_checksums(rows: DataFrame, column: str) -> set[tuple]:
    """Return the row count and an order-independent checksum for each value of `column`."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    return set(rows.groupBy(column).agg(F.count("*"), F.sum(row_hash)).collect())
