"""Readers for raw CSV input: master files and date-partitioned event logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from playledger.functions.times import event_date_filter
from playledger.operators.frames import lookup, union_all
from playledger.schemas import (
    DATE,
    FEEDS,
    LONG,
    SUBSCRIBERS,
    TEXT,
    TITLES,
    Feed,
    Master,
    schema_of,
)
from playledger.session import materialize
from playledger.sources.csv_logs import (
    FILE_KEY,
    get_cell_by_name,
    parse_header,
    cast_fields,
)
from playledger.sources.files import Folder
from playledger.sources.parquet import empty_dataframe

# Master file paths, relative to the raw directory.
MASTER_FILES = {SUBSCRIBERS: "master/users.csv", TITLES: "master/content.csv"}

_DAY_PREFIX = "event_date="
_CSV_READ_OPTIONS = {"header": "true", "escape": '"'}


class RawFolder:
    """The masters, and files such as `<path>/event_date=2025-04-01/watch_events.csv`.

    A feed may have many files a day, all named after it in any case, and they may be compressed.
    Nothing here is ever changed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def master(self, master: Master) -> DataFrame:
        """Read a master file, failing on a header mismatch or a value of the wrong type."""
        reader = self.spark.read.options(
            **_CSV_READ_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(f"{self._folder.path}/{MASTER_FILES[master]}", master.schema)

    def dates(self) -> list[date]:
        """List the available partition dates."""
        partition_dirs = self._folder.names(f"{_DAY_PREFIX}*")
        return [
            date.fromisoformat(name.removeprefix(_DAY_PREFIX))
            for name in partition_dirs
        ]

    def unread_files(self, day: date) -> list[str]:
        """List non-hidden entries in a date partition that match no feed's file pattern."""
        feed_files = {
            name
            for feed in FEEDS
            for name in self._folder.names(_feed_file_glob(feed, day))
        }
        entries = self._folder.names(f"{_DAY_PREFIX}{day}/[^._]*")
        return [name for name in entries if name not in feed_files]

    def outline(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Materialize each file's `header` and whitespace-only lines, which the CSV parser skips.

        Each file has a header row, plus one row per distinct `blank_line`, counted in `copies`.
        """
        blank_line = when(col("line_text").rlike(r"\A[\x00-\x20]+\z"), col("line_text"))
        candidates = self._text(feed, dates).filter(
            (col("split") == 0) | blank_line.isNotNull()
        )
        line_groups = candidates.groupBy(*FILE_KEY, blank_line.alias("blank_line")).agg(
            expr("min(struct(serial, line_text)) FILTER (WHERE split = 0) AS first"),
            count("*").alias("copies"),
        )
        is_header = col("first") == F.min("first").over(Window.partitionBy(*FILE_KEY))
        summary = line_groups.withColumn(
            "opens", coalesce(is_header, lit(False))
        ).withColumns(
            {
                "header": when(col("opens"), parse_header(col("first.line_text"))),
                "copies": col("copies") - col("opens").cast("int"),
            }
        )
        return materialize(summary.drop("first", "opens"))

    def headers(
        self, feed: Feed, dates: Sequence[date], outline: DataFrame | None = None
    ) -> DataFrame:
        """Return each file's `header` (the column names in its first line) for the given dates."""
        outline = outline or self.outline(feed, dates)
        return outline.filter(event_date_filter(dates) & isnotnull("header")).select(
            *FILE_KEY, "header"
        )

    def rows(
        self, feed: Feed, dates: Sequence[date], outline: DataFrame | None = None
    ) -> DataFrame:
        """Parse files into typed rows without a shuffle. Assumes their headers are compatible.

        Follows the same rules as `parse_rows`. Pass an `outline` for these dates to save a scan.
        """
        outline = outline or self.outline(feed, dates)
        columns = feed.fields.names
        blank_rows = outline.filter(
            event_date_filter(dates) & expr("blank_line IS NOT NULL AND copies > 0")
        )
        blank_rows = blank_rows.selectExpr(
            "event_date",
            f"explode(array_repeat(blank_line, INT(copies))) AS {columns[0]}",
        )
        reader = self.spark.read.format("csv").options(**_CSV_READ_OPTIONS)
        if feed.added_fields:
            headers = self.headers(feed, dates, outline)
            max_columns = headers.agg(F.max(size("header"))).first()[0] or 0
            columns = [
                *columns,
                *(f"cell_{i}" for i in range(len(columns), max_columns)),
            ]
            cells = self._scan(reader, columns, feed, dates).withColumn(
                "cells", array(*columns)
            )
            added_cols = {name: get_cell_by_name(name) for name in feed.added_fields}
            records = lookup(cells, headers, FILE_KEY).withColumns(added_cols)
        else:
            records = self._scan(reader, columns, feed, dates)
        parsed_rows = records.withColumns(cast_fields(feed)).select(*feed.schema.names)
        return union_all([parsed_rows, blank_rows])

    def lines(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Read files as numbered lines, for reports that reference a specific line.

        Large files are read in splits, with line numbers offset by the line counts of preceding
        splits. The text is materialized because a second scan could use different split boundaries.
        """
        raw_lines = materialize(self._text(feed, dates))
        splits = raw_lines.groupBy(*FILE_KEY, "split").agg(
            F.min("serial").alias("first_serial"), count("*").alias("length")
        )
        running_total = F.sum("length").over(
            Window.partitionBy(*FILE_KEY).orderBy("split")
        )
        split_offsets = materialize(
            splits.withColumn("start", running_total - col("length") + 1)
        )
        return lookup(raw_lines, split_offsets, [*FILE_KEY, "split"]).selectExpr(
            *FILE_KEY, "start + serial - first_serial AS line_no", "line_text"
        )

    def _text(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Read every line, adding a `serial` ID that is consecutive within each split."""
        lines = self._scan(self.spark.read.format("text"), ["line_text"], feed, dates)
        return lines.withColumn("serial", monotonically_increasing_id())

    def _scan(
        self,
        reader: DataFrameReader,
        columns: list[str],
        feed: Feed,
        dates: Sequence[date],
    ) -> DataFrame:
        """Read `columns` as strings, adding each row's source file and `split` start offset."""
        schema = schema_of(**dict.fromkeys(columns, TEXT), event_date=DATE)
        patterns = [_feed_file_glob(feed, day) for day in dates]
        paths = [
            f"{self._folder.path}/{glob}"
            for glob in patterns
            if self._folder.any_name(glob)
        ]
        if not paths:
            return empty_dataframe(
                self.spark, schema_of(schema, file_name=TEXT, split=LONG)
            )
        df = reader.schema(schema).option("basePath", self._folder.path).load(paths)
        return df.selectExpr(
            "*", "_metadata.file_name", "_metadata.file_block_start AS split"
        )


def _feed_file_glob(feed: Feed, day: date) -> str:
    """Build a glob for a feed's daily files, ignoring case except in the compression suffix."""
    name, suffix = (
        "".join(f"[{c}{c.upper()}]" for c in word) for word in (feed.name, "csv")
    )
    return f"{_DAY_PREFIX}{day}/{name}*.{{{suffix},{suffix}.gz,{suffix}.bz2}}"
