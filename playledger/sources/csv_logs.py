"""Parse CSV lines into typed rows and validate headers and cells.

The functions take *numbered lines*: one row per line with `event_date`, `file_name`, `line_no` and
`line_text`. Each line is processed independently, so even a single large file is parallelized
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    size,
    split,
    when,
)

from playledger.functions.csv_cells import cell_text, split_cells, typed
from playledger.operators.frames import lookup
from playledger.schemas import DATE, LONG, TEXT, Feed, schema_of
from playledger.session import materialize

LINE_SCHEMA = schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT, event_date=DATE)
FILE_KEY = ["event_date", "file_name"]
_DATA_LINE_FILTER = "line_no > 1 AND line_text <> ''"


def parse_header(first_line: Column) -> Column:
    """Split a header line into column names, returning an empty array if it is empty or null."""
    return when(first_line != "", split(first_line, ",")).otherwise(array())


def get_cell_by_name(name: str) -> Column:
    """Return the value in `cells` at the position of `name` in `header`, or null if missing."""
    return get("cells", array_position("header", name).cast("int") - 1)


def cast_fields(feed: Feed) -> dict[str, Column]:
    """Build casts from string columns to their declared types. Invalid values become null."""
    return {field.name: typed(col(field.name), field.dataType) for field in feed.fields}


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's `header` and `data_lines` count."""
    first_line = when(col("line_no") == 1, col("line_text")).alias("first_line")
    counts = lines.groupBy(*FILE_KEY, first_line).agg(
        count_if(expr(_DATA_LINE_FILTER)).alias("data_lines")
    )
    return counts.groupBy(*FILE_KEY).agg(
        parse_header(F.max("first_line")).alias("header"),
        F.sum("data_lines").alias("data_lines"),
    )


def validate_headers(files: DataFrame, feed: Feed) -> DataFrame:
    """Validate each file's `header`: appended fields pass; missing, renamed or moved ones fail."""
    expected = feed.fields.names
    missing = array_except(lit(expected), "header")
    extra = F.filter("header", lambda name: ~name.isin(expected))
    header_status = (
        when(size(missing) > 0, "missing_fields")
        .when(~_is_compatible(feed), "reordered")
        .when(size("header") > len(expected), "additive")
        .otherwise("exact")
    )
    return files.select(
        lit(feed.name).alias("feed"),
        *FILE_KEY,
        array_join(missing, ",").alias("missing_fields"),
        array_join(extra, ",").alias("extra_fields"),
        header_status.alias("verdict"),
        _is_compatible(feed).alias("compatible"),
        *files.drop(*FILE_KEY, "header").columns,
    )


def parse_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the data lines of compatible files into typed rows.

    Declared fields are matched by position and added fields by name. Missing cells and values of
    the wrong type become null, and extra cells are ignored. Malformed lines are never dropped.
    """
    added_cols = {name: cell_text(get_cell_by_name(name)) for name in feed.added_fields}
    records = _cells_by_field(lines, feed).withColumns(cast_fields(feed) | added_cols)
    return records.select(*feed.schema.names)


def malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return lines with too few or too many cells, or with values that `parse_rows` can't cast."""
    cast_failures = [
        when(isnotnull(name) & value.isNull(), name)
        for name, value in cast_fields(feed).items()
        if feed.fields[name].dataType != TEXT
    ]
    checked = _cells_by_field(lines, feed).withColumns(
        {"cells": size("cells"), "unreadable": coalesce(*cast_failures)}
    )
    error_type = (
        when(col("cells") < size("header"), "too_few_cells")
        .when(col("cells") > size("header"), "too_many_cells")
        .when(isnotnull("unreadable"), "bad_value")
    )
    # Use explode: a filter would be pushed below the projections and re-split the line per cell.
    malformed = checked.withColumn("problem", explode(array_compact(array(error_type))))
    return malformed.select(
        lit(feed.name).alias("feed"),
        *FILE_KEY,
        "line_no",
        "problem",
        when(col("problem") == "bad_value", col("unreadable")).alias("field_name"),
        "cells",
        "line_text",
    )


def _is_compatible(feed: Feed) -> Column:
    return F.slice("header", 1, len(feed.fields)) == lit(feed.fields.names)


def _cells_by_field(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add `header`, `cells` and a string column per field to the data lines of compatible files.

    Headers are materialized first so Spark knows their size and can broadcast them instead of
    shuffling the lines.
    """
    header = parse_header(col("line_text")).alias("header")
    headers = (
        lines.filter("line_no = 1")
        .select(*FILE_KEY, header)
        .filter(_is_compatible(feed))
    )
    data_lines = lookup(
        lines.filter(_DATA_LINE_FILTER), materialize(headers), FILE_KEY, "inner"
    )
    raw_fields = {
        name: cell_text(get("cells", i)) for i, name in enumerate(feed.fields.names)
    }
    return data_lines.withColumn("cells", split_cells(col("line_text"))).withColumns(
        raw_fields
    )
