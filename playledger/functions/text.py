"""Text normalization and missing-value checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, lower, trim, when


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase. Inner spaces, tabs and accents are preserved."""
    return lower(trim(text))


def is_blank(column: str) -> Column:
    """True for text that is empty or only spaces; false for null and for other types."""
    return trim(col(column).cast("string")).eqNullSafe("")


def is_missing(column: str) -> Column:
    """True for null and for blank text."""
    return isnull(column) | is_blank(column)


def null_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the `columns` that are null in each row."""
    return concat_ws(",", *[when(isnull(name), name) for name in columns])
