"""Date range generation, gap filling and period-over-period comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, when

from playledger.operators.frames import union_all


def collect_distinct_dates(*dfs: DataFrame, column: str = "event_date") -> list[date]:
    """Collect the distinct dates in ascending order. One row per date keeps the result small."""
    dates = union_all(df.select(column) for df in dfs).distinct()
    return sorted(row[column] for row in dates.collect())


def get_latest_date(events: DataFrame) -> date | None:
    """Return the maximum `event_date`, or None if `events` is empty."""
    return events.agg(F.max("event_date")).first()[0]


def min_max_subqueries(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a column as scalar subqueries."""
    return df.agg(F.min(column)).scalar(), df.agg(F.max(column)).scalar()


def explode_date_range(
    df: DataFrame, column: str, start: Column, end: Column, step: str = "1 DAY"
) -> DataFrame:
    """Explode each row into one per date from `start` to `end` inclusive, stored in `column`."""
    periods = when(start <= end, sequence(start, end, expr(f"INTERVAL {step}")))
    return df.withColumn(column, periods).withColumn(column, explode(column))


def fill_missing_dates(daily: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fill date gaps in `daily` with zero-valued rows, overall or `per` group.

    `daily` has one row per `event_date` and group, so the number of dates bounds the window size.
    """
    next_date = lead("event_date").over(Window.partitionBy(*per).orderBy("event_date"))
    date_range = sequence("event_date", coalesce(next_date - 1, "event_date"))
    exploded = daily.withColumn("_days", date_range).withColumn(
        "_day", explode("_days")
    )
    is_original = col("_day") == col("event_date")
    measures = [name for name in daily.columns if name not in (*per, "event_date")]
    return exploded.select(
        *per,
        col("_day").alias("event_date"),
        *[when(is_original, col(name)).otherwise(0).alias(name) for name in measures],
    )


def compare_to_previous_month(monthly: DataFrame, key: str, measure: str) -> DataFrame:
    """Return `measure` per `month` and `key`, along with its value in the previous calendar month.

    `month` is the first day of the month, and missing months count as 0. The result has a
    `previous_<measure>` column and covers the second through the last month of `monthly`, which is
    read more than once.
    """
    previous_col = f"previous_{measure}"
    current_and_shifted = monthly.selectExpr(
        key,
        f"inline(array(named_struct('month', month, 'now', {measure}, 'before', 0), "
        f"named_struct('month', add_months(month, 1), 'now', 0, 'before', {measure})))",
    )
    first, last = min_max_subqueries(monthly, "month")
    in_range = current_and_shifted.filter(
        (col("month") > first) & (col("month") <= last)
    )
    return in_range.groupBy("month", key).agg(
        F.sum("now").alias(measure), F.sum("before").alias(previous_col)
    )
