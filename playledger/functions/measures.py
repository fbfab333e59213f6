"""Watch time, click, rounding and engagement segment definitions shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, when
from pyspark.sql.types import DecimalType

EXACT_TOTAL_TYPE = DecimalType(38, 12)

# Engagement segments, and the minimum watch minutes for the top two.
POWER_VIEWER, POWER_MINUTES = "Power viewer", 500
REGULAR_VIEWER = "Regular viewer"
REGULAR_MINUTES = 120
LIGHT_VIEWER = "Light viewer"


def exact_minutes() -> Column:
    """Cast `watched_minutes` to decimal, so that totals don't depend on summation order."""
    return expr("CAST(watched_minutes AS DECIMAL(28, 12))")


def total_minutes() -> Column:
    """Return the exact sum of `watched_minutes`, or null if all values are null."""
    return F.sum(exact_minutes())


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def minutes_to_hours(minutes: Column | str) -> Column:
    """Convert minutes to hours, treating null as zero."""
    return coalesce_zero(minutes).cast("double") / 60


def round_half_up(value: Column, digits: int) -> Column:
    """Round half up using decimal arithmetic.

    A tie such as 12.35 / 40 = 0.30875 can fall just below the midpoint in floating point. Casting
    to twelve decimal places first removes that representation error.
    """
    return F.round(value.cast(EXACT_TOTAL_TYPE.simpleString()), digits).cast("double")


def engagement_segment(watch_minutes: Column) -> Column:
    """Return the engagement segment for a rounded total of watch minutes."""
    return (
        when(watch_minutes >= POWER_MINUTES, POWER_VIEWER)
        .when(watch_minutes >= REGULAR_MINUTES, REGULAR_VIEWER)
        .otherwise(LIGHT_VIEWER)
    )


def category_preference_key(minutes: Column) -> Column:
    """Return a sort key that puts a customer's favorite category first.

    Orders by minutes descending, rounded to six decimal places, with nulls last. Ties are broken
    by category name, ascending.
    """
    return struct(
        minutes.isNull().alias("unmeasured"),
        (-F.round(minutes, 6)).alias("negated_minutes"),
        "category",
    )


def trend_label(change: Column, rising: str = "growing") -> Column:
    """Map the sign of `change` to a trend label, preserving nulls."""
    return (
        when(change > 0, rising).when(change < 0, "declining").when(change == 0, "flat")
    )
