"""Predict which viewers will lapse (churn), meaning they have no views in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, log1p

from playledger.models.probability import fit_probability
from playledger.operators.frames import union_all
from playledger.session import materialize

HORIZON = timedelta(days=21)
_LOOKBACK_DAYS = (7, 21, 42)


def predict_lapses(views: DataFrame, searches: DataFrame, cutoff: date) -> DataFrame:
    """Predict, for each viewer as of `cutoff`, the probability of no views in the following horizon.

    The model trains on a snapshot from one horizon earlier, labelled by whether each customer
    returned by the cutoff. `lapsed` is the actual outcome afterwards, as far as `views` covers it.
    """
    event_days = union_all(
        events.select(
            "customer_id", "event_date", lit(events is views).alias("watched")
        )
        for events in (views, searches)
    )
    activity = materialize(event_days.distinct())
    probability = fit_probability(
        _build_activity_snapshot(activity, cutoff - HORIZON),
        _feature_columns(),
        "lapsed",
    )
    return _build_activity_snapshot(activity, cutoff).select(
        "customer_id", "days_idle", "lapsed", probability.alias("lapse_probability")
    )


def _build_activity_snapshot(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate each viewer's activity up to `as_of_date` and flag lapses in the following horizon."""

    def count_active_days(condition: str, lookback_days: int) -> Column:
        return expr(f"count_if({condition} AND age >= 0 AND age < {lookback_days})")

    activity_with_age = activity.withColumn(
        "age", datediff(lit(as_of_date), "event_date")
    )
    past_view_age = expr("IF(watched AND age >= 0, age, NULL)")
    snapshot = activity_with_age.groupBy("customer_id").agg(
        F.min(past_view_age).alias("days_idle"),
        F.max(past_view_age).alias("days_known"),
        count(past_view_age).alias("viewing_days"),
        *[
            count_active_days("watched", days).alias(f"viewing_days_{days}")
            for days in _LOOKBACK_DAYS
        ],
        count_active_days("NOT watched", HORIZON.days).alias("searching_days"),
        expr(f"count_if(watched AND age BETWEEN -{HORIZON.days} AND -1) = 0").alias(
            "lapsed"
        ),
    )
    return snapshot.filter("viewing_days > 0")


def _feature_columns() -> list[Column]:
    # Pad the active span by a week to keep the frequency low for one-time viewers.
    view_frequency = expr("viewing_days / (days_known - days_idle + 7)")
    missed_visits = col("days_idle") * view_frequency
    count_cols = [
        "days_idle",
        "searching_days",
        *[f"viewing_days_{days}" for days in _LOOKBACK_DAYS],
    ]
    return [log1p(column) for column in (*count_cols, missed_visits)]
