"""Forecast daily views per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from playledger.functions.measures import coalesce_zero
from playledger.operators.periods import explode_date_range
from playledger.session import materialize

HALF_LIFE_DAYS = 7
BASELINE_DAYS = 28
# A day whose total differs from its weekday's median by more than a factor of FAULT_FACTOR is
# treated as a feed fault and down-weighted by FAULT_WEIGHT.
FAULT_FACTOR, FAULT_WEIGHT = 1.5, 0.01


def forecast_views(views: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Forecast the `horizon_days` days after `cutoff` for each category with views up to that date.

    Weekly seasonality is the median daily total per weekday across all categories. It is scaled by
    each category's level, which is exponentially weighted toward recent days. The result also
    includes the actual views and a baseline, the mean of the last four weeks.
    """
    daily_views = materialize(
        views.groupBy("event_date", "category").agg(count("*").alias("views"))
    )
    train_df = daily_views.filter(col("event_date") <= cutoff)
    history = train_df.withColumn("weekday", weekday("event_date"))

    totals = history.groupBy("event_date", "weekday").agg(F.sum("views").alias("total"))
    age_days = datediff(lit(cutoff), "event_date")
    is_inlier = (col("total") / col("usual")).between(1 / FAULT_FACTOR, FAULT_FACTOR)
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS) * when(is_inlier, 1).otherwise(
        FAULT_WEIGHT
    )
    daily_stats = totals.withColumn(
        "usual", median("total").over(Window.partitionBy("weekday"))
    )
    daily_stats = daily_stats.withColumn("weight", weight)

    category_stats = (
        history.join(daily_stats, "event_date")
        .groupBy("category")
        .agg(
            F.sum(col("weight") * col("views")).alias("observed"),
            (
                coalesce_zero(F.sum(when(age_days < BASELINE_DAYS, col("views"))))
                / BASELINE_DAYS
            ).alias("mean"),
        )
    )
    expected_total = daily_stats.agg(F.sum(col("weight") * col("usual"))).scalar()
    levels = category_stats.withColumn("level", try_divide("observed", expected_total))

    future_dates = explode_date_range(
        levels, "event_date", lit(cutoff) + 1, lit(cutoff) + horizon_days
    )
    seasonality = daily_stats.select("weekday", "usual").distinct()
    forecast_inputs = future_dates.withColumn("weekday", weekday("event_date")).join(
        seasonality, "weekday", "left"
    )
    return forecast_inputs.join(daily_views, ["event_date", "category"], "left").select(
        "event_date",
        "category",
        coalesce_zero("views").alias("actual_views"),
        col("mean").alias("baseline_views"),
        coalesce(col("level") * col("usual"), "mean").alias("forecast_views"),
    )
