"""Title and category performance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from playledger.functions.measures import (
    minutes_to_hours,
    coalesce_zero,
    round_half_up,
    total_minutes,
    trend_label,
)
from playledger.functions.times import month_label, month_start
from playledger.operators.frames import cross_join_totals, union_all
from playledger.operators.periods import (
    compare_to_previous_month,
    min_max_subqueries,
    explode_date_range,
    fill_missing_dates,
)
from playledger.operators.products import with_title_names
from playledger.operators.ranking import top_k, with_running_total
from playledger.session import materialize

# The head tier contains the most-viewed titles that account for this percentage of all views.
HEAD_PERCENT = 80


def dashboard_kpis(kpis: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the content dashboard's KPI cards as a single row.

    `unique_viewers_summed` counts a viewer once per day and title, and `completion_rate_plain` is
    an unweighted average of KPI rows. Both match the dashboard's definitions but can mislead, so
    the true distinct count and the view-weighted rate are also returned.
    """
    totals = kpis.agg(
        coalesce_zero(F.sum("views")).alias("total_views"),
        coalesce_zero(F.sum("unique_viewers")).alias("unique_viewers_summed"),
        minutes_to_hours(F.sum("watch_minutes")).alias("watch_hours"),
        avg("completion_rate").alias("completion_rate_plain"),
        F.sum(col("completion_rate") * col("views")).alias("completed"),
    )
    unique_viewers = views.agg(
        count_distinct("customer_id").alias("unique_viewers_true")
    )
    return cross_join_totals(totals, unique_viewers).select(
        "total_views",
        "unique_viewers_summed",
        "unique_viewers_true",
        "watch_hours",
        "completion_rate_plain",
        try_divide("completed", "total_views").alias("completion_rate_weighted"),
    )


def category_share(views: DataFrame) -> DataFrame:
    """Compute each category's share of total views and total watch time."""

    def share_of_total(measure: str) -> Column:
        return try_divide(measure, F.sum(measure).over(Window.partitionBy()))

    category_totals = views.groupBy("category").agg(_view_count(), _watch_minutes())
    return category_totals.withColumns(
        {
            "view_share": share_of_total("views"),
            "minute_share": share_of_total("watch_minutes"),
        }
    )


def top_titles(views: DataFrame, titles: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` titles by views and the top `k` by watch time."""
    totals = views.groupBy("content_id").agg(
        _view_count(),
        round_half_up(coalesce_zero(total_minutes()), 2).alias("watch_minutes"),
    )
    rankings = union_all(
        top_k(totals, k, [desc(measure), "content_id"]).withColumn(
            "ranked_by", lit(label)
        )
        for label, measure in (("views", "views"), ("minutes", "watch_minutes"))
    )
    return with_title_names(rankings, titles).select(
        "ranked_by",
        "position",
        "content_id",
        "title",
        "category",
        "views",
        "watch_minutes",
    )


def daily_watch_hours(views: DataFrame) -> DataFrame:
    """Compute views and watch hours for every date, with a 7-day moving average of hours."""
    hours = minutes_to_hours(total_minutes()).alias("watch_hours")
    daily = fill_missing_dates(views.groupBy("event_date").agg(_view_count(), hours))
    window_7d = Window.orderBy("event_date").rowsBetween(-6, 0)
    return daily.withColumn("hours_7d_avg", avg("watch_hours").over(window_7d))


def completion_scatter(views: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each title's reach, watch time and completion rate averaged by view and by day."""
    # Stack each view into two rows to aggregate by (title, date) and (title, viewer) in one pass.
    stack_expr = """stack(2, event_date, watched_minutes, completion_ratio, NULL,
                         NULL, NULL, NULL, customer_id)
                AS (event_date, watched_minutes, completion_ratio, customer_id)"""
    subtotals = (
        views.selectExpr("content_id", stack_expr)
        .groupBy("content_id", "event_date", "customer_id")
        .agg(
            count("event_date").alias("views"),
            total_minutes().alias("minutes"),
            F.sum("completion_ratio").alias("completed"),
        )
    )
    totals = subtotals.groupBy("content_id").agg(
        F.sum("views").alias("views"),
        count("customer_id").alias("viewers"),
        coalesce_zero(F.sum("minutes")).cast("double").alias("watch_minutes"),
        (F.sum("completed") / F.sum("views")).alias("completion_by_view"),
        avg(try_divide("completed", "views")).alias("completion_by_day"),
    )
    return with_title_names(totals, titles).select(
        "content_id",
        "title",
        "category",
        "views",
        "viewers",
        "watch_minutes",
        "completion_by_view",
        "completion_by_day",
    )


def title_month_change(views: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each title's month-over-month change in views, labeled growing, declining or flat."""
    month = month_start("event_date").alias("month")
    monthly = views.groupBy(month, "content_id").agg(_view_count())
    compared = compare_to_previous_month(materialize(monthly), "content_id", "views")
    change = col("views") - col("previous_views")
    return with_title_names(compared, titles).select(
        month_label("month").alias("month"),
        "content_id",
        "title",
        "category",
        "views",
        "previous_views",
        change.alias("change"),
        try_divide(change, "previous_views").alias("change_rate"),
        trend_label(change).alias("trend"),
    )


def category_week_change(views: DataFrame) -> DataFrame:
    """Compare each category's views, hours and view share week over week. Weeks start on Monday."""
    weekly = materialize(
        views.groupBy(trunc("event_date", "week").alias("week_start"), "category").agg(
            _view_count(), minutes_to_hours(total_minutes()).alias("watch_hours")
        )
    )
    categories = weekly.select("category").distinct()
    spine = explode_date_range(
        categories,
        "week_start",
        *min_max_subqueries(weekly, "week_start"),
        step="7 DAY",
    )
    share = try_divide("views", F.sum("views").over(Window.partitionBy("week_start")))
    filled = spine.join(weekly, ["week_start", "category"], "left").fillna(0)
    category_window = Window.partitionBy("category").orderBy("week_start")
    compared = filled.withColumn("view_share", share).withColumns(
        {
            "previous_views": lag("views").over(category_window),
            "previous_hours": lag("watch_hours").over(category_window),
            "previous_share": lag("view_share").over(category_window),
        }
    )
    return compared.withColumn(
        "trend", trend_label(col("views") - col("previous_views"))
    )


def regional_top_titles(views: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` titles by unique viewers per region and month, with audience share."""
    group_keys = ["region", "month"]
    title_keys = ["region", "month", "content_id"]
    monthly = views.withColumn("month", month_start("event_date"))
    counts = monthly.groupingSets([title_keys, group_keys], *title_keys).agg(
        count_distinct("customer_id").alias("viewers"), _view_count()
    )
    # Each region-month subtotal has a null content_id and always ranks first, so take k + 1 rows.
    ranked = top_k(
        counts, k + 1, [desc("viewers"), desc("views"), "content_id"], per=group_keys
    )
    reach = col("viewers") / F.max("viewers").over(Window.partitionBy(*group_keys))
    ranked_titles = ranked.withColumn("reach", reach).filter("position > 1")
    return with_title_names(ranked_titles, titles).select(
        "region",
        month_label("month").alias("month"),
        (col("position") - 1).alias("position"),
        "content_id",
        "title",
        "viewers",
        "views",
        "reach",
    )


def catalog_concentration(views: DataFrame, titles: DataFrame) -> DataFrame:
    """Rank the whole catalog by views, and split it into head, tail and unwatched titles."""
    counts = views.groupBy("content_id").agg(_view_count())
    catalog = (
        titles.select("content_id", "category")
        .join(counts, "content_id", "left")
        .fillna(0)
    )
    ranked = with_running_total(catalog, [desc("views"), "content_id"], "views")
    total_views = ranked.agg(F.sum("views")).scalar()
    tier = (
        when(col("views") == 0, "unwatched")
        .when(
            expr("100 * (running_total - views)") < HEAD_PERCENT * col("all_views"),
            "head",
        )
        .otherwise("tail")
    )
    return ranked.withColumn("all_views", total_views).select(
        "content_id",
        "category",
        "views",
        "position",
        try_divide("running_total", "all_views").alias("cumulative_share"),
        tier.alias("tier"),
    )


def _view_count() -> Column:
    return count("*").alias("views")


def _watch_minutes() -> Column:
    return coalesce_zero(total_minutes()).cast("double").alias("watch_minutes")
