"""Customer engagement, segmentation and retention reports."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    grouping_id,
    isnull,
    lead,
    least,
    lit,
    months_between,
    row_number,
    try_divide,
    when,
)

from playledger.functions.measures import (
    LIGHT_VIEWER,
    POWER_VIEWER,
    minutes_to_hours,
    category_preference_key,
    engagement_segment,
    coalesce_zero,
    round_half_up,
    total_minutes,
)
from playledger.functions.times import month_label, month_start
from playledger.operators.deliveries import build_plan_history
from playledger.operators.frames import cross_join_totals, lookup, union_all
from playledger.operators.periods import (
    compare_to_previous_month,
    min_max_subqueries,
    explode_date_range,
    fill_missing_dates,
)
from playledger.operators.ranking import build_group_window
from playledger.session import materialize

ACTIVITY_WINDOWS = (1, 7, 28)


def cards(subscribers: DataFrame, views: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the customer and search dashboard's KPI cards as a single row.

    Only customers with at least one view count as active.
    """
    totals = cross_join_totals(
        subscribers.agg(count("*").alias("customers")),
        views.agg(count_distinct("customer_id").alias("active_customers")),
        searches.agg(
            count("*").alias("searches"), count_if("clicked").alias("search_clicks")
        ),
    )
    return totals.withColumn("search_ctr", try_divide("search_clicks", "searches"))


def distribution(snapshot: DataFrame) -> DataFrame:
    """Count snapshot customers by plan and contract, segment, favorite category and region."""
    unpivoted = snapshot.selectExpr(
        "view_events",
        """stack(4, 'plan_contract', plan_type, contract_months,
                    'engagement_segment', engagement_segment, NULL,
                    'favorite_category', favorite_category, NULL,
                    'region', region, NULL) AS (dimension, group_value, contract_months)""",
    )
    group_counts = unpivoted.groupBy("dimension", "group_value", "contract_months").agg(
        count("*").alias("customers"),
        count_if(col("view_events") > 0).alias("active_customers"),
    )
    total_customers = F.sum("customers").over(Window.partitionBy("dimension"))
    return group_counts.withColumn("share", col("customers") / total_customers)


def plan_value(snapshot: DataFrame) -> DataFrame:
    """Compare active subscribers' monthly fees with their viewing, per plan and contract.

    `idle_fees_usd` is revenue from subscribers with no views, who are the most likely to churn.
    """
    has_views = col("view_events") > 0
    fee = col("monthly_fee_usd")
    groups = snapshot.filter("status = 'active'").groupBy(
        "plan_type", "contract_months"
    )
    return groups.agg(
        count("*").alias("customers"),
        count_if(has_views).alias("viewers"),
        count_if(col("engagement_segment") == POWER_VIEWER).alias("power_viewers"),
        (avg("watch_minutes") / 60).alias("hours_per_customer"),
        coalesce_zero(F.sum(fee)).alias("monthly_fees_usd"),
        coalesce_zero(F.sum(when(~has_views, fee))).alias("idle_fees_usd"),
    )


def category_minutes(views: DataFrame) -> DataFrame:
    """Rank each customer's categories by watch time. Position 1 is their favorite."""
    totals = views.groupBy("customer_id", "category").agg(
        count("*").alias("views"), total_minutes().alias("minutes")
    )
    customer_window = Window.partitionBy("customer_id")
    minutes = col("minutes").cast("double")
    return totals.select(
        "customer_id",
        "category",
        "views",
        minutes.alias("watch_minutes"),
        try_divide(
            minutes, F.sum("minutes").over(customer_window).cast("double")
        ).alias("minute_share"),
        row_number()
        .over(customer_window.orderBy(category_preference_key(col("minutes"))))
        .alias("position"),
    )


def favorite_category(views: DataFrame) -> DataFrame:
    """Return each viewer's top two categories. A small margin makes the favorite a weak signal."""
    customer_window = Window.partitionBy("customer_id").orderBy("position")
    with_runner_up = category_minutes(views).select(
        "customer_id",
        col("category").alias("favorite_category"),
        col("minute_share").alias("favorite_share"),
        lead("category").over(customer_window).alias("runner_up"),
        lead("minute_share").over(customer_window).alias("runner_up_share"),
        "position",
    )
    return with_runner_up.filter("position = 1").drop("position")


def engagement_cube(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Build a cube of views, exact unique viewers and hours by plan, region, category and device.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1, respectively. Each customer
    has one plan and one region, so viewer counts are additive across those dimensions. Only the
    four grouping sets of category and device need a distinct count, rather than all sixteen.
    """
    customer_dims = ["plan_type", "region"]
    view_dims = ["category", "device"]
    usage = views.groupBy("customer_id", *view_dims).agg(
        count("*").alias("views"), F.sum("watched_minutes").alias("minutes")
    )
    customers = subscribers.select("customer_id", *customer_dims)
    sums = [F.sum(name).alias(name) for name in ("views", "minutes")]
    view_cube = _cube(
        lookup(usage, customers, "customer_id", "inner"), customer_dims, view_dims
    ).agg(
        grouping_id().alias("view_bits"),
        count_distinct("customer_id").alias("viewers"),
        *sums,
    )
    full_cube = _cube(view_cube, ["view_bits", *view_dims], customer_dims).agg(
        grouping_id().alias("customer_bits"), F.sum("viewers").alias("viewers"), *sums
    )
    return full_cube.select(
        expr("INT(4 * customer_bits + view_bits) AS rolled_up"),
        *customer_dims,
        *view_dims,
        "views",
        "viewers",
        minutes_to_hours("minutes").alias("watch_hours"),
    )


def _cube(df: DataFrame, fixed_cols: list[str], cube_cols: list[str]) -> GroupedData:
    """Group by `fixed_cols` combined with each subset of `cube_cols` (a partial cube)."""
    sizes = range(len(cube_cols) + 1)
    grouping_sets = [
        [*fixed_cols, *subset]
        for size in sizes
        for subset in combinations(cube_cols, size)
    ]
    return df.groupingSets(grouping_sets, *fixed_cols, *cube_cols)


def segment_migration(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Count month-over-month engagement segment transitions across all subscribers.

    Subscribers with no views in either month are not expanded into per-customer rows. They are
    counted by subtracting viewers from the subscriber total and treated as light viewers.
    """
    totals = views.groupBy("customer_id", month_start("event_date").alias("month")).agg(
        round_half_up(coalesce_zero(total_minutes()), 2).alias("minutes")
    )
    monthly = materialize(totals.join(subscribers, "customer_id", "left_semi"))
    segments = {
        "from_segment": engagement_segment(col("previous_minutes")),
        "to_segment": engagement_segment(col("minutes")),
    }
    compared = compare_to_previous_month(monthly, "customer_id", "minutes").withColumns(
        segments
    )
    viewer_counts = compared.groupBy("month", *segments).count()

    min_month, max_month = min_max_subqueries(monthly, "month")
    subscriber_count = subscribers.groupBy().count()
    remainder = explode_date_range(
        subscriber_count, "month", add_months(min_month, 1), max_month, "1 MONTH"
    )
    remainder = remainder.unionByName(
        viewer_counts.selectExpr("month", "-count AS count")
    )
    inactive_counts = remainder.withColumns(dict.fromkeys(segments, lit(LIGHT_VIEWER)))

    combined = viewer_counts.unionByName(inactive_counts).withColumn(
        "month", month_label("month")
    )
    transitions = combined.groupBy("month", *segments).agg(
        F.sum("count").alias("customers")
    )
    from_total = F.sum("customers").over(Window.partitionBy("month", "from_segment"))
    return transitions.filter("customers > 0").withColumn(
        "share", col("customers") / from_total
    )


def cohort_retention(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Compute monthly retention (the share of customers with views) by signup cohort and plan."""
    cohort_keys = ["cohort", "plan_type"]
    members = subscribers.withColumn("cohort", month_start("signup_date"))
    active_months = views.select(
        "customer_id", month_start("event_date").alias("month")
    ).distinct()
    active_counts = materialize(
        active_months.join(members, "customer_id")
        .groupBy(*cohort_keys, "month")
        .count()
    )

    min_month, max_month = min_max_subqueries(active_counts, "month")
    cohorts = members.groupBy(*cohort_keys).agg(count("*").alias("cohort_size"))
    spine = explode_date_range(
        cohorts, "month", greatest(min_month, "cohort"), max_month, "1 MONTH"
    )
    return spine.join(active_counts, [*cohort_keys, "month"], "left").select(
        month_label("cohort").alias("cohort"),
        "plan_type",
        month_label("month").alias("month"),
        months_between("month", "cohort").cast("int").alias("months_since_signup"),
        "cohort_size",
        coalesce_zero("count").alias("active_customers"),
        (coalesce_zero("count") / col("cohort_size")).alias("retention"),
    )


def rolling_active_viewers(views: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active viewers and stickiness (DAU/MAU) for every date.

    On each date, a customer is counted only by their most recent active day. This turns distinct
    counts into sums, so only aggregated totals need to be exploded across dates.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    active_days = views.select("customer_id", "event_date").distinct()
    next_active_date = lead("event_date").over(
        build_group_window("customer_id").orderBy("event_date")
    )
    days_covered = least(datediff(next_active_date, "event_date"), lit(max_window_days))
    totals = (
        active_days.withColumn("days", days_covered)
        .groupBy("event_date", "days")
        .count()
    )

    exploded = totals.withColumn("age", expr("explode(sequence(0, days - 1))"))
    daily = exploded.groupBy(date_add("event_date", "age").alias("event_date")).agg(
        *[
            expr(f"sum(IF(age < {days}, count, 0)) AS active_{days}d")
            for days in ACTIVITY_WINDOWS
        ]
    )
    date_desc_window = Window.orderBy(desc("event_date"))
    filled = fill_missing_dates(daily).withColumn(
        "later", F.sum("active_1d").over(date_desc_window)
    )
    stickiness = try_divide("active_1d", "active_28d")
    return filled.filter("later > 0").drop("later").withColumn("stickiness", stickiness)


def dormant_subscribers(
    subscribers: DataFrame,
    views: DataFrame,
    searches: DataFrame,
    as_of: date | None,
    lookback_days: int = 28,
) -> DataFrame:
    """List active subscribers with no views in the `lookback_days` ending on `as_of`.

    Only subscribers who signed up before the start of that window are included.
    """
    as_of_date = lit(as_of).cast("date")
    window_start = date_sub(as_of_date, lookback_days - 1)
    as_of_filter = col("event_date") <= as_of_date
    activity = union_all(
        [
            views.filter(as_of_filter).selectExpr(
                "customer_id", "event_date AS viewed"
            ),
            searches.filter(col("event_date").between(window_start, as_of_date)).select(
                "customer_id"
            ),
        ]
    )
    totals = activity.groupBy("customer_id").agg(
        count("viewed").alias("earlier_views"),
        F.max("viewed").alias("last_view_date"),
        count_if(isnull("viewed")).alias("recent_searches"),
    )
    eligible = subscribers.filter("status = 'active'").filter(
        col("signup_date") < window_start
    )
    is_dormant = isnull("last_view_date") | (col("last_view_date") < window_start)
    dormant = eligible.join(totals, "customer_id", "left").filter(is_dormant)
    return dormant.select(
        "customer_id",
        "plan_type",
        "region",
        "monthly_fee_usd",
        coalesce_zero("earlier_views").alias("earlier_views"),
        "last_view_date",
        datediff(as_of_date, "last_view_date").alias("days_idle"),
        coalesce_zero("recent_searches").alias("recent_searches"),
    )


def plan_at_view_time(
    views: DataFrame, subscribers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate daily viewing per plan, using a point-in-time join to customer plan history."""
    history = build_plan_history(subscribers, deliveries, terms=("plan_type",))
    changes = history.filter("valid_from IS NOT NULL").selectExpr(
        "customer_id", "plan_type AS plan_held", "valid_from", "valid_to"
    )
    day_start = col("event_date").cast("timestamp_ntz")
    views_with_ts = views.withColumn("moment", coalesce("event_ts", day_start))
    is_effective = "moment >= valid_from AND (valid_to IS NULL OR moment < valid_to)"
    attributed = lookup(
        views_with_ts, materialize(changes), "customer_id", where=is_effective
    ).withColumns(
        {
            "reassigned": col("plan_held") != col("plan_type"),
            "plan_type": coalesce("plan_held", "plan_type"),
        }
    )
    return attributed.groupBy("event_date", "plan_type").agg(
        count("*").alias("views"),
        count_distinct("customer_id").alias("viewers"),
        coalesce_zero(total_minutes()).cast("double").alias("watch_minutes"),
        count_if("reassigned").alias("reassigned_views"),
    )
