"""The customer snapshot: one row per subscriber with viewing, search, preference and segment data.

Each event is projected to an *activity record* with only the columns that the snapshot needs. These
are rolled up into *aggregates*: totals per customer and category, plus distinct session and title
counts. New days are merged in incrementally, using historical activity to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from playledger.functions.measures import (
    EXACT_TOTAL_TYPE,
    category_preference_key,
    engagement_segment,
    exact_minutes,
    coalesce_zero,
    round_half_up,
    total_minutes,
)
from playledger.operators.frames import (
    is_broadcastable,
    lookup,
    union_all,
    semi_join,
    anti_join,
)
from playledger.operators.in_place import (
    KeyBloomFilter,
    repartition_by_key,
    is_frequent,
)
from playledger.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    SUBSCRIBERS,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from playledger.session import materialize

# The favorite category of a customer without views.
NO_ACTIVITY = "No activity"

# The view event columns that the products need.
VIEW_COLUMNS = (
    "event_date",
    "customer_id",
    "content_id",
    "category",
    "session_id",
    "event_ts",
    "watched_minutes",
    "completion_ratio",
)

_AGGREGATE_KEY = schema_of(customer_id=TEXT, category=TEXT)
_SUM_FIELDS = schema_of(
    view_events=LONG,
    minutes=EXACT_TOTAL_TYPE,
    completion=DOUBLE,
    searches=LONG,
    search_clicks=LONG,
)
_MAX_FIELDS = schema_of(last_watch_at=TIMESTAMP, last_search_at=TIMESTAMP)
_DISTINCT_COUNT_COLUMNS = {"sessions": "session_id", "unique_titles": "content_id"}

ACTIVITY_SCHEMA = schema_of(
    _AGGREGATE_KEY,
    content_id=TEXT,
    session_id=TEXT,
    event_ts=TIMESTAMP,
    watched_minutes=DOUBLE,
    completion_ratio=DOUBLE,
    search_ts=TIMESTAMP,
    clicked=BOOLEAN,
    event_date=DATE,
)
AGGREGATE_SCHEMA = schema_of(
    _AGGREGATE_KEY,
    _SUM_FIELDS,
    _MAX_FIELDS,
    **dict.fromkeys(_DISTINCT_COUNT_COLUMNS, LONG),
)


def customer_snapshot(
    subscribers: DataFrame, views: DataFrame, searches: DataFrame
) -> DataFrame:
    """Build the snapshot from all accepted events."""
    views = materialize(views.select(*VIEW_COLUMNS))
    aggregates = [
        _aggregate_views(views),
        _aggregate_searches(searches),
        _count_ids_per_customer(_distinct_view_ids(views)),
    ]
    return build_snapshot_from_aggregates(subscribers, union_all(aggregates))


def build_viewing_profile(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Build the snapshot without search metrics and distinct counts, which dominate its cost."""
    profile = build_snapshot_from_aggregates(
        subscribers, _aggregate_views(views).to(AGGREGATE_SCHEMA)
    )
    return profile.drop(
        "sessions", "unique_titles", "searches", "search_clicks", "last_search_at"
    )


def build_activity_records(views: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one record per accepted event, without a shuffle. Only views have a `content_id`.

    Nothing is aggregated yet, so the same events produce identical records in any order.
    """
    search_activity = searches.select(
        "event_date", "customer_id", "search_ts", "clicked"
    )
    return union_all([views.select(*VIEW_COLUMNS), search_activity]).to(ACTIVITY_SCHEMA)


def aggregate_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity records from scratch into one row per customer and category.

    Large inputs are shuffled only once, by customer. This also co-locates each customer's
    aggregates, so the snapshot pre-aggregates them before its own shuffle. Hot keys go through two
    shuffles instead, which spread them over all tasks.
    """
    if is_broadcastable(activity):
        return _aggregate_with_shuffle(activity)
    is_hot_key = is_frequent(activity, "customer_id")
    # Sort similar rows together to improve shuffle compression.
    presorted = activity.filter(~is_hot_key).sortWithinPartitions(
        "category", "customer_id"
    )
    non_skewed = repartition_by_key(presorted, "customer_id")
    return union_all(
        [
            _aggregate_with_shuffle(activity.filter(is_hot_key)),
            _aggregate_prepartitioned(non_skewed),
        ]
    )


def update_aggregates(
    aggregates: DataFrame, history: DataFrame, new_activity: DataFrame
) -> DataFrame:
    """Merge `new_activity` into the existing `aggregates`, which were computed from `history`.

    If `aggregates` is large, only the rows of customers who may have new activity are shuffled.
    """
    deltas = compute_aggregate_deltas(history, new_activity)
    if is_broadcastable(aggregates):
        return merge_aggregates(aggregates, deltas)
    unchanged, maybe_changed = KeyBloomFilter(
        ["customer_id"], new_activity, times=1
    ).split(aggregates)
    combined = union_all([maybe_changed, merge_aggregates(deltas)]).repartition(
        "customer_id"
    )
    return union_all([unchanged, merge_aggregates(combined)])


def compute_aggregate_deltas(history: DataFrame, new_activity: DataFrame) -> DataFrame:
    """Return the aggregate deltas for `new_activity`, reading only the id columns of `history`."""
    incoming_ids = _distinct_view_ids(new_activity)
    history_ids = _explode_view_ids(history)
    if not (is_broadcastable(history_ids) or is_broadcastable(incoming_ids)):
        _, history_ids = KeyBloomFilter(
            incoming_ids.columns, _explode_view_ids(new_activity), times=1
        ).split(history_ids)
    seen_ids = semi_join(history_ids, incoming_ids, incoming_ids.columns)
    return _tallies(
        new_activity, anti_join(incoming_ids, seen_ids, incoming_ids.columns)
    )


def recompute_changed_aggregates(
    retained_activity: DataFrame, old_activity: DataFrame, new_activity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the customers whose old and new activity differ, and their recomputed aggregates."""
    changed_customers = materialize(find_changed_customers(old_activity, new_activity))
    affected_activity = lookup(
        union_all([retained_activity, new_activity]),
        changed_customers,
        "customer_id",
        "left_semi",
    )
    return changed_customers, _aggregate_with_shuffle(affected_activity)


def find_changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers whose rows differ between two DataFrames, compared as multisets."""
    signed = union_all(
        [before.withColumn("gain", lit(-1)), after.withColumn("gain", lit(1))]
    )
    net_counts = signed.groupBy(*before.columns).agg(F.sum("gain").alias("gain"))
    return net_counts.filter("gain <> 0").select("customer_id").distinct()


def merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer and category."""
    return (
        union_all(aggregates)
        .groupBy("customer_id", "category")
        .agg(*_merge_expressions())
    )


def build_snapshot_from_aggregates(
    subscribers: DataFrame, aggregates: DataFrame
) -> DataFrame:
    """Build one snapshot row per subscriber from aggregates unique per customer and category."""
    preference = when(col("view_events") > 0, category_preference_key(col("minutes")))
    totals = aggregates.groupBy("customer_id").agg(
        *_merge_expressions(), F.min(preference).alias("favorite")
    )
    watch_minutes = round_half_up(coalesce_zero("minutes"), 2)
    mean_completion = coalesce_zero(try_divide("completion", "view_events"))
    return subscribers.join(totals, "customer_id", "left").select(
        *SUBSCRIBERS.schema.names,
        *[
            coalesce_zero(name).alias(name)
            for name in ("view_events", "sessions", "unique_titles")
        ],
        watch_minutes.alias("watch_minutes"),
        round_half_up(mean_completion, 4).alias("avg_completion_rate"),
        "last_watch_at",
        *[coalesce_zero(name).alias(name) for name in ("searches", "search_clicks")],
        "last_search_at",
        coalesce("favorite.category", lit(NO_ACTIVITY)).alias("favorite_category"),
        engagement_segment(watch_minutes).alias("engagement_segment"),
    )


def _aggregate_with_shuffle(activity: DataFrame) -> DataFrame:
    return merge_aggregates(_tallies(activity, _distinct_view_ids(activity)))


def _aggregate_prepartitioned(activity: DataFrame) -> DataFrame:
    """Aggregate activity partitioned by customer. Each grouping reuses that to avoid a shuffle."""
    # Explode each record into three rows: its measures, its session id and its content id.
    row_type = col("_use")
    exploded = activity.withColumn("_use", explode(lit([0, 1, 2]))).select(
        "customer_id",
        *[
            when(row_type == 0, measure).alias(name)
            for name, measure in _activity_measures().items()
        ],
        when(row_type == 1, col("session_id")).alias("session_id"),
        when(row_type == 2, col("content_id")).alias("content_id"),
    )
    partials = exploded.groupBy(
        *_AGGREGATE_KEY.names, *_DISTINCT_COUNT_COLUMNS.values()
    ).agg(
        *[F.sum(name).alias(name) for name in _SUM_FIELDS.names],
        *[F.max(name).alias(name) for name in _MAX_FIELDS.names],
    )
    return merge_aggregates(partials.withColumns(_distinct_id_indicators()))


def _tallies(activity: DataFrame, distinct_ids: DataFrame) -> DataFrame:
    """Map each record and distinct id to a partial aggregate, so one shuffle merges them all."""
    return union_all(
        df.withColumns(measures).select("customer_id", *measures)
        for df, measures in (
            (activity, _activity_measures()),
            (distinct_ids, _distinct_id_indicators()),
        )
    )


def _activity_measures() -> dict[str, Column]:
    """Return the category and measure expressions for a single activity record."""
    is_search = isnull("content_id")
    return {
        "category": col("category"),
        "view_events": when(~is_search, 1),
        "minutes": exact_minutes(),
        "completion": col("completion_ratio"),
        "last_watch_at": col("event_ts"),
        "searches": when(is_search, 1),
        "search_clicks": when(is_search, expr("int(clicked IS TRUE)")),
        "last_search_at": col("search_ts"),
    }


def _distinct_id_indicators() -> dict[str, Column]:
    return {
        name: isnotnull(column).cast("int")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }


def _aggregate_views(views: DataFrame) -> DataFrame:
    return views.groupBy("customer_id", "category").agg(
        count("*").alias("view_events"),
        total_minutes().alias("minutes"),
        F.sum("completion_ratio").alias("completion"),
        F.max("event_ts").alias("last_watch_at"),
    )


def _aggregate_searches(searches: DataFrame) -> DataFrame:
    return searches.groupBy("customer_id").agg(
        count("*").alias("searches"),
        count_if("clicked").alias("search_clicks"),
        F.max("search_ts").alias("last_search_at"),
    )


def _explode_view_ids(activity: DataFrame) -> DataFrame:
    """Explode each view into two rows: one with its session id and one with its content id."""
    stack_expr = (
        "stack(2, session_id, NULL, NULL, content_id) AS (session_id, content_id)"
    )
    return activity.filter("content_id IS NOT NULL").selectExpr(
        "customer_id", stack_expr
    )


def _distinct_view_ids(activity: DataFrame) -> DataFrame:
    return _explode_view_ids(activity).distinct()


def _count_ids_per_customer(distinct_ids: DataFrame) -> DataFrame:
    counts = [
        count(column).alias(name) for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return distinct_ids.groupBy("customer_id").agg(*counts)


def _merge_expressions() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in (*_SUM_FIELDS.names, *_DISTINCT_COUNT_COLUMNS)
    ]
    return sums + [F.max(name).alias(name) for name in _MAX_FIELDS.names]
