"""Definitions of the four published data products, built from accepted events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, try_divide, when
from pyspark.sql.types import StructType

from playledger.functions.measures import exact_minutes, round_half_up, total_minutes
from playledger.functions.text import normalize_text
from playledger.functions.times import month_label, month_start
from playledger.operators.frames import lookup
from playledger.operators.snapshot import customer_snapshot
from playledger.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SEARCH,
    SUBSCRIBERS,
    TEXT,
    TIMESTAMP,
    WATCH,
    Feed,
    schema_of,
)


def with_title_names(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add `title` and `category`. Call after aggregating to keep these columns out of shuffles."""
    return lookup(df, titles.select("content_id", "title", "category"), "content_id")


def with_normalized_query(searches: DataFrame) -> DataFrame:
    """Normalize `query` so that equivalent searches are counted together."""
    return searches.withColumn("query", normalize_text("query"))


def content_kpis(views: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute views, unique viewers, watch time and mean completion per day and title."""
    # With a filter on the distinct count, Spark pre-aggregates the measures per title before the
    # shuffle. Without one, it would shuffle them for every viewer.
    viewers = expr("count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)")
    measures = {
        "plays": lit(1),
        "minutes": exact_minutes(),
        "completion": views.completion_ratio,
    }
    return _aggregate_kpis(views.withColumns(measures), viewers, titles)


def aggregate_daily_viewers(views: DataFrame) -> DataFrame:
    """Aggregate views to one row per day, title and customer."""
    return views.groupBy("event_date", "content_id", "customer_id").agg(
        count("*").alias("plays"),
        total_minutes().alias("minutes"),
        F.sum("completion_ratio").alias("completion"),
    )


def kpis_from_viewers(daily_viewers: DataFrame, titles: DataFrame) -> DataFrame:
    """Build the content KPIs from the output of `aggregate_daily_viewers`."""
    return _aggregate_kpis(daily_viewers, count("customer_id"), titles)


def _aggregate_kpis(
    measures: DataFrame, viewer_count: Column, titles: DataFrame
) -> DataFrame:
    per_title = measures.groupBy("event_date", "content_id").agg(
        F.sum("plays").alias("views"),
        viewer_count.alias("unique_viewers"),
        round_half_up(F.sum("minutes"), 2).alias("watch_minutes"),
        round_half_up(F.sum("completion") / F.sum("plays"), 4).alias("completion_rate"),
    )
    return with_title_names(per_title, titles).select(*CONTENT_KPIS.schema.names)


def search_trends(searches: DataFrame) -> DataFrame:
    """Compute search volume and CTR per day, query and result category, including null category."""
    metrics = _aggregate_search_metrics(
        searches, "event_date", "query", "result_category"
    )
    rate = round_half_up(try_divide("clicks", "reported"), 4)
    return metrics.withColumn("click_through_rate", rate).drop("reported")


def monthly_search_trends(searches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute search volume per query and event-time month, regardless of arrival time."""
    metrics = _aggregate_search_metrics(
        searches.withColumn("month", month_start("search_ts")), *per, "month", "query"
    )
    return metrics.withColumn("month", month_label("month")).drop("reported")


def _aggregate_search_metrics(searches: DataFrame, *grain: str) -> DataFrame:
    """Count searches and clicks. `clicks` is null, not 0, if a group's `clicked` is always null."""
    reported_count = count("clicked")
    return (
        with_normalized_query(searches)
        .groupBy(*grain)
        .agg(
            count("*").alias("searches"),
            when(reported_count > 0, count_if("clicked")).alias("clicks"),
            reported_count.alias("reported"),
        )
    )


class ProductInputs(NamedTuple):
    """The accepted events and master tables that products are built from."""

    views: DataFrame
    searches: DataFrame
    subscribers: DataFrame
    titles: DataFrame

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the accepted events of a feed."""
        return {WATCH.name: self.views, SEARCH.name: self.searches}[feed.name]


@dataclass(frozen=True)
class Product:
    """A published table.

    Attributes:
        key: the primary key, which is also the sort order of the export.
        feeds: the source feeds.
        event_count: the column that sums to the number of source events.
        period: the leading key column, if the product is partitioned by day or month.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    feeds: tuple[Feed, ...]
    event_count: str
    build: Callable[[ProductInputs], DataFrame]
    period: str | None = None

    @property
    def daily(self) -> bool:
        """Whether a date's rows depend only on that date's events."""
        return self.period == "event_date"

    def add_up(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint events. All non-key columns must be additive."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return partials.groupBy(*self.key).agg(*sums)


CUSTOMER_SNAPSHOT = Product(
    name="customer_snapshot",
    schema=schema_of(
        SUBSCRIBERS.schema,
        view_events=LONG,
        sessions=LONG,
        unique_titles=LONG,
        watch_minutes=DOUBLE,
        avg_completion_rate=DOUBLE,
        last_watch_at=TIMESTAMP,
        searches=LONG,
        search_clicks=LONG,
        last_search_at=TIMESTAMP,
        favorite_category=TEXT,
        engagement_segment=TEXT,
    ),
    key=("customer_id",),
    feeds=(WATCH, SEARCH),
    event_count="view_events",
    build=lambda inputs: customer_snapshot(
        inputs.subscribers, inputs.views, inputs.searches
    ),
)

CONTENT_KPIS = Product(
    name="content_kpis",
    schema=schema_of(
        event_date=DATE,
        content_id=TEXT,
        title=TEXT,
        category=TEXT,
        views=LONG,
        unique_viewers=LONG,
        watch_minutes=DOUBLE,
        completion_rate=DOUBLE,
    ),
    key=("event_date", "content_id"),
    feeds=(WATCH,),
    event_count="views",
    build=lambda inputs: content_kpis(inputs.views, inputs.titles),
    period="event_date",
)

SEARCH_TRENDS = Product(
    name="search_trends",
    schema=schema_of(
        event_date=DATE,
        query=TEXT,
        result_category=TEXT,
        searches=LONG,
        clicks=LONG,
        click_through_rate=DOUBLE,
    ),
    key=("event_date", "query", "result_category"),
    feeds=(SEARCH,),
    event_count="searches",
    build=lambda inputs: search_trends(inputs.searches),
    period="event_date",
)

MONTHLY_SEARCH_TRENDS = Product(
    name="monthly_search_trends",
    schema=schema_of(month=TEXT, query=TEXT, searches=LONG, clicks=LONG),
    key=("month", "query"),
    feeds=(SEARCH,),
    event_count="searches",
    build=lambda inputs: monthly_search_trends(inputs.searches),
    period="month",
)

PRODUCTS = (CUSTOMER_SNAPSHOT, CONTENT_KPIS, SEARCH_TRENDS, MONTHLY_SEARCH_TRENDS)
