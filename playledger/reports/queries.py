"""Dashboard metrics and analyses. Each query runs against a store or a source table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import products
from playledger.operators.periods import get_latest_date
from playledger.operators.snapshot import build_viewing_profile
from playledger.plans.released import open_tables
from playledger.reports import content, customers, playback, search, sketches
from playledger.schemas import SUBSCRIBERS, WATCH
from playledger.session import materialize, new_temp_path
from playledger.sources.parquet import overwrite_and_read


def content_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content dashboard's KPIs, plus variants that avoid double counting."""
    tables = open_tables(spark, data_dir)
    viewers = materialize(products.aggregate_daily_viewers(tables.views))
    return content.dashboard_kpis(
        products.kpis_from_viewers(viewers, tables.titles), viewers
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of views and watch time."""
    return content.category_share(open_tables(spark, data_dir).views)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 titles by views and by watch time."""
    tables = open_tables(spark, data_dir)
    return content.top_titles(tables.views, tables.titles)


def daily_watch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily watch hours with a seven-day moving average."""
    return content.daily_watch_hours(open_tables(spark, data_dir).views)


def title_completion_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's reach and watch time with its completion rate."""
    tables = open_tables(spark, data_dir)
    return content.completion_scatter(tables.views, tables.titles)


def title_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth or decline per title."""
    tables = open_tables(spark, data_dir)
    return content.title_month_change(tables.views, tables.titles)


def category_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's views, hours and share week over week."""
    return content.category_week_change(open_tables(spark, data_dir).views)


def regional_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by audience size per region and month."""
    tables = open_tables(spark, data_dir)
    return content.regional_top_titles(tables.views, tables.titles)


def catalog_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure viewing concentration across the catalog and identify unwatched titles."""
    tables = open_tables(spark, data_dir)
    return content.catalog_concentration(tables.views, tables.titles)


def customer_search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, searches, clicks and click-through rate in one row."""
    tables = open_tables(spark, data_dir)
    return customers.cards(tables.subscribers, tables.views, tables.searches)


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by plan and contract, engagement segment, favorite category and region."""
    tables = open_tables(spark, data_dir)
    return customers.distribution(
        build_viewing_profile(tables.subscribers, tables.views)
    )


def plan_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active subscribers' fees with their watch time, per plan and contract."""
    tables = open_tables(spark, data_dir)
    return customers.plan_value(build_viewing_profile(tables.subscribers, tables.views))


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's favorite category and its margin over the runner-up."""
    return customers.favorite_category(open_tables(spark, data_dir).views)


def customer_category_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's categories by watch time."""
    return customers.category_minutes(open_tables(spark, data_dir).views)


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of views, distinct viewers and hours by plan, region, category and device."""
    tables = open_tables(spark, data_dir)
    return customers.engagement_cube(tables.subscribers, tables.views)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month customer transitions between engagement segments."""
    tables = open_tables(spark, data_dir)
    return customers.segment_migration(tables.subscribers, tables.views)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly viewer retention by signup cohort and plan."""
    tables = open_tables(spark, data_dir)
    return customers.cohort_retention(tables.subscribers, tables.views)


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active viewer counts, with stickiness."""
    return customers.rolling_active_viewers(open_tables(spark, data_dir).views)


def dormant_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subscribers with no views in the log's last 28 days, and the fee at risk."""
    tables = open_tables(spark, data_dir)
    as_of = get_latest_date(tables.events(WATCH))
    return customers.dormant_subscribers(
        tables.subscribers, tables.views, tables.searches, as_of
    )


def plan_at_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily viewing by the customer's plan as of each view."""
    tables = open_tables(spark, data_dir)
    deliveries = tables.deliveries(SUBSCRIBERS)
    return customers.plan_at_view_time(tables.views, tables.subscribers, deliveries)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, depth, and first and last title of each playback session."""
    return playback.session_summary(open_tables(spark, data_dir).views)


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent streams per day and region."""
    return playback.peak_concurrency(open_tables(spark, data_dir).views)


def co_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return the ten titles with the highest audience overlap."""
    return playback.co_viewed_titles(open_tables(spark, data_dir).views)


def title_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by the title-to-title transitions within sessions."""
    return playback.title_flow_rank(open_tables(spark, data_dir).views)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households based on shared playback sessions."""
    tables = open_tables(spark, data_dir)
    return playback.linked_accounts(tables.subscribers, tables.views)


def search_month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify emerging and declining search queries month over month."""
    return search.query_month_change(open_tables(spark, data_dir).searches)


def top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent queries, with reach and click-through rate."""
    return search.top_queries(open_tables(spark, data_dir).searches)


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries that lead to no click or no result, which may indicate missing content."""
    return search.unmet_demand(open_tables(spark, data_dir).searches)


def search_to_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's conversion funnel from search to click to play."""
    tables = open_tables(spark, data_dir)
    return search.watch_conversion(tables.searches, tables.views)


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations that follow an unclicked search."""
    return search.reformulations(open_tables(spark, data_dir).searches)


def unmet_query_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match no-result queries to titles to distinguish misspellings from catalog gaps."""
    tables = open_tables(spark, data_dir)
    unmatched = search.query_counts(search.filter_unmatched_searches(tables.searches))
    return search.with_nearest_title(
        unmatched.toDF("query", "no_result"), tables.titles
    )


def query_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each query so that typos don't fragment search counts."""
    return search.with_variant_group(
        search.query_counts(open_tables(spark, data_dir).searches)
    )


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a viewer sketch per day and title, then merge them to estimate viewers per period."""
    daily = sketches.daily_viewer_sketches(open_tables(spark, data_dir).views)
    stored = overwrite_and_read(
        daily, new_temp_path(spark, "viewer_sketches"), ["event_date"]
    )
    return sketches.viewers_per_period(stored)


def approx_watch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration percentiles per category and plan."""
    return sketches.watch_percentiles(open_tables(spark, data_dir).views)


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent queries without counting the entire long tail."""
    return sketches.frequent_queries(open_tables(spark, data_dir).searches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of categories."""
    return sketches.audience_overlap(open_tables(spark, data_dir).views)
