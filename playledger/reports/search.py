"""Search reports: query trends, unmet demand, conversions and reformulations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    length,
    min_by,
    struct,
    try_divide,
    when,
)

from playledger.functions.measures import coalesce_zero, trend_label
from playledger.functions.text import normalize_text
from playledger.functions.times import (
    interval,
    month_label,
    month_start,
    seconds_between,
)
from playledger.operators.frames import lookup
from playledger.operators.graphs import with_components
from playledger.operators.periods import compare_to_previous_month
from playledger.operators.products import with_normalized_query
from playledger.operators.ranking import top_k
from playledger.operators.sequences import pair_consecutive_events, with_next_event_time
from playledger.operators.spelling import fuzzy_join_names, build_single_edit_edges
from playledger.session import materialize

CLICK_TO_PLAY = timedelta(minutes=30)
REFORMULATION_WINDOW = timedelta(seconds=120)
# One edit turns a shorter query into a different word, and longer queries are pasted, not typed.
TYPO_LENGTH_RANGE = (6, 60)


def query_month_change(searches: DataFrame) -> DataFrame:
    """Label each query as emerging, declining or flat by its month-over-month search count."""
    normalized = with_normalized_query(searches.dropna(subset="search_ts"))
    monthly = normalized.groupBy(month_start("search_ts").alias("month"), "query").agg(
        _search_count()
    )
    change = col("searches") - col("previous_searches")
    return compare_to_previous_month(
        materialize(monthly), "query", "searches"
    ).withColumns(
        {
            "month": month_label("month"),
            "change": change,
            "change_rate": try_divide(change, "previous_searches"),
            "trend": trend_label(change, rising="emerging"),
        }
    )


def top_queries(searches: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` most frequent queries, with distinct searchers and click-through rate."""
    totals = (
        with_normalized_query(searches)
        .groupBy("query")
        .agg(
            _search_count(),
            count_distinct("customer_id").alias("searchers"),
            count_if("clicked").alias("clicks"),
        )
    )
    return top_k(totals, k, [desc("searches"), "query"]).selectExpr(
        "position",
        "query",
        "searches",
        "searchers",
        "clicks",
        "clicks / searches AS search_ctr",
    )


def unmet_demand(searches: DataFrame) -> DataFrame:
    """Return no-click and no-result metrics for queries with at least one unclicked search."""
    no_result = expr("clicked IS NOT TRUE AND result_category IS NULL")
    totals = (
        with_normalized_query(searches)
        .groupBy("query")
        .agg(
            _search_count(),
            count_if(expr("clicked IS NOT TRUE")).alias("unclicked"),
            count_if(no_result).alias("no_result"),
            count_distinct(when(no_result, col("customer_id"))).alias(
                "customers_without_result"
            ),
        )
    )
    return totals.filter("unclicked > 0").selectExpr(
        "*",
        "unclicked / searches AS unclicked_share",
        "no_result / searches AS no_result_share",
    )


def watch_conversion(searches: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each query's funnel: search, click, and play of that title within `CLICK_TO_PLAY`."""
    searches = with_normalized_query(searches)
    clicks = searches.filter("clicked").selectExpr(
        "query", "customer_id", "result_content_id AS content_id", "search_ts"
    )
    clicks_with_next_play = with_next_event_time(
        clicks,
        views,
        ["customer_id", "content_id"],
        "search_ts",
        "event_ts",
        CLICK_TO_PLAY,
    )
    seconds_to_play = seconds_between(col("search_ts"), col("event_ts")).cast("double")
    conversions = clicks_with_next_play.groupBy("query").agg(
        count("event_ts").alias("conversions"),
        avg(seconds_to_play).alias("avg_seconds_to_play"),
    )
    totals = searches.groupBy("query").agg(
        _search_count(), count_if("clicked").alias("clicks")
    )
    return totals.join(conversions, "query", "left").select(
        *totals.columns,
        coalesce_zero("conversions").alias("conversions"),
        try_divide(coalesce_zero("conversions"), "clicks").alias("conversion_rate"),
        "avg_seconds_to_play",
    )


def reformulations(searches: DataFrame) -> DataFrame:
    """Count reformulations made shortly after an unclicked search, and how many get a click."""
    payload_cols = ["event_date", "search_id", "query", "clicked"]
    searches = with_normalized_query(searches)
    pairs = pair_consecutive_events(
        searches, ["customer_id"], "search_ts", payload_cols
    )
    reformulated = pairs.filter(
        "earlier.clicked IS NOT TRUE AND earlier.query <> later.query"
    ).filter(
        col("later.search_ts")
        <= col("earlier.search_ts") + interval(REFORMULATION_WINDOW)
    )
    group_cols = [
        col("earlier.query").alias("from_query"),
        col("later.query").alias("to_query"),
    ]
    return reformulated.groupBy(*group_cols).agg(
        count("*").alias("times"),
        count_distinct("customer_id").alias("customers"),
        count_if("later.clicked").alias("rescued"),
    )


def query_counts(searches: DataFrame) -> DataFrame:
    """Count searches per normalized query and eagerly materialize the result for reuse."""
    return materialize(
        with_normalized_query(searches).groupBy("query").agg(_search_count())
    )


def filter_unmatched_searches(searches: DataFrame) -> DataFrame:
    """Return searches whose result is missing or not in the catalog."""
    return searches.filter("result_category IS NULL")


def with_nearest_title(
    queries: DataFrame, titles: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Classify distinct queries as catalog titles, misspelled titles or catalog gaps.

    Adds `content_id` and edit `distance` for the nearest title within `max_edits`, and a `verdict`.
    """
    titles_by_name = titles.groupBy(normalize_text("title").alias("name"))
    title_names = titles_by_name.agg(F.min("content_id").alias("content_id"))
    candidates = fuzzy_join_names(
        queries.select("query"), "query", title_names, "name", max_edits
    )
    nearest = top_k(candidates, 1, ["distance", "content_id"], per=["query"])
    match_status = (
        when(isnull("distance"), "catalog_gap")
        .when(col("distance") == 0, "in_catalog")
        .otherwise("misspelled")
    )
    joined = queries.join(
        nearest.select("query", "content_id", "distance"), "query", "left"
    )
    return joined.withColumn("verdict", match_status)


def with_variant_group(
    queries: DataFrame, length_range: tuple[int, float] = TYPO_LENGTH_RANGE
) -> DataFrame:
    """Group queries into connected components of single-edit spelling variants.

    The variant with the most `searches` is canonical. Queries whose length is outside the
    inclusive `length_range` form singleton groups.
    """
    candidates = queries.select("query").filter(length("query").between(*length_range))
    members = with_components(queries, "query", build_single_edit_edges(candidates))
    groups = members.groupBy("component").agg(
        min_by("query", struct(-col("searches"), "query")).alias("canonical_query"),
        count("*").alias("group_size"),
        F.sum("searches").alias("group_searches"),
    )
    return lookup(members, groups, "component").drop("component")


def _search_count() -> Column:
    return count("*").alias("searches")
