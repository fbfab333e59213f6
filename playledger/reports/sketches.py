"""Approximate metrics using bounded-size sketches, where exact results would need large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from playledger.functions.times import month_label
from playledger.operators.frames import union_all
from playledger.operators.products import with_normalized_query
from playledger.session import materialize

# Distinct-count sketches use 2 ** 14 buckets, for a standard error below 1%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 90, 99)
# Percentile estimates have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# Counters in the frequent-queries sketch. Limits the count error to 0.03% of total searches.
TRACKED_QUERIES = 10_000
# Partial sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 128


def daily_viewer_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of viewers and an exact `views` count per day and title."""
    return views.groupBy("event_date", "content_id").agg(
        count("*").alias("views"),
        hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
    )


def viewers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct viewers per title, by month and overall (`all`)."""
    period = explode(array(month_label("event_date"), lit("all")))
    period_sketches = sketches.withColumn("period", period)
    return period_sketches.groupBy("content_id", "period").agg(
        F.sum("views").alias("views"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers_estimate"),
    )


def watch_percentiles(views: DataFrame) -> DataFrame:
    """Estimate percentiles of minutes watched per play, by category and plan."""
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx("watched_minutes", fractions, RANK_ACCURACY)
    return (
        views.dropna(subset="watched_minutes")
        .groupBy("category", "plan_type")
        .agg(
            count("*").alias("views"),
            *[
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )


def frequent_queries(searches: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find queries with an estimated share of searches of at least `min_share`, in a single pass.

    The default is guaranteed to include queries at or above 0.2% and exclude those below 0.1%.
    """
    # Spark can't combine an empty set of sketches, so add a null query to guarantee at least one.
    queries = union_all(
        [with_normalized_query(searches), searches.sparkSession.range(1)]
    )
    groups = queries.select(
        "query", (spark_partition_id() % MERGE_GROUPS).alias("group")
    )
    partial_sketches = groups.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(query, {TRACKED_QUERIES}) AS sketch"),
        count("query").alias("searches"),
    )
    merged = partial_sketches.agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_QUERIES}) AS sketch"),
        F.sum("searches").alias("total_searches"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {TRACKED_QUERIES // 2})")
    summary = merged.withColumn("leaders", top_items)
    exploded_items = inline("leaders").alias("query", "searches_estimate")
    estimates = summary.select(exploded_items, "total_searches").dropna()
    return estimates.filter(
        col("searches_estimate") >= min_share * col("total_searches")
    )


def audience_overlap(views: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes per category pair using theta sketches."""
    viewer_sketch = theta_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    sketches = materialize(views.groupBy("category").agg(viewer_sketch.alias("sketch")))
    # The report needs one row per pair; the unpartitioned window only handles category names.
    window = Window.orderBy("category").rowsBetween(1, Window.unboundedFollowing)
    categories = sketches.select(
        "category", collect_list("category").over(window).alias("later")
    )
    pairs = categories.selectExpr(
        "category AS category_a", "explode(later) AS category_b"
    )
    for side in ("a", "b"):
        pairs = pairs.join(sketches.toDF(f"category_{side}", side), f"category_{side}")
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_estimate"),
        least(intersection_size, union_size).alias("both_estimate"),
    )
