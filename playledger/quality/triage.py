"""Reports for deciding what to correct at the source and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from playledger.functions.text import normalize_text, null_columns
from playledger.operators.frames import lookup, union_all
from playledger.operators.percentiles import exact_percentiles, logarithmic_bins
from playledger.operators.ranking import top_k
from playledger.operators.validation import (
    MISSING_REQUIRED_FIELD,
    OVER_TOLERANCE,
    VALIDATION_POLICIES,
    Masters,
)
from playledger.quality.arrivals import REJECT_ALERT_DENOMINATOR
from playledger.schemas import SEARCH, WATCH, Feed
from playledger.session import materialize

KPI_MEASURES = ("views", "unique_viewers", "watch_minutes")


def rejections_per_day(classified: DataFrame, feed: Feed) -> DataFrame:
    """Count rejects per day and reason, with their share of the day's events and an example ID."""
    # Accepted events only feed the daily total, so null their IDs to aggregate before the shuffle.
    rejected_id_cols = [
        when(isnotnull("rejection_reason"), col(name)).alias(name)
        for name in ("customer_id", feed.id_column)
    ]
    event_counts = classified.groupBy(
        "event_date", "rejection_reason", *rejected_id_cols
    ).count()
    reason_counts = event_counts.groupBy("event_date", "rejection_reason").agg(
        F.sum("count").alias("rejected"),
        count_distinct("customer_id").alias("customers"),
        F.min(feed.id_column).alias("example_id"),
    )
    share = col("rejected") / F.sum("rejected").over(Window.partitionBy("event_date"))
    return reason_counts.select(
        "event_date",
        "rejection_reason",
        "rejected",
        "customers",
        share.alias("share_of_day"),
        "example_id",
    ).filter("rejection_reason IS NOT NULL")


def strict_rejections(quarantined: DataFrame, feed: Feed) -> DataFrame:
    """List events rejected only by strict validation, with their missing fields."""
    return quarantined.filter(col("rejection_reason") == MISSING_REQUIRED_FIELD).select(
        "event_date",
        col(feed.id_column).alias("record_id"),
        "customer_id",
        null_columns(feed.strict_fields).alias("missing_fields"),
        "rejection_reason",
    )


def find_orphan_ids(
    latest_events: DataFrame, feed: Feed, masters: Masters
) -> DataFrame:
    """List customer and title IDs referenced by events but missing from the master tables.

    Null IDs count as orphans, except for a search's title ID, since a search may have no result.
    """
    foreign_keys = ["customer_id", feed.title_column]
    refs = latest_events.unpivot("event_date", foreign_keys, "field_name", "orphan_id")
    refs_to_check = refs.filter(
        f"orphan_id IS NOT NULL OR field_name <> '{SEARCH.title_column}'"
    )
    ref_stats = refs_to_check.groupBy("field_name", "orphan_id").agg(
        count("*").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    master_ids = _known_ids(feed, masters).withColumnRenamed("known_id", "orphan_id")
    return ref_stats.join(master_ids, ["field_name", "orphan_id"], "left_anti")


def find_misformatted_ids(
    latest_events: DataFrame, feed: Feed, masters: Masters
) -> DataFrame:
    """List orphan IDs that differ from a master ID only in case or padding.

    Their events would pass validation if the source formatted the ID correctly. When there are
    multiple `candidates`, `suggested_id` is simply the smallest one.
    """
    orphans = find_orphan_ids(latest_events, feed, masters).withColumn(
        "form", normalize_text("orphan_id")
    )
    id_groups = _known_ids(feed, masters).groupBy(
        "field_name", normalize_text("known_id").alias("form")
    )
    suggestions = id_groups.agg(
        F.min("known_id").alias("suggested_id"), count("*").alias("candidates")
    )
    matched = lookup(orphans, suggestions, ["field_name", "form"], "inner")
    return matched.select(
        "field_name", "orphan_id", "suggested_id", "candidates", "events"
    )


def find_suspect_durations(plays: DataFrame) -> DataFrame:
    """List titles whose catalog duration is probably too short, given classified plays.

    A feed issue causes overruns across many titles on one day, whereas a wrong duration affects one
    title repeatedly. Titles are flagged when they overrun on multiple days and in more than 20% of
    their plays. Use `median_minutes` to help estimate the correct duration.
    """
    timed_plays = plays.filter(
        "title IS NOT NULL AND watched_minutes > 0 AND NOT isnan(watched_minutes)"
    )
    title_cols = ["content_id", "title", "duration_minutes"]
    timed_plays = materialize(
        timed_plays.select(*title_cols, "event_date", "watched_minutes")
    )
    is_overrun = expr(VALIDATION_POLICIES[WATCH.name].rules[OVER_TOLERANCE])
    totals = timed_plays.groupBy(*title_cols).agg(
        count("*").alias("plays"),
        count_if(is_overrun).alias("overruns"),
        count_distinct(when(is_overrun, col("event_date"))).alias("overrun_days"),
    )
    suspect_titles = materialize(
        totals.filter(
            f"overrun_days > 1 AND overruns * {REJECT_ALERT_DENOMINATOR} > plays"
        )
    )
    suspect_plays = lookup(timed_plays, suspect_titles, "content_id", "left_semi")
    bins = logarithmic_bins(col("watched_minutes"))
    medians = exact_percentiles(
        suspect_plays, ["content_id"], "watched_minutes", [50], bins
    )
    return suspect_titles.join(
        medians.toDF("content_id", "median_minutes"), "content_id"
    )


def find_duplicate_records(raw_events: DataFrame, feed: Feed) -> DataFrame:
    """List IDs duplicated within a day, classified as identical, superseded or tied.

    Tied versions differ but share the latest ingest time, so only the tie-breaker decides which
    one is kept.
    """
    versions = raw_events.groupBy(*feed.schema.names).count()
    per_ingest_ts = versions.groupBy(*feed.key, "ingest_ts").agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    has_conflict = col("versions") > 1
    records = per_ingest_ts.groupBy(
        "event_date", col(feed.id_column).alias("record_id")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("versions").alias("versions"),
        F.max("ingest_ts").alias("latest_ingest_ts"),
        F.max(when(has_conflict, col("ingest_ts"))).alias("latest_contested_ts"),
    )
    kind = (
        when(~has_conflict, "identical")
        .when(expr("latest_contested_ts <=> latest_ingest_ts"), "tied")
        .otherwise("superseded")
    )
    return (
        records.filter("row_count > 1")
        .withColumn("kind", kind)
        .drop("latest_contested_ts")
    )


def sample_rejects(
    quarantined: DataFrame, feed: Feed, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `size` rejects per reason, with sampling weights.

    Rows are sampled uniformly within each reason by hashing the seed and the event key, so the
    result is deterministic regardless of row order or task retries.
    """
    record_id = col(feed.id_column).alias("record_id")
    rejects = materialize(
        quarantined.select("rejection_reason", "event_date", record_id)
    )
    row_hash = xxhash64(lit(seed), "event_date", "record_id")
    sample = top_k(
        rejects, size, [row_hash, "event_date", "record_id"], per=["rejection_reason"]
    )
    strata = rejects.groupBy("rejection_reason").agg(count("*").alias("stratum_rows"))
    return sample.join(strata, "rejection_reason").select(
        "rejection_reason",
        col("position").alias("sample_no"),
        "event_date",
        "record_id",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("weight"),
    )


def diff_content_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """List content KPI rows added, removed or changed between two versions, by date and title."""
    join_keys = ["event_date", "content_id"]
    joined = before.select(*join_keys, struct(*KPI_MEASURES).alias("before")).join(
        after.select(*join_keys, struct(*KPI_MEASURES).alias("after")),
        join_keys,
        "full",
    )
    change = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before") != col("after"), "changed")
    )
    kpi_cols = [
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in KPI_MEASURES
        for side in ("before", "after")
    ]
    return joined.select(*join_keys, change.alias("change"), *kpi_cols).filter(
        "change IS NOT NULL"
    )


def _known_ids(feed: Feed, masters: Masters) -> DataFrame:
    """Return all master IDs as `known_id`, with the feed's foreign key column as `field_name`."""
    return union_all(
        master.select(
            lit(foreign_key).alias("field_name"), col(primary_key).alias("known_id")
        )
        for master, foreign_key, primary_key in (
            (masters.subscribers, "customer_id", "customer_id"),
            (masters.titles, feed.title_column, "content_id"),
        )
    )
