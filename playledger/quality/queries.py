"""Entry points for data quality reports. Each runs on a store or a source table directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.functions.times import event_date_filter
from playledger.operators.deliveries import missing_values, repeated_keys
from playledger.operators.frames import union_feeds, union_all
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.products import content_kpis
from playledger.operators.reconciliation import reconcile
from playledger.operators.validation import accepted, classify, quarantined
from playledger.operators.versions import latest_versions
from playledger.plans.released import open_tables
from playledger.quality import arrivals, triage
from playledger.schemas import FEEDS, MASTERS, WATCH, Feed, Master
from playledger.session import new_temp_path, run_concurrently
from playledger.sources.csv_logs import (
    summarize_files,
    validate_headers,
    malformed_lines,
)
from playledger.sources.parquet import overwrite_and_read
from playledger.sources.silver import SilverTable
from playledger.sources.tables import SourceTables


def master_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in incoming master files as exact duplicates or conflicts."""
    return _union_master_reports(open_tables(spark, data_dir), repeated_keys)


def master_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or blank values for each required field in incoming master files."""
    return _union_master_reports(open_tables(spark, data_dir), missing_values)


def missing_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries per feed and date to detect gaps before loading a date range."""
    tables = open_tables(spark, data_dir)
    events = {feed.name: tables.events(feed) for feed in FEEDS}
    return arrivals.delivery_calendar(
        events, {feed.name: tables.csv_lines(feed) for feed in FEEDS}
    )


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV header against its schema as exact, additive, reordered or incomplete."""
    tables = open_tables(spark, data_dir)
    return union_all(
        validate_headers(summarize_files(tables.csv_lines(feed)), feed)
        for feed in FEEDS
    )


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV lines that ingestion pads, truncates or parses as nulls.

    The report includes the raw text and is written to Parquet, partitioned by date.
    """
    tables = open_tables(spark, data_dir)
    malformed = union_all(
        malformed_lines(tables.csv_lines(feed), feed) for feed in FEEDS
    )
    return overwrite_and_read(
        malformed, new_temp_path(spark, "malformed_lines"), ["event_date"]
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with duplicate, accepted and quarantined counts per feed and day."""
    tables = open_tables(spark, data_dir)

    def reconcile_feed(feed: Feed) -> DataFrame:
        return reconcile(
            tables.events(feed), tables.latest(feed), tables.classified(feed), feed
        )

    return union_feeds(reconcile_feed)


def rejection_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined events per feed, day and rejection reason."""
    tables = open_tables(spark, data_dir)
    return union_feeds(
        lambda feed: triage.rejections_per_day(tables.classified(feed), feed)
    )


def strict_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds with strict validation and list events rejected only in strict mode."""
    tables = open_tables(spark, data_dir)
    silver = {
        feed: SilverTable(spark, new_temp_path(spark, feed.name), feed)
        for feed in FEEDS
    }

    def write_silver(feed: Feed) -> None:
        silver[feed].overwrite(tables.classified(feed, strict=True))

    run_concurrently(spark, write_silver, FEEDS)
    return union_feeds(
        lambda feed: triage.strict_rejections(silver[feed].quarantined(), feed)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and title IDs referenced by events but missing from the master tables."""
    tables = open_tables(spark, data_dir)
    latest = {feed: latest_versions(tables.events(feed), feed) for feed in FEEDS}
    return union_feeds(
        lambda feed: triage.find_orphan_ids(latest[feed], feed, tables.masters)
    )


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for orphan IDs that differ from a master ID only in case or padding."""
    tables = open_tables(spark, data_dir)
    latest = {feed: latest_versions(tables.events(feed), feed) for feed in FEEDS}
    return union_feeds(
        lambda feed: triage.find_misformatted_ids(latest[feed], feed, tables.masters)
    )


def catalog_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles whose catalog duration is likely wrong because plays repeatedly exceed it."""
    return triage.find_suspect_durations(open_tables(spark, data_dir).classified(WATCH))


def duplicate_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what deduplication drops: exact duplicates, superseded versions and tied versions."""
    tables = open_tables(spark, data_dir)
    return union_feeds(
        lambda feed: triage.find_duplicate_records(tables.events(feed), feed)
    )


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact ingest lag percentiles per feed and day, and rows in a later date partition."""
    tables = open_tables(spark, data_dir)
    return union_feeds(lambda feed: arrivals.lag_profile(tables.events(feed), feed))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that reconcile but have abnormally low or high volume, or a high rejection rate."""
    tables = open_tables(spark, data_dir)
    return union_feeds(lambda feed: arrivals.volume_anomalies(tables.classified(feed)))


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of 25 rejects per feed and reason for manual review."""
    tables = open_tables(spark, data_dir)
    return union_feeds(
        lambda feed: triage.sample_rejects(
            quarantined(tables.classified(feed)), feed, seed=seed
        )
    )


def replay_kpi_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content KPIs before and after replaying the redelivered dates.

    KPIs are computed independently per date, so only the redelivered dates need to be read.
    """
    tables = open_tables(spark, data_dir)
    redelivered = tables.redeliveries(WATCH)

    def compute_kpis(events: DataFrame) -> DataFrame:
        views = accepted(
            classify(latest_versions(events, WATCH), WATCH, tables.masters)
        )
        return content_kpis(views, tables.titles)

    first_delivery = tables.events(WATCH).filter(
        event_date_filter(collect_distinct_dates(redelivered))
    )
    return triage.diff_content_kpis(
        compute_kpis(first_delivery), compute_kpis(redelivered)
    )


def _union_master_reports(
    tables: SourceTables, report_fn: Callable[[DataFrame, Master], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(tables.deliveries(master), master).select(
            lit(master.name).alias("master"), "*"
        )
        for master in MASTERS
    )
