"""Jobs that merge deliveries, corrections and new dates into stored tables.

Each job reads a folder of source tables, writes to a new folder under the session's shared
folder, and returns the result of the update.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.functions.times import event_date_filter
from playledger.operators.deliveries import merge_deliveries, build_plan_history
from playledger.operators.frames import union_all
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.validation import Masters
from playledger.plans.audit import audit
from playledger.plans.corrections import reprocess_quarantine, restate_catalog
from playledger.plans.current_events import CurrentEvents
from playledger.plans.load_queries import create_store_with_history
from playledger.plans.masters import MasterTable, ingest_deliveries
from playledger.plans.publishing import RunOptions
from playledger.plans.snapshot_refresh import IncrementalSnapshot
from playledger.schemas import FEEDS, MASTERS, SUBSCRIBERS, TITLES, WATCH, Master
from playledger.session import materialize, new_temp_path, run_concurrently
from playledger.sources.parquet import overwrite_and_read
from playledger.sources.tables import SourceTables

_TABLES_ONLY = RunOptions(require_rows=False, export=False)


def master_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each incoming master file as a whole, and count its validation errors."""
    tables = SourceTables(spark, data_dir)
    folder = new_temp_path(spark, "deliveries")

    def ingest_master(master: Master) -> DataFrame:
        results = ingest_deliveries(
            tables.deliveries(master), master, f"{folder}/{master.name}"
        )
        return results.select(lit(master.name).alias("master"), "*")

    return union_all(run_concurrently(spark, ingest_master, MASTERS))


def subscriber_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid deliveries into a stored subscriber master; return each row with its action."""
    tables = SourceTables(spark, data_dir)
    master_table = MasterTable(spark, new_temp_path(spark, "masters"), SUBSCRIBERS)
    master_table.start_from(tables.subscribers)
    return master_table.merge(tables.deliveries(SUBSCRIBERS))


def subscriber_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each subscriber's plan, contract, region and status."""
    tables = SourceTables(spark, data_dir)
    history = build_plan_history(tables.subscribers, tables.deliveries(SUBSCRIBERS))
    return overwrite_and_read(history, new_temp_path(spark, "plan_history"))


def catalog_merge_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog deliveries, restate the stored plays and return the restated content KPIs."""
    tables = SourceTables(spark, data_dir)
    store = create_store_with_history(tables, feeds=[WATCH])
    catalog = MasterTable(spark, f"{store.root}/masters", TITLES)
    catalog.start_from(tables.titles)
    catalog.merge(tables.deliveries(TITLES))
    restate_catalog(store, Masters(tables.subscribers, catalog.read()), _TABLES_ONLY)
    return store.published()["content_kpis"]


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined events with late-arriving master data; return each event's outcome."""
    tables = SourceTables(spark, data_dir)
    return reprocess_quarantine(
        create_store_with_history(tables), _merged_masters(tables), _TABLES_ONLY
    )


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes a reload with the merged master data would make to each store table."""
    tables = SourceTables(spark, data_dir)
    return audit(create_store_with_history(tables), _merged_masters(tables))


def watch_cross_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watch log in monthly batches, deduplicating plays across all dates."""
    events = SourceTables(spark, data_dir).events(WATCH)
    current = CurrentEvents(spark, new_temp_path(spark, "watch"), WATCH)
    for month, days in groupby(
        collect_distinct_dates(events), key=lambda day: f"{day:%Y-%m}"
    ):
        current.merge(events.filter(event_date_filter(days)), label=month)
    return current.table.read()


def incremental_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last date to a stored snapshot of earlier dates; return the affected customers."""
    tables = SourceTables(spark, data_dir)
    events = (tables.views, tables.searches)
    last_date = max(collect_distinct_dates(*map(tables.events, FEEDS)))
    snapshot = IncrementalSnapshot(spark, new_temp_path(spark, "snapshot"))
    snapshot.advance(last_date - timedelta(days=1), tables.subscribers, *events)
    previous = materialize(
        snapshot.table.read().selectExpr(
            "customer_id", "engagement_segment AS previous_segment"
        )
    )
    new_events = [df.filter(event_date_filter([last_date])) for df in events]
    affected = snapshot.advance(last_date, tables.subscribers, *new_events)
    changes = affected.join(previous, "customer_id").join(
        snapshot.table.read(), "customer_id"
    )
    return changes.select(
        "customer_id",
        "new_views",
        "view_events",
        "sessions",
        "unique_titles",
        "watch_minutes",
        "searches",
        "search_clicks",
        "favorite_category",
        "previous_segment",
        "engagement_segment",
    )


def _merged_masters(tables: SourceTables) -> Masters:
    def merge_master(current: DataFrame, master: Master) -> DataFrame:
        merged = merge_deliveries(current, tables.deliveries(master), master)
        return materialize(merged.to(master.schema))

    return Masters(*map(merge_master, tables.masters, MASTERS))
