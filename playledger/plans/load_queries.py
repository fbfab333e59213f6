"""End-to-end scenarios for each store operation, run against a folder of source tables.

Each scenario creates a store in the required initial state under the session's shared folder, runs
the operation through `Loader`, and builds its result only from the stored tables and reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    inline,
    lit,
    row_number,
    transform,
    when,
)

from playledger.functions.measures import coalesce_zero
from playledger.functions.times import date_range, event_date_filter
from playledger.operators.frames import (
    cross_join_totals,
    lookup,
    union_feeds,
    union_all,
)
from playledger.operators.in_place import count_distinct_rows
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.products import CONTENT_KPIS, PRODUCTS, SEARCH_TRENDS, Product
from playledger.operators.validation import Masters
from playledger.plans.catchup import catch_up
from playledger.plans.compaction import (
    TARGET_FILE_BYTES,
    compact_bronze,
    write_hourly_bronze,
)
from playledger.plans.corrections import erase_customers
from playledger.plans.gate import QualityGateError
from playledger.plans.loading import Loader
from playledger.plans.outside import ExternalReader
from playledger.plans.publishing import DEFAULT_OPTIONS, RunOptions
from playledger.plans.raw_logs import MISSING_FEED, SCHEMA_MISMATCH, CsvLogs, TypedLogs
from playledger.plans.runs import PASS, RunMode, Report
from playledger.plans.store import Store
from playledger.schemas import FEEDS, WATCH, Feed
from playledger.session import materialize, new_temp_path
from playledger.sources.tables import SourceTables

_RECONCILE_ONLY = RunOptions(require_rows=False)


class _SimulatedFailure(Exception):
    """Aborts a run partway through to simulate a cluster failure."""


def create_store_with_history(
    tables: SourceTables,
    dates: Sequence[date] | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> Store:
    """Create a store loaded with `dates` of the typed logs (default: all), without exports."""
    store = Store(tables.spark, new_temp_path(tables.spark, "store"), feeds)
    loader = _create_loader(store, tables, replace(_RECONCILE_ONLY, export=False))
    loader.load(_collect_event_dates(tables, feeds) if dates is None else dates)
    return store


def daily_incremental_load(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Load one day of CSV logs (default: the first) on top of the history and return its counts."""
    tables = SourceTables(spark, data_dir)
    store = create_store_with_history(tables)
    loader = Loader(store, CsvLogs.in_tables(tables.csv_lines), tables.masters)
    day = day or min(collect_distinct_dates(tables.csv_lines(WATCH)))
    report = _read_report_row(
        store, loader.load_range(day, days=1, mode=RunMode.INCREMENTAL)
    )

    ledger = report.select(inline("ledger")).withColumnRenamed("feed", "dataset")
    metrics = ["raw", "deduplicated", "accepted", "quarantined"]
    feed_counts = ledger.unpivot(
        ["event_date", "dataset"], metrics, "metric", "row_count"
    )
    sizes = report.select(lit(day).alias("event_date"), explode("products"))
    return feed_counts.unionByName(
        sizes.selectExpr(
            "event_date", "key AS dataset", "'rows' AS metric", "value.row_count"
        )
    )


def range_backfill(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 1), days: int = 31
) -> DataFrame:
    """Backfill a range into a store holding all other dates and return row counts per date."""
    tables = SourceTables(spark, data_dir)
    backfill_dates = date_range(start, days)
    store = create_store_with_history(
        tables,
        [day for day in _collect_event_dates(tables) if day not in backfill_dates],
    )
    _create_loader(store, tables, _RECONCILE_ONLY).load_range(
        start, days, RunMode.BACKFILL
    )

    stored = store.tables()
    silver_tables = (
        "watch_accepted",
        "watch_quarantined",
        "search_accepted",
        "search_quarantined",
    )
    counts = _totals_per_date(
        **{name: _unit_counts(stored[name]) for name in silver_tables},
        content_kpi_rows=_unit_counts(stored["content_kpis"]),
        search_trend_rows=_unit_counts(stored["search_trends"]),
    )
    return counts.select(
        "event_date",
        event_date_filter(backfill_dates).alias("backfilled"),
        *counts.columns[1:],
    )


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first date, run a full reload of only the later dates, and summarize each table."""
    tables = SourceTables(spark, data_dir)
    first_date, *later_dates = _fill_date_gaps(_collect_event_dates(tables)) or [
        date.today()
    ]
    store = create_store_with_history(tables, [first_date])
    start = first_date + timedelta(days=1)
    days = max(len(later_dates), 1)
    _create_loader(store, tables, _RECONCILE_ONLY).load_range(
        start, days, RunMode.FULL_RELOAD
    )
    return _count_rows_per_table(
        store,
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def corrected_day_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the redelivered watch dates and compare row counts per date before and after."""
    tables = SourceTables(spark, data_dir)
    store = create_store_with_history(tables)
    silver = store.silver(WATCH)
    before = materialize(
        _totals_per_date(
            accepted=_unit_counts(silver.accepted()),
            quarantined=_unit_counts(silver.quarantined()),
        )
    )
    replay_dates = collect_distinct_dates(tables.redeliveries(WATCH))
    corrected_logs = TypedLogs(tables.redeliveries)
    Loader(store, corrected_logs, tables.masters, _RECONCILE_ONLY).load(
        replay_dates, only=WATCH
    )

    counts = _totals_per_date(
        accepted_before=before.select("event_date", "accepted"),
        quarantined_before=before.select("event_date", "quarantined"),
        accepted_after=_unit_counts(silver.accepted()),
        quarantined_after=_unit_counts(silver.quarantined()),
        views_after=store.published()["content_kpis"].select("event_date", "views"),
    )
    return counts.select(
        "event_date",
        event_date_filter(replay_dates).alias("replayed"),
        *counts.columns[1:],
    )


def interrupted_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the last date's load in silver, then in gold, then complete it; count rows per table."""
    tables = SourceTables(spark, data_dir)
    *earlier_dates, last_date = _collect_event_dates(tables)
    store = create_store_with_history(tables, earlier_dates)
    for table in ("silver/search", "gold/search_trends"):
        _load_and_fail_before(table, store, tables, last_date)
    _create_loader(store, tables).load_range(last_date)
    return _count_rows_per_table(
        store, count_if(event_date_filter([last_date])).alias("recovered_rows")
    )


def scheduled_catchup(spark: SparkSession, data_dir: str, missed: int = 3) -> DataFrame:
    """Catch up a store that lacks the last `missed` dates and summarize each run's release."""
    tables = SourceTables(spark, data_dir)
    scheduled_dates = _collect_event_dates(tables)
    store = create_store_with_history(
        tables, scheduled_dates[: max(len(scheduled_dates) - missed, 0)]
    )
    runs_before = store.runs.last_release().number
    catch_up(_create_loader(store, tables), scheduled_dates, pause=timedelta(seconds=1))

    released = store.runs.reports().filter(
        f"number > {runs_before} AND status = '{PASS}'"
    )
    numbered = released.withColumn(
        "run_order", row_number().over(Window.orderBy("number"))
    )
    return numbered.selectExpr(
        "dates[0] AS event_date",
        "run_order",
        *[
            f"filter(ledger, entry -> entry.feed = '{name}')[0].accepted AS {name}_accepted"
            for name in store.feeds
        ],
        "products.content_kpis.row_count AS content_kpi_rows",
        "products.search_trends.row_count AS search_trend_rows",
        "products.monthly_search_trends.row_count AS monthly_trend_rows",
        "products.customer_snapshot.rows_with_events AS active_customers",
    )


def gated_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV dates that have both feeds and valid headers; return every date's status."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, new_temp_path(spark, "store"))
    options = RunOptions(skip_faulty_days=True, require_rows=False)
    loader = Loader(store, CsvLogs.in_tables(tables.csv_lines), tables.masters, options)
    dates = _fill_date_gaps(collect_distinct_dates(*map(tables.csv_lines, FEEDS)))
    report = _read_report_row(store, loader.load(dates))

    causes = transform(
        F.filter("faults", lambda fault: fault.event_date == col("event_date")),
        lambda fault: fault.cause,
    )
    status = (
        when(array_contains(causes, MISSING_FEED), MISSING_FEED)
        .when(array_contains(causes, SCHEMA_MISMATCH), SCHEMA_MISMATCH)
        .otherwise("published")
    )
    report_by_date = report.withColumn(
        "event_date", explode(array_union("dates", "faults.event_date"))
    )
    published = store.published()
    totals = _totals_per_date(
        views=published["content_kpis"].select("event_date", "views"),
        searches=published["search_trends"].select("event_date", "searches"),
        quarantined=union_all(
            _unit_counts(store.silver(feed).quarantined()) for feed in FEEDS
        ),
    )
    outcomes = report_by_date.select("event_date", status.alias("status"))
    return outcomes.join(totals, "event_date", "left").fillna(0)


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to release all dates and return the quality check results, passed or failed."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, new_temp_path(spark, "store"))
    report = _try_load(_create_loader(store, tables), _collect_event_dates(tables))
    return _read_report_row(store, report).select(inline("checks"), "status")


def fixed_name_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, fail the next run mid-export, and retry; return the external view after each run."""
    tables = SourceTables(spark, data_dir)
    *earlier_dates, last_date = _fill_date_gaps(_collect_event_dates(tables))
    store = Store(
        spark,
        new_temp_path(spark, "store"),
        export_folder=new_temp_path(spark, "exports"),
    )
    reader = ExternalReader(spark, store.root, store.export_folder)

    def summarize_product(product: Product) -> DataFrame:
        report = reader.report()
        gold = reader.gold(product).agg(count("*").alias("gold_rows"))
        export = reader.export(product).agg(
            count("*").alias("export_rows"),
            lit(report["products"][product.name]["row_count"])
            .cast("long")
            .alias("report_rows"),
            coalesce_zero(F.sum(product.event_count)).alias("event_total"),
            lit(report["dates"][-1]).cast("date").alias("report_date"),
        )
        return cross_join_totals(gold, export).select(
            lit(product.name).alias("product"), "*"
        )

    def capture_external_view(run_number: int) -> DataFrame:
        return materialize(
            union_all(map(summarize_product, PRODUCTS)).select(
                lit(run_number).alias("after_run"), "*"
            )
        )

    _create_loader(store, tables).load(earlier_dates)
    after_publish = capture_external_view(1)
    _load_and_fail_before("exports/search_trends", store, tables, last_date)
    after_failure = capture_external_view(2)
    _create_loader(store, tables).load_range(last_date)
    return union_all([after_publish, after_failure, capture_external_view(3)])


def subscriber_erasure(
    spark: SparkSession, data_dir: str, status: str = "closed"
) -> DataFrame:
    """Erase subscribers with `status` from a published store and compare row counts per table."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, new_temp_path(spark, "store"))
    _create_loader(store, tables, _RECONCILE_ONLY).load(_collect_event_dates(tables))
    customers_to_erase = tables.subscribers.filter(col("status") == status)
    customers_to_erase = customers_to_erase.selectExpr("customer_id", "true AS leaves")
    event_counts = {product.name: product.event_count for product in PRODUCTS}

    def summarize_table(name: str, rows: DataFrame) -> DataFrame:
        measures = [lit(name).alias("table_name"), count("*").alias("rows")]
        if "customer_id" in rows.columns:
            rows = lookup(rows, customers_to_erase, "customer_id")
            measures.append(count("leaves").alias("matching"))
        if name in event_counts:
            measures.append(
                coalesce_zero(F.sum(event_counts[name])).alias("event_total")
            )
        return rows.agg(*measures)

    def capture_table_counts(suffix: str) -> DataFrame:
        stored = {"subscribers": store.masters().subscribers} | store.tables()
        counts = materialize(
            union_all(summarize_table(*table) for table in stored.items())
        )
        return counts.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("rows", "matching")}
        )

    before = capture_table_counts("before").drop("event_total")
    erase_customers(store, customers_to_erase, _RECONCILE_ONLY)
    count_columns = ("rows_before", "rows_after", "matching_before", "matching_after")
    return before.join(capture_table_counts("after"), "table_name").select(
        "table_name", *count_columns, "event_total"
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the hourly bronze files of all dates but the last and summarize each date."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, new_temp_path(spark, "store"))
    for feed in FEEDS:
        write_hourly_bronze(store, feed, tables.events(feed))
    end_date = max(_collect_event_dates(tables), default=date.today()) - timedelta(
        days=1
    )

    def count_files(alias: str) -> DataFrame:
        files = union_feeds(lambda feed: store.bronze(feed).file_sizes())
        return materialize(
            files.groupBy("feed", "event_date").agg(count("*").alias(alias))
        )

    def summarize_partitions(feed: Feed) -> DataFrame:
        distinct_rows = count_distinct_rows(store.bronze(feed).read(), feed.key)
        return distinct_rows.groupBy("event_date").agg(
            (col("event_date") <= end_date).alias("finished"),
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct(coalesce(hour("ingest_ts"), lit(-1))).alias("batches"),
        )

    before = count_files("files_before")
    compact_bronze(store, end_date, target_bytes)
    join_keys = ["feed", "event_date"]
    return (
        union_feeds(summarize_partitions)
        .join(before, join_keys)
        .join(count_files("files_after"), join_keys)
    )


def attempt_second_release(tables: SourceTables, masters: Masters) -> DataFrame:
    """Release all dates, then attempt another release with different, possibly invalid `masters`.

    Returns, per feed, the second run's reconciliation counts and the final published event count.
    """
    store = Store(tables.spark, new_temp_path(tables.spark, "store"))
    dates = _collect_event_dates(tables)
    loader = _create_loader(store, tables, _RECONCILE_ONLY)
    loader.load(dates)
    report = _try_load(replace(loader, masters=masters), dates)
    checks = {check["check_name"]: check for check in report["checks"]}
    published = store.published()

    def summarize_feed(feed: Feed) -> DataFrame:
        check = checks[f"{feed.name}_classification_reconciles"]
        product = CONTENT_KPIS if feed == WATCH else SEARCH_TRENDS
        return published[product.name].agg(
            lit(check["expected"]).cast("long").alias("deduplicated"),
            lit(check["actual"]).cast("long").alias("classified"),
            lit(report["status"]).alias("status"),
            coalesce_zero(F.sum(product.event_count)).alias("published_events"),
        )

    return union_feeds(summarize_feed)


def _create_loader(
    store: Store, tables: SourceTables, options: RunOptions = DEFAULT_OPTIONS
) -> Loader:
    return Loader(store, TypedLogs(tables.events), tables.masters, options)


def _load_and_fail_before(
    table: str, store: Store, tables: SourceTables, day: date
) -> None:
    """Start loading a date and simulate a failure just before `table` is written."""

    def inject_failure(next_table: str) -> None:
        if next_table == table:
            raise _SimulatedFailure(table)

    with suppress(_SimulatedFailure):
        _create_loader(
            Store(store.spark, store.root, before_write=inject_failure), tables
        ).load_range(day)


def _try_load(loader: Loader, dates: Sequence[date]) -> Report:
    """Load `dates` and return the report, even if the run fails the quality gate."""
    try:
        return loader.load(dates)
    except QualityGateError as error:
        return error.report


def _collect_event_dates(
    tables: SourceTables, feeds: Sequence[Feed] = FEEDS
) -> list[date]:
    return collect_distinct_dates(*map(tables.events, feeds))


def _fill_date_gaps(dates: Sequence[date]) -> list[date]:
    return date_range(dates[0], (dates[-1] - dates[0]).days + 1) if dates else []


def _read_report_row(store: Store, report: Report) -> DataFrame:
    return store.runs.reports().filter(col("number") == report["number"])


def _unit_counts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("event_date", "1L")


def _totals_per_date(**metrics: DataFrame) -> DataFrame:
    """Sum (date, value) DataFrames into one row per date and one column per input."""
    combined = union_all(df.toDF("event_date", name) for name, df in metrics.items())
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in metrics]
    return combined.groupBy("event_date").agg(*totals)


def _count_rows_per_table(store: Store, *date_measures: Column) -> DataFrame:
    """Count the rows of every table. The `date_measures` are null for tables without dates."""
    return union_all(
        rows.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *(date_measures if "event_date" in rows.columns else ()),
        )
        for name, rows in store.tables().items()
    )
