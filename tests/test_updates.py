"""Test that table updates give the same result when interrupted, replayed or reordered."""

import pytest

from playledger.definitions import render_definition
from playledger.operators.snapshot import (
    find_changed_customers,
    customer_snapshot,
    build_activity_records,
)
from playledger.operators.validation import Masters, classify
from playledger.plans.current_events import CurrentEvents
from playledger.plans.loading import Loader
from playledger.plans.masters import MasterTable, ingest_deliveries
from playledger.plans.publishing import RunOptions
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.snapshot_refresh import HistoryChangedError, IncrementalSnapshot
from playledger.plans.store import Store
from playledger.schemas import SEARCH, SUBSCRIBERS, TITLES, WATCH
from playledger.sources.tables import SourceTables
from tests.comparing import assert_tables_equal, run_sql
from tests.plans import get_physical_plan
from tests.rows import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    list_data_files,
    collect_sorted,
    create_df,
    play,
    count_parquet_rows,
    subscriber,
    title,
)

NO_EXPORTS = RunOptions(export=False)
PLAYS = [
    play("fine"),
    play("new customer", customer_id="dee"),
    play("new customer, bad minutes", customer_id="dee", watched_minutes=0.0),
    play("new title", content_id="sequel", event_date=NEXT_DAY),
    play("other day", content_id="comedy", event_date=THIRD_DAY),
]


@pytest.fixture
def store(spark, tmp_path, masters):
    loaded_store = Store(spark, str(tmp_path), [WATCH])
    logs = TypedLogs(lambda feed: create_df(spark, feed.schema, PLAYS))
    Loader(loaded_store, logs, masters, NO_EXPORTS).load([DAY, NEXT_DAY, THIRD_DAY])
    return loaded_store


def assert_silver_matches_reclassification(store, masters):
    reclassified_df = classify(store.bronze(WATCH).read(), WATCH, masters)
    assert collect_sorted(store.silver(WATCH).read()) == collect_sorted(reclassified_df)


def test_ingest_stores_valid_deliveries_and_reports_invalid_ones(
    spark, awkward_tables, tmp_path
):
    deliveries = SourceTables(spark, awkward_tables).deliveries(SUBSCRIBERS)
    ingest_deliveries(deliveries, SUBSCRIBERS, str(tmp_path))
    expected = run_sql(render_definition("sound_subscriber_rows"), awkward_tables)
    assert_tables_equal(spark.read.parquet(str(tmp_path / "rows")), expected)
    assert collect_sorted(
        spark.read.json(str(tmp_path / "failed")), "delivery_id", "cause"
    ) == [
        (1, "repeated_keys"),
        (2, "repeated_keys"),
        (3, "incomplete_rows"),
        (4, "incomplete_rows"),
    ]


def test_master_table_merge_is_idempotent(spark, awkward_tables, tmp_path):
    tables = SourceTables(spark, awkward_tables)
    master = MasterTable(spark, str(tmp_path), TITLES)
    master.start_from(tables.titles)
    master.merge(tables.deliveries(TITLES))
    files_before = list_data_files(tmp_path / "titles")
    second_merge_df = master.merge(tables.deliveries(TITLES))
    assert collect_sorted(second_merge_df.select("action").distinct()) == [
        ("unchanged",)
    ]
    assert list_data_files(tmp_path / "titles") == files_before
    assert_tables_equal(
        master.read(), run_sql(render_definition("merged_titles"), awkward_tables)
    )


def test_current_events_merge_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    events_df = SourceTables(spark, awkward_tables).events(WATCH)
    current_events = CurrentEvents(spark, str(tmp_path), WATCH)
    for month in (3, 12, 1, 3):
        current_events.merge(
            events_df.filter(f"month(event_date) = {month}"), label=str(month)
        )
    expected = run_sql(render_definition("watch_cross_day_upsert"), awkward_tables)
    assert_tables_equal(current_events.table.read(), expected)
    null_id_events = run_sql(
        "SELECT * FROM watch_events WHERE event_id IS NULL", awkward_tables
    )
    assert_tables_equal(
        current_events.unidentified.read().drop("batch"), null_id_events
    )


def test_incremental_snapshot_applies_subscriber_changes_and_corrections(
    spark, masters, tmp_path
):
    snapshot = IncrementalSnapshot(spark, str(tmp_path))
    inactive_customers = [subscriber(f"idle {number}") for number in range(500)]
    searches_df = classify(create_df(spark, SEARCH.schema, []), SEARCH, masters)

    def build_inputs(customers, *plays):
        views_df = classify(create_df(spark, WATCH.schema, list(plays)), WATCH, masters)
        return (
            create_df(spark, SUBSCRIBERS.schema, inactive_customers + customers),
            views_df,
            searches_df,
        )

    snapshot.advance(
        DAY,
        *build_inputs([subscriber(name) for name in ("ann", "bob", "cai")], play("1")),
    )
    files_before = list_data_files(tmp_path)
    updated_customers = [
        subscriber("ann"),
        subscriber("bob", region="South"),
        subscriber("new"),
    ]
    second_play = play("2", event_date=NEXT_DAY)
    corrected_play = play("1", customer_id="bob")
    snapshot.advance(NEXT_DAY, *build_inputs(updated_customers, second_play))
    assert collect_sorted(snapshot.table.read()) == collect_sorted(
        customer_snapshot(*build_inputs(updated_customers, play("1"), second_play))
    )
    assert count_parquet_rows(list_data_files(tmp_path) - files_before) < 20

    with pytest.raises(HistoryChangedError):
        snapshot.advance(NEXT_DAY, *build_inputs(updated_customers, corrected_play))
    snapshot.advance(
        NEXT_DAY, *build_inputs(updated_customers, corrected_play), corrected=[DAY]
    )
    assert collect_sorted(snapshot.table.read()) == collect_sorted(
        customer_snapshot(*build_inputs(updated_customers, corrected_play, second_play))
    )


def test_activity_records_avoid_shuffle_and_detect_changes_ignoring_event_order(
    spark, masters
):
    searches_df = classify(create_df(spark, SEARCH.schema, []), SEARCH, masters)

    def build_activity(*durations):
        plays = [
            play(str(i), watched_minutes=minutes) for i, minutes in enumerate(durations)
        ]
        return build_activity_records(
            classify(create_df(spark, WATCH.schema, plays), WATCH, masters), searches_df
        )

    # Floating-point sums of completion ratios depend on order: 0.1 + 0.2 + 0.3 != 0.3 + 0.2 + 0.1.
    baseline_df = build_activity(4.0, 8.0, 12.0)
    assert "Exchange hashpartitioning" not in get_physical_plan(baseline_df)
    assert (
        collect_sorted(
            find_changed_customers(baseline_df, build_activity(12.0, 8.0, 4.0))
        )
        == []
    )
    assert collect_sorted(
        find_changed_customers(baseline_df, build_activity(4.0, 4.0, 8.0, 12.0))
    ) == [("ann",)]
