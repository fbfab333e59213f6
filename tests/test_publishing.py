"""Test run cost and published output: incremental products, stable names, erasure, compaction."""

from dataclasses import replace

import pytest

from playledger.operators.products import PRODUCTS
from playledger.plans.audit import audit
from playledger.plans.compaction import compact_bronze, write_hourly_bronze
from playledger.plans.loading import Loader
from playledger.plans.outside import ExternalReader
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.store import UnmanagedFolderError, Store
from playledger.schemas import SEARCH, SUBSCRIBERS, WATCH
from playledger.sources.parquet import ParquetTable
from tests.faults import run_with_shuffle_loss
from tests.rows import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    minutes_after_noon,
    collect_tables,
    list_data_files,
    collect_sorted,
    create_df,
    play,
    search,
    subscriber,
)

PLAYS = [
    play("1"),
    play("2", customer_id="bob", event_ts=minutes_after_noon(9000)),
    play("3", content_id="comedy", event_date=NEXT_DAY),
    play("4", session_id="s2", event_date=THIRD_DAY),
    play("5", customer_id="bob", session_id=None, event_date=THIRD_DAY),
]
SEARCHES = [
    search("1", search_ts=minutes_after_noon(-2000)),
    search("2", search_ts=None, clicked=None),
    search("3", event_date=NEXT_DAY),
    search("4", customer_id="cai", event_date=THIRD_DAY),
]


def logs(spark, plays=PLAYS, searches=SEARCHES):
    return TypedLogs(
        lambda feed: create_df(
            spark, feed.schema, {WATCH: plays, SEARCH: searches}[feed]
        )
    )


@pytest.fixture
def loader(spark, tmp_path, masters):
    store = Store(
        spark, str(tmp_path / "store"), export_folder=str(tmp_path / "dashboards")
    )
    return Loader(store, logs(spark), masters)


def read_published_state(store):
    reader = ExternalReader(store.spark, store.root, store.export_folder)
    gold = {product.name: collect_sorted(reader.gold(product)) for product in PRODUCTS}
    assert gold == {
        product.name: collect_sorted(reader.export(product)) for product in PRODUCTS
    }
    return gold, reader.report()["number"]


def assert_matches_full_rebuild(loader):
    assert (
        collect_sorted(
            audit(loader.store, loader.masters).filter("added_rows + removed_rows > 0")
        )
        == []
    )


def test_load_recovers_from_lost_shuffle_output(spark, loader):
    run_with_shuffle_loss(spark, lambda: loader.load_range(DAY, days=3))
    assert_matches_full_rebuild(loader)


def test_incremental_load_skips_event_and_gold_files_of_other_days(
    spark, loader, tmp_path
):
    def load_with_middle_day_corrupted(job, day):
        original_bytes = {
            path: path.read_bytes()
            for path in list_data_files(tmp_path)
            if str(NEXT_DAY) in str(path)
        }
        summary_tables = ("customer_traces", "month_shares")
        corrupted_files = [
            path
            for path in original_bytes
            if not set(summary_tables).intersection(path.parts)
        ]
        for path in corrupted_files:
            path.write_bytes(b"Made unreadable for the test.")
        job.load([day])
        assert len(corrupted_files) == 8 and original_bytes.keys() < list_data_files(
            tmp_path
        )
        for path in corrupted_files:
            path.write_bytes(original_bytes[path])
        assert_matches_full_rebuild(job)

    loader.load([DAY, NEXT_DAY])
    load_with_middle_day_corrupted(loader, THIRD_DAY)
    subscribers_df = loader.masters.subscribers.union(
        create_df(spark, SUBSCRIBERS.schema, [subscriber("dee")])
    )
    corrected_logs = logs(
        spark, [play("1", session_id="s3")], [search("2", search_ts=None)]
    )
    replay_loader = Loader(
        loader.store,
        corrected_logs,
        loader.masters._replace(subscribers=subscribers_df),
    )
    load_with_middle_day_corrupted(replay_loader, DAY)
    assert read_published_state(loader.store) == (
        collect_tables(loader.store.published()),
        3,
    )


def test_crash_during_export_leaves_readers_on_previous_release(spark, loader):
    def crash_on_export(table):
        if table == "exports/monthly_search_trends":
            raise ConnectionError

    loader.load([DAY])
    state_before = read_published_state(loader.store)
    failing_store = Store(spark, loader.store.root, before_write=crash_on_export)
    with pytest.raises(ConnectionError):
        replace(loader, store=failing_store, logs=logs(spark, PLAYS[1:])).load(
            [DAY, NEXT_DAY]
        )
    assert read_published_state(loader.store) == state_before


def test_store_rejects_conflicting_feeds_and_export_folders(spark, loader, tmp_path):
    loader.store.claim()
    (tmp_path / "dashboards/content_kpis").mkdir(parents=True)
    with pytest.raises(UnmanagedFolderError):
        Store(
            spark, str(tmp_path / "other"), export_folder=loader.store.export_folder
        ).claim()
    with pytest.raises(UnmanagedFolderError):
        Store(spark, loader.store.root, export_folder=str(tmp_path / "elsewhere"))
    with pytest.raises(UnmanagedFolderError, match="watch, search"):
        Store(spark, loader.store.root, [WATCH]).claim()


def test_compaction_respects_limits_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path), [WATCH])
    target_bytes = 20_000
    hourly_plays = [
        play(str(i % 50), ingest_ts=minutes_after_noon(60 * (i % 20)), event_date=day)
        for i in range(200)
        for day in (DAY, THIRD_DAY)
    ]
    events_df = create_df(
        spark,
        WATCH.schema,
        [*hourly_plays, play(None, ingest_ts=None, event_date=NEXT_DAY)],
    )
    write_hourly_bronze(store, WATCH, events_df)
    small_files = list_data_files(tmp_path / f"bronze/watch/event_date={DAY}")
    total_bytes = sum(path.stat().st_size for path in small_files)
    other_files = list_data_files(tmp_path) - small_files
    original_write = ParquetTable._write

    def delete_file_and_crash(table, *args):
        if ".staging" in table.path:
            return original_write(table, *args)
        min(small_files).unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_write", delete_file_and_crash)
        compact_bronze(store, NEXT_DAY, target_bytes)
    store.bronze(WATCH).recover()
    assert len(small_files) == 20 and len(list_data_files(tmp_path) - other_files) == -(
        -total_bytes // target_bytes
    )
    compact_bronze(store, NEXT_DAY, target_bytes)
    assert other_files < list_data_files(tmp_path)
    assert collect_sorted(store.bronze(WATCH).read()) == collect_sorted(events_df)
    assert compact_bronze(store, NEXT_DAY, target_bytes) == {"watch": []}
