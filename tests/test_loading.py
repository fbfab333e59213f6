"""Tests for loads, replays, the quality gate, recovery and catch-up."""

from datetime import timedelta

import pytest

from playledger.definitions import render_definition
from playledger.operators.validation import Masters
from playledger.plans import load_queries, loading
from playledger.plans.catchup import catch_up
from playledger.plans.corrections import restate_catalog
from playledger.plans.gate import QualityGateError, reconciliation_checks
from playledger.plans.loading import Loader
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.released import open_tables
from playledger.plans.runs import RunMode, UnfinishedRunError
from playledger.plans.store import Store
from playledger.schemas import SEARCH, WATCH
from tests.comparing import assert_tables_equal, run_sql
from tests.rows import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    collect_tables,
    list_data_files,
    collect_sorted,
    create_df,
    read_latest_report,
    play,
    search,
    dump_data_files,
)

DAYS = (DAY, NEXT_DAY, THIRD_DAY)
PLAYS = [
    play(name, customer_id=name, event_date=day)
    for day in DAYS
    for name in ("ann", "guest")
]
SEARCHES = [search("1", event_date=day) for day in DAYS]


@pytest.fixture
def loader(spark, tmp_path, masters):
    def build_loader(
        plays=PLAYS, searches=SEARCHES, master_data=masters, name="store", **options
    ):
        store = Store(spark, str(tmp_path / name), **options)
        rows_by_feed = {WATCH: plays, SEARCH: searches}
        logs = TypedLogs(lambda feed: create_df(spark, feed.schema, rows_by_feed[feed]))
        return Loader(store, logs, master_data)

    return build_loader


def make_crash_hook(*tables):
    remaining = list(tables)

    def before_write(table):
        if table in remaining[:1]:
            raise ConnectionError(remaining.pop(0))

    return before_write


def test_full_reload_removes_data_for_other_dates(loader, masters, tmp_path):
    job = loader(
        [play(f"played on {day}", event_date=day) for day in DAYS], feeds=[WATCH]
    )
    job.load(DAYS)
    restate_catalog(
        job.store, masters._replace(titles=masters.titles.replace("The drama", "Old"))
    )
    job.load([NEXT_DAY])
    job.load_range(NEXT_DAY, 1, RunMode.FULL_RELOAD)
    assert {path.name for path in tmp_path.rglob("event_date=*")} == {
        f"event_date={NEXT_DAY}"
    }
    partition_values = {
        path.parent.name.partition("=")[2] for path in list_data_files(tmp_path)
    }
    assert partition_values == {str(NEXT_DAY), "all"}
    assert "Old" not in dump_data_files(tmp_path) and str(
        THIRD_DAY
    ) not in dump_data_files(tmp_path)
    assert job.store.runs.last_release().done_dates == {NEXT_DAY}


def test_quality_gate_failure_preserves_last_release_and_exports(
    loader, masters, tmp_path
):
    valid_job = loader()
    valid_job.load([DAY])
    published = collect_tables(valid_job.store.published())
    exports = list_data_files(tmp_path / "store/exports")

    masters_with_duplicates = Masters(
        masters.subscribers.union(masters.subscribers), masters.titles
    )
    with pytest.raises(
        QualityGateError, match="watch_classification_reconciles"
    ) as exc_info:
        loader(master_data=masters_with_duplicates).load([NEXT_DAY])
    assert read_latest_report(tmp_path / "store") == exc_info.value.report
    assert exc_info.value.report["status"] == "FAIL"
    assert collect_tables(valid_job.store.published()) == published
    assert list_data_files(tmp_path / "store/exports") == exports
    with pytest.raises(UnfinishedRunError, match=str(NEXT_DAY)):
        valid_job.load([THIRD_DAY])
    with pytest.raises(UnfinishedRunError, match="not been released"):
        open_tables(valid_job.store.spark, valid_job.store.root)


@pytest.mark.parametrize("broken", [lambda df, feed: df, lambda df, feed: df.limit(1)])
def test_incorrect_deduplication_fails_quality_gate(loader, monkeypatch, broken):
    monkeypatch.setattr(loading, "latest_versions", broken)
    with pytest.raises(QualityGateError, match="published: watch_raw_reconciles$"):
        loader([play("1"), play("1"), play("2")], feeds=[WATCH]).load([DAY])


def test_reconciliation_detects_offsetting_errors_across_dates():
    counts = {
        "feed": "watch",
        "raw": 5,
        "duplicates": 0,
        "deduplicated": 5,
        "quarantined": 0,
    }
    _, check = reconciliation_checks(
        ["watch"], [counts | {"accepted": 4}, counts | {"accepted": 6}]
    )
    assert (check.expected, check.actual, check.passed) == (10, 10, False)


def test_catch_up_retries_interrupted_runs_and_matches_single_backfill(loader):
    backfill_job = loader(name="whole")
    backfill_job.load(DAYS[:2])
    job = loader(before_write=make_crash_hook("silver/search", "gold/content_kpis"))
    reports = catch_up(job, [NEXT_DAY, DAY], pause=timedelta(0))

    runs = [(report["number"], *report["dates"]) for report in reports]
    assert runs == [(3, str(DAY)), (4, str(NEXT_DAY))]
    assert collect_sorted(job.store.runs.reports(), "number", "status") == [
        (3, "PASS"),
        (4, "PASS"),
    ]
    assert collect_tables(job.store.tables()) == collect_tables(
        backfill_job.store.tables()
    )
    assert catch_up(job, [NEXT_DAY, DAY]) == []


def test_catch_up_stops_when_retries_are_exhausted(loader):
    job = loader(feeds=[WATCH], before_write=make_crash_hook(*["bronze/watch"] * 3))
    with pytest.raises(ConnectionError):
        catch_up(job, DAYS, pause=timedelta(0))
    assert job.store.runs.last_release().done_dates == set()
    assert job.store.runs.unfinished().dates == (DAY,)


def test_interrupted_and_failed_attempts_do_not_affect_catch_up_result(
    spark, awkward_tables, monkeypatch
):
    original_load_range = Loader.load_range
    failure_modes = ["stop", None, "fail"]

    def flaky_load_range(job, day):
        failure_mode = failure_modes.pop(0) if failure_modes else None
        if failure_mode is None:
            return original_load_range(job, day)
        run = job.store.runs.next_run(RunMode.INCREMENTAL, job.store.feeds, [day])
        job.store.runs.begin(run)
        if failure_mode == "fail":
            job.store.runs.finish(run, "FAIL")
        raise ConnectionError

    monkeypatch.setattr(Loader, "load_range", flaky_load_range)
    expected = run_sql(render_definition("scheduled_catchup"), awkward_tables)
    assert_tables_equal(load_queries.scheduled_catchup(spark, awkward_tables), expected)
    assert not failure_modes
