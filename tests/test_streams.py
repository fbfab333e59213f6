"""Test that streaming jobs match batch results regardless of row order and crashes."""

from datetime import datetime

import pytest

from playledger.definitions import get_definition_names, render_definition
from playledger.operators.products import CONTENT_KPIS
from playledger.operators.validation import Masters, quarantined
from playledger.schemas import FEEDS
from playledger.sources.tables import SourceTables
from playledger.streaming.named_jobs import STREAM_JOBS
from playledger.streaming.profiles import LiveProfiles
from playledger.streaming.silver import DailyProductSink
from playledger.streaming.sittings import SessionMergeSink
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.comparing import assert_tables_equal, run_sql
from tests.faults import run_with_crashes_after_writes
from tests.rows import (
    NEXT_DAY,
    minutes_after_noon,
    list_data_files,
    collect_sorted,
    create_df,
    play,
    search,
    subscriber,
    title,
)

JOBS_WITH_REFERENCE_QUERY = [
    name for name in STREAM_JOBS if f"stream_{name}" in get_definition_names()
]


def write_to_inbox(job, plays, searches):
    for feed, rows in zip(FEEDS, (plays, searches)):
        events_df = create_df(job.spark, feed.schema, list(rows))
        events_df.write.parquet(f"{job.folder}/inbox/{feed.name}", "append")


def process_inbox(job):
    job.start(f"{job.folder}/inbox").awaitTermination()


def write_and_process(job, plays=(), searches=()):
    write_to_inbox(job, plays, searches)
    process_inbox(job)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_QUERY)
def test_stream_matches_batch_despite_reordering_duplicates_and_crashes(
    spark, tmp_path, name
):
    rows = generate_edge_case_rows()
    logs = [rows[f"{feed.name}_events"] for feed in FEEDS]
    first_batch = [log[: len(log) * 3 // 5] for log in logs]
    second_batch = [log[len(log) * 2 // 5 :] for log in logs]
    sent_events = {
        f"{feed.name}_events": a + b
        for feed, a, b in zip(FEEDS, first_batch, second_batch)
    }
    tables = SourceTables(spark, write_tables(tmp_path / "sent", rows | sent_events))

    def create_job():
        return STREAM_JOBS[name](spark, str(tmp_path), tables.masters)

    write_and_process(create_job(), *first_batch)
    write_to_inbox(create_job(), *second_batch)
    run_with_crashes_after_writes(lambda: process_inbox(create_job()))
    assert_tables_equal(
        create_job().result(),
        run_sql(render_definition(f"stream_{name}"), tables.folder),
    )


def test_invalid_newer_version_retracts_kpi_row_only_in_its_partition(
    spark, masters, tmp_path
):
    job = DailyProductSink(spark, str(tmp_path), masters, CONTENT_KPIS)
    write_and_process(job, [play("1"), play("2", event_date=NEXT_DAY)])
    next_day_files = {
        path for path in list_data_files(tmp_path) if str(NEXT_DAY) in path.parent.name
    }
    write_and_process(
        job, [play("1", ingest_ts=minutes_after_noon(5), watched_minutes=0.0)]
    )
    write_and_process(job, [])
    assert collect_sorted(job.result(), "event_date", "views") == [(NEXT_DAY, 1)]
    assert collect_sorted(quarantined(job.silver.read()), "event_id") == [("1",)]
    assert len(next_day_files) == 2
    assert next_day_files < list_data_files(tmp_path)


def test_profile_falls_back_to_previous_event_when_latest_is_retracted(
    spark, masters, tmp_path
):
    job = LiveProfiles(spark, str(tmp_path), masters)
    latest_play = play("2", event_ts=minutes_after_noon(2000), event_date=NEXT_DAY)
    write_and_process(job, [play("1"), latest_play], [search("1", customer_id="cai")])
    correction = {"ingest_ts": minutes_after_noon(3000), "customer_id": "bob"}
    write_and_process(
        job, [latest_play | correction], [search("1", query="") | correction]
    )
    assert collect_sorted(
        job.result(), "customer_id", "view_events", "watch_minutes", "last_watch_at"
    ) == [
        ("ann", 1, 20.0, minutes_after_noon(0)),
        ("bob", 1, 20.0, minutes_after_noon(2000)),
    ]


def test_late_arriving_play_merges_sessions_across_midnight(spark, masters, tmp_path):
    job = SessionMergeSink(spark, str(tmp_path), masters.subscribers)
    write_and_process(
        job,
        [
            play("1", event_ts=minutes_after_noon(600)),
            play("3", event_ts=minutes_after_noon(960)),
        ],
    )
    assert job.result().count() == 2
    write_and_process(
        job,
        [
            play("2", event_ts=minutes_after_noon(780)),
            play("1", event_ts=minutes_after_noon(600), event_date=NEXT_DAY),
        ],
    )
    assert collect_sorted(job.result()) == [
        ("ann", minutes_after_noon(600), minutes_after_noon(960), 3)
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [("viewing_sessions", 2), ("click_to_play", 2), ("trending_queries", 8)],
)
def test_events_with_extreme_sentinel_timestamps_are_counted(
    spark, masters, tmp_path, name, rows
):
    job = STREAM_JOBS[name](spark, str(tmp_path), masters)
    timestamps = [datetime(1, 1, 2), datetime(9999, 12, 31)]
    plays = [play("1", event_ts=ts) for ts in timestamps]
    write_and_process(job, plays, [search("1", search_ts=ts) for ts in timestamps])
    assert job.result().count() == rows
