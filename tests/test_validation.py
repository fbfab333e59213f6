"""Test event deduplication and validation rule precedence."""

import math

from playledger.operators.validation import (
    accepted,
    classified_schema,
    classify,
    quarantined,
)
from playledger.operators.versions import latest_versions
from playledger.schemas import FEEDS, SEARCH, WATCH
from tests.rows import (
    DAY,
    NEXT_DAY,
    minutes_after_noon,
    collect_sorted,
    create_df,
    play,
    search,
)


def classify_rows(spark, masters, feed, rows, **options):
    latest_df = latest_versions(create_df(spark, feed.schema, rows), feed)
    return classify(latest_df, feed, masters, **options)


def test_deduplication_keeps_latest_version_regardless_of_row_order(spark):
    rows = [
        play("later", device="kept", ingest_ts=minutes_after_noon(2)),
        play("later", device="lost"),
        play("no time", device="kept"),
        play("no time", device="lost", ingest_ts=None),
        play("tie", device="kept", customer_id="bob"),
        play("tie", device="lost"),
        play("tie", device="lost", customer_id=None),
        play(None, device="kept", ingest_ts=minutes_after_noon(2)),
        play(None, device="lost"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        latest_df = latest_versions(
            create_df(spark, WATCH.schema, input_rows).repartition(3), WATCH
        )
        assert collect_sorted(latest_df, "device") == [("kept",)] * 4


def test_same_id_is_not_deduplicated_across_dates(spark):
    events_df = create_df(
        spark, WATCH.schema, [play("1"), play("1", event_date=NEXT_DAY)]
    )
    assert collect_sorted(latest_versions(events_df, WATCH), "event_date") == [
        (DAY,),
        (NEXT_DAY,),
    ]


def test_invalid_latest_version_supersedes_valid_earlier_version(spark, masters):
    rows = [play("1"), play("1", ingest_ts=minutes_after_noon(9), watched_minutes=-1.0)]
    classified_df = classify_rows(spark, masters, WATCH, rows)
    assert accepted(classified_df).isEmpty()
    assert collect_sorted(quarantined(classified_df), "watched_minutes") == [(-1.0,)]


def test_play_rejection_reason_is_first_failed_rule(spark, masters):
    too_long = "watch_duration_exceeds_tolerance"
    too_short = "non_positive_watch_duration"
    cases = [
        ({}, None, 0.5),
        ({"watched_minutes": 50.0}, None, 1.0),
        ({"watched_minutes": None}, None, 1.0),
        ({"watched_minutes": None, "content_id": "teaser"}, None, 1.0),
        ({"watched_minutes": 50.01}, too_long, None),
        ({"watched_minutes": math.nan}, too_long, None),
        ({"watched_minutes": math.inf}, too_long, None),
        ({"content_id": "teaser"}, too_long, None),
        ({"watched_minutes": 0.0}, too_short, None),
        ({"watched_minutes": -5.0, "content_id": None}, "unknown_content", None),
        (
            {"watched_minutes": -5.0, "content_id": "?", "customer_id": "?"},
            "unknown_customer",
            None,
        ),
        ({"customer_id": "ANN"}, "unknown_customer", None),
        ({"customer_id": None}, "unknown_customer", None),
    ]
    rows = [play(f"{number:02d}", **case[0]) for number, case in enumerate(cases)]
    classified_df = classify_rows(spark, masters, WATCH, rows)
    actual = collect_sorted(
        classified_df, "event_id", "rejection_reason", "completion_ratio"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_search_rejection_reason_is_first_failed_rule(spark, masters):
    cases = [
        ({}, None, "Drama"),
        ({"query": "\t"}, None, "Drama"),
        ({"clicked": False, "result_content_id": "?"}, None, None),
        ({"clicked": None, "result_content_id": None}, None, None),
        ({"result_content_id": "?"}, "clicked_result_not_found", None),
        ({"result_content_id": None}, "clicked_result_not_found", None),
        ({"query": "  ", "result_content_id": "?"}, "empty_query", None),
        ({"query": None}, "empty_query", "Drama"),
        ({"query": "", "customer_id": "ann "}, "unknown_customer", "Drama"),
    ]
    rows = [search(str(number), **case[0]) for number, case in enumerate(cases)]
    classified_df = classify_rows(spark, masters, SEARCH, rows)
    actual = collect_sorted(
        classified_df, "search_id", "rejection_reason", "result_category"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_standard_rules_take_precedence_over_strict_rule(spark, masters):
    rows = [
        play("1", device=None),
        play("2", session_id=None),
        play("3", session_id=None, content_id="?"),
    ]
    classified_df = classify_rows(spark, masters, WATCH, rows, strict=True)
    assert collect_sorted(classified_df, "event_id", "rejection_reason") == [
        ("1", None),
        ("2", "missing_required_field"),
        ("3", "unknown_content"),
    ]


def test_classified_rows_match_declared_schema(spark, masters):
    for feed in (*FEEDS, WATCH.with_fields("app_version")):
        actual_schema = classify_rows(spark, masters, feed, []).schema
        assert actual_schema.simpleString() == classified_schema(feed).simpleString()
