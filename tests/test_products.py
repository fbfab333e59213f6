"""Test the four data products against hand-computed values."""

import pytest

from playledger.operators import products
from playledger.operators.snapshot import customer_snapshot
from playledger.operators.validation import accepted, classify
from playledger.schemas import SEARCH, WATCH
from tests.rows import (
    DAY,
    NEXT_DAY,
    minutes_after_noon,
    collect_sorted,
    create_df,
    play,
    search,
)


@pytest.fixture
def valid(spark, masters):
    return lambda feed, rows: accepted(
        classify(create_df(spark, feed.schema, rows), feed, masters)
    )


def test_content_kpis_round_half_up(valid, masters):
    rows = [
        play("1", watched_minutes=12.35),
        play("2", watched_minutes=None, event_date=NEXT_DAY),
        play("3", watched_minutes=None, event_date=NEXT_DAY),
        play("4", watched_minutes=1.0, content_id="comedy"),
        play("5", watched_minutes=0.005, content_id="comedy", customer_id="bob"),
    ]
    assert collect_sorted(
        products.content_kpis(valid(WATCH, rows), masters.titles)
    ) == [
        (DAY, "comedy", "The comedy", "Comedy", 2, 2, 1.01, 0.0005),
        (DAY, "drama", "The drama", "Drama", 1, 1, 12.35, 0.3088),
        (NEXT_DAY, "drama", "The drama", "Drama", 2, 1, None, 1.0),
    ]


def test_engagement_segments_use_rounded_minutes(valid, masters):
    minutes_by_customer = {"ann": 119.994, "bob": 119.995, "cai": 499.996}
    rows = [
        play(name, customer_id=name, content_id="comedy", watched_minutes=total)
        for name, total in minutes_by_customer.items()
    ]
    snapshot = customer_snapshot(
        masters.subscribers, valid(WATCH, rows), valid(SEARCH, [])
    )
    assert collect_sorted(snapshot, "watch_minutes", "engagement_segment") == [
        (119.99, "Light viewer"),
        (120.0, "Regular viewer"),
        (500.0, "Power viewer"),
    ]


def test_snapshot_handles_ties_null_minutes_and_no_views(valid, masters):
    plays = [
        play("1", watched_minutes=0.1),
        play("2", watched_minutes=0.2, session_id=None, event_ts=minutes_after_noon(5)),
        play("3", watched_minutes=0.3, content_id="comedy", event_ts=None),
        play("4", watched_minutes=None, customer_id="bob", content_id="comedy"),
        play("5", watched_minutes=4.0, customer_id="bob", session_id="s2"),
    ]
    searches = [
        search("1", customer_id="cai"),
        search("2", customer_id="cai", clicked=None),
    ]
    snapshot = customer_snapshot(
        masters.subscribers, valid(WATCH, plays), valid(SEARCH, searches)
    )
    assert collect_sorted(snapshot, "customer_id", *snapshot.columns[8:-1]) == [
        ("ann", 3, 1, 2, 0.6, 0.0026, minutes_after_noon(5), 0, 0, None, "Comedy"),
        ("bob", 2, 2, 2, 4.0, 0.55, minutes_after_noon(0), 0, 0, None, "Drama"),
        ("cai", 0, 0, 0, 0.0, 0.0, None, 2, 1, minutes_after_noon(0), "No activity"),
    ]


def test_search_trends_preserve_null_clicks(valid):
    rows = [
        search("1", query=" Café "),
        search("2", query="CAFÉ", clicked=False),
        search("3", query="café", clicked=None),
        search("4", query="café", clicked=None, result_content_id=None),
    ]
    assert collect_sorted(products.search_trends(valid(SEARCH, rows))) == [
        (DAY, "café", None, 1, None, None),
        (DAY, "café", "Drama", 3, 1, 0.5),
    ]


def test_late_arriving_search_counts_in_its_event_time_month(valid):
    timestamps = {
        "1": minutes_after_noon(-721),
        "2": minutes_after_noon(-720),
        "3": None,
    }
    rows = [search(search_id, search_ts=ts) for search_id, ts in timestamps.items()]
    monthly_df = products.monthly_search_trends(valid(SEARCH, rows))
    assert collect_sorted(monthly_df, "month", "searches") == [
        (None, 1),
        ("2025-01", 1),
        ("2025-02", 1),
    ]


@pytest.mark.parametrize("product", products.PRODUCTS, ids=lambda product: product.name)
def test_products_match_declared_schema(valid, masters, product):
    product_df = product.build(
        products.ProductInputs(valid(WATCH, []), valid(SEARCH, []), *masters)
    )
    assert product_df.schema.simpleString() == product.schema.simpleString()
