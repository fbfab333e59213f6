"""Test report queries on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from playledger.named_queries import get_named_queries
from tests.awkward_tables import write_tables
from tests.rows import (
    DAY,
    NEXT_DAY,
    minutes_after_noon,
    collect_sorted,
    play,
    search,
    subscriber,
    title,
)

MASTERS = {
    "subscribers": [
        subscriber("ann"),
        subscriber("bob", monthly_fee_usd=2.5),
        subscriber("cai", plan_type="Family", region="South", status="closed"),
    ],
    "titles": [title("drama"), title("epic", category="Epic", duration_minutes=1000)],
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *plays, **tables):
        watch_events = [
            play(str(index), **overrides) for index, overrides in enumerate(plays)
        ]
        source_dir = write_tables(
            tmp_path, MASTERS | {"watch_events": watch_events} | tables
        )
        return collect_sorted(get_named_queries()[query_name](spark, source_dir))

    return run_query


def make_epic_play(customer_id, minutes, **overrides):
    return {
        "customer_id": customer_id,
        "content_id": "epic",
        "watched_minutes": minutes,
    } | overrides


def test_engagement_cube(answer):
    rows = answer(
        "engagement_cube",
        make_epic_play("ann", 30),
        make_epic_play("ann", 90, device=None),
        make_epic_play("cai", None),
    )
    assert len(rows) == 6 * 3 + 6 * 2 + 2 * 2 + 2 * 1
    assert [row[1:] for row in rows if row[0] in (7, 14, 15)] == [
        ("Basic", None, None, None, 2, 1, 2.0),
        ("Family", None, None, None, 1, 1, 0.0),
        (None, None, None, None, 1, 1, 1.5),
        (None, None, None, "phone", 2, 2, 0.5),
        (None, None, None, None, 3, 2, 2.0),
    ]


def test_rolling_active_viewers(answer):
    views = [("ann", 0), ("ann", 0), ("bob", 0), ("bob", 6), ("cai", 28)]
    plays = [
        make_epic_play(customer_id, 1, event_date=DAY + timedelta(offset))
        for customer_id, offset in views
    ]
    rows = answer("rolling_active_viewers", *plays)
    assert [row[0] for row in rows] == [DAY + timedelta(offset) for offset in range(29)]
    assert [rows[offset][1:] for offset in (0, 6, 7, 13, 27, 28)] == [
        (2, 2, 2, 1.0),
        (1, 2, 2, 0.5),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 2, 0.0),
        (1, 1, 2, 0.5),
    ]


def test_segment_migration(answer):
    march = date(2025, 3, 1)
    plays = [
        make_epic_play("ann", 500),
        make_epic_play("ann", 119.995, event_date=march),
        make_epic_play("bob", 119.99),
    ]
    assert answer(
        "segment_migration", *plays, make_epic_play("bob", 600, event_date=march)
    ) == [
        ("2025-03", "Light viewer", "Light viewer", 1, 0.5),
        ("2025-03", "Light viewer", "Power viewer", 1, 0.5),
        ("2025-03", "Power viewer", "Regular viewer", 1, 1.0),
    ]


def test_peak_concurrent_streams(answer):
    # The plays span 23:56-23:57, 23:58-00:01 and 23:59-00:00.
    plays = [
        make_epic_play("ann", 1.2, event_ts=minutes_after_noon(716.9)),
        make_epic_play("ann", 4, event_ts=minutes_after_noon(718)),
    ]
    plays += [
        make_epic_play("bob", 2, event_ts=minutes_after_noon(719)),
        make_epic_play("bob", None),
        make_epic_play("cai", 5, event_ts=None),
    ]
    assert answer("peak_concurrent_streams", *plays) == [
        ("North", DAY, 2, minutes_after_noon(719), 5),
        ("North", NEXT_DAY, 2, minutes_after_noon(720), 3),
    ]


def test_plan_at_view_time(answer):
    deliveries = [
        subscriber(
            "ann", plan_type="Family", delivery_id=1, delivered_ts=minutes_after_noon(0)
        ),
        subscriber(
            "ann",
            plan_type="Unsound",
            region=None,
            delivery_id=2,
            delivered_ts=minutes_after_noon(5),
        ),
    ]
    ts_by_minutes = {
        1: minutes_after_noon(-1),
        2: None,
        4: minutes_after_noon(0),
        8: minutes_after_noon(10),
    }
    plays = [
        make_epic_play("ann", minutes, event_ts=ts)
        for minutes, ts in ts_by_minutes.items()
    ]
    rows = answer(
        "plan_at_view_time",
        *plays,
        make_epic_play("cai", 16),
        subscriber_deliveries=deliveries,
    )
    assert rows == [(DAY, "Basic", 2, 1, 3.0, 0), (DAY, "Family", 3, 2, 28.0, 2)]


def test_plan_value(answer):
    rows = answer("plan_value", make_epic_play("ann", 600), make_epic_play("cai", 600))
    assert rows == [("Basic", 1, 2, 1, 1, 5.0, 10.0, 2.5)]


def test_favorite_category(answer):
    plays = [
        {},
        make_epic_play("ann", 60),
        {"customer_id": "bob"},
        make_epic_play("bob", 20),
        make_epic_play("cai", 5),
    ]
    assert answer("favorite_category", *plays) == [
        ("ann", "Epic", 0.75, "Drama", 0.25),
        ("bob", "Drama", 0.5, "Epic", 0.5),
        ("cai", "Epic", 1.0, None, None),
    ]


def test_orphan_id_repairs(answer):
    plays = [
        make_epic_play(" ANN", 1),
        make_epic_play(" ANN", 1),
        make_epic_play("anne", 1),
        {"content_id": "Drama "},
    ]
    assert answer("orphan_id_repairs", *plays) == [
        ("watch", "content_id", "Drama ", "drama", 1, 1),
        ("watch", "customer_id", " ANN", "ann", 1, 2),
    ]


def test_catalog_duration_check(answer):
    durations = [(DAY, 10), (DAY, 50), (DAY, 90), (NEXT_DAY, 80), (NEXT_DAY, 0)]
    plays = [
        {"event_date": day, "watched_minutes": minutes} for day, minutes in durations
    ]
    rows = answer(
        "catalog_duration_check",
        *plays,
        make_epic_play("ann", 2000),
        make_epic_play("bob", 2000),
    )
    assert rows == [("drama", "The drama", 40, 4, 2, 2, 50.0)]


def test_top_titles_breaks_ties_at_limit(answer):
    content_ids = [f"t{index:02d}" for index in range(25)]
    plays = [{"content_id": content_id} for content_id in reversed(content_ids[:-1])]
    plays += [{"content_id": "t24", "watched_minutes": 1}] * 2
    rows = answer("top_titles", *plays, titles=list(map(title, content_ids)))
    rankings = {"minutes": content_ids[:20], "views": ["t24", *content_ids[:19]]}
    expected = [
        (metric, rank, content_id)
        for metric in rankings
        for rank, content_id in enumerate(rankings[metric], 1)
    ]
    assert [row[:3] for row in rows] == expected


def test_top_queries_breaks_ties_at_limit(answer):
    queries = [f"q{index:02d}" for index in range(30)]
    searches = [search(query, query=query) for query in reversed(queries)]
    searches.append(search("again", query=" Q29", customer_id="bob", clicked=None))
    assert answer("top_queries", search_events=searches) == [
        (1, "q29", 2, 2, 1, 0.5),
        *[(rank, query, 1, 1, 1, 1.0) for rank, query in enumerate(queries[:24], 2)],
    ]
