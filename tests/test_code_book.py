"""Tests that enriching events from a large master table without shuffling them matches a join."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright, xxhash64

from playledger.operators import in_place
from playledger.operators.in_place import CodeBook, DayPartitionedEvents
from playledger.operators.validation import Masters, classify
from playledger.operators.versions import latest_versions
from playledger.plans.loading import Loader
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.store import Store
from playledger.schemas import SUBSCRIBERS, WATCH
from playledger.session import materialize
from tests.rows import DAY, create_df, play, subscriber
from tests.test_volumes import (
    BROADCAST_THRESHOLD_KEY,
    DAYS,
    TABLES_ONLY,
    assert_same_rows,
    shuffled,
)

CUSTOMERS, PLAYS = 2000, 40_000


@pytest.fixture(scope="module")
def subscribers(spark):
    """Return synthetic subscribers in seven regions, omitting the last ten customers."""
    rows = [subscriber(str(n), region=f"Region {n % 7}") for n in range(CUSTOMERS - 10)]
    return materialize(create_df(spark, SUBSCRIBERS.schema, rows))


@pytest.fixture(scope="module")
def plays(spark):
    """Return three days of synthetic plays, some with a null customer_id."""
    columns = {name: lit(value) for name, value in play("any").items()} | {
        "event_id": expr("string(id)"),
        "customer_id": expr(f"string(nullif(id % {CUSTOMERS}, 0))"),
        "event_date": expr(f"DATE '{DAY}' + int(3 * id div {PLAYS})"),
    }
    return materialize(
        spark.range(PLAYS, numPartitions=2).withColumns(columns).to(WATCH.schema)
    )


def test_load_shuffles_only_keys_before_gold(
    spark, plays, subscribers, masters, settings, tmp_path
):
    def interrupt_before_gold(table):
        if table.startswith("gold/"):
            raise InterruptedError(table)

    settings({BROADCAST_THRESHOLD_KEY: "8k"})
    large_masters = Masters(subscribers, materialize(masters.titles.coalesce(1)))
    store = Store(spark, str(tmp_path), [WATCH])
    loader = Loader(store, TypedLogs(lambda feed: plays), large_masters, TABLES_ONLY)
    with shuffled(spark) as metrics, pytest.raises(InterruptedError):
        replace(
            loader, store=Store(spark, store.root, [WATCH], interrupt_before_gold)
        ).load(DAYS)
    # Each event key is shuffled once for deduplication and once for the quality gate.
    assert metrics.rows < 2.5 * PLAYS
    loader.load(DAYS)
    expected_df = classify(latest_versions(plays, WATCH), WATCH, large_masters)
    assert_same_rows(store.silver(WATCH).read(), expected_df)


@pytest.mark.parametrize("room", [{}, {"pages": 2}, {"codes": 3}])
def test_enrich_matches_left_join_with_code_book_overflow_and_duplicate_keys(
    plays, subscribers, settings, monkeypatch, room
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    monkeypatch.setattr(in_place, "CodeBook", partial(CodeBook, **room))
    lookup_df = subscribers.selectExpr(
        "customer_id", "plan_type", "nullif(region, 'Region 0') region"
    )
    conflicting_df = lookup_df.filter("customer_id = '2'").withColumn(
        "region", lit("Elsewhere")
    )
    lookup_df = lookup_df.union(lookup_df.filter("customer_id = '1'")).union(
        conflicting_df
    )
    assert_same_rows(
        DayPartitionedEvents(plays, WATCH).enrich(plays, lookup_df, "customer_id"),
        plays.join(lookup_df, "customer_id", "left").select(
            *plays.columns, "plan_type", "region"
        ),
    )


def test_code_book_respects_page_limit(plays, subscribers):
    code_book = CodeBook(
        plays, subscribers.select("customer_id", "region"), "customer_id", pages=2
    )
    assert not code_book.complete
    assert code_book.joined(plays).select("customer_id").distinct().count() == 2 * 128


def test_hash_collision_does_not_match_unknown_key(spark):
    by_hash = spark.range(300_000).groupBy(shiftright(xxhash64("id"), 32))
    buckets_df = by_hash.agg(F.min("id").alias("known"), F.max("id").alias("stranger"))
    _, known_key, unknown_key = buckets_df.filter("known < stranger").first()
    events_df = create_df(spark, "id LONG", [(known_key,), (unknown_key,)])
    code_book = CodeBook(
        events_df,
        create_df(spark, "id LONG, plan STRING", [(known_key, "Basic")]),
        "id",
        pages=1,
    )
    assert not code_book.complete and code_book.joined(events_df).isEmpty()
    assert_same_rows(code_book.left_out(events_df), events_df)
