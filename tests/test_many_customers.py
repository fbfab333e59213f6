"""Tests for shuffle volume, write volume and output correctness with many customers."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from playledger.functions.times import date_range
from playledger.operators.in_place import DayPartitionedEvents
from playledger.operators.products import CONTENT_KPIS, content_kpis
from playledger.operators.snapshot import aggregate_activity, build_activity_records
from playledger.operators.validation import Masters, accepted, classify
from playledger.operators.versions import latest_versions
from playledger.plans.loading import Loader
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.store import Store
from playledger.schemas import FEEDS, SUBSCRIBERS, TITLES, WATCH
from playledger.session import materialize
from playledger.sources.parquet import empty_dataframe
from playledger.streaming.silver import DailyProductSink
from tests.rows import (
    DAY,
    minutes_after_noon,
    collect_sorted,
    create_df,
    play,
    subscriber,
    title,
)
from tests.test_volumes import (
    BROADCAST_THRESHOLD_KEY,
    TABLES_ONLY,
    assert_same_rows,
    shuffled,
)

CUSTOMERS, CATEGORIES = 5000, 8
NUM_PLAYS = CUSTOMERS * CATEGORIES
*HISTORY, QUIET_DAY = date_range(DAY, 5)


@pytest.fixture(scope="module")
def audience(spark):
    """Return synthetic master data: subscribers and one title per category."""
    subscribers = [subscriber(str(i)) for i in range(CUSTOMERS)]
    titles = [title(str(i), category=f"Genre {i}") for i in range(CATEGORIES)]
    return Masters(
        materialize(create_df(spark, SUBSCRIBERS.schema, subscribers)),
        materialize(create_df(spark, TITLES.schema, titles).coalesce(1)),
    )


@pytest.fixture(scope="module")
def viewing(spark):
    """Return synthetic plays: two titles per customer per day, but only one play on QUIET_DAY."""
    columns = {name: lit(value) for name, value in play("any").items()} | {
        "event_id": expr("string(id)"),
        "session_id": expr("string(id)"),
        "customer_id": expr(f"string(id div 2 % {CUSTOMERS})"),
        "content_id": expr(
            f"string((id div {2 * CUSTOMERS} * 2 + id % 2) % {CATEGORIES})"
        ),
        "event_date": expr(f"DATE '{DAY}' + int(id div {2 * CUSTOMERS})"),
    }
    ids_df = spark.range(NUM_PLAYS + 1, numPartitions=2)
    return materialize(ids_df.withColumns(columns).to(WATCH.schema))


@pytest.fixture
def loader(spark, audience, viewing, settings, tmp_path):
    settings({BROADCAST_THRESHOLD_KEY: "8k"})
    logs = TypedLogs(
        lambda feed: viewing if feed == WATCH else empty_dataframe(spark, feed.schema)
    )
    return Loader(Store(spark, str(tmp_path / "store")), logs, audience, TABLES_ONLY)


def test_subscriber_is_looked_up_once_when_day_spans_multiple_tasks(
    spark, audience, viewing, settings
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    day_df = materialize(viewing.withColumn("event_date", lit(DAY)))
    with shuffled(spark) as metrics:
        joined_df = DayPartitionedEvents(day_df, WATCH).lookup(
            day_df, audience.subscribers, "customer_id"
        )
        assert collect_sorted(joined_df.agg(count("*"), count("plan_type"))) == [
            (NUM_PLAYS + 1, NUM_PLAYS + 1)
        ]
    assert metrics.rows < NUM_PLAYS + 5 * CUSTOMERS


def test_aggregating_unskewed_activity_shuffles_fewer_bytes_than_repartition(
    spark, loader, monkeypatch
):
    monkeypatch.setattr(
        "playledger.operators.snapshot.is_frequent", lambda df, key: lit(False)
    )
    loader.load(HISTORY)
    activity_df = build_activity_records(
        *[loader.store.silver(feed).accepted() for feed in FEEDS]
    ).drop("event_date")
    hash_sorted_df = materialize(
        activity_df.coalesce(1).sortWithinPartitions(F.hash("session_id"))
    )
    with shuffled(spark) as baseline_metrics:
        materialize(
            hash_sorted_df.repartition(
                spark.sparkContext.defaultParallelism, "customer_id"
            )
        )
    with shuffled(spark) as metrics:
        aggregated_df = materialize(aggregate_activity(hash_sorted_df))
    assert metrics.bytes < 0.9 * baseline_metrics.bytes
    assert collect_sorted(
        aggregated_df.agg(F.sum("view_events"), F.sum("sessions"))
    ) == [(NUM_PLAYS, NUM_PLAYS)]


def test_batch_is_written_once_and_updates_retract_superseded_views(
    spark, audience, viewing, settings, tmp_path
):
    settings({BROADCAST_THRESHOLD_KEY: "8k"})
    sink = DailyProductSink(spark, str(tmp_path), audience, CONTENT_KPIS)
    with shuffled(spark) as metrics:
        sink.apply(viewing, 0)
    assert metrics.written_rows < 1.1 * NUM_PLAYS

    updates = [
        play("0", customer_id="1", content_id="7", ingest_ts=minutes_after_noon(9)),
        play(
            str(NUM_PLAYS),
            customer_id="nobody",
            event_date=QUIET_DAY,
            ingest_ts=minutes_after_noon(9),
        ),
    ]
    updates_df = create_df(spark, WATCH.schema, updates)
    sink.apply(updates_df, 1)
    sink.apply(updates_df, 1)
    views_df = accepted(
        classify(latest_versions(viewing.union(updates_df), WATCH), WATCH, audience)
    )
    assert_same_rows(sink.result(), content_kpis(views_df, audience.titles))
    assert sink.result().filter(col("event_date") == QUIET_DAY).isEmpty()
