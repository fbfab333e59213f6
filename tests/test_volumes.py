"""Large tables produce the same results as small ones without shuffling most of their rows."""

from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from playledger.operators.in_place import (
    DayPartitionedEvents,
    KeyBloomFilter,
    count_distinct_rows,
)
from playledger.operators.products import (
    content_kpis,
    aggregate_daily_viewers,
    kpis_from_viewers,
)
from playledger.operators.reconciliation import count_row_differences
from playledger.operators.snapshot import (
    ACTIVITY_SCHEMA,
    customer_snapshot,
    compute_aggregate_deltas,
    build_snapshot_from_aggregates,
    aggregate_activity,
    build_activity_records,
)
from playledger.operators.validation import classify
from playledger.operators.versions import latest_versions
from playledger.plans.corrections import restate_catalog
from playledger.plans.loading import Loader
from playledger.plans.publishing import RunOptions
from playledger.plans.raw_logs import TypedLogs
from playledger.plans.store import Store
from playledger.schemas import WATCH
from playledger.session import materialize
from playledger.sources.keyed import KeyedTable
from playledger.sources.parquet import empty_dataframe
from playledger.sources.tables import SourceTables
from playledger.streaming.silver import upsert_latest_versions, get_silver_table
from tests.plans import get_physical_plan
from tests.rows import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    list_data_files,
    collect_sorted,
    create_df,
    play,
)

NUM_PLAYS = 30_000
DAYS = [DAY, NEXT_DAY, THIRD_DAY]
TABLES_ONLY = RunOptions(require_rows=False, export=False)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffled(spark):
    """Measure shuffle writes (`rows`, `bytes`) and output (`written_rows`) of the block's jobs."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = SimpleNamespace(rows=0, bytes=0, written_rows=0)
    yield metrics
    context.listenerBus().waitUntilEmpty()
    quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages_desc = (
        context.statusStore().stageList(None, False, False, quantiles, None).iterator()
    )
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() >= first_stage_id
    ):
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
        metrics.written_rows += stage.outputRecords()


def assert_same_rows(actual_df, expected_df):
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.fixture
def plays(spark, settings):
    """Three days of synthetic plays above the broadcast threshold; 1% have a later version."""
    settings({BROADCAST_THRESHOLD_KEY: "8k"})
    ids_df = spark.range(NUM_PLAYS + NUM_PLAYS // 100, numPartitions=2)
    columns = {name: lit(value) for name, value in play("any").items()} | {
        "event_id": F.expr(f"md5(string(id % {NUM_PLAYS}))"),
        "event_ts": F.expr(
            "timestampadd(SECOND, pmod(hash(id), 9999), TIMESTAMP_NTZ '2025-02')"
        ),
        "ingest_ts": F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-02')"),
        "event_date": F.expr(f"DATE '{DAY}' + int(id % 3)"),
    }
    return materialize(
        ids_df.select(*[expr.alias(name) for name, expr in columns.items()])
    )


@pytest.fixture
def loader(spark, plays, masters, tmp_path):
    logs = TypedLogs(
        lambda feed: plays if feed == WATCH else empty_dataframe(spark, feed.schema)
    )
    return Loader(Store(spark, str(tmp_path / "store")), logs, masters, TABLES_ONLY)


def test_load_shuffles_mostly_keys(spark, loader, plays, masters, tmp_path):
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with shuffled(spark) as metrics:
        loader.load(DAYS)
    assert 2 * NUM_PLAYS <= metrics.rows < 2.2 * NUM_PLAYS
    expected_df = classify(latest_versions(plays, WATCH), WATCH, masters)
    assert_same_rows(loader.store.silver(WATCH).read(), expected_df)
    footers = [pq.read_metadata(path) for path in list_data_files(tmp_path)]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_saturated_bloom_filter_and_large_masters_do_not_change_results(
    spark, awkward_tables, settings, words
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    tables = SourceTables(spark, awkward_tables)
    masters = tables.masters._replace(
        subscribers=tables.subscribers.union(tables.subscribers)
    )
    events = tables.events(WATCH)
    latest = latest_versions(
        KeyBloomFilter(WATCH.key, events, words=words).marked(events), WATCH
    )
    assert_same_rows(
        classify(
            latest, WATCH, masters, join=DayPartitionedEvents(events, WATCH).lookup
        ),
        classify(latest_versions(events, WATCH), WATCH, masters),
    )


def test_bloom_filter_has_few_false_positives_at_seven_duplicates_per_word(spark):
    num_words = 1024
    keys_df = spark.range(100_000)
    duplicates_df = spark.range(7 * num_words)
    _, flagged_df = KeyBloomFilter(
        ["id"], keys_df, duplicates_df, words=num_words
    ).split(keys_df)
    assert duplicates_df.subtract(flagged_df).isEmpty()
    assert flagged_df.subtract(duplicates_df).count() < 0.04 * keys_df.count()


def test_large_master_join_uses_one_balanced_shuffle_clustered_by_day(
    spark, plays, masters, settings
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    joined_df = DayPartitionedEvents(plays, WATCH).lookup(
        plays, masters.subscribers, "customer_id"
    )
    counts_df = joined_df.groupBy(spark_partition_id(), "event_date").agg(
        count("plan_type")
    )
    with shuffled(spark) as metrics:
        sizes = [size for *_, size in counts_df.collect()]
    assert sum(sizes) == plays.count() and max(sizes) < NUM_PLAYS / 6
    assert len(sizes) < spark.sparkContext.defaultParallelism + len(DAYS)
    assert metrics.rows < 1.1 * NUM_PLAYS and "Broadcast" not in get_physical_plan(
        counts_df
    )
    assert collect_sorted(joined_df.select("plan_type").distinct()) == [("Basic",)]


def test_table_comparison_does_not_shuffle_column_values(spark):
    wide_df = spark.range(5000).select(
        *[F.expr(f"sha2(string(id + {n}e9), 512)") for n in range(4)]
    )
    wide_df = wide_df.toDF(*"abcd")
    with shuffled(spark) as metrics:
        assert collect_sorted(
            count_row_differences(wide_df, wide_df.union(wide_df))
        ) == [(5000, 10_000, 0, 5000)]
    assert metrics.bytes < 40 * 15_000

    schema = "a STRING, b STRING, x DOUBLE"
    nan = float("nan")
    before = [("a", None, 1.0), ("ab", "", 1.0), ("", "", 0.0), (None, None, nan)]
    after = [(None, "a", 1.0), ("a", "b", 1.0), ("", "", -0.0), (None, None, -nan)]
    differences = count_row_differences(
        create_df(spark, schema, before), create_df(spark, schema, after)
    )
    assert collect_sorted(differences) == [(4, 4, 2, 2)]


def test_content_kpis_shuffle_viewer_keys_without_measures(spark, masters):
    views = spark.range(NUM_PLAYS, numPartitions=2).selectExpr(
        f"DATE '{DAY}' AS event_date",
        "'drama' AS content_id",
        "string(nullif(id, 7)) AS customer_id",
        "pmod(hash(id), 4000) / 100 AS watched_minutes",
        "watched_minutes / 41 AS completion_ratio",
    )
    with shuffled(spark) as per_viewer_metrics:
        expected = collect_sorted(
            kpis_from_viewers(aggregate_daily_viewers(views), masters.titles)
        )
    with shuffled(spark) as metrics:
        assert collect_sorted(content_kpis(views, masters.titles)) == expected
    assert metrics.bytes < 0.6 * per_viewer_metrics.bytes


def test_restatement_keeps_events_in_their_day_partitions(spark, loader, masters):
    loader.load(DAYS)
    updated_masters = masters._replace(
        titles=masters.titles.withColumn("title", lit("Renamed"))
    )
    with shuffled(spark) as metrics:
        restate_catalog(loader.store, updated_masters, TABLES_ONLY)
    assert metrics.rows < 2.2 * NUM_PLAYS
    title_counts = loader.store.silver(WATCH).accepted().groupBy("title").count()
    assert collect_sorted(title_counts) == [("Renamed", NUM_PLAYS)]


def test_large_new_day_shuffles_only_overlapping_historical_ids(spark, settings):
    def make_sessions(start, end):
        views = spark.range(start, end).selectExpr(
            "string(id) AS customer_id",
            "'drama' AS content_id",
            "string(id) AS session_id",
        )
        return materialize(views.to(ACTIVITY_SCHEMA))

    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    history_df = make_sessions(0, NUM_PLAYS)
    new_df = make_sessions(NUM_PLAYS - 100, NUM_PLAYS + 200)
    with shuffled(spark) as metrics:
        deltas = compute_aggregate_deltas(history_df, new_df)
        totals = deltas.agg(*map(F.sum, ["view_events", "sessions", "unique_titles"]))
        assert collect_sorted(totals) == [(300, 200, 200)]
    assert metrics.rows < NUM_PLAYS / 5


def test_large_batch_upserts_shuffle_keys_and_match_full_recompute(
    spark, plays, masters, tmp_path
):
    table = get_silver_table(spark, str(tmp_path), WATCH)
    batches = [
        materialize(plays.filter(f"pmod(hash(ingest_ts), 2) = {bucket}"))
        for bucket in (0, 1)
    ]
    with shuffled(spark) as metrics:
        for batch_id, batch_df in enumerate(batches):
            upsert_latest_versions(table, WATCH, batch_df, masters, str(batch_id))
    assert metrics.rows < 1.7 * NUM_PLAYS
    upsert_latest_versions(table, WATCH, batches[1], masters, "1")
    assert_same_rows(
        table.read(), classify(latest_versions(plays, WATCH), WATCH, masters)
    )


def test_reading_large_keyed_table_does_not_shuffle_base_rows(spark, plays, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), WATCH.schema, WATCH.key, by_day="event_date"
    )
    table.overwrite(plays)
    for minutes in (1.0, 2.0):
        table.upsert(
            create_df(spark, WATCH.schema, [play("new", watched_minutes=minutes)])
        )
    with shuffled(spark) as metrics:
        counts = collect_sorted(table.read().groupBy("watched_minutes").count())
    assert counts == [(2.0, 1), (20.0, plays.count())] and metrics.rows < 100


def test_compaction_shuffles_rows_once(spark, plays, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    bronze = Store(spark, str(tmp_path)).bronze(WATCH)
    bronze.overwrite(plays)
    with shuffled(spark) as metrics:
        bronze.compact(dict(zip(DAYS, (1, 2, 9))))
    assert metrics.rows < 1.1 * NUM_PLAYS
    partition_dirs = [tmp_path / f"bronze/watch/event_date={day}" for day in DAYS]
    assert [
        len(list_data_files(partition_dir)) for partition_dir in partition_dirs
    ] == [1, 2, 9]
    assert_same_rows(bronze.read(), plays)


def test_count_distinct_rows_matches_group_by_all_columns(
    spark, awkward_tables, settings
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    events = SourceTables(spark, awkward_tables).events(WATCH)
    expected_df = events.groupBy(*events.columns).count()
    actual_df = count_distinct_rows(events, WATCH.key)
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


@pytest.mark.parametrize("busy_share", [0.001, 0.5])
def test_skew_handling_does_not_change_customer_aggregates(
    spark, awkward_tables, settings, monkeypatch, busy_share
):
    monkeypatch.setattr("playledger.operators.in_place._FREQUENT_SHARE", busy_share)
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    tables = SourceTables(spark, awkward_tables)
    aggregates = aggregate_activity(
        materialize(build_activity_records(tables.views, tables.searches))
    )
    assert_same_rows(
        build_snapshot_from_aggregates(tables.subscribers, aggregates),
        customer_snapshot(tables.subscribers, tables.views, tables.searches),
    )
