"""Test behavior required on a large cluster: skew handling, scan pruning and durable results."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playledger.functions.times import event_date_filter
from playledger.operators.frames import lookup
from playledger.operators.products import content_kpis
from playledger.operators.sequences import join_following_events
from playledger.operators.snapshot import customer_snapshot
from playledger.operators.validation import classify
from playledger.operators.versions import latest_versions
from playledger.plans.raw_logs import TypedLogs
from playledger.quality.queries import daily_reconciliation
from playledger.reports.content import category_share
from playledger.reports.sketches import frequent_queries
from playledger.schemas import LONG, WATCH, schema_of
from playledger.session import (
    SHARED_FOLDER_SETTING,
    interim_scope,
    materialize,
    shared_folder,
    run_concurrently,
    advance_checkpoint,
)
from playledger.sources.csv_files import RawFolder
from playledger.sources.csv_logs import parse_rows
from playledger.sources.parquet import ParquetTable
from playledger.sources.silver import SilverTable
from playledger.sources.tables import SourceTables
from playledger.streaming.job import StreamJob
from tests.plans import get_physical_plan
from tests.rows import DAY, NEXT_DAY, list_data_files, collect_sorted, create_df, play

SHUFFLE_OPERATOR = "Exchange hashpartitioning"


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(60_000, numPartitions=8)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    totals_df = (
        lookup(skewed, counts_df, "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(totals_df.collect()) == 500
    assert "SortMergeJoin(skew=true)" in get_physical_plan(totals_df)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_applies_within_micro_batch(spark, skewed, masters, tmp_path):
    plans = []

    class PlanCaptureJob(StreamJob):
        feeds = (WATCH,)

        def apply(self, batch, batch_id):
            totals_df = classify(batch, WATCH, masters).agg(
                F.max("event_id"), F.max("plan_type")
            )
            totals_df.collect()
            plans.append(get_physical_plan(totals_df))

        def result(self):
            raise NotImplementedError

    plays_df = skewed.selectExpr(
        "STRING(key) AS customer_id", "STRING(payload) AS event_id"
    )
    plays_df.write.parquet(str(tmp_path / "inbox/watch"))
    PlanCaptureJob(spark, str(tmp_path)).start(
        str(tmp_path / "inbox")
    ).awaitTermination()
    assert "SortMergeJoin(skew=true)" in plans[0]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), schema_of(key=LONG, payload=LONG), ["key"]
    )
    table.overwrite(skewed.filter("key < 3"))
    assert len(list_data_files(tmp_path / "key=0")) > 4
    assert len(list_data_files(tmp_path / "key=1")) == 1


@pytest.mark.usefixtures("as_if_large")
def test_range_join_spreads_hot_key_and_time_bucket_across_tasks(spark):
    burst_df = spark.range(300).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2025-01-01 12:01:00'", "id"
    )
    burst_df = materialize(burst_df)
    clicks_df = burst_df.toDF("key", "since", "click")
    plays_df = burst_df.toDF("key", "time", "play")
    pairs_df = join_following_events(
        clicks_df, plays_df, ["key"], "since", "time", timedelta(minutes=30), 3000
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_two_level_sketch_merge_stays_within_error_bounds(spark):
    query_expr = "STRING(IF(id % 10 = 0, id % 500, id)) AS query"
    frequent_df = frequent_queries(
        spark.range(300_000, numPartitions=140).selectExpr(query_expr)
    )
    actual = frequent_df.collect()
    assert {row.query for row in actual} == {str(i) for i in range(0, 500, 10)}
    assert all(abs(row.searches_estimate - 600) <= 300 for row in actual)
    assert f"{SHUFFLE_OPERATOR}(group" in get_physical_plan(frequent_df)


def test_snapshot_and_reconciliation_deduplicate_each_feed_once(spark, sample_tables):
    tables = SourceTables(spark, sample_tables)
    snapshot = customer_snapshot(tables.subscribers, tables.views, tables.searches)
    assert "watch_events" not in "".join(snapshot.inputFiles())
    assert get_physical_plan(snapshot).count("row_number(), 1, Partial") == 1
    reconciliation_df = daily_reconciliation(spark, sample_tables)
    reconciliation_df.collect()
    assert get_physical_plan(reconciliation_df).count("row_number(), 1, Partial") == 2
    assert get_physical_plan(reconciliation_df).count("FileScan") == 7


def test_lookup_matches_int_and_long_keys_but_not_nulls(spark):
    df = create_df(spark, "key INT, side STRING", [(1, "a"), (2, "a"), (None, "a")])
    lookup_df = create_df(
        spark, "key LONG, side STRING, found INT", [(1, "a", 1), (None, "a", 2)]
    )
    assert collect_sorted(lookup(df, lookup_df, ["key", "side"], "inner")) == [
        (1, "a", 1)
    ]


def test_duplicate_events_are_dropped_before_shuffle(spark, sample_tables):
    latest_df = latest_versions(SourceTables(spark, sample_tables).events(WATCH), WATCH)
    _, before_shuffle = get_physical_plan(latest_df).split(SHUFFLE_OPERATOR)
    assert "WindowGroupLimit" in before_shuffle


def test_master_tables_are_broadcast_only_below_threshold(
    spark, sample_tables, settings
):
    def get_kpi_plan():
        tables = SourceTables(spark, sample_tables)
        return get_physical_plan(content_kpis(tables.views, tables.titles))

    assert "SortMergeJoin" not in get_kpi_plan()
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_kpi_plan()


def test_load_pushes_down_date_filter(spark, sample_tables):
    logs = TypedLogs(SourceTables(spark, sample_tables).events)
    assert "PushedFilters: [In(event_date" in get_physical_plan(
        logs.rows(WATCH, [DAY, NEXT_DAY])
    )


def test_date_filter_is_pushed_down_through_validation_and_deduplication(
    spark, sample_tables
):
    filtered_df = SourceTables(spark, sample_tables).views.filter(
        event_date_filter([DAY, NEXT_DAY])
    )
    assert "PushedFilters: [In(event_date" in get_physical_plan(filtered_df)


def test_report_prunes_silver_partitions_and_columns(spark, masters, tmp_path):
    silver = SilverTable(spark, str(tmp_path), WATCH)
    plays = [play("1"), play("2", event_date=NEXT_DAY), play("3", customer_id="guest")]
    silver.overwrite(classify(create_df(spark, WATCH.schema, plays), WATCH, masters))
    report = category_share(silver.accepted([DAY]))
    (file,) = report.inputFiles()
    assert f"outcome=accepted/event_date={DAY}" in file
    assert (
        "ReadSchema: struct<watched_minutes:double,category:string>"
        in get_physical_plan(report)
    )


def test_csv_parsing_does_not_shuffle(spark, sample_tables, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    lines_df = SourceTables(spark, sample_tables).csv_lines(WATCH)
    assert SHUFFLE_OPERATOR not in get_physical_plan(parse_rows(lines_df, WATCH))

    (tmp_path / f"event_date={DAY}").mkdir()
    (tmp_path / f"event_date={DAY}/watch.csv").write_text(",".join(WATCH.fields.names))
    plan = get_physical_plan(RawFolder(spark, str(tmp_path)).rows(WATCH, [DAY]))
    assert [
        plan.count(operator) for operator in ("Scan csv", "Scan text", "Exchange")
    ] == [1, 0, 0]


def test_materialized_results_are_independent_of_input_and_executor_cache(
    spark, tmp_path
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    spark.range(3).write.parquet(str(tmp_path / "input"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "input")))
    spark.range(0).write.parquet(str(tmp_path / "input"), "overwrite")
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]


def test_interim_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with interim_scope():
        (scoped_df,) = run_concurrently(spark, materialize, [unscoped_df])
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (unscoped_df, scoped_df)
        ]
        assert [file.exists() for file in files] == [True, True]
    assert [file.exists() for file in files] == [True, False]


def test_advance_checkpoint_deletes_previous_checkpoint_but_not_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    state_df = spark.read.parquet(str(tmp_path / "input"))
    files = []
    for _ in range(2):
        files.append(Path(urlparse(state_df.inputFiles()[0]).path))
        state_df = advance_checkpoint(state_df, state_df.selectExpr("id + 1 AS id"))
    assert collect_sorted(state_df) == [(2,), (3,), (4,)]
    assert [file.exists() for file in files] == [True, False]


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_cluster_session({}))
