"""End-to-end CLI tests, from synthetic CSV files to reports."""

import csv
import json
from datetime import datetime

import pytest

from playledger.cli import main
from playledger.named_queries import get_named_queries
from playledger.plans.loading import land_csv
from playledger.plans.store import Store
from playledger.schemas import SEARCH, SUBSCRIBERS, TITLES, WATCH
from playledger.sources.csv_files import RawFolder
from playledger.streaming.silver import get_silver_table
from tests.rows import (
    DAY,
    NEXT_DAY,
    list_data_files,
    collect_sorted,
    create_df,
    read_latest_report,
    play,
    search,
    subscriber,
    title,
)

CUSTOMERS = [subscriber(f"c{i}") for i in range(30)]


def to_csv_value(value):
    return value.isoformat() + "Z" if isinstance(value, datetime) else value


def write_csv(path, columns, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_rows = [[to_csv_value(row.get(name)) for name in columns] for row in rows]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([columns, *csv_rows])


@pytest.fixture
def raw(tmp_path):
    """Write 30 customers and one day of 60 plays and 20 searches.

    Each feed includes two invalid rows, plus one extra row that is a duplicate.
    """
    raw_dir = tmp_path / "raw"
    write_csv(raw_dir / "master/users.csv", SUBSCRIBERS.schema.names, CUSTOMERS)
    write_csv(raw_dir / "master/content.csv", TITLES.schema.names, [title("drama")])
    for feed, make_row, count in ((WATCH, play, 60), (SEARCH, search, 20)):
        rows = [make_row(str(i), customer_id=f"c{i % 25}") for i in range(count - 2)]
        invalid_row = make_row("void", customer_id="c0", query="", watched_minutes=-5)
        rows += [make_row("unknown"), invalid_row, rows[0]]
        write_csv(
            raw_dir / f"event_date={DAY}/{feed.name}_events.csv",
            feed.fields.names,
            rows,
        )
    return raw_dir


@pytest.fixture
def run(spark, raw, tmp_path, capsys):
    """Return a function that runs a CLI command on the test store and parses its JSON output."""

    def run_command(*args):
        capsys.readouterr()
        assert main([*args, "--root", str(tmp_path)]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def load_day(root, *options):
    return main(["load", "--root", str(root), "--start-date", str(DAY), *options])


def test_load_fails_before_writing_on_missing_feed_or_schema_mismatch(
    spark, raw, tmp_path
):
    write_csv(
        raw / f"event_date={DAY}/search-moved.csv",
        SEARCH.fields.names[::-1],
        [search("1")],
    )
    assert load_day(tmp_path, "--days", "2") == 1
    report = read_latest_report(tmp_path)
    assert report["status"] == "FAIL"
    assert [
        (fault["event_date"], fault["feed"], fault["cause"])
        for fault in report["faults"]
    ] == [
        (str(DAY), "search", "schema_mismatch"),
        (str(NEXT_DAY), "watch", "missing_feed"),
        (str(NEXT_DAY), "search", "missing_feed"),
    ]
    assert list_data_files(tmp_path) == set()
    assert Store(spark, str(tmp_path)).runs.unfinished() is None


@pytest.mark.parametrize("fault", [title("drama"), title("other", category=" ")])
def test_load_fails_on_invalid_master_data(spark, raw, tmp_path, fault):
    write_csv(raw / "master/content.csv", TITLES.schema.names, [title("drama"), fault])
    assert load_day(tmp_path) == 1
    assert list_data_files(tmp_path) == set()


def test_full_reload_rejects_root_with_unmanaged_tables(spark, raw, tmp_path):
    unmanaged_file = tmp_path / "exports/content_kpis/theirs.csv"
    write_csv(unmanaged_file, ["a"], [])
    assert load_day(tmp_path, "--mode", "full-reload") == 1
    assert unmanaged_file.exists()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["exports", "raw"]


def test_land_csv_reports_rejected_files_and_preserves_existing_partitions(
    spark, raw, tmp_path
):
    store = Store(spark, str(tmp_path))
    evolved_feed = WATCH.with_fields("app_version")
    land_csv(store, WATCH, RawFolder(spark, str(raw)).lines(WATCH, [DAY]))
    old_files = list_data_files(tmp_path / "bronze")
    rows = [play("new", app_version="2.1")]
    columns = [*WATCH.fields.names, "app_version"]
    write_csv(raw / f"event_date={NEXT_DAY}/watch-wider.csv", columns, rows)
    write_csv(raw / f"event_date={NEXT_DAY}/watch-narrower.csv", columns[1:], rows)

    rejected_df = land_csv(
        store, evolved_feed, RawFolder(spark, str(raw)).lines(evolved_feed, [NEXT_DAY])
    )
    assert collect_sorted(rejected_df, "file_name", "missing_fields") == [
        ("watch-narrower.csv", "event_id")
    ]
    version_counts_df = (
        store.bronze(evolved_feed).read().groupBy("event_date", "app_version").count()
    )
    assert collect_sorted(version_counts_df) == [(DAY, None, 61), (NEXT_DAY, "2.1", 1)]
    assert old_files < list_data_files(tmp_path / "bronze")


def test_check_files_validates_without_loading(spark, raw, run, tmp_path):
    rows = [play("sound"), play("bad cell", watched_minutes="long")]
    write_csv(raw / f"event_date={DAY}/watch-cells.csv", WATCH.fields.names, rows)
    write_csv(raw / f"event_date={DAY}/watch-moved.csv", WATCH.fields.names[::-1], rows)
    run(
        "check-files",
        "--start-date",
        str(DAY),
        "--days",
        "2",
        "--out",
        str(tmp_path / "out"),
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(
        report_df, "file_name", "verdict", "malformed_lines", "first_malformed_line"
    ) == [
        ("search_events.csv", "exact", 0, None),
        ("watch-cells.csv", "exact", 1, 3),
        ("watch-moved.csv", "reordered", 0, None),
        ("watch_events.csv", "exact", 0, None),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["out", "raw"]


def test_declared_new_field_propagates_to_silver(spark, raw, run, tmp_path):
    rows = [play("new", customer_id="c0", app_version="2.1")]
    columns = [*WATCH.fields.names, "undeclared", "app_version"]
    write_csv(raw / f"event_date={DAY}/watch-wider.csv", columns, rows)
    run("load", "--start-date", str(DAY), "--watch-field", "app_version")
    silver_df = spark.read.parquet(str(tmp_path / "silver/watch/outcome=accepted"))
    assert collect_sorted(silver_df.groupBy("app_version").count()) == [
        (None, 58),
        ("2.1", 1),
    ]


def test_load_ignores_file_name_case_and_reports_unread_files(raw, run, tmp_path):
    write_csv(
        raw / f"event_date={DAY}/Watch_b.CSV", WATCH.fields.names, [play("shouted")]
    )
    assert run("load", "--start-date", str(DAY))["ledger"][0]["raw"] == 62
    write_csv(
        raw / f"event_date={DAY}/watch_c.txt", WATCH.fields.names, [play("overlooked")]
    )
    assert load_day(tmp_path) == 1
    (fault,) = read_latest_report(tmp_path)["faults"]
    assert (fault["cause"], fault["detail"]) == (
        "unread_file",
        "1, such as watch_c.txt",
    )


def test_streaming_job_ingests_inbox_files(spark, run, tmp_path):
    searches_df = create_df(
        spark, SEARCH.schema, [search("1", customer_id="c0"), search("2")]
    )
    searches_df.write.parquet(str(tmp_path / "inbox/search"))
    run("stream", "search_silver", "--inbox", str(tmp_path / "inbox"))
    silver_df = get_silver_table(
        spark, str(tmp_path / "streams/search_silver"), SEARCH
    ).read()
    assert collect_sorted(silver_df, "search_id", "rejection_reason") == [
        ("1", None),
        ("2", "unknown_customer"),
    ]


def test_every_query_is_listed_with_a_summary(capsys):
    assert main(["queries"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == get_named_queries().keys()
