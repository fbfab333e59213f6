"""Tests for reading raw CSV and writing exports. Malformed files and values are synthetic."""

import csv
import gzip
import io
from itertools import product

import pytest
from playledger.plans.masters import InvalidMasterError, load_master
from playledger.schemas import SEARCH, TITLES, WATCH
from playledger.sources.csv_files import RawFolder
from playledger.sources.csv_logs import LINE_SCHEMA, parse_rows
from playledger.sources.exports import read_export, write_export
from tests.awkward_tables import generate_edge_case_rows
from tests.comparing import assert_tables_equal
from tests.rows import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    minutes_after_noon,
    collect_sorted,
    create_df,
)


def enumerate_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        (DAY, "watch_events.csv"): ["a,b", "", *(f"line {i}" for i in range(300))],
        (DAY, "watch-packed.csv.gz"): ["c", "packed"],
        (NEXT_DAY, "watch_events.csv"): ["b,a", "a,b"],
    }
    excluded_files = {
        (DAY, "search_events.csv"): ["x"],
        (THIRD_DAY, "watch_events.csv"): ["x"],
    }
    for (day, name), lines in (files | excluded_files).items():
        path = tmp_path / f"event_date={day}" / name
        path.parent.mkdir(exist_ok=True)
        content = "\r\n".join(lines).encode("utf-8-sig")
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)

    raw = RawFolder(spark, str(tmp_path))
    assert raw.dates() == [DAY, NEXT_DAY, THIRD_DAY]
    assert collect_sorted(raw.lines(WATCH, [DAY, NEXT_DAY])) == sorted(
        (*file_key, line_no, line)
        for file_key, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    )
    assert collect_sorted(raw.headers(WATCH, [DAY, NEXT_DAY])) == sorted(
        (*file_key, lines[0].split(",")) for file_key, lines in files.items()
    )
    assert raw.rows(WATCH, [DAY, NEXT_DAY]).count() == 300 + 1 + 1


@pytest.mark.parametrize(
    "feed",
    [WATCH, SEARCH, WATCH.with_fields("app_version")],
    ids=["watch", "search", "widened"],
)
def test_file_reader_matches_line_parser(spark, tmp_path, settings, feed):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    valid_files = ("a.csv", "b.csv", "only-header.csv")
    all_lines = generate_edge_case_rows()[f"{feed.name}_csv_lines"]
    lines = [line for line in all_lines if line["file_name"] in valid_files]
    blank_lines = enumerate([" ", " ", " \t ", ""], 10_000)
    lines += [
        lines[0] | {"line_no": line_no, "line_text": text}
        for line_no, text in blank_lines
    ]
    for line in lines:
        path = tmp_path / "event_date={event_date}/{0}-{file_name}".format(
            feed.name, **line
        )
        path.parent.mkdir(exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")

    raw = RawFolder(spark, str(tmp_path))
    dates = sorted({line["event_date"] for line in lines})
    expected_df = parse_rows(create_df(spark, LINE_SCHEMA, lines), feed)
    assert_tables_equal(raw.rows(feed, dates), expected_df.toArrow())
    assert_tables_equal(raw.rows(feed, [DAY]), expected_df.limit(0).toArrow())


@pytest.mark.parametrize(
    ("header", "line", "fault"),
    [
        (
            "content_id,category,title,duration_minutes,release_year",
            "t1,Drama,A,40,2020",
            "header",
        ),
        (
            "content_id,title,category,duration_minutes,release_year",
            "t1,A,Drama,long,2020",
            "line",
        ),
    ],
    ids=["moved column", "bad cell"],
)
def test_rejects_malformed_master_file(spark, tmp_path, header, line, fault):
    (tmp_path / "master").mkdir()
    (tmp_path / "master/content.csv").write_text(f"{header}\n{line}\n")
    with pytest.raises(InvalidMasterError, match=fault):
        load_master(RawFolder(spark, str(tmp_path)), TITLES)


def test_export_part_files_are_sorted_and_round_trip_arbitrary_text(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        None,
        *sorted(
            [*enumerate_strings('a ,"\\\n\r', 3)[1:], "#", "～", "🍿", "long" * 10_000]
        ),
    ]
    records = [(text, minutes_after_noon(1e-7)) for text in reversed(texts)]
    df = create_df(spark, "text STRING, seen TIMESTAMP_NTZ", records)
    write_export(df, str(tmp_path), ["text"])

    part_files = sorted(tmp_path.glob("*.csv"))
    records = [
        record
        for part_file in part_files
        for record in csv.DictReader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
    ]
    assert len(part_files) > 1
    assert [record["text"] or None for record in records] == texts
    round_trip_df = (
        read_export(spark, str(tmp_path), df.schema).orderBy("place").drop("place")
    )
    assert round_trip_df.collect() == [
        (text, minutes_after_noon(1e-7)) for text in texts
    ]
