"""Test table storage: partition overwrites, staged rewrites and keyed upserts."""

import shutil

import pytest

from playledger.schemas import INT, TEXT, schema_of
from playledger.sources import parquet
from playledger.sources.files import Folder
from playledger.sources.keyed import KeyedTable, build_changeset
from playledger.sources.parquet import ChecksumMismatchError, ParquetTable
from tests.faults import run_with_crashes_after_writes
from tests.rows import list_data_files, collect_sorted, create_df, count_parquet_rows

SCHEMA = schema_of(part=TEXT, amount=INT)


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    assert collect_sorted(parquet_table.read()) == []
    parquet_table.overwrite(create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    return parquet_table


def increment_amounts(table):
    return table.read_for_update({"part": ["a", "b"]}).selectExpr(
        "part", "amount + 10 AS amount"
    )


def test_replace_overwrites_or_clears_only_specified_partitions(spark, table, tmp_path):
    untouched_files = list_data_files(tmp_path / "table" / "part=c")
    table.replace(
        create_df(spark, SCHEMA, [("a", 9)]), {"part": ["a", "b", "never written"]}
    )
    assert collect_sorted(table.read()) == [("a", 9), ("c", 3)]
    table.replace(create_df(spark, SCHEMA, []), {"part": ["a"]})
    assert collect_sorted(table.read()) == [("c", 3)]
    assert list_data_files(tmp_path / "table" / "part=c") == untouched_files


@pytest.mark.parametrize(
    "wanted", [["a/1"], ["a/2", "b/1"], ["a/1", "a/2", "a/3", "c/1"], []]
)
def test_folder_lists_subfolders_in_bulk(spark, tmp_path, wanted):
    root = tmp_path / "my data, é"
    files_by_subfolder = {"a/1": ["x, y", "x2"], "a/2": [], "b/1": ["x"]}
    for subfolder, names in files_by_subfolder.items():
        (root / subfolder).mkdir(parents=True)
        for name in [*names, "other"]:
            (root / subfolder / name).touch()
    folder = Folder(spark, str(root))
    assert folder.subfolders(wanted) == [
        name for name in wanted if name in files_by_subfolder
    ]
    assert folder.names_in(wanted, "x*") == {
        name: files_by_subfolder.get(name, []) for name in wanted
    }


def test_rewrite_is_idempotent_per_step(table):
    for step in ("first", "first", "second"):
        table.rewrite(increment_amounts(table), {"part": ["a", "b"]}, step)
    assert collect_sorted(table.read()) == [("a", 21), ("b", 22), ("c", 3)]


def test_rewrite_recovers_from_crash_during_partition_swap(
    table, tmp_path, monkeypatch
):
    def delete_partition_and_crash(*_):
        shutil.rmtree(tmp_path / "table" / "part=a")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_replace", delete_partition_and_crash)
        table.rewrite(increment_amounts(table), {"part": ["a", "b"]}, "only")
    table.rewrite(increment_amounts(table), {"part": ["a", "b"]}, "only")
    assert collect_sorted(table.read()) == [("a", 11), ("b", 12), ("c", 3)]


def test_crash_during_staging_cleanup_does_not_reapply_rows(
    table, tmp_path, monkeypatch
):
    def clear_staging_and_crash(*_):
        for path in list_data_files(tmp_path / "table.staging"):
            path.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(parquet, "write_empty", clear_staging_and_crash)
        table.rewrite(increment_amounts(table), {"part": ["a", "b"]}, "first")
    table.rewrite(increment_amounts(table), {"part": ["a", "b"]}, "second")
    assert collect_sorted(table.read()) == [("a", 21), ("b", 22), ("c", 3)]
    assert list_data_files(tmp_path / "table.staging") == set()


def test_compaction_keeps_original_files_on_checksum_mismatch(
    table, tmp_path, monkeypatch
):
    files_before = list_data_files(tmp_path)
    monkeypatch.setattr(table, "_in_files", lambda df, files: df.replace(1, 9))
    with pytest.raises(ChecksumMismatchError):
        table.compact({"a": 1})
    assert list_data_files(tmp_path) == files_before


def test_append_ignores_leftover_task_output_from_killed_write(spark, table, tmp_path):
    df = create_df(spark, SCHEMA, [("d", 4)])
    leftover_path = tmp_path / "table/_temporary/0/task_1_0001_m_000000/part=d"
    df.drop("part").write.parquet(str(leftover_path))
    table.append(df)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    rows = {str(i): i for i in range(1000)}
    table.overwrite(create_df(spark, SCHEMA, list(rows.items())))
    files_before = list_data_files(tmp_path)
    updates_df = create_df(spark, SCHEMA, [("7", None), ("new", 1)])
    run_with_crashes_after_writes(lambda: table.upsert(updates_df, "step"))
    table.upsert(create_df(spark, SCHEMA, [("8", 0)]), "step")
    assert collect_sorted(table.read()) == sorted(
        (rows | {"7": None, "new": 1}).items()
    )
    assert files_before < list_data_files(tmp_path)
    assert count_parquet_rows(list_data_files(tmp_path) - files_before) == 2 * 4


def test_compaction_drops_obsolete_rows_and_preserves_last_changeset(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    table.overwrite(create_df(spark, SCHEMA, [("steady", 0), ("gone", 0)]))
    table.change(
        build_changeset(
            create_df(spark, SCHEMA, []), create_df(spark, SCHEMA, [("gone", 0)])
        )
    )
    for amount in range(6):
        table.upsert(create_df(spark, SCHEMA, [(None, amount)]))
    assert collect_sorted(table.read()) == [(None, 5), ("steady", 0)]
    assert collect_sorted(table.last_change()) == [(None, None, True), (None, 5, False)]
    assert count_parquet_rows(list_data_files(tmp_path)) == 4


def test_put_json_overwrites_but_add_json_does_not(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "records"))
    folder.add_json("one.json", {"text": "🍿"})
    with pytest.raises(FileExistsError):
        folder.add_json("one.json", {})
    assert folder.read_json("one.json") == {"text": "🍿"}
    assert folder.names("*") == ["one.json"]
    folder.put_json("one.json", {"text": "on request"})
    assert folder.read_json("one.json") == {"text": "on request"}
    assert folder.names("*") == ["one.json"]
