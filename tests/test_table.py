from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from panelwatch.schemas import REPORT_SCHEMA, SchemaError
from panelwatch.sources import table as table_module
from panelwatch.sources.files import Files
from panelwatch.sources.table import BUCKETS_SETTING, ConcurrentWriteError, Table
from tests.support import assert_same_rows, make_df, collect_rows, versions


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, [{"k": key, "v": value} for key, value in pairs], "k string, v int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/new folder/table", key=["k"])


def test_replace_overwrites_rows_and_preserves_earlier_snapshots(table, rows):
    table.replace(rows(("a", 1), ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("k", "v + 1 AS v"))
    assert collect_rows(table.read()) == [("a", 2), ("a", 2)]
    assert collect_rows(snapshot_df) == [("a", 1), ("a", 1)]


def test_merge_replaces_all_rows_for_matching_keys_and_is_visible_to_other_readers(
    spark, table, rows
):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), ("", 6)))
    table.merge(
        rows(("a", 7), (None, 8), ("d", 9)), cleared=rows(("b", 0), ("c", 0), ("a", 0))
    )
    for _ in range(2):
        table.merge(rows(("b", 10), ("b", 10)), cleared=rows(("d", 0)))
    expected = [("a", 7), ("b", 10), ("b", 10), (None, 8), ("", 6)]
    assert_same_rows(collect_rows(Table(spark, table.path).read()), expected)


@pytest.mark.parametrize("write", [Table.replace, Table.merge])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 4, 1, 2).selectExpr(
        "'a' AS k", "int(if(id = 3, raise_error('lost'), id)) AS v"
    )
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    write(table, rows(("a", 2)))
    assert collect_rows(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    ("stored_rows", "folders_read"),
    [(1, {"0000000007-full"}), (50_000, {"0000000001-full", "0000000008-folded"})],
)
def test_repeated_merges_are_compacted_and_rewrite_only_small_tables(
    spark, table, rows, monkeypatch, stored_rows, folders_read
):
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 2)
    table.replace(spark.range(stored_rows).selectExpr("string(id) AS k", "-1 AS v"))
    table.merge(rows(("a", 0)), cleared=rows(("0", 0)))
    for value, key in enumerate("bab", start=1):
        table.merge(rows((key, value)))

    result_df = Table(spark, table.path).read()
    assert sorted(collect_rows(result_df.where("v >= 0 OR k = '0'"))) == [
        ("a", 2),
        ("b", 3),
    ]
    assert result_df.count() == stored_rows + 1
    assert {Path(file).parent.name for file in result_df.inputFiles()} == folders_read
    unused_dirs = {
        str(path) for path in versions(table.path) if path.name not in folders_read
    }
    assert set(table.superseded_folders()) == unused_dirs


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert collect_rows(Table(spark, table.path, REPORT_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_with_schema_mismatch_is_rejected(spark, table, rows):
    with pytest.raises(SchemaError, match="ticker is missing"):
        Table(spark, table.path, REPORT_SCHEMA).replace(rows(("a", 1)))
    assert not table.exists()


def test_stale_writer_raises_concurrent_write_error(spark, table, rows):
    table.replace(rows(("a", 1)))
    Table(spark, table.path, key=["k"]).merge(rows(("a", 2)))
    with pytest.raises(ConcurrentWriteError):
        table.merge(rows(("a", 3)))
    assert collect_rows(table.read()) == [("a", 2)]


def test_version_number_conflict_raises_concurrent_write_error(
    spark, table, rows, monkeypatch
):
    original_touch = Files.touch

    def touch_after_concurrent_writer(fs: Files, path: str) -> bool:
        original_touch(Files(spark), path)
        return original_touch(fs, path)

    monkeypatch.setattr(Files, "touch", touch_after_concurrent_writer)
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows(("a", 1)))
    assert versions(table.path) == []


def test_long_running_writer_expires_only_its_own_versions(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 1)
    monkeypatch.setattr(table_module, "GRACE_WRITES", 2)
    Table(spark, table.path).replace(rows(("first", 0)))
    for value in range(4):
        snapshot_df = table.read()
        table.merge(rows(("a", value)))
    assert [int(path.name[:10]) for path in versions(table.path)] == [1, 7, 8, 9]
    assert sorted(collect_rows(snapshot_df)) == [("a", 2), ("first", 0)]
    assert sorted(collect_rows(Table(spark, table.path).read())) == [
        ("a", 3),
        ("first", 0),
    ]


def test_bucketed_reads_handle_empty_table_and_changed_bucket_count(
    spark, tmp_path, settings
):
    df = spark.range(40).selectExpr("nullif(string(id), '0') AS ticker", "id")
    table = Table(spark, str(tmp_path), bucketed=True)
    table.replace(df.limit(0))
    assert Table(spark, table.path).read_tickers(df.select("ticker")).columns == [
        "ticker",
        "id",
    ]
    table.replace(df)
    assert_same_rows(collect_rows(Table(spark, table.path).read()), collect_rows(df))
    for num_buckets in (16, 5):
        settings({BUCKETS_SETTING: num_buckets})
        assert_same_rows(
            collect_rows(table.read_tickers(df.where("id < 2").select("ticker"))),
            [(None, 0), ("1", 1)],
        )
