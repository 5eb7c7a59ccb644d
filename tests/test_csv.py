from __future__ import annotations

import csv
from pathlib import Path

import pytest

from panelwatch import find_flags
from panelwatch.operators.rules import EXCEPTION_TYPES
from panelwatch.plans.exports import export_panel, export_report
from panelwatch.plans.ingest import load_delivery
from panelwatch.schemas import INPUT_SCHEMAS, PANEL_SCHEMA, PANEL_COLUMNS
from panelwatch.sources.csv_files import read_csv
from panelwatch.sources.csv_lines import HEADER, parse_panel_lines, read_lines
from panelwatch.sources.inputs import read_panel
from tests.support import (
    INF,
    assert_same_rows,
    make_df,
    history,
    numbered,
    make_panel_df,
    collect_rows,
)


def read_csv_records(csv_dir: Path) -> list[list[str]]:
    """Read the CSV files in name order with the standard library reader, skipping each header."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def make_lines_df(spark, lines):
    rows = numbered(
        ({"file_name": "day1.csv", "line": line} for line in lines), "line_id"
    )
    return make_df(spark, rows, INPUT_SCHEMAS["panel_csv_lines"])


def test_panel_export_is_lossless_and_idempotent(spark, tmp_path):
    tickers = [
        "a,b",
        'say "hi"',
        "end\\",
        " pad ",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "—😀",
        "null",
    ]
    revenues = [
        0.1 + 0.2,
        INF,
        -INF,
        1e-320,
        1.7976931348623157e308,
        -0.0,
        1e22,
        None,
        1 / 3,
    ]
    panel = make_panel_df(spark, history(ticker=tickers, revenue_mm=revenues))
    for _ in range(2):
        exported_df = export_panel(panel, str(tmp_path))
    assert_same_rows(
        collect_rows(exported_df), collect_rows(panel, *PANEL_COLUMNS), tolerance=0
    )
    actual = {
        record[0]: float(record[2]) if record[2] else None
        for record in read_csv_records(tmp_path / "panel_csv")
    }
    assert actual == dict(zip(tickers, revenues, strict=True))


def test_report_files_are_sorted_by_rule_ticker_and_quarter(
    spark, sample_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_report(find_flags(read_panel(spark, sample_dir)), str(tmp_path))
    records = read_csv_records(tmp_path / "report_csv")
    sort_keys = [
        (
            EXCEPTION_TYPES.index(exception_type),
            not ticker,
            ticker,
            not quarter,
            quarter,
        )
        for ticker, quarter, exception_type, _ in records
    ]
    assert len(list(tmp_path.glob("report_csv/*.csv"))) > 1
    assert sort_keys == sorted(sort_keys)


def test_empty_report_exports_header_only(spark, tmp_path):
    export_report(find_flags(make_panel_df(spark, history())), str(tmp_path))
    contents = [path.read_text() for path in tmp_path.glob("report_csv/*.csv")]
    assert contents == ["ticker,quarter,exception_type,reason\n"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "panel_csv" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_panel(make_panel_df(spark, history()), str(tmp_path))
    assert notes_path.read_text() == "keep"


def test_read_csv_rejects_incomplete_export(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text(HEADER + "\n")
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path), PANEL_SCHEMA)


def test_loads_valid_lines_and_quarantines_malformed_lines_with_cause(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = {
        "A,2024Q1,1,2": ("bad_shape", "4 fields instead of 9"),
        "A,2024Q1,1,2,3,4,5,6,7,": ("bad_shape", "10 fields instead of 9"),
        'A,2024Q1,1,2,3,4,5,6,"7': (
            "bad_shape",
            "a quoted field is not closed properly",
        ),
        'A,2024Q1,1,2,3,4,5,6,7,"': (
            "bad_shape",
            "a quoted field is not closed properly",
        ),
        'A,2024Q1,"1,000",2,3,4,5,6,7d': (
            "bad_number",
            "not a number: revenue_mm, quarter_end_price",
        ),
        "A,2024Q1,1,2,3,4,5,Infinity,7": ("bad_number", "not a number: eps_reported"),
    }
    valid_lines = [
        '"A, ""B""", Q1 ,"1.5", -2e3 ,NaN,inf,-inf,,+.5',
        'x"y\\,"",1.,0,0,0,0,0," "',
    ]
    valid_df, quarantined_df = load_delivery(
        make_lines_df(
            spark, [HEADER, "", "  ", *valid_lines, *malformed_lines, HEADER]
        ),
        str(tmp_path),
    )
    assert sorted(collect_rows(valid_df)) == [
        (4, 'A, "B"', " Q1 ", 1.5, -2000.0, None, INF, -INF, None, 0.5),
        (5, 'x"y\\', None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ]
    assert {
        line: (status, cause)
        for _, _, line, status, cause in collect_rows(quarantined_df)
    } == malformed_lines


def test_long_field_is_parsed_without_truncation(spark):
    ticker = 'ab",' * 100_000
    line = '"' + ticker.replace('"', '""') + '",2024Q1,1,2,3,4,5,6,7'
    assert collect_rows(
        parse_panel_lines(make_lines_df(spark, [line])), "status", "ticker"
    ) == [("ok", ticker)]


def test_lines_are_numbered_sequentially_across_files_and_splits(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        name: [f"{name} {n}" for n in range(line_count)]
        for name, line_count in [("a", 5), ("b", 900), ("c", 40)]
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert sorted(collect_rows(read_lines(spark, str(tmp_path)))) == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]
