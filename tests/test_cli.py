from __future__ import annotations

from datetime import datetime

import pytest

from panelwatch import TableRule
from panelwatch.cli import main
from panelwatch.sources.csv_lines import HEADER
from panelwatch.sources.inputs import read_panel
from panelwatch.sources.table import Table
from tests.support import history, numbered, collect_rows, update, write_inputs

BY_QUARTER = TableRule(
    "ANY",
    lambda panel: panel.selectExpr(
        "*", "'IN_' || quarter AS exception_type", "'' AS reason"
    ),
)


@pytest.fixture
def panelwatch(spark):
    return lambda command, source, target: main(
        [*command.split(), "--input", str(source), "--output", str(target)]
    )


def test_end_to_end_from_csv_to_report_and_charts(panelwatch, tmp_path, capsys):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text(
        f"{HEADER}\nA,2024Q1,5,1,-2,9,1,1.1,3\nB,2024Q1,5,1,2,9,1,1,3\n"
    )
    panelwatch("land-csv", tmp_path / "drop", tmp_path / "in")
    panelwatch(
        "run --source csv --eps-tolerance 0.2", tmp_path / "in", tmp_path / "out"
    )

    (report_path,) = (tmp_path / "out" / "report_csv").glob("*.csv")
    assert report_path.read_text().splitlines()[1:] == [
        "A,2024Q1,NEGATIVE_EQUITY_OR_REVENUE,Negative total equity (-2.0mm)"
    ]
    assert "50.0" in capsys.readouterr().out

    panelwatch("chart --ticker A", tmp_path / "out", tmp_path / "a.svg")
    panelwatch("chart", tmp_path / "out", tmp_path / "heatmap.svg")
    assert "<polyline" in (tmp_path / "a.svg").read_text()
    assert "<rect" in (tmp_path / "heatmap.svg").read_text()
    with pytest.raises(SystemExit, match="no such"):
        panelwatch("chart --ticker B", tmp_path / "out", tmp_path / "b.svg")


@pytest.mark.parametrize(
    ("words", "outputs"),
    [
        ("run --load-only", {"runs", "ingest_status", "warehouse"}),
        ("ingest", {"panel_csv", "ingest_status", "pull_record"}),
        ("refresh", {"warehouse", "quarantine"}),
        ("merge", {"warehouse", "quarantine", "merged_report", "flag_changes"}),
        ("route", {"routed"}),
        ("drill", {"faulty_panel", "faulty_panel_csv", "fault_outcomes"}),
        ("learn anomaly", {"anomaly"}),
        ("stream pull-health", {"pull_health", "stream_checkpoints"}),
        ("stream warehouse-upsert", {"warehouse", "quarantine", "stream_checkpoints"}),
        ("stream standardize", {"warehouse", "rejected_tickers", "stream_checkpoints"}),
        ("query quarter_gaps", {"quarter_gaps_csv"}),
    ],
)
def test_each_command_writes_expected_outputs(
    panelwatch, sample_dir, tmp_path, words, outputs
):
    panelwatch(words, sample_dir, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == outputs


def test_snapshot_records_cutoff_timestamp(spark, panelwatch, sample_dir, tmp_path):
    panelwatch("snapshot --cutoff 2023-06-30T12:00", sample_dir, tmp_path)
    (snapshot_dir,) = (tmp_path / "snapshots").iterdir()
    assert set(collect_rows(Table(spark, str(snapshot_dir)).read(), "cutoff")) == {
        (datetime(2023, 6, 30, 12),)
    }


def test_missing_input_prints_one_line_error(panelwatch, tmp_path, capsys):
    with pytest.raises(SystemExit):
        panelwatch("run", tmp_path / "nowhere", tmp_path / "out")
    assert (
        capsys.readouterr().err
        == f"error: the input table {tmp_path}/nowhere/universe.parquet does not exist\n"
    )


@pytest.mark.parametrize(
    ("command", "table", "column", "expected"),
    [
        ("run --source panel", "matrix", "in_2020q1", {1}),
        (
            "merge",
            "flag_changes",
            "exception_type",
            {"IN_2020Q2", "EPS_RECONCILIATION_MISMATCH"},
        ),
        ("drill", "fault_outcomes", "new_types", {"EPS_RECONCILIATION_MISMATCH"}),
        ("stream exception-report", "received_report", "exception_type", {"IN_2020Q1"}),
        (
            "stream row-rules",
            "update_flags",
            "exception_type",
            {"EPS_RECONCILIATION_MISMATCH"},
        ),
    ],
)
def test_commands_accept_common_rule_options(
    spark, panelwatch, tmp_path, command, table, column, expected
):
    fault = {
        "ticker": "ACME",
        "quarter": "2020Q1",
        "action": "set",
        "column_name": "eps_reported",
        "value": 1.51,
    }
    input_dir = write_inputs(
        tmp_path / "in",
        quarterly_financials=numbered(history(revenue_mm=[None])),
        panel_updates=[
            update(1, "2020Q2", issued=1, eps_reported=1.51, revenue_mm=None)
        ],
        fault_plan=numbered([fault], "fault_id"),
    )
    panelwatch(
        f"{command} --rules eps_reconciliation {__name__}:BY_QUARTER --eps-tolerance 0.001",
        input_dir,
        tmp_path,
    )
    assert {
        value
        for (value,) in collect_rows(Table(spark, f"{tmp_path}/{table}").read(), column)
    } == expected


def test_unknown_rule_prints_one_line_error(panelwatch, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        panelwatch("run --rules stale", sample_dir, tmp_path)
    assert capsys.readouterr().err.startswith(
        "error: stale is no rule; choose among missing_field, "
    )


@pytest.mark.parametrize("words", ["query missing_field", "stream exception-report"])
def test_queries_and_streams_fail_on_missing_column(
    spark, panelwatch, sample_dir, tmp_path, capsys, words
):
    read_panel(spark, sample_dir).drop("revenue_mm").write.parquet(
        f"{tmp_path}/quarterly_financials.parquet"
    )
    with pytest.raises(SystemExit):
        panelwatch(words, tmp_path, tmp_path / "out")
    assert "revenue_mm is missing" in capsys.readouterr().err


def test_superseded_directories_are_listed_but_not_deleted(spark, panelwatch, tmp_path):
    for _ in range(2):
        Table(spark, f"{tmp_path}/table").replace(spark.range(1))
    panelwatch("superseded", tmp_path / "table", tmp_path / "old.txt")
    assert (tmp_path / "old.txt").read_text() == f"{tmp_path}/table/0000000001-full\n"
    assert (tmp_path / "table" / "0000000001-full").exists()
