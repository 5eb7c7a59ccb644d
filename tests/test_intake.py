from __future__ import annotations

import pytest

from panelwatch.cli import main
from panelwatch.plans import intake
from panelwatch.plans.intake import IntakeTables
from panelwatch.sources.csv_lines import HEADER
from tests.support import Stopped, collect_rows, interrupt_at_write, versions

VALID_LINE = "A,2024Q1,1,2,3,4,5,6,7"

# The malformed lines are synthetic test data.
FILES = {
    "first.csv": f"\ufeff{HEADER}\n{VALID_LINE}\nA,2024Q1\n\n{VALID_LINE}\n{VALID_LINE}x\n",
    "may/first.csv": f"{HEADER}\r\n{VALID_LINE}",
    "odd name+100%[1].csv": "\n",
}
EXPECTED_RECEIPTS = [
    ("first.csv", 6, 2, 2, 2, 3, 6),
    ("may/first.csv", 2, 1, 0, 1, None, None),
    ("odd name+100%[1].csv", 1, 0, 0, 1, None, None),
]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "may").mkdir(parents=True)
    for name, content in FILES.items():
        (landing_dir / name).write_bytes(content.encode())
    return landing_dir


def test_each_file_is_ingested_exactly_once_with_receipt(
    spark, landing, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 60})
    for _ in range(2):
        main(["intake", "--input", str(landing), "--output", str(tmp_path)])
    tables = IntakeTables(spark, str(tmp_path))
    assert (
        sorted(collect_rows(tables.receipts.read())) == EXPECTED_RECEIPTS
        and len(versions(tables.receipts.path)) == 1
    )
    assert sorted(
        collect_rows(tables.bad_lines.read(), "file_name", "line_no", "line", "cause")
    ) == [
        ("first.csv", 3, "A,2024Q1", "2 fields instead of 9"),
        ("first.csv", 6, f"{VALID_LINE}x", "not a number: quarter_end_price"),
    ]

    (landing / "late.csv").write_text(VALID_LINE)
    assert len(collect_rows(tables.take_in(str(landing)))) == 4
    expected = [
        ("first.csv", 2),
        ("first.csv", 5),
        ("late.csv", 1),
        ("may/first.csv", 2),
    ]
    assert sorted(collect_rows(tables.rows.read(), "file_name", "line_no")) == expected


def test_retry_after_failure_before_receipt_write_creates_no_duplicates(
    spark, landing, tmp_path, monkeypatch
):
    with interrupt_at_write("receipts"), pytest.raises(Stopped):
        IntakeTables(spark, str(tmp_path)).take_in(str(landing))
    monkeypatch.setattr(intake, "FILES_PER_STEP", 2)
    tables = IntakeTables(spark, str(tmp_path))
    assert sorted(collect_rows(tables.take_in(str(landing)))) == EXPECTED_RECEIPTS
    assert (tables.rows.read().count(), tables.bad_lines.read().count()) == (3, 2)


def test_empty_landing_directory_produces_no_receipts(spark, tmp_path):
    assert (
        collect_rows(IntakeTables(spark, f"{tmp_path}/out").take_in(str(tmp_path)))
        == []
    )
