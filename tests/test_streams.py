"""Test that streaming jobs match the batch results despite out-of-order input, crashes and restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from panelwatch.plans.ingest import read_vendor_data
from panelwatch.queries import streams
from panelwatch.sources.inputs import read_panel, stream_table
from panelwatch.sources.table import Table
from panelwatch.streaming import panel, vendor
from tests.support import (
    assert_matches_sql,
    history,
    numbered,
    collect_rows,
    interrupt_at_write,
    versions,
    write_inputs,
)


def upsert_job(updates, output_dir):
    return panel.warehouse_upsert_job(
        read_panel(updates.sparkSession, f"{output_dir}/in"), updates, output_dir
    )


def standardize_job(statements, output_dir):
    static_data = read_vendor_data(statements.sparkSession, f"{output_dir}/in")
    return vendor.standardize_job(
        replace(static_data, statements=statements), output_dir
    )


# Stream name -> (input table, job factory, last table written by each micro-batch).
STREAMS = {
    "row_rules": ("panel_updates", panel.row_rules_job, "update_flags"),
    "duplicate_keys": (
        "quarterly_financials",
        panel.duplicate_keys_job,
        "duplicate_keys",
    ),
    "warehouse_upsert": ("panel_updates", upsert_job, "merged_panel"),
    "exception_report": (
        "quarterly_financials",
        panel.exception_report_job,
        "received_report",
    ),
    "standardize_panel": ("statements", standardize_job, "vendor_panel"),
    "quarter_close": ("price_bars", vendor.quarter_close_job, "quarter_closes"),
    "frozen_feed": ("price_bars", vendor.frozen_feed_job, "frozen_feeds"),
    "pull_health": ("vendor_replies", vendor.pull_health_job, "pull_health"),
}


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that appends input rows, restarts a stream on the same directories and returns its output."""

    def run(name: str, rows: list[dict] | None = None):
        input_table, build_job, _ = STREAMS[name]
        if rows:
            write_inputs(tmp_path / "in", **{input_table: rows})
        return build_job(
            stream_table(spark, f"{tmp_path}/in", input_table), str(tmp_path)
        ).catch_up()

    return run


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_ordering_batching_and_restarts(
    catch_up, awkward_tables, tmp_path, name
):
    input_table, _, last_output_table = STREAMS[name]
    sql = getattr(streams, f"STREAM_{name.upper()}_SQL")
    static_tables = {
        table_name: rows
        for table_name, rows in awkward_tables.items()
        if table_name != input_table
    }
    input_dir = write_inputs(tmp_path / "in", **static_tables)
    rows = Random(5).sample(
        awkward_tables[input_table], len(awkward_tables[input_table])
    )

    assert_matches_sql(catch_up(name, rows[::2]), sql, input_dir)

    write_inputs(tmp_path / "in", **{input_table: rows[1::2]})
    for after_writing in (False, True):
        with interrupt_at_write(last_output_table, after_writing), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            catch_up(name)
    assert_matches_sql(catch_up(name), sql, input_dir)


def test_backlog_can_be_processed_one_file_per_batch(spark, awkward_tables, tmp_path):
    for start in range(3):
        input_dir = write_inputs(
            tmp_path / "in", vendor_replies=awkward_tables["vendor_replies"][start::3]
        )
    job = vendor.pull_health_job(
        stream_table(spark, input_dir, "vendor_replies", files_per_batch=1),
        str(tmp_path),
    )
    assert_matches_sql(job.catch_up(), streams.STREAM_PULL_HEALTH_SQL, input_dir)
    assert len(versions(tmp_path / "pull_health")) == 3


@pytest.mark.parametrize(
    ("name", "history_table"),
    [
        ("exception_report", "received_panel"),
        ("frozen_feed", "daily_closes"),
        ("standardize_panel", "closing_bars"),
    ],
)
def test_single_ticker_batch_reads_only_its_bucket(
    catch_up, awkward_tables, tmp_path, monkeypatch, name, history_table
):
    original_read = Table._read_version
    scanned_dirs = set()

    def read_and_record_dirs(table: Table, *args):
        df = original_read(table, *args)
        scanned_dirs.update(
            Path(file).parent.name
            for file in df.inputFiles()
            if f"/{history_table}/" in file
        )
        return df

    input_table = STREAMS[name][0]
    static_tables = {
        table_name: rows
        for table_name, rows in awkward_tables.items()
        if table_name != input_table
    }
    input_dir = write_inputs(tmp_path / "in", **static_tables)
    late_rows = [row for row in awkward_tables[input_table] if row["ticker"] == "HOT"][
        ::2
    ]
    catch_up(name, [row for row in awkward_tables[input_table] if row not in late_rows])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_read_version", read_and_record_dirs)
        result_df = catch_up(name, late_rows)

    assert_matches_sql(
        result_df, getattr(streams, f"STREAM_{name.upper()}_SQL"), input_dir
    )
    buckets = {path.name for path in tmp_path.glob(f"**/{history_table}/*/bucket_*")}
    assert len(scanned_dirs & buckets) == 1 < len(buckets)


def test_late_arriving_row_retracts_flags(catch_up):
    rows = numbered(history(quarter_end_price=[5.0, 5.0, 6.0, 5.0]))
    assert (
        len(collect_rows(catch_up("exception_report", [rows[0], rows[1], rows[3]])))
        == 3
    )
    assert collect_rows(catch_up("exception_report", [rows[2]])) == []


def test_income_row_with_null_period_end_permanently_rejects_ticker(
    spark, catch_up, awkward_tables, tmp_path
):
    write_inputs(
        tmp_path / "in", universe=[{"ticker": "ACME"}], company_info=[], price_bars=[]
    )
    income_rows = [
        row
        for row in awkward_tables["statements"]
        if (row["ticker"], row["statement"]) == ("ACME", "income")
    ]

    assert collect_rows(catch_up("standardize_panel", income_rows[:5])) != []
    assert (
        collect_rows(
            catch_up("standardize_panel", [{**income_rows[0], "period_end": None}])
        )
        == []
    )
    assert collect_rows(catch_up("standardize_panel", income_rows[5:])) == []
    assert collect_rows(
        Table(spark, f"{tmp_path}/rejected_tickers").read(), "ticker"
    ) == [("ACME",)]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    original, duplicate = numbered(history() * 2)
    input_dir = write_inputs(tmp_path / "in", quarterly_financials=[original])
    job = panel.duplicate_keys_job(
        stream_table(spark, input_dir, "quarterly_financials"), str(tmp_path)
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_inputs(tmp_path / "in", quarterly_financials=[duplicate])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.read()) == [("ACME", "2020Q1", 2, 1, 2)]
