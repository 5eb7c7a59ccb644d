"""Tests for batch job outputs, failure recovery and idempotency across runs."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from panelwatch import (
    ExceptionRun,
    Rule,
    Table,
    TableRule,
    exception_report,
    rules,
    standard_rules,
)
from panelwatch.plans import ingest, warehouse
from panelwatch.plans.journal import describe
from panelwatch.queries.changes import WAREHOUSE_UPSERT_SQL
from panelwatch.queries.loads import REFRESH_FROM_REPLIES_SQL
from panelwatch.queries.rules import DEFAULTS_SQL, REPORT_OF_PANEL_SQL
from panelwatch.queries.runs import FULL_EXCEPTION_RUN_SQL, RESUME_EXCEPTION_RUN_SQL
from panelwatch.schemas import INPUT_SCHEMAS, REPORT_SCHEMA, SchemaError
from panelwatch.sources.inputs import read_panel, read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    history,
    numbered,
    make_panel_df,
    collect_rows,
    run_sql,
    interrupt_at_write,
    update,
    versions,
    write_inputs,
)


def count_versions(table: Table) -> int:
    return len(versions(table.path))


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    for output in ("vendor_panel", "report", "trends"):
        with interrupt_at_write(output), pytest.raises(Stopped):
            ExceptionRun(spark, awkward_dir, str(tmp_path)).run()

    run = ExceptionRun(spark, awkward_dir, str(tmp_path))
    report = assert_matches_sql(run.run(), FULL_EXCEPTION_RUN_SQL, awkward_dir)
    assert_matches_sql(run.inventory(), RESUME_EXCEPTION_RUN_SQL, awkward_dir)
    assert collect_rows(run.summary.read(), "total_flags") == [(len(report),)]
    assert sum(
        flag_count for (flag_count,) in collect_rows(run.counts_by_type.read(), "flags")
    ) == len(report)
    assert [
        count_versions(table)
        for table in (run.warehouse, run.report, run.matrix, run.trends)
    ] == [1, 1, 1, 1]


def test_rerun_after_completion_overwrites_outputs_with_same_rows(
    spark, sample_dir, tmp_path
):
    first_report = collect_rows(
        ExceptionRun(spark, sample_dir, str(tmp_path), source="csv").run()
    )
    rerun = ExceptionRun(spark, sample_dir, str(tmp_path), source="csv")
    assert_same_rows(collect_rows(rerun.run()), first_report)
    assert [
        count_versions(table)
        for table in (rerun.warehouse, rerun.report, rerun.summary)
    ] == [2, 2, 2]


def test_incomplete_run_is_not_resumed_when_inputs_or_rules_change(spark, tmp_path):
    def load_and_count_versions(**options) -> int:
        run = ExceptionRun(
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            source="panel",
            **options,
        )
        run.load()
        return count_versions(run.warehouse)

    rows = numbered(history(length=2))
    write_inputs(tmp_path / "in", quarterly_financials=rows[:1])
    assert (load_and_count_versions(), load_and_count_versions()) == (1, 1)
    write_inputs(tmp_path / "in", quarterly_financials=rows[1:])
    assert (
        load_and_count_versions(),
        load_and_count_versions(resume=False),
        load_and_count_versions(rules=standard_rules(std_threshold=2.9)),
    ) == (2, 3, 4)


def test_same_size_input_overwrite_starts_new_run(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", quarterly_financials=numbered(history()))
    ExceptionRun(spark, input_dir, str(tmp_path / "out"), source="panel").load()
    (input_file,) = tmp_path.glob("in/*/*.parquet")
    input_file.write_bytes(input_file.read_bytes().replace(b"ACME", b"EMCA"))
    loaded_df = ExceptionRun(
        spark, input_dir, str(tmp_path / "out"), source="panel"
    ).load()
    assert collect_rows(loaded_df, "ticker") == [("EMCA",)]


def test_rule_fingerprint_includes_parameters_and_function_body():
    def make_rule_variants() -> list:
        def make_revenue_rule(threshold: float) -> TableRule:
            return TableRule(
                "BIG", lambda panel: panel.where(panel.revenue_mm > threshold)
            )

        return [
            *(rules.growth_outlier(fill=fill) for fill in (True, False)),
            *(rules.growth_outlier(threshold) for threshold in (2.9, 3.1)),
            *(
                Rule("LOW", "x < 1", "''", columns={"x": column})
                for column in ("revenue_mm", "eps_reported")
            ),
            *map(make_revenue_rule, (1.0, 2.0)),
            TableRule("BIG", lambda panel: panel.where("revenue_mm > 1")),
            TableRule("BIG", lambda panel: panel.where("revenue_mm > 2")),
        ]

    descriptions = list(map(describe, make_rule_variants()))
    assert len(set(descriptions)) == len(descriptions)
    assert list(map(describe, make_rule_variants())) == descriptions


def test_standard_rules_fingerprint_is_stable_across_processes():
    script = "import panelwatch as p; print(ascii(p.plans.journal.describe(p.STANDARD_RULES)))"
    environment = os.environ | {
        "PYTHONPATH": os.pathsep.join(sys.path),
        "PYTHONHASHSEED": "7",
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=environment, text=True
    )
    assert stdout.strip() == ascii(describe(standard_rules()))


def test_empty_vendor_data_preserves_warehouse_and_returns_empty_report(
    spark, sample_dir, empty_dir, tmp_path
):
    initial_count = ExceptionRun(spark, sample_dir, str(tmp_path)).load().count()
    run = ExceptionRun(spark, empty_dir, str(tmp_path))
    assert collect_rows(run.run()) == []
    assert run.warehouse.read().count() == initial_count > 0


def test_missing_input_column_fails_before_any_write(spark, sample_dir, tmp_path):
    read_panel(spark, sample_dir).drop("eps_reported").write.parquet(
        f"{tmp_path}/quarterly_financials.parquet"
    )
    with pytest.raises(SchemaError, match="eps_reported is missing"):
        ExceptionRun(spark, str(tmp_path), f"{tmp_path}/out", source="panel")
    assert not (tmp_path / "out").exists()


def test_ingestion_records_row_count_and_latest_pull_time(
    spark, awkward_dir, awkward_tables, tmp_path
):
    ingested_df = ingest.ingest_to_csv(
        ingest.read_vendor_data(spark, awkward_dir), str(tmp_path)
    )
    latest_pulled_at = max(
        row["pulled_at"]
        for table in ("statements", "price_bars")
        for row in awkward_tables[table]
    )
    assert collect_rows(ingest.pull_metadata_table(spark, str(tmp_path)).read()) == [
        (ingested_df.count(), latest_pulled_at)
    ]


def test_merge_report_matches_full_run_and_retry_returns_same_changes(
    spark, awkward_dir, tmp_path
):
    panel = read_panel(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "panel_updates")
    changes = collect_rows(
        warehouse.merge_and_revalidate(panel, updates, str(tmp_path))
    )
    assert changes != []
    assert_same_rows(
        collect_rows(warehouse.merge_and_revalidate(panel, updates, str(tmp_path))),
        changes,
    )

    merged_df = warehouse.merged_panel_table(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, WAREHOUSE_UPSERT_SQL, awkward_dir)
    stored_report = Table(spark, f"{tmp_path}/merged_report").read()
    assert_same_rows(
        collect_rows(stored_report, *REPORT_SCHEMA.names),
        collect_rows(exception_report(merged_df)),
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/quarantine/updates")
        .read()
        .select("update_id", "cause"),
        """SELECT DISTINCT update_id, if(ticker || quarter IS NULL, 'missing_key', 'unknown_action') AS cause
           FROM panel_updates WHERE ticker || quarter || action IS NULL OR action NOT IN ('upsert', 'delete')""",
        awkward_dir,
    )


def test_late_arriving_update_does_not_overwrite_newer_version(spark, tmp_path):
    newer_updates = [
        update(1, "2020Q1", issued=9, revenue_mm=9.0),
        update(2, "2020Q2", issued=9, action="delete"),
    ]
    older_updates = [
        update(update_id, f"2020Q{update_id - 2}", issued=1, revenue_mm=1.0)
        for update_id in (3, 4, 5)
    ]
    panel = make_panel_df(spark, history(length=2))
    for batch in (newer_updates, older_updates):
        merged_df = warehouse.merge_updates(
            panel, make_df(spark, batch, INPUT_SCHEMAS["panel_updates"]), str(tmp_path)
        )
    assert sorted(collect_rows(merged_df, "quarter", "revenue_mm")) == [
        ("2020Q1", 9.0),
        ("2020Q3", 1.0),
    ]


def test_flag_history_matches_monthly_full_runs_after_interruption(
    spark, sample_dir, tmp_path
):
    panel = read_panel(spark, sample_dir)
    updates = read_table(spark, sample_dir, "panel_updates")
    months = sorted(
        {
            f"{received_at:%Y-%m}"
            for (received_at,) in collect_rows(updates, "received_at")
        }
    )
    open_flags, closed_flags = {}, []
    for month in ["", *months]:
        _, flags = run_sql(
            f"""WITH received AS (FROM panel_updates WHERE strftime(received_at, '%Y-%m') <= '{month}'),
                panel AS (SELECT *, {DEFAULTS_SQL} FROM (WITH panel_updates AS (FROM received) {WAREHOUSE_UPSERT_SQL}))
                {REPORT_OF_PANEL_SQL}""",
            sample_dir,
        )
        current_flags = {flag[:3] for flag in flags}
        closed_flags += [
            (*flag, start_month, month)
            for flag, start_month in open_flags.items()
            if flag not in current_flags
        ]
        open_flags = {
            flag: open_flags.get(flag, month or "initial") for flag in current_flags
        }

    first_month_df = updates.where(
        f"date_format(received_at, 'yyyy-MM') = '{months[0]}'"
    )
    warehouse.merge_monthly(panel, first_month_df, str(tmp_path))
    with interrupt_at_write("merged_report", after_writing=True), pytest.raises(
        Stopped
    ):
        warehouse.merge_monthly(panel, updates.exceptAll(first_month_df), str(tmp_path))
    flag_history = warehouse.merge_monthly(panel, updates, str(tmp_path))
    assert closed_flags
    assert_same_rows(
        collect_rows(flag_history),
        [
            *closed_flags,
            *((*flag, start_month, None) for flag, start_month in open_flags.items()),
        ],
    )


def test_refresh_from_replies_is_idempotent(spark, awkward_dir, tmp_path):
    vendor = ingest.read_vendor_data(spark, awkward_dir)
    replies = read_table(spark, awkward_dir, "vendor_replies")
    for _ in range(2):
        panel = ingest.refresh_from_replies(vendor, replies, str(tmp_path))
    assert_matches_sql(panel, REFRESH_FROM_REPLIES_SQL, awkward_dir)
    assert spark.read.parquet(
        f"{tmp_path}/warehouse/vendor_panel/0000000003-changes"
    ).isEmpty()
