"""End-to-end pipeline: load a panel into the warehouse, flag exceptions in the stored rows, and write reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.sql import literal
from panelwatch.operators import reports
from panelwatch.operators.flags import Rules, exception_types, find_flags
from panelwatch.operators.rules import STANDARD_RULES
from panelwatch.operators.standardize import ingest_status, build_panel_rows
from panelwatch.operators.statements import extract_income_figures
from panelwatch.plans.exports import export_report
from panelwatch.plans.ingest import (
    VENDOR_TABLES,
    delivery_tables,
    load_delivery,
    read_vendor_data,
    status_table,
)
from panelwatch.plans.journal import RunJournal, describe
from panelwatch.plans.warehouse import (
    report_table,
    store_panel,
    vendor_panel_table,
    warehouse_table,
)
from panelwatch.schemas import REPORT_SCHEMA, STORED_PANEL_SCHEMA
from panelwatch.session import checkpoint, run_concurrently
from panelwatch.sources.files import Files
from panelwatch.sources.inputs import (
    PANEL_TABLE,
    validate_input_schemas,
    read_panel,
    read_table,
    table_path,
)
from panelwatch.sources.table import Table

# Supported panel sources, mapped to the input tables each one requires.
SOURCES = {
    "vendor": VENDOR_TABLES,
    "csv": ("panel_csv_lines",),
    "panel": (PANEL_TABLE,),
}


class ExceptionRun:
    """A pipeline run that reads one of the ``SOURCES`` from ``input_dir`` and writes to ``output_dir``.

    Each output is replaced atomically. Resuming an interrupted run skips completed outputs if the
    inputs and rules are unchanged; rerunning a finished run replaces all outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        source: str = "vendor",
        rules: Rules = STANDARD_RULES,
        resume: bool = True,
    ):
        validate_input_schemas(spark, input_dir, *SOURCES[source])
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.rules = rules
        self.warehouse, self._load = {
            "vendor": (vendor_panel_table(spark, output_dir), self._load_vendor_data),
            "csv": (delivery_tables(spark, output_dir)[0], self._load_delivery),
            "panel": (
                warehouse_table(spark, output_dir, PANEL_TABLE, STORED_PANEL_SCHEMA),
                self._load_panel,
            ),
        }[source]
        self.report = report_table(spark, output_dir)
        self.summary = Table(spark, f"{output_dir}/summary")
        self.counts_by_type = Table(spark, f"{output_dir}/counts_by_type")
        self.matrix = Table(spark, f"{output_dir}/matrix")
        self.trends = Table(spark, f"{output_dir}/trends")
        self._journal = RunJournal(
            spark, f"{output_dir}/runs", self._description(source), resume
        )

    def run(self) -> DataFrame:
        """Run all pending steps and return the stored four-column report."""
        panel_df = self.load()
        self._store("report", self.report, lambda: find_flags(panel_df, self.rules))
        flags_df = self.report.read()
        types = exception_types(self.rules, flags_df)
        run_concurrently(
            self.spark,
            partial(
                self._journal.step,
                "report_csv",
                lambda: export_report(flags_df, self.output_dir, types),
            ),
            partial(
                self._store,
                "summary",
                self.summary,
                lambda: reports.summarize_run(panel_df, flags_df),
            ),
            partial(
                self._store,
                "counts_by_type",
                self.counts_by_type,
                lambda: reports.counts_by_type(flags_df),
            ),
            partial(
                self._store,
                "matrix",
                self.matrix,
                lambda: reports.exception_matrix(panel_df, flags_df, types),
            ),
            partial(
                self._store,
                "trends",
                self.trends,
                lambda: reports.flagged_trends(panel_df, flags_df),
            ),
        )
        self._journal.finish()
        return flags_df.selectExpr(*REPORT_SCHEMA.names)

    def load(self) -> DataFrame:
        """Run only the load stage: write the warehouse table and return the rows to check against the rules.

        If vendor data yields no rows, keep the existing table and return an empty DataFrame.
        """
        self._load()
        warehouse_df = self.warehouse.read()
        return (
            warehouse_df
            if self._journal.is_done("warehouse")
            else warehouse_df.where("false")
        )

    def inventory(self) -> DataFrame:
        """Return row and distinct ticker counts for the stored warehouse, report, matrix and trends tables."""
        tables = {
            "warehouse": self.warehouse,
            "report": self.report,
            "matrix": self.matrix,
            "trends": self.trends,
        }
        count_dfs = [
            table.read().selectExpr(
                f"{literal(name)} AS artifact",
                "count(*) AS row_count",
                "count(DISTINCT ticker) AS tickers",
            )
            for name, table in tables.items()
        ]
        return reduce(DataFrame.union, count_dfs)

    def _load_vendor_data(self) -> None:
        if self._journal.is_done("warehouse"):
            return
        vendor_data = read_vendor_data(self.spark, self.input_dir)
        figures_df = checkpoint(extract_income_figures(vendor_data.statements))
        status = status_table(self.spark, self.output_dir)
        self._store("status", status, lambda: ingest_status(vendor_data, figures_df))
        if not status.read().where("status = 'ok'").isEmpty():
            self._store(
                "warehouse",
                self.warehouse,
                lambda: build_panel_rows(figures_df, vendor_data),
            )

    def _load_delivery(self) -> None:
        lines_df = read_table(self.spark, self.input_dir, "panel_csv_lines")
        self._journal.step(
            "warehouse", lambda: load_delivery(lines_df, self.output_dir)
        )

    def _load_panel(self) -> None:
        self._journal.step(
            "warehouse",
            lambda: store_panel(
                read_panel(self.spark, self.input_dir), self.output_dir
            ),
        )

    def _store(self, step: str, table: Table, rows: Callable[[], DataFrame]) -> None:
        self._journal.step(step, lambda: table.replace(rows()))

    def _description(self, source: str) -> str:
        """Return a run fingerprint that changes when the input files or rules change."""
        input_paths = [table_path(self.input_dir, table) for table in SOURCES[source]]
        return describe(
            (input_paths, Files(self.spark).fingerprint(*input_paths), list(self.rules))
        )
