"""CSV exports of the panel and the exception report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwatch.operators.reports import sort_report
from panelwatch.operators.rules import EXCEPTION_TYPES
from panelwatch.schemas import PANEL_SCHEMA, REPORT_SCHEMA, conform_to_schema
from panelwatch.sources.csv_files import read_csv, write_csv


def export_panel(panel: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``panel_csv`` with the nine panel columns and return the rows read back from it."""
    csv_dir = f"{output_dir}/panel_csv"
    write_csv(conform_to_schema(panel, PANEL_SCHEMA), csv_dir)
    return read_csv(panel.sparkSession, csv_dir, PANEL_SCHEMA)


def export_report(
    flags: DataFrame, output_dir: str, types: Sequence[str] = EXCEPTION_TYPES
) -> DataFrame:
    """Overwrite ``report_csv`` with the flags and return the rows read back from it.

    Rows are sorted by rule, ticker and quarter across the files, in file name order. The sort scans
    ``flags`` twice, so it should be stored or cached first.
    """
    csv_dir = f"{output_dir}/report_csv"
    write_csv(sort_report(flags, types), csv_dir)
    return read_csv(flags.sparkSession, csv_dir, REPORT_SCHEMA)
