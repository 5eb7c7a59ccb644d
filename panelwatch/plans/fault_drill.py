"""Inject faults into a copy of the panel and check which ones the rules detect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.operators.faults import (
    evaluate_fault_detection,
    inject_faults,
    resolve_faults,
)
from panelwatch.operators.flags import Rules, find_flags, rules_are_ticker_local
from panelwatch.operators.joins import filter_by_tickers
from panelwatch.operators.rules import STANDARD_RULES
from panelwatch.operators.segments import materialize
from panelwatch.session import checkpoint
from panelwatch.sources.csv_files import write_csv
from panelwatch.sources.table import Table


def store_faulty_panel(
    panel: DataFrame, fault_plan: DataFrame, output_dir: str
) -> DataFrame:
    """Inject the planned faults, write the result as a table and as CSV, and return the stored rows."""
    table = Table(panel.sparkSession, f"{output_dir}/faulty_panel")
    table.replace(inject_faults(panel, resolve_faults(panel, fault_plan)))
    faulty_panel = table.read()
    write_csv(faulty_panel, f"{output_dir}/faulty_panel_csv")
    return faulty_panel


def run_fault_detection(
    panel: DataFrame, fault_plan: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the affected row count, new exception types and detection result for each planned fault.

    Only the tickers in the fault plan are validated, unless a rule compares across tickers.
    """
    if rules_are_ticker_local(rules):
        panel = filter_by_tickers(
            panel, fault_plan.select("ticker").dropna().distinct()
        )
    faults = checkpoint(resolve_faults(panel, fault_plan))
    flags_before = find_flags(panel, rules)
    flags_after = find_flags(materialize(inject_faults(panel, faults)), rules)
    return evaluate_fault_detection(
        panel, fault_plan, faults, flags_before, flags_after
    )
