"""Exception analysis for company financials, and other entity-by-period tables, on Apache Spark."""

from panelwatch.operators import rules
from panelwatch.operators.flags import exception_report, find_flags, flagged_rows
from panelwatch.operators.layout import Layout
from panelwatch.operators.rules import (
    STANDARD_RULES,
    Rule,
    TableRule,
    choose_rules,
    message,
    standard_rules,
)
from panelwatch.operators.standardize import VendorData, standardize_panel
from panelwatch.plans.exception_run import ExceptionRun
from panelwatch.session import build_session
from panelwatch.sources.table import Table

__all__ = [
    "STANDARD_RULES",
    "ExceptionRun",
    "Layout",
    "Rule",
    "Table",
    "TableRule",
    "VendorData",
    "build_session",
    "choose_rules",
    "exception_report",
    "find_flags",
    "flagged_rows",
    "message",
    "rules",
    "standard_rules",
    "standardize_panel",
]
