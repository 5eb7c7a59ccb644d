"""Operators on landed statement cells, with one row per ticker, period end, statement, line item and pull."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import quarter_of
from panelwatch.functions.numbers import null_if_nan, relative_error
from panelwatch.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    named_struct,
    has_multiple_values,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.segments import materialize
from panelwatch.operators.series import Series

PERIOD_KEY = ("ticker", "period_end")
CELL_KEY = (*PERIOD_KEY, "statement", "line_item")

# Maps each figure to its source statement and line item in the vendor data.
LINE_ITEMS = {
    "total_revenue": ("income", "Total Revenue"),
    "net_income": ("income", "Net Income"),
    "diluted_eps": ("income", "Diluted EPS"),
    "basic_eps": ("income", "Basic EPS"),
    "stockholders_equity": ("balance", "Stockholders Equity"),
    "total_assets": ("balance", "Total Assets"),
}

# Maps each statement to a total and the two line items that should sum to it.
ACCOUNTING_IDENTITIES = {
    "balance": ("Total Assets", "Total Liabilities", "Stockholders Equity"),
    "income": ("Total Revenue", "Total Expenses", "Net Income"),
}

# Fall back to basic EPS when the diluted line item is absent or zero, but not when it is present and null.
_USES_BASIC_EPS = "NOT has_diluted_eps OR diluted_eps <=> 0"

_INCOME_PERIOD_FIGURES = {
    "revenue_mm": "total_revenue / 1e6",
    "net_income_mm": "net_income / 1e6",
    "total_equity_mm": "stockholders_equity / 1e6",
    "total_assets_mm": "total_assets / 1e6",
    "eps_reported": f"if({_USES_BASIC_EPS}, basic_eps, diluted_eps)",
    "eps_source": f"if({_USES_BASIC_EPS}, 'basic', 'diluted')",
}


def is_line_item(statement: str, line_item: str) -> str:
    """Build a SQL predicate that exactly matches the given statement and line item."""
    return f"(statement = {literal(statement)} AND line_item = {literal(line_item)})"


def latest_value(statement: str, line_item: str) -> str:
    """Build a SQL aggregate over a period's cells that returns the line item's latest pulled value, even if null."""
    return null_if_nan(
        f"max_by(value, if({is_line_item(statement, line_item)}, pulled_at, NULL))"
    )


def pivot_statements(statements: DataFrame) -> DataFrame:
    """Pivot to one row per ticker and period end (including null), using the latest pull of each line item.

    A single aggregation selects the pull, pivots, and combines the two statements for each date.
    It is partially aggregated before the shuffle and also works on streaming DataFrames.
    """
    return statements.groupBy(*PERIOD_KEY).agg(
        *aliased_columns(
            **{name: latest_value(*item) for name, item in LINE_ITEMS.items()},
            has_diluted_eps=f"bool_or({is_line_item(*LINE_ITEMS['diluted_eps'])})",
            has_income="bool_or(statement = 'income')",
            has_balance="bool_or(statement = 'balance')",
        )
    )


def extract_income_figures(statements: DataFrame) -> DataFrame:
    """Return the panel figures for each income period, using the balance sheet with exactly the same date.

    A row with a null ``period_end`` represents the ticker's income cells whose date could not be parsed.
    """
    return (
        pivot_statements(statements)
        .where("has_income")
        .selectExpr(
            *PERIOD_KEY, *aliased_exprs(**_INCOME_PERIOD_FIGURES), "has_balance"
        )
    )


def get_income_periods(statements: DataFrame) -> DataFrame:
    """Return the distinct pairs of ticker and non-null period end that have an income statement."""
    return (
        statements.where("statement = 'income' AND period_end IS NOT NULL")
        .select(*PERIOD_KEY)
        .distinct()
    )


def label_quarters(periods: DataFrame) -> DataFrame:
    """Add each period's calendar quarter and the number of the ticker's periods that fall in it."""
    return periods.selectExpr("*", f"{quarter_of('period_end')} AS quarter").selectExpr(
        "*", "count(*) OVER (PARTITION BY ticker, quarter) AS periods_in_quarter"
    )


def unbalanced_statements(statements: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find statements that violate their accounting identity beyond a relative tolerance, if no term is missing."""
    checks = [
        named_struct(
            statement=literal(statement),
            total=latest_value(statement, total),
            sum_of_parts=" + ".join(latest_value(statement, part) for part in parts),
        )
        for statement, (total, *parts) in ACCOUNTING_IDENTITIES.items()
    ]
    return (
        statements.where("period_end IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(*aliased_columns(checks=f"array({', '.join(checks)})"))
        .selectExpr(*PERIOD_KEY, "inline(checks)")
        .selectExpr("*", f"{relative_error('sum_of_parts', 'total')} AS gap")
        .where(f"gap > {literal(tolerance)}")
    )


def restatements(statements: DataFrame) -> DataFrame:
    """Return each pull that restated, filled or blanked a cell, with the previous pull's timestamp and value."""
    cells = statements.where("period_end IS NOT NULL").selectExpr(
        *CELL_KEY, "pulled_at", f"{null_if_nan('value')} AS new_value"
    )
    # Few cells ever change, so find them with an aggregation first to avoid sorting every pull.
    changed_keys = (
        cells.groupBy(*CELL_KEY)
        .agg(*aliased_columns(changes=has_multiple_values("new_value")))
        .where("changes")
    )
    pulls = lookup_join(cells, changed_keys, CELL_KEY, "left_semi").distinct()
    return (
        Series.of(materialize(pulls), CELL_KEY, ["pulled_at"])
        .shifted(1, previous_pulled_at="pulled_at", old_value="new_value")
        .rows.where(
            "previous_pulled_at IS NOT NULL AND old_value IS DISTINCT FROM new_value"
        )
        .selectExpr(
            *CELL_KEY,
            "pulled_at",
            "previous_pulled_at",
            "old_value",
            "new_value",
            """CASE WHEN old_value IS NULL THEN 'filled'
                    WHEN new_value IS NULL THEN 'blanked' ELSE 'restated' END AS change""",
        )
    )
