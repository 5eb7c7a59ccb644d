"""Transform vendor statements, price bars and share counts into the company-quarter panel."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelwatch.functions.calendar import quarter_of
from panelwatch.functions.sql import literal, aliased_columns
from panelwatch.operators.bars import with_period_end_price
from panelwatch.operators.joins import fits_broadcast
from panelwatch.operators.statements import extract_income_figures, get_income_periods
from panelwatch.schemas import VENDOR_PANEL_SCHEMA

_REJECTION_REASON = """CASE WHEN fetch_error IS NOT NULL THEN concat('the fetch failed: ', fetch_error)
                     WHEN undated THEN 'an income statement has an unreadable period end' END"""


@dataclass(frozen=True)
class VendorData:
    """The landed vendor tables, and the universe of tickers to ingest from them."""

    universe: DataFrame
    company_info: DataFrame
    statements: DataFrame
    price_bars: DataFrame

    def as_of(self, cutoff: datetime) -> VendorData:
        """Filter to statements and bars pulled by ``cutoff``. The universe and company info are not versioned."""
        predicate = f"pulled_at <= {literal(cutoff)}"
        return replace(
            self,
            statements=self.statements.where(predicate),
            price_bars=self.price_bars.where(predicate),
        )

    def of_tickers(self, tickers: DataFrame) -> VendorData:
        """Filter the universe to ``tickers``. If broadcastable, also filter statements and bars before any shuffle."""
        filtered = replace(
            self, universe=self.universe.join(tickers, "ticker", "left_semi")
        )
        if not fits_broadcast(tickers):
            return filtered
        statements, bars = (
            df.join(broadcast(tickers), "ticker", "left_semi")
            for df in (self.statements, self.price_bars)
        )
        return replace(filtered, statements=statements, price_bars=bars)


def standardize_panel(vendor: VendorData) -> DataFrame:
    """Build one panel row per universe ticker and income period, including its ``period_end``.

    A ticker whose fetch failed, or that has an undated income statement, is excluded entirely. Two
    period ends in the same calendar quarter are both kept so that the duplicate rule can report them.
    """
    return build_panel_rows(
        extract_income_figures(vendor.statements),
        vendor,
        get_income_periods(vendor.statements),
    )


def build_panel_rows(
    figures: DataFrame, vendor: VendorData, period_ends: DataFrame | None = None
) -> DataFrame:
    """Enrich :func:`extract_income_figures` output with quarter, price and share count, and drop rejected tickers."""
    return (
        with_period_end_price(figures, vendor.price_bars, period_ends)
        .selectExpr(
            "*",
            f"{quarter_of('period_end')} AS quarter",
            "bool_and(period_end IS NOT NULL) OVER (PARTITION BY ticker) AS _all_dated",
        )
        .join(vendor.universe, "ticker", "left_semi")
        .join(_select_company_attributes(vendor.company_info), "ticker", "left")
        .where("_all_dated AND fetch_error IS NULL")
        .selectExpr(*VENDOR_PANEL_SCHEMA.names)
    )


def with_shares(periods: DataFrame, company_info: DataFrame) -> DataFrame:
    """Add the current share count, in millions, to all of a ticker's periods. Zero means unknown and becomes null."""
    return periods.join(
        _select_company_attributes(company_info).drop("fetch_error"), "ticker", "left"
    )


def ingest_status(vendor: VendorData, figures: DataFrame | None = None) -> DataFrame:
    """Return each universe ticker's status: ``ok`` with a period count, ``empty``, or ``rejected`` with a reason.

    Pass the output of :func:`extract_income_figures` as ``figures`` to avoid rescanning the statements.
    """
    income = (
        vendor.statements.where("statement = 'income'") if figures is None else figures
    )
    periods = income.groupBy("ticker").agg(
        *aliased_columns(
            dated="count(DISTINCT period_end)", undated="bool_or(period_end IS NULL)"
        )
    )
    return (
        vendor.universe.join(
            _select_company_attributes(vendor.company_info), "ticker", "left"
        )
        .join(periods, "ticker", "left")
        .selectExpr("*", f"{_REJECTION_REASON} AS detail")
        .selectExpr(
            "ticker",
            "CASE WHEN detail IS NOT NULL THEN 'rejected' WHEN dated > 0 THEN 'ok' ELSE 'empty' END AS status",
            "if(detail IS NULL, coalesce(dated, 0), 0) AS quarters",
            "detail",
        )
    )


def rejected_tickers(figures: DataFrame, company_info: DataFrame) -> DataFrame:
    """Return the tickers in :func:`extract_income_figures` output that must be excluded entirely, with the reason."""
    return (
        figures.groupBy("ticker")
        .agg(*aliased_columns(undated="bool_or(period_end IS NULL)"))
        .join(_select_company_attributes(company_info), "ticker", "left")
        .selectExpr("ticker", f"{_REJECTION_REASON} AS detail")
        .where("detail IS NOT NULL")
    )


def _select_company_attributes(company_info: DataFrame) -> DataFrame:
    return company_info.selectExpr(
        "ticker", "nullif(shares_outstanding, 0) / 1e6 AS shares_out_mm", "fetch_error"
    )
