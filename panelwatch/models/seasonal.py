"""Estimate expected quarterly revenue from each company's trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import is_valid_quarter, quarter_to_index
from panelwatch.functions.numbers import is_finite
from panelwatch.functions.sql import aliased_columns
from panelwatch.schemas import KEY


def expected_revenue(panel: DataFrame, min_quarters: int = 12) -> DataFrame:
    """Fit log revenue per company by least squares, with one slope and an intercept per season.

    Centering time and revenue within each season eliminates the four intercepts and leaves the slope as a
    ratio of two sums. Each key is deduplicated to its last row, so window size is bounded by the number of quarters.
    """
    season_window = "OVER (PARTITION BY ticker, _season)"
    company_window = "OVER (PARTITION BY ticker)"
    quarter_index = quarter_to_index("quarter")
    return (
        panel.where(f"ticker IS NOT NULL AND {is_valid_quarter('quarter')}")
        .groupBy(*KEY)
        .agg(*aliased_columns(revenue_mm="max_by(revenue_mm, row_id)"))
        .where(f"revenue_mm > 0 AND {is_finite('revenue_mm')}")
        .selectExpr(
            "*",
            f"{quarter_index} AS _time",
            f"{quarter_index} % 4 AS _season",
            "ln(revenue_mm) AS _log",
        )
        .selectExpr(
            "*",
            f"_time - avg(_time) {season_window} AS _centered",
            f"avg(_log) {season_window} AS _level",
        )
        .selectExpr(
            "*",
            f"sum(_centered * (_log - _level)) {company_window} AS _covariation",
            f"sum(_centered * _centered) {company_window} AS _variation",
            f"count(*) {company_window} AS _quarters",
            f"bit_count(bit_or(shiftleft(1, _season)) {company_window}) AS _seasons",
        )
        .where(f"_quarters >= {min_quarters} AND _seasons = 4")
        .selectExpr(
            *KEY,
            "revenue_mm",
            "exp(_level + _centered * try_divide(_covariation, _variation)) AS expected_revenue_mm",
        )
        .selectExpr("*", "try_divide(revenue_mm, expected_revenue_mm) AS revenue_ratio")
    )
