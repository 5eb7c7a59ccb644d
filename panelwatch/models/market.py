"""Separate a company's growth surprises from its baseline growth and from market-wide shocks.

Log growth is fitted by least squares with ticker and quarter fixed effects. Given the
quarter effects, a ticker's effect is its mean residual. Substituting that leaves a linear
system in the quarter effects alone, which is solved by conjugate gradients. Each iteration is one
aggregation, and only vectors with one value per calendar quarter are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from panelwatch.functions.calendar import is_valid_quarter, quarter_to_index
from panelwatch.functions.numbers import is_finite
from panelwatch.functions.sql import typed_literal, aliased_columns
from panelwatch.operators.growth import with_growth
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.session import checkpoint

# The fit has converged when every quarter's mean residual is within this tolerance of zero.
TOLERANCE = 1e-12


def market_adjusted_growth(panel: DataFrame) -> DataFrame:
    """Return each valid row's ``growth_ratio``, fitted ``expected_ratio``, and their quotient as ``surprise``."""
    layout = Layout.of(panel)
    growth_df = checkpoint(
        with_growth(layout.histories(panel, "revenue_mm"))
        .rows.where(
            f"{is_finite('revenue_yoy')} AND revenue_yoy > -1 AND {is_valid_quarter('quarter')}"
        )
        .selectExpr(
            *layout.columns,
            "1 + revenue_yoy AS growth_ratio",
            f"{quarter_to_index('quarter')} AS slot",
        )
    )
    companies_df = checkpoint(
        growth_df.groupBy("ticker", "slot")
        .agg(*aliased_columns(n="count(*)", mean="avg(ln(growth_ratio))"))
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                cells="collect_list(struct(slot, n, mean))", total="sum(n)"
            )
        )
    )
    quarter_effect = _fit_quarter_effects(companies_df)
    company_effect = _company_mean(f"cell.mean - {quarter_effect('cell.slot')}")
    return (
        lookup_join(
            growth_df,
            companies_df.selectExpr("ticker", f"{company_effect} AS own"),
            ["ticker"],
        )
        .selectExpr(
            *layout.columns,
            "growth_ratio",
            f"exp(own + {quarter_effect('slot')}) AS expected_ratio",
        )
        .selectExpr("*", "try_divide(growth_ratio, expected_ratio) AS surprise")
    )


def _fit_quarter_effects(companies_df: DataFrame) -> Callable[[str], str]:
    """Fit the quarter effects and return a function mapping a quarter index to its effect, both as SQL expressions."""
    quarter_indices, counts, residual = _centered_sums(companies_df, "cell.mean")
    effects, direction, prev_rho = (
        np.zeros(len(quarter_indices)),
        np.zeros(len(quarter_indices)),
        1.0,
    )
    for _ in range(10 * len(quarter_indices) + 1):
        mean_residual = residual / counts
        if np.all(np.abs(mean_residual) <= TOLERANCE):
            return lambda index_expr: _lookup_slot_value(
                index_expr, quarter_indices, effects
            )
        rho = residual @ mean_residual
        direction = mean_residual + direction * rho / prev_rho
        prev_rho = rho
        *_, matvec = _centered_sums(
            companies_df, _lookup_slot_value("cell.slot", quarter_indices, direction)
        )
        step_size = rho / (direction @ matvec)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matvec,
        )
    raise ArithmeticError("the quarter effects did not converge")


def _centered_sums(companies_df: DataFrame, value_expr: str) -> np.ndarray:
    """Return each quarter's index, row count and sum of ``value_expr`` after subtracting company means."""
    sums_df = (
        companies_df.selectExpr("cells", f"{_company_mean(value_expr)} AS center")
        .selectExpr("center", "explode(cells) AS cell")
        .groupBy("cell.slot")
        .agg(
            *aliased_columns(
                n="sum(cell.n)", centered=f"sum(cell.n * ({value_expr} - center))"
            )
        )
    )
    return np.array(sorted(sums_df.collect()), dtype=float).reshape(-1, 3).T


def _company_mean(value_expr: str) -> str:
    return f"aggregate(cells, 0D, (so_far, cell) -> so_far + cell.n * ({value_expr})) / total"


def _lookup_slot_value(
    index_expr: str, quarter_indices: np.ndarray, values: np.ndarray
) -> str:
    """Build SQL that looks up a quarter's value in an array literal."""
    if not len(quarter_indices):
        return "0D"
    offsets = (quarter_indices - quarter_indices[0]).astype(int)
    dense = np.zeros(offsets[-1] + 1)
    dense[offsets] = values
    return f"{typed_literal(dense.tolist(), 'array<double>')}[{index_expr} - {int(quarter_indices[0])}]"
