"""Year-over-year growth and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import (
    is_valid_quarter,
    quarter_to_index,
    index_to_quarter,
)
from panelwatch.functions.numbers import (
    finite_or_null,
    is_finite,
    null_if_nan,
    safe_divide,
)
from panelwatch.functions.sql import aliased_exprs, literal, aliased_columns, quoted
from panelwatch.operators.layout import Layout
from panelwatch.operators.series import Series

# Year-over-year lag in rows; minimum sample size per entity; outlier threshold in standard deviations.
PERIODS_PER_YEAR = 4
MIN_GROWTH_VALUES = 4
STD_THRESHOLD = 3.0

_MOMENTS = {
    "growth_count": "count",
    "_mean": "avg",
    "_sd": "stddev_samp",
    "growth_min": "min",
    "growth_max": "max",
}

# Any infinite value makes an entity's mean and standard deviation null. A constant series gets a standard
# deviation of exactly zero, regardless of floating-point error from merging partial aggregates.
_ALL_FINITE = f"{is_finite('growth_min')} AND {is_finite('growth_max')}"
_STATISTIC_EXPRS = {
    "growth_mean": f"if({_ALL_FINITE}, _mean, NULL)",
    "growth_sd": f"if({_ALL_FINITE} AND growth_count > 1, if(growth_min = growth_max, 0D, {null_if_nan('_sd')}), NULL)",
}
_IS_TESTABLE = f"(growth_count >= {MIN_GROWTH_VALUES} AND growth_sd > 0) IS TRUE"


def with_growth(
    series: Series,
    measure: str = "revenue_mm",
    name: str = "revenue_yoy",
    fill: bool = True,
) -> Series:
    """Add fractional growth relative to the value four rows earlier.

    The lag is row-based, so gaps and duplicate periods shift the base. With ``fill``, missing
    values are forward-filled first. A nonzero value divided by zero is infinite; 0/0 is null.
    """
    value = null_if_nan(f"double({quoted(measure)})")
    if fill:
        series = series.filled(value, _level=0, _base=PERIODS_PER_YEAR)
    else:
        series = series.with_columns(_level=value).shifted(
            PERIODS_PER_YEAR, _base="_level"
        )
    return series.with_columns(
        **{name: f"{safe_divide('_level', '_base')} - 1"}
    ).without("_level", "_base")


def with_statistics(series: Series, growth_column: str = "revenue_yoy") -> Series:
    """Add ``growth_count``, ``growth_mean`` and ``growth_sd`` over each entity's full history."""
    return series.totals(**_moments(growth_column)).with_columns(**_STATISTIC_EXPRS)


def with_running_statistics(
    series: Series, growth_column: str = "revenue_yoy"
) -> Series:
    """Like :func:`with_statistics`, but over an expanding window that includes the current row.

    Squared deviations are summed with Welford's algorithm, which is numerically stable on low-variance series.
    """
    value = quoted(growth_column)
    return (
        series.running(
            growth_count=("sum", f"bigint({value} IS NOT NULL)"),
            _sum=("sum", value),
            growth_min=("min", value),
            growth_max=("max", value),
        )
        .with_columns(_mean="try_divide(_sum, growth_count)")
        .running(
            _squares=(
                "sum",
                f"pow({value} - _mean, 2) * try_divide(growth_count, growth_count - 1)",
            )
        )
        .with_columns(_sd="sqrt(try_divide(_squares, growth_count - 1))")
        .with_columns(**_STATISTIC_EXPRS)
    )


def is_outlier(threshold: str, growth_column: str = "revenue_yoy") -> str:
    """Build a predicate for growth strictly more than ``threshold`` standard deviations from the mean. Never null."""
    return f"({_IS_TESTABLE} AND abs({quoted(growth_column)} - growth_mean) > ({threshold}) * growth_sd) IS TRUE"


def forward_fill(
    panel: DataFrame,
    measure: str = "revenue_mm",
    name: str = "revenue_filled",
    layout: Layout | None = None,
) -> DataFrame:
    """Forward-fill ``measure`` within each entity and mark the filled rows with ``was_filled``."""
    layout = layout or Layout.of(panel)
    value = null_if_nan(f"double({quoted(measure)})")
    return (
        layout.histories(panel, measure)
        .filled(value, **{name: 0})
        .rows.selectExpr(
            *map(quoted, (*layout.columns, name)),
            f"{value} IS NULL AND {quoted(name)} IS NOT NULL AS was_filled",
        )
    )


def revenue_growth(panel: DataFrame) -> DataFrame:
    """Return each row's revenue growth, with and without forward-filling missing revenue."""
    layout = Layout.of(panel)
    series = layout.histories(panel, "revenue_mm")
    growth_series = with_growth(
        series.widened(with_growth(series).rows),
        name="revenue_yoy_unfilled",
        fill=False,
    )
    return growth_series.rows.select(
        *layout.columns, "revenue_yoy", "revenue_yoy_unfilled"
    )


def growth_statistics(
    panel: DataFrame, measure: str = "revenue_mm", layout: Layout | None = None
) -> DataFrame:
    """Return each entity's growth count, mean and sample standard deviation, and whether the outlier test applies."""
    layout = layout or Layout.of(panel)
    entity = quoted(layout.entity)
    return (
        with_growth(layout.histories(panel, measure), measure, "_growth")
        .rows.groupBy(entity)
        .agg(*aliased_columns(**_moments("_growth")))
        .selectExpr(entity, "growth_count", *aliased_exprs(**_STATISTIC_EXPRS))
        .selectExpr("*", f"{_IS_TESTABLE} AS testable")
    )


def flag_growth_outliers(
    df: DataFrame,
    layout: Layout,
    measure: str,
    name: str,
    std_threshold: float = STD_THRESHOLD,
) -> DataFrame:
    """Add the measure's growth as ``name`` and an ``is_outlier`` flag to any table keyed by entity and period."""
    series = with_statistics(with_growth(layout.histories(df), measure, name), name)
    return series.rows.selectExpr(
        *map(quoted, (*df.columns, name)),
        f"{is_outlier(literal(std_threshold), name)} AS is_outlier",
    )


def calendar_growth(panel: DataFrame) -> DataFrame:
    """Compute revenue growth against the same quarter of the prior year, using the highest ``row_id`` per key.

    ``base_shifted`` marks the keys for which a four-row lag would use a different base quarter.
    """
    series = Layout.of(panel).histories(panel, "revenue_mm")
    lagged = series.shifted(
        PERIODS_PER_YEAR, _base_quarter="coalesce(quarter, '')"
    ).rows
    prior_year_frame = f"_number RANGE BETWEEN {PERIODS_PER_YEAR} PRECEDING AND {PERIODS_PER_YEAR} PRECEDING"
    return (
        lagged.where(is_valid_quarter("quarter"))
        .groupBy("ticker", "quarter")
        .agg(
            *aliased_columns(
                revenue_mm=null_if_nan("max_by(revenue_mm, row_id)"),
                _base_quarter="max_by(_base_quarter, row_id)",
                _number=quarter_to_index("quarter"),
            )
        )
        .selectExpr(
            "*",
            f"max(revenue_mm) OVER (PARTITION BY ticker ORDER BY {prior_year_frame}) AS base_revenue_mm",
        )
        .selectExpr(
            "ticker",
            "quarter",
            "revenue_mm",
            "base_revenue_mm",
            f"try_divide({finite_or_null('revenue_mm')}, {finite_or_null('base_revenue_mm')}) - 1 AS calendar_yoy",
            f"(_base_quarter <> {index_to_quarter(f'_number - {PERIODS_PER_YEAR}')}) IS TRUE AS base_shifted",
        )
    )


def _moments(growth_column: str) -> dict[str, str]:
    return {
        name: f"{function}({quoted(growth_column)})"
        for name, function in _MOMENTS.items()
    }
