"""Alternative revenue growth outlier detectors, each addressing a limitation of the standard rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import is_finite
from panelwatch.functions.sql import literal
from panelwatch.operators.growth import (
    MIN_GROWTH_VALUES,
    STD_THRESHOLD,
    is_outlier,
    with_growth,
    with_running_statistics,
    with_statistics,
)
from panelwatch.operators.layout import Layout
from panelwatch.operators.segments import materialize
from panelwatch.operators.series import Series

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
MAD_TO_SD = 1.4826


def point_in_time_outliers(
    panel: DataFrame, std_threshold: float = STD_THRESHOLD
) -> DataFrame:
    """Return rows that the growth rule flags using point-in-time statistics, full-history statistics, or both."""
    layout = Layout.of(panel)
    outlier_condition = is_outlier(literal(std_threshold))
    growth = with_growth(layout.histories(panel, "revenue_mm")).select("revenue_yoy")
    full_history_flags = with_statistics(growth).select(
        "revenue_yoy", flagged_now=outlier_condition
    )
    return (
        with_running_statistics(growth.widened(full_history_flags.rows))
        .rows.selectExpr(
            *layout.columns,
            "revenue_yoy",
            f"{outlier_condition} AS flagged_then",
            "flagged_now",
        )
        .where("flagged_then OR flagged_now")
    )


def robust_outliers(panel: DataFrame, threshold: float = STD_THRESHOLD) -> DataFrame:
    """Return growth outliers using each company's median and MAD, so a spike cannot mask itself."""
    layout = Layout.of(panel)
    tie_breakers = (layout.period, *layout.tie_break)

    def with_median_and_mad(histories: Series) -> DataFrame:
        return (
            _finite_growth(histories)
            .reordered(["revenue_yoy", *tie_breakers])
            .quantiles(growth_median=0.5)
            .where(f"series_length >= {MIN_GROWTH_VALUES}")
            .select("growth_median", _distance="abs(revenue_yoy - growth_median)")
            .reordered(["_distance", *tie_breakers])
            .quantiles(growth_mad=0.5)
            .rows.select(*layout.columns, "revenue_yoy", "growth_median", "growth_mad")
        )

    robust_z = (
        f"try_divide(revenue_yoy - growth_median, {literal(MAD_TO_SD)} * growth_mad)"
    )
    return (
        layout.histories(panel, "revenue_mm")
        .separately(with_median_and_mad)
        .selectExpr("*", f"{robust_z} AS robust_z")
        .where(f"abs(robust_z) > {literal(threshold)}")
    )


def peer_outliers(
    panel: DataFrame, company_info: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return rows with growth more than ``iqr_multiplier`` IQRs outside the quartiles for their sector and quarter.

    The quartiles are exact. Sector groups grow with the panel, so they are ranked in segments.
    """
    layout = Layout.of(panel)
    sector_growth_df = (
        _finite_growth(layout.histories(panel, "revenue_mm"))
        .joined(company_info.select("ticker", "sector"))
        .rows.select(*layout.columns, "sector", "revenue_yoy")
        .where("sector IS NOT NULL AND quarter IS NOT NULL")
    )
    peer_groups = Series.of(
        materialize(sector_growth_df),
        ["sector", "quarter"],
        ["revenue_yoy", layout.entity, *layout.tie_break],
    )
    quartile_distance = "greatest(peer_q1 - revenue_yoy, revenue_yoy - peer_q3)"
    return (
        peer_groups.quantiles(peer_q1=0.25, peer_q3=0.75)
        .rows.withColumnRenamed("series_length", "peers")
        .where(f"peers >= {MIN_GROWTH_VALUES} AND peer_q1 < peer_q3")
        .where(f"{quartile_distance} > {literal(iqr_multiplier)} * (peer_q3 - peer_q1)")
        .select(*layout.columns, "sector", "revenue_yoy", "peers", "peer_q1", "peer_q3")
    )


def _finite_growth(histories: Series) -> Series:
    return with_growth(histories).select("revenue_yoy").where(is_finite("revenue_yoy"))
