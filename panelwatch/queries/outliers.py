"""Variants of the revenue growth outlier rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.calendar import quarter_of
from panelwatch.functions.numbers import is_finite
from panelwatch.functions.sql import aliased_columns
from panelwatch.operators import outliers
from panelwatch.operators.clipping import clip_outliers
from panelwatch.operators.growth import flag_growth_outliers
from panelwatch.operators.layout import Layout
from panelwatch.queries.series import GROWTH_SQL
from panelwatch.sources.inputs import read_panel, read_table

# Predicate template: true if a row's growth is an outlier within the given window.
_OUTLIER_IN_WINDOW_SQL = """coalesce(
    count(revenue_yoy) OVER {0} >= 4 AND bool_and(isfinite(revenue_yoy)) OVER {0}
    AND min(revenue_yoy) OVER {0} < max(revenue_yoy) OVER {0}
    AND abs(revenue_yoy - avg(revenue_yoy) OVER {0})
        > 3 * stddev_samp(revenue_yoy) FILTER (isfinite(revenue_yoy)) OVER {0}, false)"""


def point_in_time_outlier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the growth rule by comparing point-in-time flags with full-history flags."""
    return outliers.point_in_time_outliers(read_panel(spark, input_dir))


POINT_IN_TIME_OUTLIER_SQL = f"""
    SELECT row_id, ticker, quarter, revenue_yoy,
           {_OUTLIER_IN_WINDOW_SQL.format("so_far")} AS flagged_then,
           {_OUTLIER_IN_WINDOW_SQL.format("whole")} AS flagged_now
    FROM ({GROWTH_SQL})
    WINDOW whole AS (PARTITION BY ticker), so_far AS (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id)
    QUALIFY flagged_then OR flagged_now"""


def robust_growth_outlier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find growth outliers by median absolute deviation (MAD), which also detects spikes in short histories."""
    return outliers.robust_outliers(read_panel(spark, input_dir))


ROBUST_GROWTH_OUTLIER_SQL = f"""
    SELECT *, median(abs(revenue_yoy - growth_median)) OVER (PARTITION BY ticker) AS growth_mad,
           (revenue_yoy - growth_median) / (1.4826 * growth_mad) AS robust_z
    FROM (SELECT row_id, ticker, quarter, revenue_yoy, median(revenue_yoy) OVER t AS growth_median
          FROM ({GROWTH_SQL}) WHERE isfinite(revenue_yoy)
          WINDOW t AS (PARTITION BY ticker) QUALIFY count(*) OVER t >= 4)
    QUALIFY growth_mad > 0 AND abs(robust_z) > 3"""


def peer_growth_outlier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find revenue growth outliers within each sector and quarter using the interquartile range (IQR)."""
    return outliers.peer_outliers(
        read_panel(spark, input_dir), read_table(spark, input_dir, "company_info")
    )


PEER_GROWTH_OUTLIER_SQL = f"""
    SELECT row_id, ticker, quarter, sector, revenue_yoy, count(*) OVER g AS peers,
           quantile_cont(revenue_yoy, 0.25) OVER g AS peer_q1, quantile_cont(revenue_yoy, 0.75) OVER g AS peer_q3
    FROM ({GROWTH_SQL}) JOIN company_info USING (ticker)
    WHERE isfinite(revenue_yoy) AND quarter IS NOT NULL AND sector IS NOT NULL
    WINDOW g AS (PARTITION BY sector, quarter)
    QUALIFY peers >= 4 AND peer_q1 < peer_q3 AND (peer_q1 - revenue_yoy > 3 * (peer_q3 - peer_q1)
                                                  OR revenue_yoy - peer_q3 > 3 * (peer_q3 - peer_q1))"""


def iterative_outlier_clipping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply iterative sigma clipping to revenue growth to find outliers masked by larger spikes."""
    return clip_outliers(read_panel(spark, input_dir))


ITERATIVE_OUTLIER_CLIPPING_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT row_id, ticker, quarter, revenue_yoy, 0 AS round_no, false AS flagged
        FROM ({GROWTH_SQL}) WHERE revenue_yoy IS NOT NULL
        UNION ALL
        SELECT * FROM (SELECT row_id, ticker, quarter, revenue_yoy, round_no + 1,
                              {_OUTLIER_IN_WINDOW_SQL.format("t")} AS is_outlier
                       FROM passes WHERE NOT flagged WINDOW t AS (PARTITION BY ticker))
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY ticker))
    SELECT row_id, ticker, quarter, revenue_yoy, round_no FROM passes WHERE flagged"""


def supplier_growth_outlier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the growth rule to a different panel dataset: quarterly shipped revenue per supplier."""
    supplier_revenue = (
        read_table(spark, input_dir, "lineitem")
        .where(
            f"l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND {is_finite('l_extendedprice')}"
        )
        .groupBy(
            "l_suppkey", *aliased_columns(quarter_start="trunc(l_shipdate, 'quarter')")
        )
        .agg(
            *aliased_columns(revenue_cents="sum(bigint(round(l_extendedprice * 100)))")
        )
        .selectExpr(
            "l_suppkey", f"{quarter_of('quarter_start')} AS quarter", "revenue_cents"
        )
    )
    supplier_layout = Layout(
        entity="l_suppkey", period="quarter", one_row_per_period=True
    )
    return flag_growth_outliers(
        supplier_revenue, supplier_layout, measure="revenue_cents", name="revenue_yoy"
    )


SUPPLIER_GROWTH_OUTLIER_SQL = f"""
    SELECT *, {_OUTLIER_IN_WINDOW_SQL.format("(PARTITION BY l_suppkey)")} AS is_outlier
    FROM (SELECT *, nullif(revenue_cents::DOUBLE / lag(revenue_cents, 4)
                           OVER (PARTITION BY l_suppkey ORDER BY quarter) - 1, 'nan') AS revenue_yoy
          FROM (SELECT l_suppkey, printf('%04dQ%d', year(l_shipdate), quarter(l_shipdate)) AS quarter,
                       sum(round(l_extendedprice * 100)::BIGINT)::BIGINT AS revenue_cents
                FROM lineitem
                WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_extendedprice)
                GROUP BY ALL))"""
