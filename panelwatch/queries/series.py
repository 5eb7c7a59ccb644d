"""Per-company time series queries: forward-filled revenue, growth, price runs and missing quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import growth, prices, profiles
from panelwatch.schemas import MEASURES
from panelwatch.sources.inputs import read_panel

WELL_FORMED_SQL = "regexp_full_match(quarter, '[0-9]{4}Q[1-4]')"
QUARTER_NUMBER_SQL = (
    "TRY_CAST(quarter[1:4] AS INT) * 4 + TRY_CAST(quarter[6] AS INT) - 1"
)

MEASURES_SQL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in MEASURES
)

CLEAN_PANEL_SQL = (
    f"SELECT row_id, ticker, quarter, {MEASURES_SQL} FROM quarterly_financials"
)

# The next two queries read from a ``panel`` relation, which the enclosing query must define.
GROWTH_OF_PANEL_SQL = """
    SELECT *, nullif(revenue_filled / (lag(revenue_filled, 4) OVER w + 0.0) - 1, 'nan') AS revenue_yoy,
           nullif(revenue_mm / (lag(revenue_mm, 4) OVER w + 0.0) - 1, 'nan') AS revenue_yoy_unfilled
    FROM (SELECT *, last_value(revenue_mm IGNORE NULLS)
                        OVER (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id) AS revenue_filled
          FROM panel WHERE ticker IS NOT NULL)
    WINDOW w AS (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id)"""

RUNS_OF_PANEL_SQL = """
    SELECT *, count(*) OVER (PARTITION BY ticker, run_no) AS run_length
    FROM (SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id)::BIGINT AS run_no
          FROM (SELECT *, if(isfinite(quarter_end_price) AND quarter_end_price = lag(quarter_end_price)
                             OVER (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id), 0, 1) AS starts
                FROM panel WHERE ticker IS NOT NULL))"""

GROWTH_SQL = f"WITH panel AS ({CLEAN_PANEL_SQL}) {GROWTH_OF_PANEL_SQL}"


def forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill missing revenue with each company's last non-null value."""
    return growth.forward_fill(read_panel(spark, input_dir))


FORWARD_FILL_SQL = f"""
    SELECT row_id, ticker, quarter, revenue_filled,
           revenue_mm IS NULL AND revenue_filled IS NOT NULL AS was_filled
    FROM ({GROWTH_SQL})"""


def yoy_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute year-over-year (YoY) revenue growth using a four-row lag, with and without forward filling."""
    return growth.revenue_growth(read_panel(spark, input_dir))


YOY_GROWTH_SQL = f"SELECT row_id, ticker, quarter, revenue_yoy, revenue_yoy_unfilled FROM ({GROWTH_SQL})"


def growth_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's revenue growth count, mean, standard deviation and eligibility for the outlier rule."""
    return growth.growth_statistics(read_panel(spark, input_dir))


GROWTH_STATS_SQL = f"""
    SELECT ticker, count(revenue_yoy) AS growth_count,
           if(bool_and(isfinite(revenue_yoy)), avg(revenue_yoy), NULL) AS growth_mean,
           if(bool_and(isfinite(revenue_yoy)),
              stddev_samp(revenue_yoy) FILTER (isfinite(revenue_yoy)), NULL) AS growth_sd,
           coalesce(growth_count >= 4 AND growth_sd > 0, false) AS testable
    FROM ({GROWTH_SQL}) GROUP BY ticker"""


def price_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group consecutive identical prices into runs and return each row's run number and run length."""
    return prices.price_runs(read_panel(spark, input_dir))


PRICE_RUNS_SQL = f"""
    WITH panel AS ({CLEAN_PANEL_SQL})
    SELECT row_id, ticker, quarter, quarter_end_price, run_no, run_length FROM ({RUNS_OF_PANEL_SQL})"""


def calendar_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute YoY growth by calendar quarter and mark rows where a four-row lag uses a different base quarter."""
    return growth.calendar_growth(read_panel(spark, input_dir))


CALENDAR_GROWTH_SQL = f"""
    WITH latest AS (
        SELECT *, row_number() OVER w > 4 AS has_base, lag(quarter, 4) OVER w AS base_quarter,
               printf('%04dQ%s', TRY_CAST(quarter[1:4] AS INT) - 1, quarter[6]) AS year_earlier
        FROM ({CLEAN_PANEL_SQL}) WHERE ticker IS NOT NULL
        WINDOW w AS (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id)
        QUALIFY {WELL_FORMED_SQL} AND row_id = max(row_id) OVER (PARTITION BY ticker, quarter))
    SELECT a.ticker, a.quarter, a.revenue_mm, b.revenue_mm AS base_revenue_mm,
           if(isfinite(a.revenue_mm) AND isfinite(b.revenue_mm) AND b.revenue_mm <> 0,
              a.revenue_mm / b.revenue_mm - 1, NULL) AS calendar_yoy,
           a.has_base AND a.base_quarter IS DISTINCT FROM a.year_earlier AS base_shifted
    FROM latest a LEFT JOIN latest b ON b.ticker = a.ticker AND b.quarter = a.year_earlier"""


def quarter_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each company's missing quarters, which silently shift the base period for YoY growth."""
    return profiles.quarter_gaps(read_panel(spark, input_dir))


QUARTER_GAPS_SQL = f"""
    SELECT ticker, printf('%04dQ%d', (n + 1) // 4, (n + 1) % 4 + 1) AS first_missing,
           printf('%04dQ%d', (later - 1) // 4, (later - 1) % 4 + 1) AS last_missing,
           later - n - 1 AS quarters_missing
    FROM (SELECT *, lead(n) OVER (PARTITION BY ticker ORDER BY n) AS later
          FROM (SELECT DISTINCT ticker, {QUARTER_NUMBER_SQL} AS n
                FROM quarterly_financials WHERE ticker IS NOT NULL AND {WELL_FORMED_SQL}))
    WHERE later > n + 1"""
