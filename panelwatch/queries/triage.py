"""Triage queries that cross-check flags on the stored panel against other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import triage
from panelwatch.queries.rules import (
    EPS_GAPS_OF_PANEL_SQL,
    EPS_RECONCILIATION_SQL,
    GROWTH_OUTLIER_SQL,
)
from panelwatch.queries.series import CLEAN_PANEL_SQL, GROWTH_SQL, PRICE_RUNS_SQL
from panelwatch.queries.vendor import (
    LATEST_CELLS_SQL,
    LOCAL_BARS_SQL,
    STANDARDIZE_PANEL_SQL,
    standardize_panel,
)
from panelwatch.sources.inputs import read_panel, read_table

_CELLS_BY_QUARTER_SQL = """
    SELECT *, printf('%04dQ%d', year(period_end), quarter(period_end)) AS quarter,
           if(isnan(value), NULL, value) AS figure
    FROM statements"""


def growth_outlier_triage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Annotate growth outliers with possible causes: a stock split, currency change, restatement or low base."""
    statements, price_bars = (
        read_table(spark, input_dir, table) for table in ("statements", "price_bars")
    )
    return triage.explain_growth_outliers(
        read_panel(spark, input_dir), statements, price_bars
    )


GROWTH_OUTLIER_TRIAGE_SQL = f"""
    WITH cells AS ({_CELLS_BY_QUARTER_SQL}),
    bases AS (
        SELECT row_id, lag(quarter, 4) OVER w AS base_quarter, lag(revenue_yoy, 4) OVER w AS base_growth
        FROM ({GROWTH_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id))
    SELECT row_id, ticker, quarter, revenue_yoy, base_quarter,
           EXISTS (SELECT 1 FROM ({LOCAL_BARS_SQL}) b WHERE b.ticker = o.ticker AND b.quarter = o.quarter
                   AND if(isnan(stock_splits), NULL, stock_splits) > 0) AS split_seen,
           (SELECT count(DISTINCT currency) > 1 FROM cells c
            WHERE c.ticker = o.ticker AND c.quarter IN (o.quarter, base_quarter)) AS currency_changed,
           EXISTS (SELECT 1 FROM cells c WHERE c.ticker = o.ticker AND c.quarter = o.quarter
                   AND statement = 'income' AND line_item = 'Total Revenue'
                   GROUP BY period_end HAVING count(DISTINCT figure) > 1) AS restated,
           coalesce(base_growth < -0.5, false) AS low_base
    FROM ({GROWTH_OUTLIER_SQL}) o JOIN bases USING (row_id)"""


def eps_mismatch_triage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify EPS mismatches by likely cause: units (cents vs. dollars), adjusted EPS or share-count convention."""
    return triage.explain_eps_mismatches(
        read_panel(spark, input_dir), read_table(spark, input_dir, "statements")
    )


EPS_MISMATCH_TRIAGE_SQL = f"""
    SELECT row_id, ticker, quarter, eps_reported, eps_computed, adjusted_eps,
           CASE WHEN abs(eps_reported / 100 - eps_computed) / abs(eps_computed) <= 0.02
                  OR abs(eps_reported * 100 - eps_computed) / abs(eps_computed) <= 0.02 THEN 'units'
                WHEN abs(eps_reported - adjusted_eps) / abs(adjusted_eps) <= 0.02 THEN 'adjusted'
                WHEN eps_diff_pct < 0.05 THEN 'share_convention' ELSE 'unexplained' END AS cause
    FROM ({EPS_RECONCILIATION_SQL})
    LEFT JOIN (SELECT ticker, quarter, last(figure ORDER BY period_end, pulled_at) AS adjusted_eps
               FROM ({_CELLS_BY_QUARTER_SQL}) WHERE statement = 'income' AND line_item = 'Adjusted EPS'
               GROUP BY ticker, quarter) USING (ticker, quarter)"""


def share_count_triage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify vendor panel EPS mismatches by whether using the current share count is the only cause."""
    statements = read_table(spark, input_dir, "statements")
    return triage.recheck_with_period_shares(
        standardize_panel(spark, input_dir), statements
    )


SHARE_COUNT_TRIAGE_SQL = f"""
    WITH panel AS ({STANDARDIZE_PANEL_SQL})
    SELECT ticker, period_end, eps_reported, eps_computed, shares_out_mm, period_shares_mm,
           CASE WHEN period_shares_mm IS NULL THEN 'no_period_count'
                WHEN abs(eps_reported - net_income_mm / period_shares_mm)
                     / abs(net_income_mm / period_shares_mm) <= 0.02 THEN 'share_count_changed'
                ELSE 'unexplained' END AS cause
    FROM ({EPS_GAPS_OF_PANEL_SQL})
    LEFT JOIN (SELECT ticker, period_end, nullif(figure, 0) / 1e6 AS period_shares_mm FROM ({LATEST_CELLS_SQL})
               WHERE statement = 'income' AND line_item = 'Diluted Average Shares') USING (ticker, period_end)
    WHERE eps_diff_pct > 0.02"""


def stale_price_crosscheck(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check stale price runs against a second source to distinguish a broken feed from an unchanged price."""
    closes = read_table(spark, input_dir, "exchange_closes")
    return triage.crosscheck_stale_runs(read_panel(spark, input_dir), closes)


STALE_PRICE_CROSSCHECK_SQL = f"""
    SELECT ticker, run_no, first(quarter ORDER BY quarter NULLS LAST) AS first_quarter, count(*) AS run_length,
           any_value(quarter_end_price) AS price,
           count(DISTINCT quarter) FILTER (second_price IS NOT NULL) AS quarters_checked,
           count(DISTINCT second_price) AS distinct_closes,
           CASE WHEN distinct_closes >= 2 THEN 'feed_stale'
                WHEN distinct_closes = 1 AND quarters_checked >= 3 THEN 'truly_flat'
                ELSE 'unverified' END AS verdict
    FROM ({PRICE_RUNS_SQL}) runs
    LEFT JOIN (SELECT ticker, printf('%04dQ%d', year(trade_date), quarter(trade_date)) AS quarter,
                      last(close ORDER BY trade_date, close) AS second_price
               FROM exchange_closes WHERE NOT isnan(close) GROUP BY ALL) USING (ticker, quarter)
    WHERE runs.run_length >= 3 GROUP BY ticker, run_no"""


def source_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the stored panel with the standardized vendor panel by company-quarter."""
    return triage.reconcile_sources(
        read_panel(spark, input_dir), standardize_panel(spark, input_dir)
    )


_DIFFERING_FIELD_SQL = """
    if((s.{0} IS NULL) <> (v.{0} IS NULL) OR s.{0} <> v.{0} AND abs(s.{0} - v.{0}) > 0.01, '{0}', NULL)"""

SOURCE_RECONCILIATION_SQL = f"""
    WITH s AS (SELECT * FROM ({CLEAN_PANEL_SQL}) WHERE ticker IS NOT NULL AND quarter IS NOT NULL
               QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, quarter)),
    v AS (SELECT * FROM ({STANDARDIZE_PANEL_SQL})
          QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, quarter))
    SELECT ticker, quarter,
           CASE WHEN row_id IS NULL THEN 'vendor_only' WHEN period_end IS NULL THEN 'stored_only'
                WHEN names <> '' THEN 'mismatch' ELSE 'match' END AS status,
           if(status = 'mismatch', names, '') AS differing_fields
    FROM (SELECT ticker, quarter, row_id, period_end,
                 concat_ws(',', {_DIFFERING_FIELD_SQL.format("revenue_mm")},
                           {_DIFFERING_FIELD_SQL.format("net_income_mm")},
                           {_DIFFERING_FIELD_SQL.format("total_equity_mm")},
                           {_DIFFERING_FIELD_SQL.format("total_assets_mm")}) AS names
          FROM s FULL JOIN v USING (ticker, quarter))"""
