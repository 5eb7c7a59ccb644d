"""Summaries of the standard exception report for the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.models import quality
from panelwatch.operators import charts, reports
from panelwatch.operators.flags import exception_report
from panelwatch.plans.reviews import store_routed_flags
from panelwatch.queries.rules import ALL_EXCEPTIONS_SQL, FLAGS_SQL
from panelwatch.queries.series import (
    CLEAN_PANEL_SQL,
    QUARTER_NUMBER_SQL,
    WELL_FORMED_SQL,
)
from panelwatch.session import checkpoint, new_work_dir
from panelwatch.sources.inputs import read_panel, read_table


def counts_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count flags per exception type, ranked by descending frequency."""
    return reports.counts_by_type(exception_report(read_panel(spark, input_dir)))


COUNTS_BY_TYPE_SQL = f"""
    SELECT exception_type, count(*) AS flags,
           row_number() OVER (ORDER BY count(*) DESC, exception_type)::INT AS place
    FROM ({FLAGS_SQL}) GROUP BY exception_type"""


def flagged_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total flag count and the percentage of companies with at least one flag."""
    return reports.summarize_run(read_panel(spark, input_dir)).drop("row_count")


FLAGGED_SHARE_SQL = f"""
    SELECT *, 100 * flagged_companies / nullif(companies, 0) AS pct_flagged
    FROM (SELECT count(*) AS total_flags,
                 (SELECT count(DISTINCT ticker) FROM quarterly_financials) AS companies,
                 count(DISTINCT ticker) AS flagged_companies
          FROM ({FLAGS_SQL}))"""


def exception_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot flag counts by company and exception type, with zeros for unflagged companies."""
    return reports.exception_matrix(read_panel(spark, input_dir))


EXCEPTION_MATRIX_SQL = f"""
    SELECT ticker,
           count(*) FILTER (exception_type = 'MISSING_FIELD') AS missing_field,
           count(*) FILTER (exception_type = 'DUPLICATE_ROW') AS duplicate_row,
           count(*) FILTER (exception_type = 'YOY_GROWTH_OUTLIER') AS yoy_growth_outlier,
           count(*) FILTER (exception_type = 'NEGATIVE_EQUITY_OR_REVENUE') AS negative_equity_or_revenue,
           count(*) FILTER (exception_type = 'STALE_PRICE_FEED') AS stale_price_feed,
           count(*) FILTER (exception_type = 'EPS_RECONCILIATION_MISMATCH') AS eps_reconciliation_mismatch
    FROM (SELECT DISTINCT ticker FROM quarterly_financials WHERE ticker IS NOT NULL)
    LEFT JOIN ({FLAGS_SQL}) USING (ticker) GROUP BY ticker"""


def flagged_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full history of every company that has at least one flag."""
    panel = read_panel(spark, input_dir)
    return reports.flagged_history(panel, exception_report(panel))


FLAGGED_HISTORY_SQL = f"SELECT * FROM ({CLEAN_PANEL_SQL}) WHERE ticker IN (SELECT ticker FROM ({FLAGS_SQL}))"


def flagged_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the revenue and net income history of flagged companies, with flagged quarters labeled."""
    panel = read_panel(spark, input_dir)
    return reports.flagged_trends(
        panel, checkpoint(exception_report(panel).drop("reason"))
    )


FLAGGED_TRENDS_SQL = f"""
    SELECT row_id, ticker, quarter,
           row_number() OVER (PARTITION BY ticker ORDER BY quarter NULLS LAST, row_id) AS point_no,
           revenue_mm, net_income_mm, coalesce(total, 0) AS flags, coalesce(listed, '') AS labels
    FROM ({FLAGGED_HISTORY_SQL})
    LEFT JOIN (SELECT ticker, quarter, sum(n)::BIGINT AS total,
                      string_agg(exception_type || ':' || n, ',' ORDER BY exception_type) AS listed
               FROM (SELECT ticker, quarter, exception_type, count(*) AS n FROM ({FLAGS_SQL}) GROUP BY ALL)
               GROUP BY ALL) USING (ticker, quarter)"""


def trend_charts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render an SVG chart of revenue and net income per flagged company, with flagged quarters marked."""
    panel = read_panel(spark, input_dir)
    report = checkpoint(exception_report(panel).drop("reason"))
    return charts.render_trend_charts(reports.flagged_trends(panel, report), report)


def exception_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render the exception matrix for all companies as a paginated SVG heatmap."""
    return charts.render_heatmap_pages(exception_matrix(spark, input_dir))


def exception_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentage of flagged records by sector and quarter, with subtotals."""
    return reports.exception_rates(
        read_panel(spark, input_dir), read_table(spark, input_dir, "company_info")
    )


EXCEPTION_RATES_SQL = f"""
    SELECT ['sector_quarter', 'sector', 'quarter', 'all'][grouping(sector, quarter) + 1] AS grain,
           sector, quarter, count(*) AS row_count, count(n) AS flagged_rows,
           coalesce(sum(n), 0)::BIGINT AS flags, 100 * count(n) / count(*) AS pct_flagged
    FROM quarterly_financials LEFT JOIN company_info USING (ticker)
    LEFT JOIN (SELECT row_id, count(*) AS n FROM ({FLAGS_SQL}) GROUP BY row_id) USING (row_id)
    GROUP BY CUBE (sector, quarter) HAVING count(*) > 0"""


def review_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten companies to review per sector, ranked by distinct exception types, then flag count."""
    report = exception_report(read_panel(spark, input_dir))
    return reports.review_queue(report, read_table(spark, input_dir, "company_info"))


REVIEW_QUEUE_SQL = f"""
    SELECT sector,
           row_number() OVER (PARTITION BY sector ORDER BY exception_types DESC, flags DESC, ticker)::INT AS place,
           ticker, exception_types, flags, latest_quarter
    FROM (SELECT ticker, count(DISTINCT exception_type)::INT AS exception_types, count(*) AS flags,
                 max(quarter) AS latest_quarter
          FROM ({FLAGS_SQL}) WHERE ticker IS NOT NULL GROUP BY ticker)
    LEFT JOIN company_info USING (ticker) QUALIFY place <= 10"""


def verdict_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the report split by review verdict: data errors to fix, genuine events to document, and open flags."""
    report = exception_report(read_panel(spark, input_dir))
    labels = read_table(spark, input_dir, "review_labels")
    return store_routed_flags(report, labels, new_work_dir(spark, "routing"))


VERDICT_ROUTING_SQL = f"""
    SELECT ticker, quarter, exception_type, reason,
           if(verdict IS NULL, 'open', if(verdict = 'genuine', 'finding', 'fix')) AS route, review_id, reviewed_at
    FROM ({ALL_EXCEPTIONS_SQL})
    LEFT JOIN (SELECT * FROM review_labels WHERE verdict IN ('data_error', 'genuine')
               QUALIFY row_number() OVER (PARTITION BY ticker, quarter ORDER BY reviewed_at DESC, review_id DESC) = 1)
        USING (ticker, quarter)"""


def rule_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the data errors confirmed in review."""
    report = exception_report(read_panel(spark, input_dir))
    return quality.rule_precision(report, read_table(spark, input_dir, "review_labels"))


RULE_PRECISION_SQL = f"""
    WITH verdicts AS (
        SELECT ticker, quarter, last(verdict ORDER BY reviewed_at, review_id) = 'data_error' AS is_error
        FROM review_labels WHERE ticker IS NOT NULL AND quarter IS NOT NULL AND verdict IN ('data_error', 'genuine')
        GROUP BY ticker, quarter)
    SELECT *, data_errors / nullif(judged_keys, 0) AS "precision",
           data_errors / nullif((SELECT count(*) FROM verdicts WHERE is_error), 0) AS recall
    FROM (SELECT exception_type, count(*) AS flagged_keys, count(is_error) AS judged_keys,
                 count(*) FILTER (is_error) AS data_errors
          FROM (SELECT DISTINCT ticker, quarter, exception_type FROM ({FLAGS_SQL}))
          LEFT JOIN verdicts USING (ticker, quarter) GROUP BY exception_type)"""


def exception_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group flags in consecutive quarters into episodes per company and exception type (gaps and islands)."""
    return reports.exception_episodes(exception_report(read_panel(spark, input_dir)))


EXCEPTION_EPISODES_SQL = f"""
    SELECT ticker, exception_type, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
           count(DISTINCT quarter)::INT AS quarters, count(*) AS flags
    FROM (SELECT *, {QUARTER_NUMBER_SQL}
                    - dense_rank() OVER (PARTITION BY ticker, exception_type ORDER BY quarter) AS episode
          FROM ({FLAGS_SQL}) WHERE ticker IS NOT NULL AND {WELL_FORMED_SQL})
    GROUP BY ticker, exception_type, episode"""
