"""Exception rule queries for the stored panel: individual rules, combined reports, custom rules and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import rules, tuning
from panelwatch.operators.flags import exception_report, flagged_rows
from panelwatch.operators.rules import Rule, message
from panelwatch.queries.series import (
    CLEAN_PANEL_SQL,
    GROWTH_OF_PANEL_SQL,
    RUNS_OF_PANEL_SQL,
)
from panelwatch.schemas import STABLE_MEASURES
from panelwatch.sources.inputs import (
    PANEL_TABLE,
    validate_input_schemas,
    read_panel,
    read_table,
)

ROW_SQL = """row_id, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
    shares_out_mm, eps_reported, quarter_end_price"""

DEFAULTS_SQL = "3e0 AS std_threshold, 3 AS min_consecutive, 0.02e0 AS eps_tolerance"

# The PANEL_*_SQL queries below read from a ``panel`` relation that includes the thresholds as columns.
DEVIATIONS_OF_PANEL_SQL = f"""
    SELECT *, abs(revenue_yoy - avg(revenue_yoy) OVER t) AS distance,
           stddev_samp(revenue_yoy) FILTER (isfinite(revenue_yoy)) OVER t AS sd
    FROM ({GROWTH_OF_PANEL_SQL}) WINDOW t AS (PARTITION BY ticker)
    QUALIFY count(revenue_yoy) OVER t >= 4 AND bool_and(isfinite(revenue_yoy)) OVER t
            AND min(revenue_yoy) OVER t < max(revenue_yoy) OVER t"""

EPS_GAPS_OF_PANEL_SQL = """
    SELECT *, net_income_mm / shares_out_mm AS eps_computed,
           nullif(abs(eps_reported - eps_computed) / abs(eps_computed), 'nan') AS eps_diff_pct
    FROM panel"""

FLAGS_OF_PANEL_SQL = f"""
    SELECT *, 'MISSING_FIELD' AS exception_type, 'Missing value(s) in: [' || concat_ws(', ',
               if(revenue_mm IS NULL, '''revenue_mm''', NULL),
               if(net_income_mm IS NULL, '''net_income_mm''', NULL),
               if(total_equity_mm IS NULL, '''total_equity_mm''', NULL),
               if(total_assets_mm IS NULL, '''total_assets_mm''', NULL)) || ']' AS reason
    FROM panel
    WHERE revenue_mm IS NULL OR net_income_mm IS NULL OR total_equity_mm IS NULL OR total_assets_mm IS NULL
    UNION ALL BY NAME
    SELECT *, 'DUPLICATE_ROW' AS exception_type,
           'Duplicate (ticker, quarter) record found in source data' AS reason
    FROM panel QUALIFY count(*) OVER (PARTITION BY ticker, quarter) > 1
    UNION ALL BY NAME
    SELECT *, 'YOY_GROWTH_OUTLIER' AS exception_type,
           printf('Revenue YoY growth of %.1f%% is a >%.0f-std-dev outlier vs. this company''s own history',
                  revenue_yoy * 100, std_threshold) AS reason
    FROM ({DEVIATIONS_OF_PANEL_SQL}) WHERE distance > std_threshold * sd
    UNION ALL BY NAME
    SELECT *, 'NEGATIVE_EQUITY_OR_REVENUE' AS exception_type,
           if(total_equity_mm < 0, printf('Negative total equity (%.1fmm)', total_equity_mm),
              printf('Negative revenue (%.1fmm)', revenue_mm)) AS reason
    FROM panel WHERE total_equity_mm < 0 OR revenue_mm < 0
    UNION ALL BY NAME
    SELECT *, 'STALE_PRICE_FEED' AS exception_type,
           printf('Quarter-end price unchanged for >= %d consecutive quarters — likely broken/stale data feed',
                  min_consecutive) AS reason
    FROM ({RUNS_OF_PANEL_SQL}) WHERE run_length >= min_consecutive AND run_length > 1
    QUALIFY row_number() OVER (PARTITION BY ticker, quarter ORDER BY row_id) = 1
    UNION ALL BY NAME
    SELECT *, 'EPS_RECONCILIATION_MISMATCH' AS exception_type,
           printf('Reported EPS %.2f vs. computed %.2f (net income / shares out) — %.1f%% mismatch',
                  eps_reported, eps_computed, eps_diff_pct * 100) AS reason
    FROM ({EPS_GAPS_OF_PANEL_SQL}) WHERE eps_diff_pct > eps_tolerance"""

REPORT_OF_PANEL_SQL = (
    f"SELECT ticker, quarter, exception_type, reason FROM ({FLAGS_OF_PANEL_SQL})"
)

FLAGS_SQL = f"WITH panel AS (SELECT *, {DEFAULTS_SQL} FROM ({CLEAN_PANEL_SQL})) {FLAGS_OF_PANEL_SQL}"


def missing_field(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows with missing revenue, net income, equity or assets, listing the missing fields."""
    return flagged_rows(read_panel(spark, input_dir), rules.missing_field())


MISSING_FIELD_SQL = f"""
    SELECT {ROW_SQL}, exception_type, reason FROM ({FLAGS_SQL}) WHERE exception_type = 'MISSING_FIELD'"""


def duplicate_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag every row with a duplicate (ticker, quarter) key."""
    return flagged_rows(read_panel(spark, input_dir), rules.duplicate_key())


DUPLICATE_KEY_SQL = f"""
    SELECT {ROW_SQL}, exception_type, reason FROM ({FLAGS_SQL}) WHERE exception_type = 'DUPLICATE_ROW'"""


def growth_outlier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows whose revenue growth is more than three standard deviations from the company's mean."""
    return flagged_rows(read_panel(spark, input_dir), rules.growth_outlier())


GROWTH_OUTLIER_SQL = f"""
    SELECT {ROW_SQL}, revenue_yoy, exception_type, reason
    FROM ({FLAGS_SQL}) WHERE exception_type = 'YOY_GROWTH_OUTLIER'"""


def negative_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows with negative equity or negative revenue."""
    return flagged_rows(read_panel(spark, input_dir), rules.negative_value())


NEGATIVE_VALUE_SQL = f"""
    SELECT {ROW_SQL}, exception_type, reason
    FROM ({FLAGS_SQL}) WHERE exception_type = 'NEGATIVE_EQUITY_OR_REVENUE'"""


def stale_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag every quarter in a run of three or more identical prices, which suggests a stale feed."""
    return flagged_rows(read_panel(spark, input_dir), rules.stale_price())


STALE_PRICE_SQL = f"""
    SELECT {ROW_SQL}, exception_type, reason FROM ({FLAGS_SQL}) WHERE exception_type = 'STALE_PRICE_FEED'"""


def eps_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows whose reported EPS differs from net income per share by more than 2%."""
    return flagged_rows(read_panel(spark, input_dir), rules.eps_reconciliation())


EPS_RECONCILIATION_SQL = f"""
    SELECT {ROW_SQL}, eps_computed, eps_diff_pct, exception_type, reason
    FROM ({FLAGS_SQL}) WHERE exception_type = 'EPS_RECONCILIATION_MISMATCH'"""


def all_exceptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the input files against the panel schema and return the report for all six standard rules."""
    validate_input_schemas(spark, input_dir, PANEL_TABLE)
    return exception_report(read_panel(spark, input_dir))


ALL_EXCEPTIONS_SQL = (
    f"SELECT ticker, quarter, exception_type, reason FROM ({FLAGS_SQL})"
)

EQUITY_EXCEEDS_ASSETS = Rule(
    "EQUITY_EXCEEDS_ASSETS",
    condition="total_equity_mm > total_assets_mm",
    reason=message("Total equity exceeds total assets"),
)

SHORT_HISTORY = Rule(
    "SHORT_HISTORY",
    prepare=lambda series: series.totals(history_rows="count(*)"),
    condition="ticker IS NOT NULL AND history_rows < 15",
    reason=message("Too little history to test growth"),
    reads=(),
)


def custom_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the report with two additional custom rules: a row-level check and a per-company aggregate check."""
    extended_rules = [*rules.STANDARD_RULES, EQUITY_EXCEEDS_ASSETS, SHORT_HISTORY]
    return exception_report(read_panel(spark, input_dir), extended_rules)


CUSTOM_RULE_SQL = f"""
    {ALL_EXCEPTIONS_SQL}
    UNION ALL
    SELECT ticker, quarter, 'EQUITY_EXCEEDS_ASSETS', 'Total equity exceeds total assets'
    FROM ({CLEAN_PANEL_SQL}) WHERE total_equity_mm > total_assets_mm
    UNION ALL
    SELECT ticker, quarter, 'SHORT_HISTORY', 'Too little history to test growth'
    FROM quarterly_financials WHERE ticker IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ticker) < 15"""


def unit_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag likely unit errors: rows where a measure differs from both adjacent rows by a factor of 50 or more."""
    return flagged_rows(read_panel(spark, input_dir), rules.unit_error())


UNIT_ERROR_SQL = f"""
    WITH sizes AS (
        SELECT row_id, ticker, quarter, unnest(range({len(STABLE_MEASURES)})) AS place,
               unnest({list(STABLE_MEASURES)}) AS measure,
               unnest([if(isfinite(x) AND x <> 0, abs(x), NULL) FOR x IN [{", ".join(STABLE_MEASURES)}]]) AS size
        FROM quarterly_financials WHERE ticker IS NOT NULL),
    odd AS (
        SELECT * FROM sizes WINDOW w AS (PARTITION BY ticker, measure ORDER BY quarter NULLS LAST, row_id)
        QUALIFY size >= 50 * lag(size) OVER w AND size >= 50 * lead(size) OVER w
             OR 50 * size <= lag(size) OVER w AND 50 * size <= lead(size) OVER w)
    SELECT {ROW_SQL}, 'UNIT_ERROR' AS exception_type,
           'Off by a factor of 50 or more from both adjacent rows: '
           || string_agg(measure, ', ' ORDER BY place) AS reason
    FROM ({CLEAN_PANEL_SQL}) JOIN (SELECT row_id, place, measure FROM odd) USING (row_id) GROUP BY ALL"""


def configured_exceptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the standard exception report using per-sector thresholds from ``rule_settings``."""
    return tuning.report_by_sector_settings(
        read_panel(spark, input_dir),
        read_table(spark, input_dir, "company_info"),
        read_table(spark, input_dir, "rule_settings"),
    )


CONFIGURED_EXCEPTIONS_SQL = f"""
    WITH panel AS (
        SELECT p.*, coalesce(if(isnan(std_threshold), NULL, std_threshold), 3) AS std_threshold,
               coalesce(min_consecutive, 3) AS min_consecutive,
               coalesce(if(isnan(eps_tolerance), NULL, eps_tolerance), 0.02) AS eps_tolerance
        FROM ({CLEAN_PANEL_SQL}) p LEFT JOIN company_info USING (ticker) LEFT JOIN rule_settings USING (sector))
    {REPORT_OF_PANEL_SQL}"""


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the flags and flagged companies for each candidate threshold."""
    return tuning.sweep_thresholds(read_panel(spark, input_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH panel AS ({CLEAN_PANEL_SQL}),
    trials AS (
        SELECT 'growth_std' AS rule_name, unnest([2e0, 2.5, 3, 3.5, 4]) AS threshold
        UNION ALL SELECT 'growth_flat', unnest([0.25e0, 0.5, 1])
        UNION ALL SELECT 'stale_run', unnest([2e0, 3, 4, 5])
        UNION ALL SELECT 'eps_tolerance', unnest([0.01e0, 0.02, 0.05, 0.1])),
    hits AS (
        SELECT rule_name, threshold, ticker FROM trials
        JOIN ({DEVIATIONS_OF_PANEL_SQL}) ON rule_name = 'growth_std' AND distance > threshold * sd
        UNION ALL SELECT rule_name, threshold, ticker FROM trials
        JOIN ({GROWTH_OF_PANEL_SQL}) ON rule_name = 'growth_flat' AND abs(revenue_yoy) > threshold
        UNION ALL SELECT rule_name, threshold, ticker FROM trials
        JOIN ({RUNS_OF_PANEL_SQL}) ON rule_name = 'stale_run' AND run_length >= threshold
        GROUP BY rule_name, threshold, ticker, quarter
        UNION ALL SELECT rule_name, threshold, ticker FROM trials
        JOIN ({EPS_GAPS_OF_PANEL_SQL}) ON rule_name = 'eps_tolerance' AND eps_diff_pct > threshold)
    SELECT rule_name, threshold, count(hits.rule_name) AS flags, count(DISTINCT ticker) AS companies
    FROM trials LEFT JOIN hits USING (rule_name, threshold) GROUP BY ALL"""


def rule_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how often each pair of rules flags the same row, to identify shared causes or redundant rules."""
    return tuning.rule_overlap(read_panel(spark, input_dir))


RULE_OVERLAP_SQL = f"""
    WITH per_row AS (SELECT list(exception_type) AS found FROM ({FLAGS_SQL}) GROUP BY row_id),
    types AS (SELECT unnest({list(rules.EXCEPTION_TYPES)}) AS name)
    SELECT a.name AS type_a, b.name AS type_b,
           count(*) FILTER (list_contains(found, a.name)) AS rows_a,
           count(*) FILTER (list_contains(found, b.name)) AS rows_b,
           count(*) FILTER (list_contains(found, a.name) AND list_contains(found, b.name)) AS rows_both,
           rows_both / nullif(rows_a + rows_b - rows_both, 0) AS jaccard
    FROM types a JOIN types b ON a.name < b.name
    LEFT JOIN per_row ON list_contains(found, a.name) OR list_contains(found, b.name)
    GROUP BY a.name, b.name"""
