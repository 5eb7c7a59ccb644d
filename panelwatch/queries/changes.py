"""Queries that apply the change feed or inject faults into the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.plans import fault_drill, warehouse
from panelwatch.queries.rules import (
    ALL_EXCEPTIONS_SQL,
    DEFAULTS_SQL,
    REPORT_OF_PANEL_SQL,
)
from panelwatch.queries.series import CLEAN_PANEL_SQL, MEASURES_SQL
from panelwatch.schemas import MEASURES
from panelwatch.session import new_work_dir
from panelwatch.sources.inputs import read_panel, read_table


def panel_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return the audit history: every version of each company-quarter with its validity interval."""
    panel = read_panel(spark, input_dir)
    updates = read_table(spark, input_dir, "panel_updates")
    return warehouse.store_version_history(
        panel, updates, new_work_dir(spark, "versions")
    )


PANEL_VERSIONS_SQL = f"""
    WITH changes AS (
        SELECT DISTINCT * FROM panel_updates
        WHERE ticker IS NOT NULL AND quarter IS NOT NULL AND action IN ('upsert', 'delete'))
    SELECT row_id, NULL::BIGINT AS update_id, ticker, quarter, {MEASURES_SQL}, NULL::TIMESTAMP AS valid_from,
           (SELECT min(issued_at) FROM changes c WHERE c.ticker = p.ticker AND c.quarter = p.quarter) AS valid_to
    FROM quarterly_financials p
    UNION ALL
    SELECT NULL, update_id, ticker, quarter, {MEASURES_SQL}, issued_at,
           lead(issued_at) OVER (PARTITION BY ticker, quarter ORDER BY issued_at, update_id)
    FROM changes QUALIFY action = 'upsert'"""


def warehouse_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the warehouse table after merging a change feed of new quarters, corrections and deletes."""
    panel = read_panel(spark, input_dir)
    updates = read_table(spark, input_dir, "panel_updates")
    return warehouse.merge_updates(panel, updates, new_work_dir(spark, "merge"))


WAREHOUSE_UPSERT_SQL = f"""
    SELECT * EXCLUDE (valid_from, valid_to) FROM ({PANEL_VERSIONS_SQL}) WHERE valid_to IS NULL"""


def incremental_exceptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the flags that a merge adds or withdraws, revalidating only the updated tickers."""
    panel = read_panel(spark, input_dir)
    updates = read_table(spark, input_dir, "panel_updates")
    return warehouse.merge_and_revalidate(
        panel, updates, new_work_dir(spark, "merge")
    ).drop("delivery")


INCREMENTAL_EXCEPTIONS_SQL = f"""
    SELECT ticker, quarter, exception_type, count(*) FILTER (NOT merged) AS flags_before,
           count(*) FILTER (merged) AS flags_after,
           CASE WHEN flags_before = 0 THEN 'new' WHEN flags_after = 0 THEN 'withdrawn'
                ELSE 'recounted' END AS change
    FROM (SELECT *, false AS merged FROM ({ALL_EXCEPTIONS_SQL})
          UNION ALL
          SELECT *, true FROM (WITH panel AS (SELECT *, {DEFAULTS_SQL} FROM ({WAREHOUSE_UPSERT_SQL}))
                               {REPORT_OF_PANEL_SQL}))
    GROUP BY ticker, quarter, exception_type HAVING flags_before <> flags_after"""


def exception_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return the flag audit trail: the monthly deliveries that raised and withdrew each flag."""
    panel = read_panel(spark, input_dir)
    updates = read_table(spark, input_dir, "panel_updates")
    return warehouse.merge_monthly(panel, updates, new_work_dir(spark, "history"))


def inject_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return a copy of the panel with the planned faults injected. The source is not modified."""
    panel = read_panel(spark, input_dir)
    fault_plan = read_table(spark, input_dir, "fault_plan")
    return fault_drill.store_faulty_panel(
        panel, fault_plan, new_work_dir(spark, "faults")
    )


_FIGURES_SQL = f"SELECT row_id, ticker, quarter, [{', '.join(MEASURES)}] AS figures FROM ({CLEAN_PANEL_SQL})"

_USABLE_FAULTS_SQL = f"""
    SELECT f.*, list_position({list(MEASURES)}, column_name) AS place, a.figures[place] AS anchored
    FROM fault_plan f
    LEFT JOIN (SELECT * FROM ({_FIGURES_SQL}) QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, quarter)) a
        ON a.ticker = f.ticker AND a.quarter = f.anchor_quarter
    WHERE CASE WHEN action = 'duplicate' THEN true WHEN place IS NULL THEN false
               WHEN action IN ('set', 'scale') THEN NOT isnan(value)
               WHEN action = 'freeze' THEN a.row_id IS NOT NULL ELSE action = 'null' END"""

INJECT_FAULTS_SQL = f"""
    WITH faults AS ({_USABLE_FAULTS_SQL}),
    edits AS (SELECT * FROM faults WHERE action <> 'duplicate'
              QUALIFY fault_id = max(fault_id) OVER (PARTITION BY ticker, quarter, place)),
    changed AS (
        SELECT row_id, ticker, quarter,
               list(nullif(CASE action WHEN 'null' THEN NULL WHEN 'set' THEN value WHEN 'freeze' THEN anchored
                                       WHEN 'scale' THEN figure * value ELSE figure END, 'nan')
                    ORDER BY place) AS figures
        FROM (SELECT *, unnest(figures) AS figure, generate_subscripts(figures, 1) AS place FROM ({_FIGURES_SQL}))
        LEFT JOIN edits USING (ticker, quarter, place) GROUP BY ALL)
    SELECT row_id, unnest(range(coalesce(copies, 0) + 1))::INT AS copy_no, ticker, quarter,
           figures[1] AS revenue_mm, figures[2] AS net_income_mm, figures[3] AS total_equity_mm,
           figures[4] AS total_assets_mm, figures[5] AS shares_out_mm, figures[6] AS eps_reported,
           figures[7] AS quarter_end_price
    FROM changed
    LEFT JOIN (SELECT ticker, quarter, count(*) AS copies FROM faults WHERE action = 'duplicate' GROUP BY ALL)
        USING (ticker, quarter)"""


def fault_detection_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which planned faults the rules detect by comparing flags before and after injection."""
    return fault_drill.run_fault_detection(
        read_panel(spark, input_dir), read_table(spark, input_dir, "fault_plan")
    )


FAULT_DETECTION_RUN_SQL = f"""
    WITH gained AS (
        SELECT ticker, quarter, exception_type
        FROM (WITH panel AS (SELECT * REPLACE ([row_id, copy_no] AS row_id), {DEFAULTS_SQL}
                             FROM ({INJECT_FAULTS_SQL}))
              {REPORT_OF_PANEL_SQL})
        EXCEPT SELECT ticker, quarter, exception_type FROM ({ALL_EXCEPTIONS_SQL}))
    SELECT fault_id, coalesce(n, 0) AS rows_hit, coalesce(names, '') AS new_types, names IS NOT NULL AS caught
    FROM (SELECT fault_id FROM fault_plan)
    LEFT JOIN ({_USABLE_FAULTS_SQL}) USING (fault_id)
    LEFT JOIN (SELECT ticker, quarter, count(*) AS n FROM quarterly_financials GROUP BY ALL)
        USING (ticker, quarter)
    LEFT JOIN (SELECT ticker, quarter, string_agg(exception_type, ',' ORDER BY exception_type) AS names
               FROM gained GROUP BY ALL) USING (ticker, quarter)"""
