"""End-to-end pipeline runs, from vendor data or a CSV delivery to the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.sql import literal
from panelwatch.operators.rules import TableRule, choose_rules
from panelwatch.plans.exception_run import ExceptionRun
from panelwatch.queries.loads import PANEL_CSV_LOAD_SQL
from panelwatch.queries.rules import DEFAULTS_SQL, REPORT_OF_PANEL_SQL
from panelwatch.queries.series import CLEAN_PANEL_SQL
from panelwatch.queries.vendor import STANDARDIZE_PANEL_SQL
from panelwatch.session import new_work_dir


def full_exception_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize, store and flag vendor data, write all outputs, and return the stored report."""
    return ExceptionRun(spark, input_dir, new_work_dir(spark, "run")).run()


FULL_EXCEPTION_RUN_SQL = f"""
    WITH panel AS (SELECT *, period_end AS row_id, {DEFAULTS_SQL} FROM ({STANDARDIZE_PANEL_SQL}))
    {REPORT_OF_PANEL_SQL}"""


def csv_exception_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load, store and flag a CSV delivery, write all outputs, and return the stored report."""
    return ExceptionRun(
        spark, input_dir, new_work_dir(spark, "run"), source="csv"
    ).run()


CSV_EXCEPTION_RUN_SQL = f"""
    WITH panel AS (SELECT *, line_id AS row_id, {DEFAULTS_SQL} FROM ({PANEL_CSV_LOAD_SQL}) WHERE status = 'ok')
    {REPORT_OF_PANEL_SQL}"""


_POSITIVE_MEASURES = ("total_assets_mm", "shares_out_mm", "quarter_end_price")


def _find_nonpositive_measures(panel: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in _POSITIVE_MEASURES)
    return (
        panel.where(" OR ".join(f"{name} <= 0" for name in _POSITIVE_MEASURES))
        .selectExpr(
            "*", f"stack({len(_POSITIVE_MEASURES)}, {stack_args}) AS (figure, amount)"
        )
        .where("amount <= 0")
        .selectExpr(
            "*",
            "concat('NONPOSITIVE_', upper(figure)) AS exception_type",
            "concat(figure, if(amount = 0, ' is zero', ' is negative')) AS reason",
        )
    )


NONPOSITIVE = TableRule(
    "NONPOSITIVE",
    _find_nonpositive_measures,
    per_ticker=True,
    own_types=tuple(f"NONPOSITIVE_{name.upper()}" for name in _POSITIVE_MEASURES),
)


def chosen_rules_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the pipeline with selected rules and thresholds, including a custom rule with its own exception types."""
    rule_names = [
        "missing_field",
        "growth_outlier",
        "eps_reconciliation",
        f"{__name__}:NONPOSITIVE",
    ]
    selected_rules = choose_rules(rule_names, std_threshold=2.0, eps_tolerance=0.05)
    return ExceptionRun(
        spark,
        input_dir,
        new_work_dir(spark, "run"),
        source="panel",
        rules=selected_rules,
    ).run()


CHOSEN_RULES_RUN_SQL = f"""
    WITH panel AS (SELECT *, 2e0 AS std_threshold, 3 AS min_consecutive, 0.05e0 AS eps_tolerance
                   FROM ({CLEAN_PANEL_SQL}))
    {REPORT_OF_PANEL_SQL} WHERE exception_type IN ('MISSING_FIELD', 'YOY_GROWTH_OUTLIER', 'EPS_RECONCILIATION_MISMATCH')
    UNION ALL
    SELECT ticker, quarter, 'NONPOSITIVE_' || upper(figure), figure || if(amount < 0, ' is negative', ' is zero')
    FROM panel UNPIVOT (amount FOR figure IN (total_assets_mm, shares_out_mm, quarter_end_price)) WHERE amount <= 0"""


def resume_exception_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stop a run after the warehouse load, resume it, and return row and ticker counts for the stored outputs."""
    output_dir = new_work_dir(spark, "run")
    ExceptionRun(spark, input_dir, output_dir).load()
    resumed_run = ExceptionRun(spark, input_dir, output_dir)
    resumed_run.run()
    return resumed_run.inventory()


RESUME_EXCEPTION_RUN_SQL = f"""
    WITH stored AS ({STANDARDIZE_PANEL_SQL}), report AS ({FULL_EXCEPTION_RUN_SQL})
    SELECT 'warehouse' AS artifact, count(*) AS row_count, count(DISTINCT ticker) AS tickers FROM stored
    UNION ALL SELECT 'report', count(*), count(DISTINCT ticker) FROM report
    UNION ALL SELECT 'matrix', count(DISTINCT ticker), count(DISTINCT ticker) FROM stored
    UNION ALL SELECT 'trends', count(*), count(DISTINCT ticker) FROM stored
              WHERE ticker IN (SELECT ticker FROM report)"""
