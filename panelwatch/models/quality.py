"""Evaluate scores and rules against analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_columns
from panelwatch.operators.reviews import get_latest_verdicts
from panelwatch.operators.segments import materialize
from panelwatch.operators.series import Series
from panelwatch.schemas import KEY


def evaluate_ranking(labelled_df: DataFrame, score_expr: str) -> DataFrame:
    """Return one row with the key count per ``verdict`` and the exact ROC AUC, counting ties as half."""
    score_counts_df = labelled_df.groupBy(*aliased_columns(level=score_expr)).agg(
        *aliased_columns(
            errors="count_if(verdict = 'data_error')",
            genuine="count_if(verdict = 'genuine')",
        )
    )
    cumulative = Series.of_all(materialize(score_counts_df), ["level"]).running(
        not_above=("sum", "genuine")
    )
    return cumulative.rows.selectExpr(
        "coalesce(sum(errors), 0) AS data_errors",
        "coalesce(sum(genuine), 0) AS genuine_keys",
        "try_divide(sum(errors * (not_above - genuine / 2)), double(sum(errors)) * sum(genuine)) AS roc_auc",
    )


def rule_precision(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Count flagged keys, reviewed keys and confirmed data errors per exception type.

    ``precision`` is confirmed errors over reviewed keys, and ``recall`` is confirmed errors over all known errors.
    """
    verdicts_df = get_latest_verdicts(labels)
    is_error = "verdict = 'data_error'"
    return (
        report.select(*KEY, "exception_type")
        .distinct()
        .join(verdicts_df, list(KEY), "left")
        .groupBy("exception_type")
        .agg(
            *aliased_columns(
                flagged_keys="count(*)",
                judged_keys="count(verdict)",
                data_errors=f"count_if({is_error})",
            )
        )
        .withColumn(
            "known_errors", verdicts_df.selectExpr(f"count_if({is_error})").scalar()
        )
        .selectExpr(
            "* EXCEPT (known_errors)",
            "try_divide(data_errors, judged_keys) AS precision",
            "try_divide(data_errors, known_errors) AS recall",
        )
    )
