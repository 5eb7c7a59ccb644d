"""Resolve analyst verdicts per company-quarter and route flags accordingly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_columns
from panelwatch.operators.joins import lookup_join
from panelwatch.schemas import KEY, REPORT_SCHEMA

ROUTES = ("fix", "finding", "open")


def get_latest_conclusive_reviews(labels: DataFrame) -> DataFrame:
    """Return the latest ``data_error`` or ``genuine`` review per company-quarter, ignoring inconclusive reviews."""
    return (
        labels.where(
            "ticker IS NOT NULL AND quarter IS NOT NULL AND verdict IN ('data_error', 'genuine')"
        )
        .groupBy(*KEY)
        .agg(*aliased_columns(review="max(struct(reviewed_at, review_id, verdict))"))
        .select(*KEY, "review.*")
    )


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the key and ``verdict`` columns from :func:`get_latest_conclusive_reviews`."""
    return get_latest_conclusive_reviews(labels).select(*KEY, "verdict")


def route_flags(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each flag to its latest conclusive review and set ``route`` to ``fix``, ``finding`` or ``open``."""
    route_expr = "CASE verdict WHEN 'data_error' THEN 'fix' WHEN 'genuine' THEN 'finding' ELSE 'open' END AS route"
    return lookup_join(report, get_latest_conclusive_reviews(labels), KEY).selectExpr(
        *REPORT_SCHEMA.names, route_expr, "review_id", "reviewed_at"
    )
