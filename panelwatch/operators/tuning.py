"""Set and compare rule thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import nan_to_null
from panelwatch.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    named_struct,
)
from panelwatch.operators import rules
from panelwatch.operators.flags import exception_report, hit_columns, with_rule_hits
from panelwatch.operators.growth import (
    STD_THRESHOLD,
    is_outlier,
    with_growth,
    with_statistics,
)
from panelwatch.operators.layout import Layout
from panelwatch.operators.prices import with_price_runs

CANDIDATE_THRESHOLDS = {
    "growth_std": (2, 2.5, 3, 3.5, 4),
    "growth_flat": (0.25, 0.5, 1),
    "stale_run": (2, 3, 4, 5),
    "eps_tolerance": (0.01, 0.02, 0.05, 0.1),
}

# For each rule, builds a SQL aggregate that counts its flags per company-quarter at a given threshold.
_FLAGS_PER_KEY = {
    "growth_std": lambda threshold: f"count_if({is_outlier(threshold)} AND ticker IS NOT NULL)",
    "growth_flat": lambda threshold: f"count_if(abs(revenue_yoy) > {threshold} AND ticker IS NOT NULL)",
    "stale_run": lambda threshold: f"bigint(max(run_length) >= greatest({threshold}, 2) AND ticker IS NOT NULL)",
    "eps_tolerance": lambda threshold: f"count_if(eps_diff_pct > {threshold})",
}


def report_by_sector_settings(
    panel: DataFrame, company_info: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the exception report using each company's sector thresholds, falling back to the defaults."""
    ticker_settings = (
        company_info.select("ticker", "sector")
        .join(nan_to_null(settings), "sector")
        .drop("sector")
    )
    sector_rules = rules.standard_rules(
        std_threshold=f"coalesce(std_threshold, {literal(STD_THRESHOLD)})",
        min_consecutive=f"coalesce(min_consecutive, {rules.MIN_CONSECUTIVE})",
        eps_tolerance=f"coalesce(eps_tolerance, {literal(rules.EPS_TOLERANCE)})",
    )
    return exception_report(panel, sector_rules, facts=ticker_settings)


def sweep_thresholds(
    panel: DataFrame, candidates: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the flags and flagged companies for each candidate threshold in a single pass over the panel.

    ``growth_flat`` is a simpler alternative to the growth rule that uses one fixed threshold for all companies.
    """
    trials = {
        f"_{name}_{i}": (name, literal(float(threshold)))
        for name, thresholds in candidates.items()
        for i, threshold in enumerate(thresholds)
    }
    series = Layout.of(panel).series(
        panel.selectExpr("*", *aliased_exprs(**rules.EPS_COLUMNS))
    )
    metrics = with_price_runs(
        series.widened(with_statistics(with_growth(series)).rows)
    ).rows
    flags_per_ticker = (
        metrics.groupBy("ticker", "quarter")
        .agg(
            *aliased_columns(
                **{
                    trial: _FLAGS_PER_KEY[name](threshold)
                    for trial, (name, threshold) in trials.items()
                }
            )
        )
        .groupBy("ticker")
        .agg(*aliased_columns(**{trial: f"sum({trial})" for trial in trials}))
    )
    result_structs = [
        named_struct(
            rule_name=literal(name),
            threshold=threshold,
            flags=f"coalesce(sum({trial}), 0)",
            companies=f"count_if({trial} > 0 AND ticker IS NOT NULL)",
        )
        for trial, (name, threshold) in trials.items()
    ]
    return flags_per_ticker.selectExpr(f"inline(array({', '.join(result_structs)}))")


def rule_overlap(
    panel: DataFrame, rule_set: Sequence[rules.Rule] = rules.STANDARD_RULES
) -> DataFrame:
    """For each pair of rules, count the rows flagged by each and by both, and compute their Jaccard index."""
    hits_by_type = sorted(
        zip(
            (rule.exception_type for rule in rule_set),
            hit_columns(rule_set),
            strict=True,
        )
    )
    pairs = [
        named_struct(
            type_a=literal(type_a),
            type_b=literal(type_b),
            rows_a=f"count_if({hit_a})",
            rows_b=f"count_if({hit_b})",
            rows_both=f"count_if({hit_a} AND {hit_b})",
        )
        for (type_a, hit_a), (type_b, hit_b) in combinations(hits_by_type, 2)
    ]
    return (
        with_rule_hits(panel, rule_set)
        .selectExpr(f"inline(array({', '.join(pairs)}))")
        .selectExpr(
            "*", "try_divide(rows_both, rows_a + rows_b - rows_both) AS jaccard"
        )
    )
