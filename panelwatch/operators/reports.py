"""Summaries of an exception report for analyst review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from panelwatch.functions.calendar import (
    is_valid_quarter,
    quarter_to_index,
    index_to_quarter,
)
from panelwatch.functions.numbers import nan_to_null
from panelwatch.functions.sql import literal, aliased_columns, quoted
from panelwatch.operators.flags import exception_report, hit_columns, with_rule_hits
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.operators.rules import EXCEPTION_TYPES, ROW_RULES, STANDARD_RULES, Rule
from panelwatch.schemas import KEY, REPORT_SCHEMA


def sort_report(
    flags: DataFrame, exception_types: Sequence[str] = EXCEPTION_TYPES
) -> DataFrame:
    """Return the four report columns, sorted by rule, ticker and quarter with nulls last.

    Extra columns in ``flags`` act as tie-breakers, so the sort can split a skewed key across partitions.
    """
    rule_order = expr(
        f"array_position(array({', '.join(map(literal, exception_types))}), exception_type)"
    )
    tie_breakers = [name for name in flags.columns if name not in REPORT_SCHEMA.names]
    return flags.orderBy(
        rule_order, *map(asc_nulls_last, (*KEY, *tie_breakers))
    ).selectExpr(*REPORT_SCHEMA.names)


def counts_by_type(report: DataFrame) -> DataFrame:
    """Count flags per exception type, ranked by descending count."""
    return (
        report.groupBy("exception_type")
        .agg(*aliased_columns(flags="count(*)"))
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(-flags, exception_type, flags))))"
        )
        .selectExpr("col.exception_type", "col.flags", "pos + 1 AS place")
    )


def summarize_run(panel: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Return a single-row summary of row, company and flag counts and the percentage of companies flagged.

    If ``report`` is omitted, the standard rules are applied.
    """
    return (
        _union_rows_and_flags(panel, report)
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                row_count="count_if(exception_type IS NULL)",
                flags="count(exception_type)",
            )
        )
        .selectExpr(
            "coalesce(sum(row_count), 0) AS row_count",
            "coalesce(sum(flags), 0) AS total_flags",
            "count(ticker) AS companies",
            "count_if(ticker IS NOT NULL AND flags > 0) AS flagged_companies",
        )
        .selectExpr(
            "*", "try_divide(100 * flagged_companies, companies) AS pct_flagged"
        )
    )


def exception_matrix(
    panel: DataFrame,
    report: DataFrame | None = None,
    exception_types: Sequence[str] = EXCEPTION_TYPES,
) -> DataFrame:
    """Pivot flag counts to one row per company and one column per exception type, including those with no flags.

    If ``report`` is omitted, the standard rules are applied.
    """
    count_exprs = {
        name.lower(): f"count_if(exception_type = {literal(name)})"
        for name in exception_types
    }
    return (
        _union_rows_and_flags(panel, report)
        .where("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(*aliased_columns(**count_exprs))
    )


def flagged_history(panel: DataFrame, report: DataFrame) -> DataFrame:
    """Return all rows for companies with at least one flag."""
    return lookup_join(
        nan_to_null(panel), _get_flagged_tickers(report), ["ticker"], "left_semi"
    )


def flagged_trends(panel: DataFrame, report: DataFrame) -> DataFrame:
    """Return revenue and net income time series for flagged companies, labelled with each quarter's flags.

    Flags are aggregated per ticker and quarter before the join to avoid fan-out on duplicate keys.
    The report is read twice, so prefer a materialized one.
    """
    layout = Layout.of(panel)
    histories = layout.histories(
        nan_to_null(panel), "revenue_mm", "net_income_mm"
    ).joined(_get_flagged_tickers(report))
    points_df = histories.where("_flagged").numbered("point_no").rows
    labels_df = (
        report.where("quarter IS NOT NULL")
        .groupBy(*KEY, "exception_type")
        .agg(*aliased_columns(flags="count(*)"))
        .groupBy(*KEY)
        .agg(
            *aliased_columns(
                flags="sum(flags)",
                _types="sort_array(collect_list(struct(exception_type, flags)))",
            )
        )
        .selectExpr(
            *KEY,
            "flags",
            "array_join(transform(_types, t -> concat(t.exception_type, ':', t.flags)), ',') AS labels",
        )
    )
    return lookup_join(points_df, labels_df, KEY).selectExpr(
        *map(
            quoted,
            dict.fromkeys((*layout.columns, "point_no", "revenue_mm", "net_income_mm")),
        ),
        "coalesce(flags, 0) AS flags",
        "coalesce(labels, '') AS labels",
    )


def exception_rates(
    panel: DataFrame, company_info: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute the percentage of rows flagged by sector and quarter, with subtotals and a grand total."""
    flag_count_expr = " + ".join(f"int({hit})" for hit in hit_columns(rules))
    count_exprs = {
        "row_count": "count(*)",
        "flagged_rows": "count_if(flags > 0)",
        "flags": "sum(flags)",
    }
    grain_expr = (
        "elt(int(grouping_id()) + 1, 'sector_quarter', 'sector', 'quarter', 'all')"
    )
    return (
        with_rule_hits(panel, rules, facts=company_info.select("ticker", "sector"))
        .selectExpr("sector", "quarter", f"{flag_count_expr} AS flags")
        .groupBy("sector", "quarter")
        .agg(*aliased_columns(**count_exprs))
        .cube("sector", "quarter")
        .agg(
            *aliased_columns(
                grain=grain_expr, **{name: f"sum({name})" for name in count_exprs}
            )
        )
        .selectExpr(
            "grain",
            "sector",
            "quarter",
            *count_exprs,
            "100 * flagged_rows / row_count AS pct_flagged",
        )
    )


def review_queue(
    report: DataFrame, company_info: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` companies per sector, ranked by number of distinct exception types, then flag count."""
    company_stats_df = (
        report.where("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                exception_types="size(collect_set(exception_type))",
                flags="count(*)",
                latest_quarter="max(quarter)",
            )
        )
    )
    priority_window = (
        "PARTITION BY sector ORDER BY exception_types DESC, flags DESC, ticker"
    )
    return (
        with_sector(company_stats_df, company_info)
        .selectExpr(
            "sector",
            f"row_number() OVER ({priority_window}) AS place",
            *company_stats_df.columns,
        )
        .where(f"place <= {top_n}")
    )


def exception_episodes(report: DataFrame) -> DataFrame:
    """Return one row per run of consecutive flagged calendar quarters for each company and exception type."""
    quarterly_counts_df = (
        report.where(f"ticker IS NOT NULL AND {is_valid_quarter('quarter')}")
        .groupBy(
            "ticker",
            "exception_type",
            *aliased_columns(_number=quarter_to_index("quarter")),
        )
        .agg(*aliased_columns(flags="count(*)"))
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY ticker, exception_type ORDER BY _number)"
    )
    return (
        quarterly_counts_df.selectExpr("*", f"_number - {row_number_expr} AS _episode")
        .groupBy("ticker", "exception_type", "_episode")
        .agg(
            *aliased_columns(
                first_quarter=index_to_quarter("min(_number)"),
                last_quarter=index_to_quarter("max(_number)"),
                quarters="int(count(*))",
                flags="sum(flags)",
            )
        )
        .drop("_episode")
    )


def with_sector(df: DataFrame, company_info: DataFrame) -> DataFrame:
    """Add each row's ``sector``, null if its ticker has none."""
    return lookup_join(df, company_info.select("ticker", "sector"), ["ticker"])


def _get_flagged_tickers(report: DataFrame) -> DataFrame:
    return (
        report.where("ticker IS NOT NULL")
        .selectExpr("ticker", "true AS _flagged")
        .distinct()
    )


def _union_rows_and_flags(panel: DataFrame, report: DataFrame | None) -> DataFrame:
    """Union panel rows (with a null exception type) and flags so that one aggregation can count both.

    If ``report`` is None, the standard rules are applied, and the scan for row-level rules also emits the panel rows.
    """
    if report is not None:
        return report.select("ticker", "exception_type").union(
            panel.selectExpr("ticker", "NULL")
        )
    hit_exprs = (
        f"if({hit}, {literal(rule.exception_type)}, '')"
        for rule, hit in zip(ROW_RULES, hit_columns(ROW_RULES))
    )
    rows_and_flags_df = with_rule_hits(panel, ROW_RULES).selectExpr(
        "ticker", f"explode(array_remove(array(NULL, {', '.join(hit_exprs)}), ''))"
    )
    cross_row_rules = [rule for rule in STANDARD_RULES if rule not in ROW_RULES]
    return (
        exception_report(panel, cross_row_rules)
        .select("ticker", "exception_type")
        .union(rows_and_flags_df)
    )
