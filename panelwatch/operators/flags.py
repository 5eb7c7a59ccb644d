"""Apply rules to a panel.

Catalyst does not merge the branches of a union, so the rules are not run one by one. Each adds its
result as a column of the same DataFrame. Row-level rules share one scan and need no shuffle; cross-row
rules share one shuffle by entity, pruned to the columns that they read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelwatch.functions.numbers import nan_to_null
from panelwatch.functions.sql import aliased_exprs, literal, quoted
from panelwatch.operators.layout import Layout
from panelwatch.operators.rules import DUPLICATE_ROW, STANDARD_RULES, Rule, TableRule
from panelwatch.schemas import PANEL_SCHEMA, REPORT_SCHEMA, cast_to_declared_types

Rules = Sequence[Rule | TableRule]

# Each type becomes a column of the exception matrix.
MAX_EXCEPTION_TYPES = 1000


def exception_report(
    panel: DataFrame, rules: Rules = STANDARD_RULES, facts: DataFrame | None = None
) -> DataFrame:
    """Return one row per flag with ``ticker``, ``quarter``, ``exception_type`` and ``reason``.

    Rules are evaluated independently on every row, so several can flag the same row, and flags are not
    deduplicated. The panel must contain the nine panel columns. ``facts``, with one row per ticker, supplies
    additional columns for a :class:`Rule` to read, such as company-specific thresholds.
    """
    typed_panel = cast_to_declared_types(panel, PANEL_SCHEMA, "the panel")
    return find_flags(typed_panel, rules, facts=facts).selectExpr(*REPORT_SCHEMA.names)


def find_flags(
    panel: DataFrame,
    rules: Rules = STANDARD_RULES,
    layout: Layout | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per flag with the flagged row's identifying columns, ``exception_type`` and ``reason``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    layout = layout or Layout.of(panel)
    expression_rules = [rule for rule in rules if isinstance(rule, Rule)]
    shuffle_rules = [
        rule for rule in expression_rules if rule.prepare or facts is not None
    ]
    scan_rules = [rule for rule in expression_rules if rule not in shuffle_rules]
    flag_dfs = [
        _explode_hits(
            with_rule_hits(_prune_columns(panel, group, layout), group, layout, facts),
            group,
        )
        for group in (shuffle_rules, scan_rules)
        if group
    ]
    flag_dfs += [
        _with_identity_columns(flagged_rows(panel, rule), panel, layout)
        for rule in rules
        if isinstance(rule, TableRule)
    ]
    columns = [*map(quoted, layout.columns), "exception_type", "reason"]
    return reduce(DataFrame.unionByName, (df.selectExpr(*columns) for df in flag_dfs))


def flagged_rows(
    panel: DataFrame, rule: Rule | TableRule, layout: Layout | None = None
) -> DataFrame:
    """Return the full rows flagged by one rule, with its diagnostics, ``exception_type`` and ``reason``."""
    exception_type = f"{literal(rule.exception_type)} AS exception_type"
    if isinstance(rule, TableRule):
        flags = rule.find(nan_to_null(panel))
        labeled_flags = (
            flags
            if "exception_type" in flags.columns
            else flags.selectExpr("*", exception_type)
        )
        return labeled_flags.selectExpr(
            "* EXCEPT (exception_type, reason)", "exception_type", "reason"
        )
    layout = layout or Layout.of(panel)
    if rule.shortcut:
        df = _with_rule_columns(nan_to_null(rule.shortcut(panel, layout)), rule)
    else:
        df = (
            rule.prepare(layout.series(nan_to_null(panel))).rows
            if rule.prepare
            else nan_to_null(panel)
        )
        df = _with_rule_columns(df, rule).where(rule.condition)
    output_columns = map(quoted, (*panel.columns, *rule.diagnostics))
    return df.selectExpr(*output_columns, exception_type, f"{rule.reason} AS reason")


def with_rule_hits(
    panel: DataFrame,
    rules: Sequence[Rule],
    layout: Layout | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add one boolean column per rule, named by :func:`hit_columns`, and a matching reason column.

    Row-level rules need no shuffle and also work on streaming DataFrames.
    """
    df = nan_to_null(panel)
    if facts is not None or any(rule.prepare for rule in rules):
        series = (layout or Layout.of(panel)).series(df).gathered()
        series = series if facts is None else series.joined(facts)
        df = series.rows
    for rule, hit in sorted(
        zip(rules, hit_columns(rules), strict=True),
        key=lambda pair: _rule_sort_key(pair[0]),
    ):
        prepared = rule.prepare(series.widened(df)).rows if rule.prepare else df
        df = _with_rule_columns(prepared, rule).selectExpr(
            *map(quoted, df.columns),
            f"({rule.condition}) IS TRUE AS {hit}",
            f"if({rule.condition}, {rule.reason}, NULL) AS {hit}_reason",
        )
    return df


def hit_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the names of the boolean columns that :func:`with_rule_hits` adds, one per rule."""
    return [f"_hit_{index}" for index in range(len(rules))]


def rules_are_ticker_local(rules: Rules) -> bool:
    """Return whether a ticker's flags depend only on its own rows, so that other tickers can be filtered out."""
    return all(isinstance(rule, Rule) or rule.per_ticker for rule in rules)


def exception_types(rules: Rules, report: DataFrame) -> list[str]:
    """Return the declared exception types in rule order, followed by any others in the materialized report."""
    declared = [
        name
        for rule in rules
        for name in getattr(rule, "own_types", ()) or [rule.exception_type]
    ]
    if all(isinstance(rule, Rule) for rule in rules):
        return list(dict.fromkeys(declared))
    observed = [
        name
        for (name,) in report.select("exception_type")
        .dropna()
        .distinct()
        .take(MAX_EXCEPTION_TYPES + 1)
    ]
    if len(observed) > MAX_EXCEPTION_TYPES:
        raise ValueError(
            f"the rules name over {MAX_EXCEPTION_TYPES} exception types; details belong in the reason"
        )
    return list(dict.fromkeys([*declared, *sorted(observed)]))


def _prune_columns(
    panel: DataFrame, rules: Sequence[Rule], layout: Layout
) -> DataFrame:
    if any(rule.reads is None for rule in rules):
        return panel
    return layout.narrowed(panel, (name for rule in rules for name in rule.reads))


def _with_identity_columns(
    flags: DataFrame, panel: DataFrame, layout: Layout
) -> DataFrame:
    """Add missing tie-break columns as nulls, since a table rule may flag a company-quarter rather than one row."""
    missing_fields = (
        field
        for field in panel.schema
        if field.name in layout.tie_break and field.name not in flags.columns
    )
    return flags.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )


def _rule_sort_key(rule: Rule) -> tuple[bool, bool]:
    """Sort the duplicate rule after the stale rule, whose last window it shares, and row-level rules last."""
    return rule.prepare is None, rule.exception_type == DUPLICATE_ROW


def _with_rule_columns(df: DataFrame, rule: Rule) -> DataFrame:
    return df.selectExpr("*", *aliased_exprs(**rule.columns)) if rule.columns else df


def _explode_hits(hits_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    hits = hit_columns(rules)
    rule_indices = ", ".join(
        f"if({hit}, {index}, 0)" for index, hit in enumerate(hits, start=1)
    )
    types = ", ".join(literal(rule.exception_type) for rule in rules)
    reasons = ", ".join(f"{hit}_reason" for hit in hits)
    return (
        hits_df.where(" OR ".join(hits))
        .selectExpr("*", f"explode(array_remove(array({rule_indices}), 0)) AS _rule")
        .selectExpr(
            "*",
            f"elt(_rule, {types}) AS exception_type",
            f"elt(_rule, {reasons}) AS reason",
        )
    )
