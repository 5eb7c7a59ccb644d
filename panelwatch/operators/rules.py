"""Exception rules. Rules flag rows for investigation and never modify or remove data.

Every threshold accepts a number, or a SQL expression over the panel's columns for a per-row threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import (
    finite_or_null,
    format_fixed_point,
    safe_divide,
    relative_error,
)
from panelwatch.functions.sql import (
    concat_matching_labels,
    literal,
    aliased_columns,
    quoted,
    named_struct,
)
from panelwatch.operators.growth import (
    STD_THRESHOLD,
    is_outlier,
    with_growth,
    with_statistics,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.operators.prices import with_price_runs
from panelwatch.operators.series import Series
from panelwatch.schemas import STATEMENT_MEASURES, STABLE_MEASURES

Threshold = float | str

# The exception types, in report order.
MISSING_FIELD = "MISSING_FIELD"
DUPLICATE_ROW = "DUPLICATE_ROW"
YOY_GROWTH_OUTLIER = "YOY_GROWTH_OUTLIER"
NEGATIVE_EQUITY_OR_REVENUE = "NEGATIVE_EQUITY_OR_REVENUE"
STALE_PRICE_FEED = "STALE_PRICE_FEED"
EPS_RECONCILIATION_MISMATCH = "EPS_RECONCILIATION_MISMATCH"

# Reason template for each exception type. Downstream consumers depend on this wording.
REASON_TEMPLATES = {
    MISSING_FIELD: "Missing value(s) in: [{}]",
    DUPLICATE_ROW: "Duplicate (ticker, quarter) record found in source data",
    YOY_GROWTH_OUTLIER: "Revenue YoY growth of {}% is a >{}-std-dev outlier vs. this company's own history",
    NEGATIVE_EQUITY_OR_REVENUE: "Negative {} ({}mm)",
    STALE_PRICE_FEED: "Quarter-end price unchanged for >= {} consecutive quarters — likely broken/stale data feed",
    EPS_RECONCILIATION_MISMATCH: "Reported EPS {} vs. computed {} (net income / shares out) — {}% mismatch",
}

# The default rules, in report order.
STANDARD_RULE_NAMES = (
    "missing_field",
    "duplicate_key",
    "growth_outlier",
    "negative_value",
    "stale_price",
    "eps_reconciliation",
)

# Minimum run length for a stale price, and the relative tolerance between reported and computed EPS.
MIN_CONSECUTIVE = 3
EPS_TOLERANCE = 0.02

# Computed EPS (net income per share) and the relative error of reported EPS.
EPS_COLUMNS = {
    "eps_computed": safe_divide("net_income_mm", "shares_out_mm"),
    "eps_diff_pct": relative_error("eps_reported", "eps_computed"),
}


class UnknownRuleError(ValueError):
    """Raised when a name does not resolve to a rule."""


@dataclass(frozen=True)
class Rule:
    """A rule defined by SQL expressions, evaluated per row after NaN is converted to null.

    Attributes:
        exception_type: the type under which its flags are reported.
        condition: SQL predicate that is true for rows to flag.
        reason: SQL expression for the explanation; :func:`message` builds one from a template.
        prepare: adds columns derived from the entity's other rows; must not drop rows or columns.
        columns: derived columns computed from the row; each may reference earlier ones.
        diagnostics: the added columns that are returned with the flagged rows.
        shortcut: fast path that selects the same rows from the stored panel when the rule runs alone.
        reads: the measures that a cross-row rule needs; None means all.
    """

    exception_type: str
    condition: str
    reason: str
    prepare: Callable[[Series], Series] | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    diagnostics: tuple[str, ...] = ()
    shortcut: Callable[[DataFrame, Layout], DataFrame] | None = None
    reads: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TableRule:
    """A rule defined by an arbitrary DataFrame transformation of the panel.

    Attributes:
        exception_type: the type under which its flags are reported, unless they already have that column.
        find: takes the panel and returns the flagged rows, each with a ``reason``.
        per_ticker: declares that one company's rows never affect another's flags. If true, incremental
            jobs re-evaluate only the affected companies; otherwise they re-evaluate all of them.
        own_types: the exception types it can emit, so that reports list them even if they never occur.
    """

    exception_type: str
    find: Callable[[DataFrame], DataFrame]
    per_ticker: bool = False
    own_types: tuple[str, ...] = ()


def message(template: str, *exprs: str) -> str:
    """Build a SQL expression that fills the template's ``{}`` placeholders with the values of ``exprs``, in order."""
    prefix, *fragments = template.split("{}")
    parts = [
        f"string({expr}), {literal(fragment)}"
        for expr, fragment in zip(exprs, fragments, strict=True)
    ]
    return f"concat({', '.join([literal(prefix), *parts])})"


def missing_field(required_columns: Sequence[str] = STATEMENT_MEASURES) -> Rule:
    """Flag rows with nulls in required columns, listing those columns in the reason."""
    null_conditions = {
        f"'{name}'": f"{quoted(name)} IS NULL" for name in required_columns
    }
    return Rule(
        MISSING_FIELD,
        condition=" OR ".join(null_conditions.values()),
        reason=message(
            REASON_TEMPLATES[MISSING_FIELD],
            concat_matching_labels(null_conditions, ", "),
        ),
    )


def duplicate_key() -> Rule:
    """Flag every row with a duplicate (entity, period) key, whether or not the measures match."""

    def find_duplicate_rows(panel: DataFrame, layout: Layout) -> DataFrame:
        key_columns = (layout.entity, layout.period)
        duplicate_keys_df = (
            panel.groupBy(*map(quoted, key_columns))
            .agg(*aliased_columns(_copies="count(*)"))
            .where("_copies > 1")
        )
        return lookup_join(panel, duplicate_keys_df, key_columns, "left_semi")

    return Rule(
        DUPLICATE_ROW,
        prepare=lambda series: series.totals(series.order[:1], _copies="count(*)"),
        condition="_copies > 1",
        reason=message(REASON_TEMPLATES[DUPLICATE_ROW]),
        shortcut=find_duplicate_rows,
        reads=(),
    )


def growth_outlier(std_threshold: Threshold = STD_THRESHOLD, fill: bool = True) -> Rule:
    """Flag revenue growth far outside the company's own history.

    Judging each company by its own deviation spares volatile ones and is strict with steady ones.
    The tested row counts towards that deviation, so three deviations take at least 15 rows to reach.
    """
    threshold = _threshold_expr(std_threshold)

    def prepare(series: Series) -> Series:
        outlier_condition = f"{_has_entity(series)} AND {is_outlier(threshold)}"
        return with_statistics(with_growth(series, fill=fill)).with_columns(
            _abnormal=outlier_condition
        )

    return Rule(
        YOY_GROWTH_OUTLIER,
        prepare=prepare,
        condition="_abnormal",
        reason=message(
            REASON_TEMPLATES[YOY_GROWTH_OUTLIER],
            format_fixed_point("revenue_yoy * 100", 1),
            format_fixed_point(threshold, 0),
        ),
        diagnostics=("revenue_yoy",),
        reads=None if isinstance(std_threshold, str) else ("revenue_mm",),
    )


def negative_value() -> Rule:
    """Flag negative equity or revenue. When both are negative, the reason reports equity."""
    is_negative = "total_equity_mm < 0 OR revenue_mm < 0"
    measure_label = "if(total_equity_mm < 0, 'total equity', 'revenue')"
    return Rule(
        NEGATIVE_EQUITY_OR_REVENUE,
        columns={"_amount": "if(total_equity_mm < 0, total_equity_mm, revenue_mm)"},
        condition=is_negative,
        reason=message(
            REASON_TEMPLATES[NEGATIVE_EQUITY_OR_REVENUE],
            measure_label,
            format_fixed_point("_amount", 1),
        ),
        shortcut=lambda panel, _: panel.where(is_negative),
    )


def stale_price(min_consecutive: Threshold = MIN_CONSECUTIVE) -> Rule:
    """Flag each quarter in a run of unchanged prices, once per quarter even if it has duplicate rows."""
    min_run_length = _threshold_expr(min_consecutive)

    def prepare(series: Series) -> Series:
        first_stale = (
            f"min(if(run_length >= greatest({min_run_length}, 2), row_order, NULL))"
        )
        return (
            with_price_runs(series)
            .totals(series.order[:1], _first_stale=first_stale)
            .with_columns(_stale=f"{_has_entity(series)} AND row_order = _first_stale")
        )

    return Rule(
        STALE_PRICE_FEED,
        prepare=prepare,
        condition="_stale",
        reason=message(REASON_TEMPLATES[STALE_PRICE_FEED], min_run_length),
        reads=None if isinstance(min_consecutive, str) else ("quarter_end_price",),
    )


def eps_reconciliation(tolerance: Threshold = EPS_TOLERANCE) -> Rule:
    """Flag reported EPS that differs from net income per share by more than a relative tolerance."""
    return Rule(
        EPS_RECONCILIATION_MISMATCH,
        columns=EPS_COLUMNS,
        condition=f"eps_diff_pct > {_threshold_expr(tolerance)}",
        reason=message(
            REASON_TEMPLATES[EPS_RECONCILIATION_MISMATCH],
            format_fixed_point("eps_reported", 2),
            format_fixed_point("eps_computed", 2),
            format_fixed_point("eps_diff_pct * 100", 1),
        ),
        diagnostics=tuple(EPS_COLUMNS),
    )


def unit_error(measures: Sequence[str] = STABLE_MEASURES, factor: int = 50) -> Rule:
    """Flag a measure whose magnitude is at least ``factor`` times larger, or smaller, than in both adjacent rows.

    This optional rule catches unit mismatches, such as thousands instead of millions, that no standard rule covers.
    """

    def prepare(series: Series) -> Series:
        magnitudes = named_struct(
            **{
                name: f"nullif(abs({finite_or_null(quoted(name))}), 0)"
                for name in measures
            }
        )
        return series.with_columns(
            _size=f"if({_has_entity(series)}, {magnitudes}, NULL)"
        ).with_neighbours("_size")

    def is_scale_outlier(name: str) -> str:
        current, previous, following = (
            f"{struct_column}.{quoted(name)}"
            for struct_column in ("_size", "before", "after")
        )
        is_spike = f"{current} >= {factor} * {previous} AND {current} >= {factor} * {following}"
        return f"({is_spike} OR {factor} * {current} <= {previous} AND {factor} * {current} <= {following})"

    outlier_conditions = {name: is_scale_outlier(name) for name in measures}
    return Rule(
        "UNIT_ERROR",
        prepare=prepare,
        condition=" OR ".join(outlier_conditions.values()),
        reason=message(
            f"Off by a factor of {factor} or more from both adjacent rows: {{}}",
            concat_matching_labels(outlier_conditions, ", "),
        ),
        reads=tuple(measures),
    )


def standard_rules(
    std_threshold: Threshold = STD_THRESHOLD,
    min_consecutive: Threshold = MIN_CONSECUTIVE,
    eps_tolerance: Threshold = EPS_TOLERANCE,
) -> tuple[Rule, ...]:
    """Return the six standard rules, in report order."""
    return choose_rules(
        STANDARD_RULE_NAMES, std_threshold, min_consecutive, eps_tolerance
    )


def choose_rules(
    names: Sequence[str],
    std_threshold: Threshold = STD_THRESHOLD,
    min_consecutive: Threshold = MIN_CONSECUTIVE,
    eps_tolerance: Threshold = EPS_TOLERANCE,
) -> tuple[Rule | TableRule, ...]:
    """Resolve built-in rule names or custom ``package.module:NAME`` references, ignoring duplicate names."""
    builtin_rules = {
        "missing_field": missing_field(),
        "duplicate_key": duplicate_key(),
        "growth_outlier": growth_outlier(std_threshold),
        "negative_value": negative_value(),
        "stale_price": stale_price(min_consecutive),
        "eps_reconciliation": eps_reconciliation(eps_tolerance),
        "unit_error": unit_error(),
    }
    resolved_rules = {
        name: resolve_name(name) if ":" in name else builtin_rules.get(name)
        for name in names
    }
    for name, rule in resolved_rules.items():
        if not isinstance(rule, Rule | TableRule):
            raise UnknownRuleError(
                f"{name} is no rule; choose among {', '.join(builtin_rules)} and package.module:NAME"
            )
    return tuple(resolved_rules.values())


def _threshold_expr(threshold: Threshold) -> str:
    return f"({threshold})" if isinstance(threshold, str) else literal(threshold)


def _has_entity(series: Series) -> str:
    """Build a predicate excluding null-entity rows, which can be duplicates but belong to no entity's history."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in series.entity)


STANDARD_RULES = standard_rules()
ROW_RULES = tuple(rule for rule in STANDARD_RULES if rule.prepare is None)
EXCEPTION_TYPES = tuple(rule.exception_type for rule in STANDARD_RULES)
