"""Triage flags by cross-checking other sources for likely causes, automating an analyst's first checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import quarter_of
from panelwatch.functions.numbers import (
    nan_to_null,
    null_if_nan,
    safe_divide,
    relative_error,
)
from panelwatch.functions.sql import concat_matching_labels, literal, aliased_columns
from panelwatch.operators import rules
from panelwatch.operators.bars import with_local_time
from panelwatch.operators.flags import flagged_rows
from panelwatch.operators.growth import (
    PERIODS_PER_YEAR,
    STD_THRESHOLD,
    is_outlier,
    with_growth,
    with_statistics,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.operators.prices import price_runs
from panelwatch.operators.statements import (
    LINE_ITEMS,
    PERIOD_KEY,
    is_line_item,
    latest_value,
)
from panelwatch.schemas import KEY, STATEMENT_MEASURES

# Low base effect: if the base quarter's own growth is below this, a normal quarter looks like a spike.
LOW_BASE_GROWTH = -0.5
# Using weighted-average rather than period-end share counts explains EPS differences up to about this size.
SHARE_CONVENTION_GAP = 0.05
CENTS_PER_UNIT = 100


def explain_growth_outliers(
    panel: DataFrame,
    statements: DataFrame,
    bars: DataFrame,
    std_threshold: float = STD_THRESHOLD,
) -> DataFrame:
    """Return growth outliers with indicators for a stock split, currency change, restatement or low base."""
    layout = Layout.of(panel)
    growth = with_growth(layout.histories(panel, "revenue_mm"))
    with_base = growth.shifted(
        PERIODS_PER_YEAR, base_quarter="quarter", base_growth="revenue_yoy"
    )
    outliers = with_statistics(growth.widened(with_base.rows)).rows.where(
        is_outlier(literal(std_threshold))
    )

    # Expand each outlier to two rows, to look up evidence for both its own quarter and its base quarter.
    outlier_cols = (*layout.columns, "revenue_yoy", "base_quarter")
    outlier_quarters = outliers.selectExpr(
        *outlier_cols,
        "base_growth",
        "stack(2, quarter, true, base_quarter, false) AS (_quarter, _own)",
    )
    return (
        lookup_join(
            outlier_quarters,
            _aggregate_quarter_evidence(statements, bars),
            ["ticker", "_quarter"],
        )
        .groupBy(*outlier_cols)
        .agg(
            *aliased_columns(
                split_seen="count_if(_own AND split) > 0",
                currency_changed="(min(first_currency) < max(last_currency)) IS TRUE",
                restated="count_if(_own AND revenue_changed) > 0",
                low_base=f"count_if(base_growth < {literal(LOW_BASE_GROWTH)}) > 0",
            )
        )
    )


def _aggregate_quarter_evidence(statements: DataFrame, bars: DataFrame) -> DataFrame:
    revenue = f"if({is_line_item(*LINE_ITEMS['total_revenue'])}, {null_if_nan('value')}, NULL)"
    periods = (
        statements.where("period_end IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(
            *aliased_columns(
                _quarter=quarter_of("period_end"),
                first_currency="min(currency)",
                last_currency="max(currency)",
                revenue_changed=f"min({revenue}) < max({revenue})",
            )
        )
    )
    splits = with_local_time(
        bars.where("stock_splits > 0 AND NOT isnan(stock_splits)")
    ).selectExpr("ticker", f"{quarter_of('local_ts')} AS _quarter", "true AS split")
    return (
        periods.unionByName(splits, allowMissingColumns=True)
        .groupBy("ticker", "_quarter")
        .agg(
            *aliased_columns(
                first_currency="min(first_currency)",
                last_currency="max(last_currency)",
                revenue_changed="bool_or(revenue_changed)",
                split="bool_or(split)",
            )
        )
    )


def explain_eps_mismatches(
    panel: DataFrame, statements: DataFrame, tolerance: float = rules.EPS_TOLERANCE
) -> DataFrame:
    """Classify each EPS mismatch by likely cause: units, adjusted EPS, share convention, or unexplained."""

    def is_within_tolerance(value: str, expected: str) -> str:
        return f"{relative_error(value, expected)} <= {literal(tolerance)}"

    adjusted_eps = (
        statements.where(
            f"{is_line_item('income', 'Adjusted EPS')} AND period_end IS NOT NULL"
        )
        .groupBy("ticker", *aliased_columns(quarter=quarter_of("period_end")))
        .agg(
            *aliased_columns(
                adjusted_eps=null_if_nan("max_by(value, struct(period_end, pulled_at))")
            )
        )
    )
    return lookup_join(
        flagged_rows(panel, rules.eps_reconciliation(tolerance)), adjusted_eps, KEY
    ).selectExpr(
        *dict.fromkeys(
            (*Layout.of(panel).columns, "eps_reported", "eps_computed", "adjusted_eps")
        ),
        f"""CASE WHEN {is_within_tolerance(f"eps_reported / {CENTS_PER_UNIT}", "eps_computed")}
                   OR {is_within_tolerance(f"eps_reported * {CENTS_PER_UNIT}", "eps_computed")} THEN 'units'
                 WHEN {is_within_tolerance("eps_reported", "adjusted_eps")} THEN 'adjusted'
                 WHEN eps_diff_pct < {literal(SHARE_CONVENTION_GAP)} THEN 'share_convention'
                 ELSE 'unexplained' END AS cause""",
    )


def recheck_with_period_shares(
    vendor_panel: DataFrame,
    statements: DataFrame,
    tolerance: float = rules.EPS_TOLERANCE,
) -> DataFrame:
    """Recheck each EPS mismatch in the vendor panel using the share count for its own period.

    The panel holds the current share count, so any later buyback or issuance makes past EPS look wrong.
    In that case ``cause`` is ``share_count_changed``; otherwise it is ``unexplained`` or ``no_period_count``.
    """
    average_shares_item = ("income", "Diluted Average Shares")
    share_counts = (
        statements.where(is_line_item(*average_shares_item))
        .groupBy(*PERIOD_KEY)
        .agg(
            *aliased_columns(
                period_shares_mm=f"nullif({latest_value(*average_shares_item)}, 0) / 1e6"
            )
        )
    )
    eps_error = relative_error(
        "eps_reported", safe_divide("net_income_mm", "period_shares_mm")
    )
    return (
        flagged_rows(vendor_panel, rules.eps_reconciliation(tolerance))
        .join(share_counts, list(PERIOD_KEY), "left")
        .selectExpr(
            *PERIOD_KEY,
            "eps_reported",
            "eps_computed",
            "shares_out_mm",
            "period_shares_mm",
            f"""CASE WHEN period_shares_mm IS NULL THEN 'no_period_count'
                     WHEN {eps_error} <= {literal(tolerance)} THEN 'share_count_changed'
                     ELSE 'unexplained' END AS cause""",
        )
    )


def crosscheck_stale_runs(
    panel: DataFrame,
    exchange_closes: DataFrame,
    min_consecutive: int = rules.MIN_CONSECUTIVE,
) -> DataFrame:
    """Classify each stale run as ``feed_stale``, ``truly_flat`` or ``unverified`` using a second price source."""
    reference_prices = (
        exchange_closes.where("close IS NOT NULL AND NOT isnan(close)")
        .groupBy("ticker", *aliased_columns(quarter=quarter_of("trade_date")))
        .agg(*aliased_columns(second_price="max(struct(trade_date, close)).close"))
    )
    run_quarters = (
        price_runs(panel)
        .where(f"run_length >= {max(min_consecutive, 2)}")
        .selectExpr(*KEY, "run_no", "run_length", "quarter_end_price AS price")
        .distinct()
    )
    return (
        lookup_join(run_quarters, reference_prices, KEY)
        .groupBy("ticker", "run_no")
        .agg(
            *aliased_columns(
                first_quarter="min(quarter)",
                run_length="max(run_length)",
                price="max(price)",
                quarters_checked="count(second_price)",
                distinct_closes="count(DISTINCT second_price)",
            )
        )
        .selectExpr(
            "*",
            f"""CASE WHEN distinct_closes > 1 THEN 'feed_stale'
                     WHEN quarters_checked >= {min_consecutive} THEN 'truly_flat'
                     ELSE 'unverified' END AS verdict""",
        )
    )


def reconcile_sources(
    stored_panel: DataFrame, vendor_panel: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare the statement figures of two panels, using each side's latest row per company-quarter."""

    def get_latest_figures(panel: DataFrame, alias: str, order_col: str) -> DataFrame:
        figures = ", ".join(
            f"max_by({name}, {order_col}) AS {name}" for name in STATEMENT_MEASURES
        )
        valid_df = nan_to_null(panel).where(
            "ticker IS NOT NULL AND quarter IS NOT NULL"
        )
        return valid_df.groupBy(*KEY).agg(
            *aliased_columns(**{alias: f"struct({figures})"})
        )

    mismatch_conditions = {
        name: f"""(ours.{name} IS NULL) <> (theirs.{name} IS NULL)
                  OR {null_if_nan(f"abs(ours.{name} - theirs.{name})")} > {literal(tolerance)}"""
        for name in STATEMENT_MEASURES
    }
    return (
        get_latest_figures(stored_panel, "ours", "row_id")
        .join(
            get_latest_figures(vendor_panel, "theirs", "period_end"), list(KEY), "full"
        )
        .selectExpr(
            "*",
            f"if(ours IS NULL OR theirs IS NULL, '', {concat_matching_labels(mismatch_conditions)}) AS differing_fields",
        )
        .selectExpr(
            *KEY,
            """CASE WHEN ours IS NULL THEN 'vendor_only' WHEN theirs IS NULL THEN 'stored_only'
                    WHEN differing_fields <> '' THEN 'mismatch' ELSE 'match' END AS status""",
            "differing_fields",
        )
    )
