"""Row-level features for detecting data errors, independent of units, company size and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import finite_or_null, nan_to_null
from panelwatch.functions.sql import aliased_exprs, quoted, named_struct
from panelwatch.operators.layout import Layout
from panelwatch.operators.rules import EPS_COLUMNS
from panelwatch.schemas import MEASURES, STATEMENT_MEASURES, STABLE_MEASURES

_MAX_FEATURE_VALUE = "1e6"
_NON_NEGATIVE_MEASURES = tuple(
    name for name in STABLE_MEASURES if name != "total_equity_mm"
)


def _count_matching(predicate: str, measures: tuple[str, ...]) -> str:
    return " + ".join(f"int(({name} {predicate}) IS TRUE)" for name in measures)


def _spike(measure: str) -> str:
    """Build SQL for the minimum log distance to an adjacent row: large for a spike, small for a level shift."""
    return f"least(abs(own.{measure} - before.{measure}), abs(own.{measure} - after.{measure}))"


# Every feature is zero for a normal row and increases as the row becomes more anomalous.
_FEATURE_EXPRS = {
    "missing_required": _count_matching("IS NULL", STATEMENT_MEASURES),
    "missing_other": _count_matching("IS NULL", MEASURES[len(STATEMENT_MEASURES) :]),
    "zeros": _count_matching("= 0", MEASURES),
    "impossible_negatives": _count_matching("< 0", _NON_NEGATIVE_MEASURES),
    "negative_equity": "try_divide(-total_equity_mm, abs(total_assets_mm))",
    "equity_over_assets": "try_divide(total_equity_mm, total_assets_mm) - 1",
    "income_over_revenue": "abs(try_divide(net_income_mm, revenue_mm)) - 1",
    "eps_gap": "eps_diff_pct",
    "repeated_key": "int(own.key = before.key OR own.key = after.key)",
    "price_as_before": "int(own.price = before.price)",
    "price_as_after": "int(own.price = after.price)",
    **{f"{name}_spike": _spike(name) for name in STABLE_MEASURES},
}
FEATURES = tuple(_FEATURE_EXPRS)


def build_row_features(panel: DataFrame) -> DataFrame:
    """Return each row's identifier columns and ``FEATURES``, which are finite, non-null and non-negative."""
    layout = Layout.of(panel)
    log_exprs = {name: f"ln(abs({finite_or_null(name)}))" for name in STABLE_MEASURES}
    comparison_struct = named_struct(
        key=f"struct({quoted(layout.period)})", price="quarter_end_price", **log_exprs
    )
    series = (
        layout.series(nan_to_null(panel))
        .with_columns(own=comparison_struct)
        .with_neighbours("own")
    )
    enriched_df = series.rows.selectExpr("*", *aliased_exprs(**EPS_COLUMNS))
    clipped_exprs = {
        name: f"least(greatest(nanvl(double({expr}), 0D), 0D), {_MAX_FEATURE_VALUE})"
        for name, expr in _FEATURE_EXPRS.items()
    }
    return enriched_df.selectExpr(*layout.columns, *aliased_exprs(**clipped_exprs))
