"""Exact data profiling for a panel: row counts, completeness and key integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import (
    is_valid_quarter,
    quarter_to_index,
    index_to_quarter,
)
from panelwatch.functions.numbers import INFINITY, finite_or_null, nan_to_null
from panelwatch.functions.sql import (
    concat_matching_labels,
    aliased_columns,
    quoted,
    has_multiple_values,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.schemas import KEY, MEASURES


def load_profile(panel: DataFrame) -> DataFrame:
    """Count rows and distinct quarters per ticker, along with table-wide row and ticker totals."""
    ticker_counts_df = panel.groupBy("ticker").agg(
        *aliased_columns(row_count="count(*)", quarters="count(DISTINCT quarter)")
    )
    totals_df = panel.selectExpr(
        "struct(count(*) AS total_rows, count(DISTINCT ticker) AS total_tickers)"
    )
    return ticker_counts_df.withColumn("totals", totals_df.scalar()).select(
        *ticker_counts_df.columns, "totals.*"
    )


def field_profile(
    panel: DataFrame, group_by: str = "quarter", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count missing, zero, negative and infinite values per group and measure, with the finite min and max."""
    return (
        unpivot_measures(panel, [group_by], measures)
        .groupBy(quoted(group_by), "measure")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                missing="count_if(value IS NULL OR isnan(value))",
                zeros="count_if(value = 0)",
                negatives="count_if(value < 0)",
                infinities=f"count_if(abs(value) = {INFINITY})",
                min_value=f"min({finite_or_null('value')})",
                max_value=f"max({finite_or_null('value')})",
            )
        )
    )


def find_invalid_keys(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose ticker is missing or not in the universe, or whose quarter is missing or malformed."""
    return (
        lookup_join(panel, universe.selectExpr("ticker", "true AS _listed"), ["ticker"])
        .selectExpr(
            *Layout.of(panel).columns,
            """CASE WHEN coalesce(ticker, '') = '' THEN 'missing'
                    WHEN _listed IS NULL THEN 'unlisted' END AS ticker_problem""",
            f"""CASE WHEN coalesce(quarter, '') = '' THEN 'missing'
                     WHEN NOT {is_valid_quarter("quarter")} THEN 'malformed' END AS quarter_problem""",
        )
        .where("ticker_problem IS NOT NULL OR quarter_problem IS NOT NULL")
    )


def duplicate_conflicts(panel: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflicting measures for each duplicate key."""
    versions_df = (
        nan_to_null(panel)
        .groupBy(*KEY, *MEASURES)
        .agg(*aliased_columns(copies="count(*)"))
    )
    conflict_conditions = {name: has_multiple_values(name) for name in MEASURES}
    return (
        versions_df.groupBy(*KEY)
        .agg(
            *aliased_columns(
                copies="sum(copies)",
                versions="count(*)",
                differing_fields=concat_matching_labels(conflict_conditions),
            )
        )
        .where("copies > 1")
    )


def quarter_gaps(panel: DataFrame) -> DataFrame:
    """Return each range of missing calendar quarters between a company's first and last quarter."""
    return (
        panel.where(f"ticker IS NOT NULL AND {is_valid_quarter('quarter')}")
        .selectExpr("ticker", f"{quarter_to_index('quarter')} AS _number")
        .distinct()
        .selectExpr(
            "*", "lag(_number) OVER (PARTITION BY ticker ORDER BY _number) AS _previous"
        )
        .where("_number > _previous + 1")
        .selectExpr(
            "ticker",
            f"{index_to_quarter('_previous + 1')} AS first_missing",
            f"{index_to_quarter('_number - 1')} AS last_missing",
            "_number - _previous - 1 AS quarters_missing",
        )
    )


def unpivot_measures(
    panel: DataFrame, id_columns: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot to one row per panel row and measure, with the ``id_columns``, ``measure`` and ``value``."""
    return panel.unpivot(
        [*map(quoted, id_columns)], [*map(quoted, measures)], "measure", "value"
    )
