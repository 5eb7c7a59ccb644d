"""Data profiling with mergeable sketches, using fixed memory per group and no shuffle of the input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import quarter_of
from panelwatch.functions.numbers import is_finite, null_if_nan
from panelwatch.functions.sql import aliased_exprs, literal, aliased_columns
from panelwatch.operators.profiles import unpivot_measures
from panelwatch.operators.reports import with_sector
from panelwatch.operators.rules import EPS_COLUMNS, EPS_TOLERANCE

# The KLL sketch is exact up to this many values. Beyond that, rank error is under 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# 2**14 registers give a distinct count a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
# Number of merge buckets: about the square root of the number of tasks that scan a very large table.
MERGE_LANES = 1024


def measure_quantiles(panel: DataFrame) -> DataFrame:
    """Count finite values and estimate their 1st, 50th and 99th percentiles per quarter and measure."""
    values = unpivot_measures(panel, ["quarter"]).where(is_finite("value"))
    return _approx_quantiles(
        values,
        ["quarter", "measure"],
        "value",
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
        n="true",
    )


def ticker_coverage(statements: DataFrame) -> DataFrame:
    """Count populated cells and estimate distinct tickers per line item, by quarter, by year and overall.

    Sketches are built once per quarter, then merged for the yearly and overall rollups.
    """
    return (
        _with_merge_bucket(
            statements.where(
                f"period_end IS NOT NULL AND {null_if_nan('value')} IS NOT NULL"
            )
        )
        .groupBy(
            "line_item", "_lane", *aliased_columns(quarter=quarter_of("period_end"))
        )
        # Hash the ticker because the HLL sketch ignores the empty string, which must count as a ticker too.
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(ticker), {HLL_LOG_REGISTERS})",
            )
        )
        .selectExpr("*", "explode(array(quarter, left(quarter, 4), 'all')) AS period")
        .groupBy("line_item", "period")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                tickers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def suggest_eps_tolerance(
    panel: DataFrame, company_info: DataFrame, flag_rate: float = 0.01
) -> DataFrame:
    """Count the rows that the default EPS tolerance flags per sector, and suggest a tolerance for ``flag_rate``."""
    errors = panel.selectExpr("ticker", *aliased_exprs(**EPS_COLUMNS)).where(
        is_finite("eps_diff_pct")
    )
    return _approx_quantiles(
        with_sector(errors, company_info),
        ["sector"],
        "eps_diff_pct",
        {"suggested_tolerance": 1.0 - flag_rate},
        n="true",
        flagged_now=f"eps_diff_pct > {literal(EPS_TOLERANCE)}",
    )


def find_frequent_values(panel: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find values so frequent in a measure that they are probably placeholders for missing data.

    Every value that makes up at least ``min_support`` of a measure's finite values is reported, and none
    below half of that. The error in each estimated frequency is under a quarter of ``min_support``.
    """
    threshold = 0.75 * min_support
    # At most 1 / threshold values can reach the threshold. The sketch error is under 3.5 n / max_tracked.
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    return (
        _with_merge_bucket(unpivot_measures(panel, []).where(is_finite("value")))
        .groupBy("measure", "_lane")
        .agg(
            *aliased_columns(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(if(value = 0, 0D, value), {max_tracked})",
            )
        )
        .groupBy("measure")
        .agg(
            *aliased_columns(
                n="sum(n)",
                top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})",
            )
        )
        .selectExpr("measure", "n", "inline(top) AS (value, occurrences)")
        .where(f"occurrences >= {literal(threshold)} * n")
        .select("measure", "value", "n", "occurrences")
    )


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    """Bucket partitions for a two-stage merge, so no single task receives a sketch from every partition."""
    return rows.selectExpr("*", f"spark_partition_id() % {MERGE_LANES} AS _lane")


def _approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    **count_conditions: str,
) -> DataFrame:
    """Compute the named approximate quantiles per group, plus an exact row count for each of ``count_conditions``."""
    counts = {
        name: f"count_if({condition})" for name, condition in count_conditions.items()
    }
    totals = {name: f"sum({name})" for name in count_conditions}
    probability_array = f"array({', '.join(map(literal, probabilities.values()))})"
    return (
        _with_merge_bucket(rows)
        .groupBy(*keys, "_lane")
        .agg(
            *aliased_columns(
                **counts,
                sketch=f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE})",
            )
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **totals, sketch=f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
            )
        )
        .selectExpr(
            "*", f"kll_sketch_get_quantile_double(sketch, {probability_array}) AS found"
        )
        .selectExpr(
            *keys,
            *count_conditions,
            *(f"found[{i}] AS {name}" for i, name in enumerate(probabilities)),
        )
    )
