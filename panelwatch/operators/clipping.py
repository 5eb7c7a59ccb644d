"""Iterative sigma clipping: rerun the growth rule without flagged values to find outliers masked by a spike.

Each iteration is summarized by the range, mean and standard deviation of its input, so a company's
iterations fit in a small array. A value's ``round_no`` is the first iteration that clips it. Short
histories compute the array in a single expression, at linear cost per iteration. Long histories are
never collected into one task and need one aggregation per iteration. Both start from the growth
rule's statistics and apply the same test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelwatch.functions.sql import let_expr, literal, aliased_columns, named_struct
from panelwatch.operators.growth import (
    MIN_GROWTH_VALUES,
    STD_THRESHOLD,
    is_outlier,
    with_growth,
    with_statistics,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.layout import Layout
from panelwatch.session import checkpoint


def clip_outliers(panel: DataFrame, std_threshold: float = STD_THRESHOLD) -> DataFrame:
    """Return the rows whose growth is clipped, with the 1-based iteration that clipped them as ``round_no``."""
    layout = Layout.of(panel)
    threshold = literal(std_threshold)
    has_outlier = f"{is_outlier(threshold, 'growth_min')} OR {is_outlier(threshold, 'growth_max')}"
    series = with_statistics(with_growth(layout.histories(panel, "revenue_mm")))
    initial_stats = _iteration_struct(
        "growth_count", "growth_min", "growth_max", "growth_mean", "growth_sd"
    )
    growth = checkpoint(
        series.rows.where(f"revenue_yoy IS NOT NULL AND ({has_outlier})").selectExpr(
            *layout.columns, "revenue_yoy", f"{initial_stats} AS first_pass"
        )
    )
    iterations = _clip_short_histories(growth.where(f"NOT {series.is_cut}"), threshold)
    if series.cut_rows is not None:
        iterations = iterations.unionByName(
            _clip_long_histories(growth.where(series.is_cut), threshold)
        )

    retained_mask = (
        f"transform(passes, pass -> {_is_retained('revenue_yoy', 'pass', threshold)})"
    )
    return (
        lookup_join(growth, iterations, ["ticker"], "inner")
        .selectExpr(
            *layout.columns,
            "revenue_yoy",
            f"int(array_position({retained_mask}, false)) AS round_no",
        )
        .where("round_no > 0")
    )


def _iteration_struct(count: str, low: str, high: str, mean: str, stddev: str) -> str:
    return named_struct(
        entered=f"bigint({count})", low=low, high=high, mean=mean, deviation=stddev
    )


def _is_retained(value: str, stats: str, threshold: str) -> str:
    """Build a predicate that checks whether a value is in an iteration's input and is not clipped by it."""
    in_range = f"{value} >= {stats}.low AND {value} <= {stats}.high"
    return f"({in_range} AND abs({value} - {stats}.mean) <= {threshold} * {stats}.deviation)"


def _clips_any_value(stats: str, threshold: str) -> str:
    """Build a predicate that checks whether an iteration clips at least one value."""
    retains_all = " AND ".join(
        _is_retained(f"{stats}.{bound}", stats, threshold) for bound in ("low", "high")
    )
    has_variance = f"{stats}.low < {stats}.high AND {stats}.deviation > 0"
    return f"({stats}.entered >= {MIN_GROWTH_VALUES} AND {has_variance} AND NOT ({retains_all}))"


def _clip_short_histories(growth: DataFrame, threshold: str) -> DataFrame:
    """Return the statistics of each iteration that clips values, per ticker.

    Spark copies the accumulator at each step, so the growth values are kept out of it.
    """
    sum_of_squares = "aggregate(kept, 0D, (total, x) -> total + pow(x - mean, 2))"
    stddev = f"sqrt(try_divide({sum_of_squares}, size(kept) - 1))"
    next_state = named_struct(passes="array_append(state.passes, tried)", done="false")
    step_expr = let_expr(
        f"if({_clips_any_value('tried', threshold)}, {next_state}, {named_struct(passes='state.passes', done='true')})",
        latest="element_at(state.passes, -1)",
        kept=f"filter(history, x -> {_is_retained('x', 'latest', threshold)})",
        mean="try_divide(aggregate(kept, 0D, (total, x) -> total + x), size(kept))",
        tried=_iteration_struct(
            "size(kept)", "array_min(kept)", "array_max(kept)", "mean", stddev
        ),
    )
    initial_state = named_struct(passes="array(first_pass)", done="false")
    # Every iteration except the last removes a value, so one step per value is enough to converge.
    final_state = f"aggregate(history, {initial_state}, (state, unused) -> if(state.done, state, {step_expr}))"
    return (
        growth.groupBy("ticker")
        .agg(
            *aliased_columns(
                history="sort_array(collect_list(revenue_yoy))",
                first_pass="first(first_pass)",
            )
        )
        .selectExpr("ticker", f"{final_state}.passes AS passes")
    )


def _clip_long_histories(growth: DataFrame, threshold: str) -> DataFrame:
    """Like :func:`_clip_short_histories`, but run one aggregation per iteration.

    The number of long histories is bounded, which also bounds the size of each broadcast.
    """
    stat_exprs = (
        f"{function}(revenue_yoy)"
        for function in ("count", "min", "max", "avg", "stddev_samp")
    )
    agg_columns = aliased_columns(tried=_iteration_struct(*stat_exprs))
    iterations = [
        checkpoint(
            growth.groupBy("ticker").agg(*aliased_columns(tried="first(first_pass)"))
        )
    ]
    while not iterations[-1].isEmpty():
        retained = growth.join(broadcast(iterations[-1]), "ticker").where(
            _is_retained("revenue_yoy", "tried", threshold)
        )
        iterations.append(
            checkpoint(
                retained.groupBy("ticker")
                .agg(*agg_columns)
                .where(_clips_any_value("tried", threshold))
            )
        )
    # The input count shrinks with each iteration, so a descending sort restores iteration order.
    return (
        reduce(DataFrame.union, iterations)
        .groupBy("ticker")
        .agg(*aliased_columns(passes="sort_array(collect_list(tried), false)"))
    )
