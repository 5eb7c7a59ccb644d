"""Operators for price bars of any interval. Bars may be incomplete, duplicated, or corrected by a higher ``bar_id``.

The data can be heavily skewed by ticker, so bars are pre-aggregated before each shuffle and are
only sorted within a ticker once there is at most one per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelwatch.functions.calendar import to_local_time, ceil_to_date, quarter_of
from panelwatch.functions.numbers import is_finite
from panelwatch.functions.sql import literal, aliased_columns
from panelwatch.operators.joins import asof_join
from panelwatch.operators.series import Series

BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
)
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL AND NOT isnan({name})" for name in BAR_VALUE_COLUMNS
)

# The length of the longest three-month bar.
MAX_FRESH_DAYS = 92

# Date range of the broadcast calendar (about 55,000 days). Bars outside it are aggregated by day instead.
_FIRST_DAY = literal(date(1950, 1, 1))
_LAST_DAY = literal(date(2099, 12, 31))


def with_local_time(bars: DataFrame) -> DataFrame:
    """Add ``local_ts``, the exchange's wall-clock time at the start of the bar."""
    return bars.selectExpr(
        "*", f"{to_local_time('bar_ts', 'utc_offset_min')} AS local_ts"
    )


def local_bar_times(bars: DataFrame) -> DataFrame:
    """Return the local timestamp and date of each distinct bar."""
    return (
        with_local_time(bars)
        .select("bar_id", "ticker", "local_ts")
        .distinct()
        .selectExpr("*", "date(local_ts) AS local_date")
    )


def with_period_end_price(
    periods: DataFrame, bars: DataFrame, period_ends: DataFrame | None = None
) -> DataFrame:
    """Add the latest complete bar at or before 00:00 on ``period_end`` and its close, with no lookback limit.

    There are few distinct period ends, and only a ticker's latest bar between two of them can match, so
    only that bar is shuffled. Bars after the last period end are not shuffled. Pass ``period_ends`` if it
    is a cheaper source of all the dates in ``periods``.
    """
    period_end_lookup = _map_days_to_period_ends(
        periods if period_ends is None else period_ends
    )
    eligible_bars = (
        with_local_time(bars.where(IS_COMPLETE))
        .selectExpr("*", f"{ceil_to_date('local_ts')} AS day")
        .join(broadcast(period_end_lookup), "day", "left")
        .where(
            f"next_period_end IS NOT NULL OR day < {_FIRST_DAY} OR day > {_LAST_DAY}"
        )
    )
    candidates = _get_latest_bars(
        eligible_bars, period_end="coalesce(next_period_end, day)"
    )
    return asof_join(
        periods,
        candidates.withColumnRenamed("close", "quarter_end_price"),
        "ticker",
        "period_end",
    )


def closing_bars(bars: DataFrame) -> DataFrame:
    """Return the candidates for period-end prices: each ticker's latest complete bar at or before each midnight."""
    return (
        with_local_time(bars.where(IS_COMPLETE))
        .groupBy("ticker", *aliased_columns(day=ceil_to_date("local_ts")))
        .agg(
            *aliased_columns(
                last=f"max(struct(local_ts, bar_id, close, struct({', '.join(bars.columns)}) AS bar))"
            )
        )
        .select("last.bar.*")
    )


def quarter_closes(bars: DataFrame) -> DataFrame:
    """Return the latest complete bar for each ticker and calendar quarter."""
    return _get_latest_bars(
        with_local_time(bars.where(IS_COMPLETE)), quarter=quarter_of("local_ts")
    )


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the latest finite close for each ticker and local date."""
    daily_bars = _get_latest_bars(
        with_local_time(bars.where(is_finite("close"))), local_date="date(local_ts)"
    )
    return daily_bars.select("ticker", "local_date", "close")


def find_stale_close_runs(closes: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` identical closes per ticker in the output of :func:`daily_closes`."""
    return (
        Series(closes, entity=("ticker",), order=("local_date",))
        .runs("close")
        .rows.where(f"run_length >= {min_days}")
        .groupBy("ticker", "run_no")
        .agg(
            *aliased_columns(
                first_date="min(local_date)",
                last_date="max(local_date)",
                run_length="count(*)",
                close="min(close)",
            )
        )
        .drop("run_no")
    )


def quarterly_bars(bars: DataFrame) -> DataFrame:
    """Roll bars up to calendar quarters. A correction replaces the original bar even if the correction is incomplete."""
    # Spark also applies the top-1 filter before the shuffle, so a heavily duplicated bar does not skew one task.
    recency_rank = (
        "row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY bar_id DESC)"
    )
    deduplicated = bars.selectExpr("*", f"{recency_rank} AS recency").where(
        "recency = 1"
    )
    return (
        with_local_time(deduplicated.where(IS_COMPLETE))
        .selectExpr("*", "struct(local_ts, bar_id) AS place")
        .groupBy("ticker", *aliased_columns(quarter=quarter_of("local_ts")))
        .agg(
            *aliased_columns(
                open="min_by(open, place)",
                high="max(high)",
                low="min(low)",
                close="max_by(close, place)",
                volume="sum(volume)",
                dividends="sum(dividends)",
                bars="count(*)",
            )
        )
    )


def price_freshness(
    universe: DataFrame,
    bars: DataFrame,
    check_date: date,
    max_age_days: int = MAX_FRESH_DAYS,
) -> DataFrame:
    """Report the age and freshness of each universe ticker's latest complete bar as of 00:00 on ``check_date``."""
    cutoff = literal(check_date)
    latest_bar_times = (
        with_local_time(bars.where(IS_COMPLETE))
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                last_bar_ts=f"max(if(local_ts <= CAST({cutoff} AS timestamp_ntz), local_ts, NULL))"
            )
        )
    )
    return (
        universe.join(latest_bar_times, "ticker", "left")
        .selectExpr(
            "ticker",
            "last_bar_ts",
            f"datediff({cutoff}, date(last_bar_ts)) AS age_days",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN age_days IS NULL THEN 'none'
                     WHEN age_days > {max_age_days} THEN 'stale' ELSE 'fresh' END AS status""",
        )
    )


def _get_latest_bars(bars: DataFrame, **bucket_exprs: str) -> DataFrame:
    """Return ``bar_id``, ``bar_local_ts`` and ``close`` of the latest bar for each ticker and time bucket."""
    return (
        bars.groupBy(*aliased_columns(**bucket_exprs), "ticker")
        .agg(*aliased_columns(bar="max(struct(local_ts, bar_id, close))"))
        .selectExpr(
            "ticker",
            *bucket_exprs,
            "bar.bar_id",
            "bar.local_ts AS bar_local_ts",
            "bar.close",
        )
    )


def _map_days_to_period_ends(periods: DataFrame) -> DataFrame:
    """Map each ``day`` up to the last period end to the first period end on or after it, capped at ``_LAST_DAY``."""
    date_range = f"struct(last_day, coalesce(date_add(get(ends, i - 1), 1), {_FIRST_DAY}) AS first_day)"
    return (
        periods.where(f"period_end >= {_FIRST_DAY}")
        .selectExpr(f"least(period_end, {_LAST_DAY}) AS period_end")
        .distinct()
        .selectExpr("sort_array(collect_list(period_end)) AS ends")
        .selectExpr(f"inline(transform(ends, (last_day, i) -> {date_range}))")
        .selectExpr(
            "explode(sequence(first_day, last_day)) AS day",
            "last_day AS next_period_end",
        )
    )
