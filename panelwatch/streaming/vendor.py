"""Streaming jobs for vendor data: statement cells, price bars and raw replies."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import hour_start
from panelwatch.functions.sql import aliased_exprs, aliased_columns
from panelwatch.operators.bars import (
    closing_bars,
    daily_closes,
    find_stale_close_runs,
    quarter_closes,
)
from panelwatch.operators.standardize import (
    VendorData,
    build_panel_rows,
    rejected_tickers,
)
from panelwatch.operators.statements import extract_income_figures
from panelwatch.plans.warehouse import vendor_panel_table
from panelwatch.schemas import FROZEN_RUNS_SCHEMA, KEY, PULL_HEALTH_SCHEMA
from panelwatch.session import checkpoint
from panelwatch.sources.table import Table
from panelwatch.streaming.job import (
    StreamJob,
    get_batch_tickers,
    cached_batch,
    build_foreach_batch_writer,
    deduplicate_stream,
    build_merge_job,
)

_HOURLY_AGGREGATIONS = {
    "replies": "count(reply_id)",
    "failures": "count_if(failed AND reply_id IS NOT NULL)",
    "failed_tickers": "count(ticker)",
}


def standardize_job(vendor: VendorData, output_dir: str) -> StreamJob:
    """Build a job that updates the vendor panel from the ``vendor.statements`` stream; other inputs are static.

    Each period's state holds the latest pull of each line item. A rejected ticker is permanently
    excluded and its stored periods are deleted. Price bars are reduced to closing bars once per job
    run and bucketed by ticker, so each micro-batch reads only the buckets it needs.
    """
    spark = vendor.universe.sparkSession
    panel = vendor_panel_table(spark, output_dir, bucketed=True)
    rejections_table = Table(spark, f"{output_dir}/rejected_tickers", key=["ticker"])

    @cache
    def get_closing_bars_table() -> Table:
        table = Table(spark, f"{output_dir}/warehouse/closing_bars", bucketed=True)
        table.replace(closing_bars(vendor.price_bars))
        return table

    def upsert_periods(batch: DataFrame) -> None:
        with cached_batch(batch) as figures:
            rejections = checkpoint(rejected_tickers(figures, vendor.company_info))
            rejections_table.merge(rejections)
            batch_vendor_data = replace(
                vendor,
                price_bars=get_closing_bars_table().read_tickers(
                    get_batch_tickers(figures)
                ),
            )
            panel.merge(
                build_panel_rows(figures, batch_vendor_data).join(
                    rejections_table.read(), "ticker", "left_anti"
                ),
                cleared=panel.read_tickers(rejections.select("ticker")),
            )

    writer = build_foreach_batch_writer(
        extract_income_figures(vendor.statements),
        output_dir,
        "vendor_panel",
        upsert_periods,
    )
    return StreamJob(writer, panel.read)


def quarter_close_job(bars: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains the last complete bar per ticker and calendar quarter."""
    return build_merge_job(quarter_closes(bars), output_dir, "quarter_closes", KEY)


def frozen_feed_job(bars: DataFrame, output_dir: str, min_days: int = 3) -> StreamJob:
    """Build a job that maintains one alert per run of unchanged daily closes.

    A late or corrected bar can extend, split or invalidate a run, so the alerts for each micro-batch's
    tickers are recomputed from their buckets of the daily closes table.
    """
    spark = bars.sparkSession
    changes = daily_closes(bars)
    closes = Table(
        spark,
        f"{output_dir}/daily_closes",
        changes.schema,
        ["ticker", "local_date"],
        bucketed=True,
    )
    alerts = Table(spark, f"{output_dir}/frozen_feeds", FROZEN_RUNS_SCHEMA, ["ticker"])

    def update_alerts(batch: DataFrame) -> None:
        with cached_batch(batch) as updated_closes:
            closes.merge(updated_closes)
            tickers = get_batch_tickers(updated_closes)
            alerts.merge(
                find_stale_close_runs(closes.read_tickers(tickers), min_days), tickers
            )

    return StreamJob(
        build_foreach_batch_writer(changes, output_dir, "frozen_feeds", update_alerts),
        alerts.read,
    )


def pull_health_job(replies: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts replies, failures and failing tickers per clock hour.

    Streaming does not support exact distinct counts, so each reply emits an event keyed by its ID and,
    if it failed, another keyed by its ticker. Events are deduplicated, then counted. Each hourly row
    stores the timestamp of the last micro-batch that updated it, so replays do not double count.
    """
    health = Table(
        replies.sparkSession,
        f"{output_dir}/pull_health",
        PULL_HEALTH_SCHEMA,
        ["hour_start"],
    )
    events = replies.selectExpr(
        f"{hour_start('pulled_at')} AS hour_start",
        "fetch_error IS NOT NULL AS failed",
        "stack(2, reply_id, NULL, NULL, ticker) AS (reply_id, ticker)",
    ).where("failed OR reply_id IS NOT NULL")

    def update_hourly_counts(new_events: DataFrame) -> None:
        batch_counts = new_events.groupBy("hour_start").agg(
            *aliased_columns(**_HOURLY_AGGREGATIONS, updated_at="max(arrived_at)")
        )
        total_exprs = {
            name: f"added.{name} + coalesce(stored.{name}, 0)"
            for name in _HOURLY_AGGREGATIONS
        }
        health.merge(
            batch_counts.alias("added")
            .join(health.read().alias("stored"), "hour_start", "left")
            .where("added.updated_at IS DISTINCT FROM stored.updated_at")
            .selectExpr("hour_start", *aliased_exprs(**total_exprs), "added.updated_at")
            .selectExpr("*", "failures / replies AS failure_rate")
        )

    writer = build_foreach_batch_writer(
        deduplicate_stream(events), output_dir, "pull_health", update_hourly_counts
    )
    return StreamJob(writer, lambda: health.read().drop("updated_at"))
