"""Streaming queries that process all available input and return the resulting sink table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelwatch.plans.ingest import read_vendor_data
from panelwatch.queries.changes import WAREHOUSE_UPSERT_SQL
from panelwatch.queries.rules import (
    ALL_EXCEPTIONS_SQL,
    DEFAULTS_SQL,
    FLAGS_OF_PANEL_SQL,
)
from panelwatch.queries.series import MEASURES_SQL
from panelwatch.queries.vendor import LOCAL_BARS_SQL, STANDARDIZE_PANEL_SQL
from panelwatch.session import new_work_dir
from panelwatch.sources.inputs import PANEL_TABLE, read_panel, stream_table
from panelwatch.streaming import panel, vendor


def stream_row_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag missing fields, negative values and EPS mismatches in a stream of panel updates."""
    updates = stream_table(spark, input_dir, "panel_updates")
    return panel.row_rules_job(updates, new_work_dir(spark, "stream")).catch_up()


STREAM_ROW_RULES_SQL = f"""
    WITH panel AS (SELECT DISTINCT update_id AS row_id, ticker, quarter, {MEASURES_SQL}, {DEFAULTS_SQL}
                   FROM panel_updates WHERE action = 'upsert')
    SELECT row_id AS update_id, ticker, quarter, exception_type, reason FROM ({FLAGS_OF_PANEL_SQL})
    WHERE exception_type IN ('MISSING_FIELD', 'NEGATIVE_EQUITY_OR_REVENUE', 'EPS_RECONCILIATION_MISMATCH')"""


def stream_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate company-quarter keys in a load, regardless of how late the duplicate arrives."""
    panel_stream = stream_table(spark, input_dir, PANEL_TABLE)
    return panel.duplicate_keys_job(
        panel_stream, new_work_dir(spark, "stream")
    ).catch_up()


STREAM_DUPLICATE_KEYS_SQL = """
    SELECT ticker, quarter, count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM quarterly_financials GROUP BY ticker, quarter HAVING copies > 1"""


def stream_warehouse_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert corrections into the warehouse table, handling late, duplicate and out-of-order updates."""
    stored_panel = read_panel(spark, input_dir)
    updates = stream_table(spark, input_dir, "panel_updates")
    return panel.warehouse_upsert_job(
        stored_panel, updates, new_work_dir(spark, "stream")
    ).catch_up()


STREAM_WAREHOUSE_UPSERT_SQL = WAREHOUSE_UPSERT_SQL


def stream_exception_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Update the six-rule exception report as panel rows arrive, adding and retracting flags retroactively."""
    panel_stream = stream_table(spark, input_dir, PANEL_TABLE)
    return panel.exception_report_job(
        panel_stream, new_work_dir(spark, "stream")
    ).catch_up()


STREAM_EXCEPTION_REPORT_SQL = ALL_EXCEPTIONS_SQL


def stream_standardize_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Update the vendor panel as income statements, balance sheets and restatements arrive."""
    vendor_data = replace(
        read_vendor_data(spark, input_dir),
        statements=stream_table(spark, input_dir, "statements"),
    )
    return vendor.standardize_job(vendor_data, new_work_dir(spark, "stream")).catch_up()


STREAM_STANDARDIZE_PANEL_SQL = STANDARDIZE_PANEL_SQL


def stream_quarter_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain each company's quarterly closing price from a stream of price bars."""
    bars = stream_table(spark, input_dir, "price_bars")
    return vendor.quarter_close_job(bars, new_work_dir(spark, "stream")).catch_up()


STREAM_QUARTER_CLOSE_SQL = f"""
    SELECT ticker, quarter, bar_id, local_ts AS bar_local_ts, close FROM ({LOCAL_BARS_SQL}) WHERE complete
    QUALIFY row_number() OVER (PARTITION BY ticker, quarter ORDER BY local_ts DESC, bar_id DESC) = 1"""


def stream_frozen_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect price feeds that keep serving a cached close, upstream of ingestion."""
    bars = stream_table(spark, input_dir, "price_bars")
    return vendor.frozen_feed_job(bars, new_work_dir(spark, "stream")).catch_up()


STREAM_FROZEN_FEED_SQL = f"""
    SELECT ticker, min(day) AS first_date, max(day) AS last_date, count(*) AS run_length, close
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day)
                    - row_number() OVER (PARTITION BY ticker, close ORDER BY day) AS island
          FROM (SELECT ticker, local_ts::DATE AS day, last(close ORDER BY local_ts, bar_id) AS close
                FROM ({LOCAL_BARS_SQL}) WHERE isfinite(close) GROUP BY ticker, day))
    GROUP BY ticker, close, island HAVING run_length >= 3"""


def stream_pull_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate vendor pulls by hour to detect outages before companies drop out of the panel."""
    replies = stream_table(spark, input_dir, "vendor_replies")
    return vendor.pull_health_job(replies, new_work_dir(spark, "stream")).catch_up()


STREAM_PULL_HEALTH_SQL = """
    SELECT date_trunc('hour', pulled_at) AS hour_start, count(*) AS replies, count(fetch_error) AS failures,
           count(DISTINCT ticker) FILTER (fetch_error IS NOT NULL) AS failed_tickers,
           failures / replies AS failure_rate
    FROM (SELECT DISTINCT * FROM vendor_replies) GROUP BY hour_start"""
