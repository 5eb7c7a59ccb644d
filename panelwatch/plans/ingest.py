"""Jobs that ingest and standardize vendor data and delivered files."""

from __future__ import annotations

from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelwatch.functions.sql import literal, aliased_columns
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.standardize import (
    VendorData,
    ingest_status,
    build_panel_rows,
    standardize_panel,
)
from panelwatch.operators.statements import CELL_KEY, PERIOD_KEY, extract_income_figures
from panelwatch.plans.exports import export_panel
from panelwatch.plans.warehouse import vendor_panel_table, warehouse_table
from panelwatch.schemas import (
    DELIVERED_PANEL_SCHEMA,
    INPUT_SCHEMAS,
    VENDOR_PANEL_SCHEMA,
)
from panelwatch.session import cached, checkpoint, run_concurrently
from panelwatch.sources.csv_lines import parse_panel_lines
from panelwatch.sources.inputs import read_table
from panelwatch.sources.replies import parse_replies, get_rejected_replies, reply_cells
from panelwatch.sources.table import Table

VENDOR_TABLES = tuple(field.name for field in fields(VendorData))

_CELL_VERSION_KEY = (*CELL_KEY, "pulled_at")


def read_vendor_data(spark: SparkSession, input_dir: str) -> VendorData:
    """Read the four vendor tables with their declared schemas."""
    return VendorData(*(read_table(spark, input_dir, table) for table in VENDOR_TABLES))


def status_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table holding each universe ticker's status from the last ingestion."""
    return Table(spark, f"{output_dir}/ingest_status")


def pull_metadata_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table recording the last ingestion's row count and latest ``pulled_at``, for reproducibility."""
    return Table(spark, f"{output_dir}/pull_record")


def ingest_to_csv(vendor: VendorData, output_dir: str) -> DataFrame:
    """Export the standardized panel as CSV, and store the per-ticker status and pull metadata.

    Returns the rows read back from the CSV files.
    """
    spark = vendor.universe.sparkSession
    status = status_table(spark, output_dir)
    figures = checkpoint(extract_income_figures(vendor.statements))
    exported_panel, _ = run_concurrently(
        spark,
        lambda: export_panel(build_panel_rows(figures, vendor), output_dir),
        lambda: status.replace(ingest_status(vendor, figures)),
    )
    pull_timestamps = vendor.statements.select("pulled_at").union(
        vendor.price_bars.select("pulled_at")
    )
    pull_metadata_table(spark, output_dir).replace(
        status.read()
        .selectExpr("coalesce(sum(quarters), 0) AS row_count")
        .withColumn(
            "latest_pulled_at", pull_timestamps.selectExpr("max(pulled_at)").scalar()
        )
    )
    return exported_panel


def store_snapshot(vendor: VendorData, cutoff: datetime, output_dir: str) -> DataFrame:
    """Store and return a point-in-time snapshot of the panel as of the cutoff, adding a ``cutoff`` column."""
    table = Table(
        vendor.universe.sparkSession, f"{output_dir}/snapshots/{cutoff:%Y%m%dT%H%M%S%f}"
    )
    table.replace(
        standardize_panel(vendor.as_of(cutoff)).selectExpr(
            "*", f"{literal(cutoff)} AS cutoff"
        )
    )
    return table.read()


def delivery_tables(spark: SparkSession, output_dir: str) -> tuple[Table, Table]:
    """Return the tables holding the last CSV delivery's valid rows and quarantined lines."""
    return (
        warehouse_table(spark, output_dir, "delivered_panel", DELIVERED_PANEL_SCHEMA),
        Table(spark, f"{output_dir}/quarantine/lines"),
    )


def load_delivery(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store a delivery's valid rows, quarantine its invalid lines, and return the contents of both tables."""
    spark = lines.sparkSession
    panel_table, quarantine = delivery_tables(spark, output_dir)
    line_if_invalid = when(col("status") != "ok", col("line"))
    with cached(parse_panel_lines(lines).withColumn("line", line_if_invalid)) as parsed:
        run_concurrently(
            spark,
            lambda: panel_table.replace(parsed.where("status = 'ok'")),
            lambda: quarantine.replace(
                parsed.where("status <> 'ok'").select(*lines.columns, "status", "cause")
            ),
        )
    return panel_table.read(), quarantine.read()


def load_replies(replies: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the cells of accepted replies, quarantine rejected replies, and return all stored cells.

    Both tables are merged on ``reply_id``, so reloading a reply is idempotent.
    """
    spark = replies.sparkSession
    cells = warehouse_table(spark, output_dir, "reply_cells", key=("reply_id",))
    quarantine = Table(spark, f"{output_dir}/quarantine/replies", key=["reply_id"])
    body_if_rejected = when(col("cause").isNotNull(), col("body"))
    with cached(parse_replies(replies).withColumn("body", body_if_rejected)) as parsed:
        run_concurrently(
            spark,
            lambda: cells.merge(reply_cells(parsed)),
            lambda: quarantine.merge(get_rejected_replies(parsed)),
        )
    return cells.read()


def refresh_from_replies(
    vendor: VendorData, replies: DataFrame, output_dir: str
) -> DataFrame:
    """Merge raw replies into the stored statements, then incrementally refresh and return the stored panel.

    The first run seeds both tables from ``vendor``. Only periods present in the replies are
    standardized again, and only new or changed rows are written.
    """
    spark = replies.sparkSession
    statements = warehouse_table(
        spark, output_dir, "statements", INPUT_SCHEMAS["statements"], _CELL_VERSION_KEY
    )
    panel = vendor_panel_table(spark, output_dir)
    cells, *_ = run_concurrently(
        spark,
        lambda: load_replies(replies, output_dir),
        lambda: statements.create_if_absent(vendor.statements),
        lambda: panel.create_if_absent(standardize_panel(vendor)),
    )

    reply_tickers = replies.select("ticker").distinct()
    cells = lookup_join(cells, reply_tickers, ["ticker"], "left_semi")
    statements.merge(
        cells.groupBy(*_CELL_VERSION_KEY).agg(
            *aliased_columns(value="max_by(value, reply_id)", currency="string(NULL)")
        )
    )

    merged_vendor = replace(vendor, statements=statements.read()).of_tickers(
        reply_tickers
    )
    # Keep figures with a null period_end: they are needed to exclude rejected tickers.
    reply_periods = cells.selectExpr(
        "ticker", "explode(array(period_end, NULL)) AS period_end"
    ).distinct()
    figures = lookup_join(
        extract_income_figures(merged_vendor.statements),
        reply_periods,
        PERIOD_KEY,
        "left_semi",
    )
    refreshed = build_panel_rows(figures, merged_vendor, period_ends=reply_periods)
    panel.merge(
        lookup_join(refreshed, panel.read(), VENDOR_PANEL_SCHEMA.names, "left_anti")
    )
    return panel.read()
