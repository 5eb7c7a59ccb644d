"""Load and export queries: ingest CSV lines and JSON responses, write warehouse tables and CSV files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators.flags import find_flags
from panelwatch.plans import exports, ingest, warehouse
from panelwatch.queries.rules import ALL_EXCEPTIONS_SQL
from panelwatch.queries.series import CLEAN_PANEL_SQL
from panelwatch.queries.vendor import STANDARDIZE_PANEL_SQL
from panelwatch.session import cached, new_work_dir
from panelwatch.sources.csv_lines import HEADER
from panelwatch.sources.inputs import read_panel, read_table

_EMPTY_TEXT_AS_NULL_SQL = (
    "REPLACE (nullif(ticker, '') AS ticker, nullif(quarter, '') AS quarter)"
)


def warehouse_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the panel to a named warehouse table and read the full table back."""
    return warehouse.store_panel(
        read_panel(spark, input_dir), new_work_dir(spark, "warehouse")
    )


WAREHOUSE_ROUNDTRIP_SQL = CLEAN_PANEL_SQL


def panel_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the panel to CSV and read it back."""
    return exports.export_panel(
        read_panel(spark, input_dir), new_work_dir(spark, "export")
    )


PANEL_CSV_SQL = (
    f"SELECT * EXCLUDE (row_id) {_EMPTY_TEXT_AS_NULL_SQL} FROM ({CLEAN_PANEL_SQL})"
)


def exceptions_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the standard exception report to sorted CSV and read it back."""
    with cached(find_flags(read_panel(spark, input_dir))) as flags:
        return exports.export_report(flags, new_work_dir(spark, "export"))


EXCEPTIONS_CSV_SQL = f"SELECT * {_EMPTY_TEXT_AS_NULL_SQL} FROM ({ALL_EXCEPTIONS_SQL})"


def ingest_to_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize vendor data for the ticker universe, write it to CSV with pull metadata, and read it back."""
    return ingest.ingest_to_csv(
        ingest.read_vendor_data(spark, input_dir), new_work_dir(spark, "ingest")
    )


INGEST_TO_CSV_SQL = f"SELECT * EXCLUDE (period_end) {_EMPTY_TEXT_AS_NULL_SQL} FROM ({STANDARDIZE_PANEL_SQL})"


def panel_as_of_pull(
    spark: SparkSession, input_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Snapshot the vendor panel as of ``cutoff``, excluding later filings, restatements and corrections."""
    vendor_data = ingest.read_vendor_data(spark, input_dir)
    return ingest.store_snapshot(
        vendor_data, cutoff, new_work_dir(spark, "snapshot")
    ).drop("cutoff")


PANEL_AS_OF_PULL_SQL = f"""
    WITH known_cells AS (SELECT * FROM statements WHERE pulled_at <= TIMESTAMP '2025-01-01'),
    known_bars AS (SELECT * FROM price_bars WHERE pulled_at <= TIMESTAMP '2025-01-01')
    SELECT * FROM (WITH statements AS (FROM known_cells), price_bars AS (FROM known_bars)
                   {STANDARDIZE_PANEL_SQL})"""


def panel_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a CSV delivery and return valid rows with their values and quarantined rows with their status."""
    lines = read_table(spark, input_dir, "panel_csv_lines")
    valid_rows, quarantined_rows = ingest.load_delivery(
        lines, new_work_dir(spark, "delivery")
    )
    return valid_rows.selectExpr(
        "line_id", "'ok' AS status", "* EXCEPT (line_id)"
    ).unionByName(
        quarantined_rows.select("line_id", "status"), allowMissingColumns=True
    )


PANEL_CSV_LOAD_SQL = rf"""
    WITH fields AS (
        SELECT line_id, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){{9}}') AS nine_fields,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS texts
        FROM panel_csv_lines WHERE trim(line, ' ') <> '' AND line <> '{HEADER}'),
    judged AS (
        SELECT line_id,
               CASE WHEN NOT nine_fields THEN 'bad_shape'
                    WHEN list_bool_and([regexp_full_match(f, ' *(NaN|-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)? *')
                                        FOR f IN texts[3:]]) THEN 'ok'
                    ELSE 'bad_number' END AS status,
               if(status = 'ok', texts, NULL) AS good,
               [nullif(TRY_CAST(f AS DOUBLE), 'nan') FOR f IN good[3:]] AS figures
        FROM fields)
    SELECT line_id, status, nullif(good[1], '') AS ticker, nullif(good[2], '') AS quarter,
           figures[1] AS revenue_mm, figures[2] AS net_income_mm, figures[3] AS total_equity_mm,
           figures[4] AS total_assets_mm, figures[5] AS shares_out_mm, figures[6] AS eps_reported,
           figures[7] AS quarter_end_price
    FROM judged"""


def vendor_reply_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load raw vendor JSON responses as statement values, excluding failed and malformed responses."""
    return ingest.load_replies(
        read_table(spark, input_dir, "vendor_replies"), new_work_dir(spark, "replies")
    )


VENDOR_REPLY_LOAD_SQL = r"""
    WITH replies AS (
        SELECT DISTINCT reply_id, ticker, pulled_at, TRY_CAST(body AS JSON) AS content
        FROM vendor_replies WHERE fetch_error IS NULL),
    nodes AS (
        SELECT reply_id, ticker, pulled_at, s.key AS statement, i.key AS line_item, c.key AS day, c.value,
               json_type(content) = 'OBJECT' AND coalesce(s.type = 'OBJECT', true)
               AND coalesce(i.type = 'OBJECT', true)
               AND (c.key IS NULL OR c.type IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                    AND regexp_full_match(c.key, '\d{4}-\d\d-\d\d')
                    AND coalesce(year(TRY_CAST(c.key AS DATE)) > 0, false)) AS sound
        FROM replies LEFT JOIN json_each(content) s ON true
        LEFT JOIN json_each(s.value) i ON true LEFT JOIN json_each(i.value) c ON true)
    SELECT reply_id, ticker, pulled_at, statement, line_item, TRY_CAST(day AS DATE) AS period_end,
           TRY_CAST(value AS DOUBLE) AS value
    FROM nodes QUALIFY bool_and(sound) OVER (PARTITION BY reply_id) AND day IS NOT NULL"""


def refresh_from_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert new vendor responses into the landed statements and return the refreshed, stored panel."""
    vendor_data = ingest.read_vendor_data(spark, input_dir)
    responses = read_table(spark, input_dir, "vendor_replies")
    return ingest.refresh_from_replies(
        vendor_data, responses, new_work_dir(spark, "refresh")
    )


REFRESH_FROM_REPLIES_SQL = f"""
    WITH merged AS (
        SELECT * FROM (FROM statements UNION ALL BY NAME FROM ({VENDOR_REPLY_LOAD_SQL}))
        QUALIFY row_number() OVER (PARTITION BY ticker, period_end, statement, line_item
                                   ORDER BY pulled_at DESC, reply_id DESC NULLS LAST) = 1)
    SELECT * FROM (WITH statements AS (FROM merged) {STANDARDIZE_PANEL_SQL})"""
