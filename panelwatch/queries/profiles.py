"""Exact and approximate data profiling queries for the stored panel and vendor coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import profiles, sketches
from panelwatch.queries.series import CLEAN_PANEL_SQL, WELL_FORMED_SQL
from panelwatch.schemas import MEASURES
from panelwatch.sources.inputs import read_panel, read_table

MEASURE_VALUES_SQL = f"""
    SELECT ticker, quarter, unnest(range({len(MEASURES)})) AS place, unnest({list(MEASURES)}) AS measure,
           unnest([{", ".join(MEASURES)}]) AS value
    FROM ({CLEAN_PANEL_SQL})"""


def load_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row counts per company, along with the total rows and companies loaded."""
    return profiles.load_profile(read_panel(spark, input_dir))


LOAD_PROFILE_SQL = """
    SELECT ticker, count(*) AS row_count, count(DISTINCT quarter) AS quarters,
           sum(count(*)) OVER ()::BIGINT AS total_rows, count(ticker) OVER () AS total_tickers
    FROM quarterly_financials GROUP BY ticker"""


def field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the completeness and range of each measure by quarter."""
    return profiles.field_profile(read_panel(spark, input_dir))


FIELD_PROFILE_SQL = f"""
    SELECT quarter, measure, count(*) AS row_count, count(*) FILTER (value IS NULL) AS missing,
           count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < 0) AS negatives,
           count(*) FILTER (isinf(value)) AS infinities,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM ({MEASURE_VALUES_SQL}) GROUP BY quarter, measure"""


def panel_key_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows whose key is missing, malformed or outside the ticker universe; no standard rule checks this."""
    return profiles.find_invalid_keys(
        read_panel(spark, input_dir), read_table(spark, input_dir, "universe")
    )


PANEL_KEY_VALIDATION_SQL = f"""
    SELECT * FROM (
        SELECT row_id, ticker, quarter,
               CASE WHEN ticker IS NULL OR ticker = '' THEN 'missing'
                    WHEN ticker NOT IN (SELECT ticker FROM universe) THEN 'unlisted' END AS ticker_problem,
               CASE WHEN quarter IS NULL OR quarter = '' THEN 'missing'
                    WHEN NOT {WELL_FORMED_SQL} THEN 'malformed' END AS quarter_problem
        FROM quarterly_financials)
    WHERE ticker_problem IS NOT NULL OR quarter_problem IS NOT NULL"""


def duplicate_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys, distinguish exact duplicates from conflicts, and list the fields that differ."""
    return profiles.duplicate_conflicts(read_panel(spark, input_dir))


DUPLICATE_CONFLICTS_SQL = f"""
    WITH disputed AS (
        SELECT ticker, quarter, string_agg(measure, ',' ORDER BY place) AS names
        FROM (SELECT ticker, quarter, place, measure FROM ({MEASURE_VALUES_SQL})
              GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
        GROUP BY ALL)
    SELECT k.*, coalesce(names, '') AS differing_fields
    FROM (SELECT ticker, quarter, count(*) AS copies, count(DISTINCT [{", ".join(MEASURES)}]) AS versions
          FROM ({CLEAN_PANEL_SQL}) GROUP BY ALL HAVING copies > 1) k
    LEFT JOIN disputed d ON d.ticker IS NOT DISTINCT FROM k.ticker AND d.quarter IS NOT DISTINCT FROM k.quarter"""


def approx_measure_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and tail quantiles per measure and quarter to detect unit changes and set plausible ranges."""
    return sketches.measure_quantiles(read_panel(spark, input_dir))


def approx_ticker_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the vendor's distinct ticker count for each line item by quarter, by year and overall."""
    return sketches.ticker_coverage(read_table(spark, input_dir, "statements"))


def approx_eps_tolerance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the EPS tolerance that would flag 1% of the records in each sector."""
    return sketches.suggest_eps_tolerance(
        read_panel(spark, input_dir), read_table(spark, input_dir, "company_info")
    )


def approx_placeholder_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unusually frequent values that may be null placeholders, which the missing-field rule cannot detect."""
    return sketches.find_frequent_values(read_panel(spark, input_dir))
