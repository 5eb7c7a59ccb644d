"""Queries that validate raw vendor tables and transform them into the standard panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators import bars, standardize, statements
from panelwatch.operators.statements import PERIOD_KEY
from panelwatch.plans.ingest import read_vendor_data
from panelwatch.schemas import STATEMENT_MEASURES
from panelwatch.sources.inputs import read_table

LOCAL_BARS_SQL = """
    SELECT *, bar_ts + to_minutes(coalesce(utc_offset_min, 0)) AS local_ts,
           printf('%04dQ%d', year(local_ts), quarter(local_ts)) AS quarter,
           coalesce(NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR volume IS NULL
                         OR isnan(dividends) OR isnan(stock_splits)), false) AS complete
    FROM price_bars"""

LATEST_CELLS_SQL = """
    SELECT DISTINCT ticker, period_end, statement, line_item, if(isnan(value), NULL, value) AS figure
    FROM statements WHERE period_end IS NOT NULL
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY ticker, period_end, statement, line_item)"""

INCOME_PERIODS_SQL = """
    SELECT DISTINCT ticker, period_end FROM statements WHERE statement = 'income' AND period_end IS NOT NULL"""


def statement_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot vendor line items into columns, with one row per company and period end."""
    return statements.pivot_statements(_read_dated_cells(spark, input_dir)).drop(
        "has_income", "has_balance"
    )


STATEMENT_PIVOT_SQL = f"""
    SELECT ticker, period_end,
           max(figure) FILTER (cell = ('income', 'Total Revenue')) AS total_revenue,
           max(figure) FILTER (cell = ('income', 'Net Income')) AS net_income,
           max(figure) FILTER (cell = ('income', 'Diluted EPS')) AS diluted_eps,
           max(figure) FILTER (cell = ('income', 'Basic EPS')) AS basic_eps,
           max(figure) FILTER (cell = ('balance', 'Stockholders Equity')) AS stockholders_equity,
           max(figure) FILTER (cell = ('balance', 'Total Assets')) AS total_assets,
           bool_or(cell = ('income', 'Diluted EPS')) AS has_diluted_eps
    FROM (SELECT *, (statement, line_item) AS cell FROM ({LATEST_CELLS_SQL}))
    GROUP BY ticker, period_end"""


def statement_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join income statements to balance sheets on the exact period end, with amounts in millions."""
    figures = statements.extract_income_figures(_read_dated_cells(spark, input_dir))
    return figures.select(*PERIOD_KEY, *STATEMENT_MEASURES, "has_balance")


STATEMENT_JOIN_SQL = f"""
    SELECT ticker, period_end, total_revenue / 1e6 AS revenue_mm, net_income / 1e6 AS net_income_mm,
           stockholders_equity / 1e6 AS total_equity_mm, total_assets / 1e6 AS total_assets_mm,
           found IS NOT NULL AS has_balance
    FROM ({INCOME_PERIODS_SQL}) JOIN ({STATEMENT_PIVOT_SQL}) USING (ticker, period_end)
    LEFT JOIN (SELECT DISTINCT ticker, period_end, true AS found FROM statements WHERE statement = 'balance')
        USING (ticker, period_end)"""


def eps_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each period's diluted EPS, falling back to basic EPS when diluted is absent or zero."""
    figures = statements.extract_income_figures(_read_dated_cells(spark, input_dir))
    return figures.select(*PERIOD_KEY, "eps_reported", "eps_source")


EPS_FALLBACK_SQL = f"""
    SELECT ticker, period_end, if(basic, basic_eps, diluted_eps) AS eps_reported,
           if(basic, 'basic', 'diluted') AS eps_source
    FROM (SELECT *, NOT has_diluted_eps OR diluted_eps = 0 AS basic
          FROM ({INCOME_PERIODS_SQL}) JOIN ({STATEMENT_PIVOT_SQL}) USING (ticker, period_end))"""


def asof_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the close of the latest complete price bar at or before each income period's end."""
    periods = statements.get_income_periods(read_table(spark, input_dir, "statements"))
    return bars.with_period_end_price(
        periods, read_table(spark, input_dir, "price_bars")
    )


ASOF_PRICE_SQL = f"""
    SELECT p.ticker, period_end, bar_id, local_ts AS bar_local_ts, close AS quarter_end_price
    FROM ({INCOME_PERIODS_SQL}) p
    LEFT JOIN (SELECT * FROM ({LOCAL_BARS_SQL}) WHERE complete) b
        ON b.ticker = p.ticker AND local_ts <= period_end::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY p.ticker, period_end ORDER BY local_ts DESC, bar_id DESC) = 1"""


def shares_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each company's current share count, in millions, to all of its income periods."""
    periods = statements.get_income_periods(read_table(spark, input_dir, "statements"))
    return standardize.with_shares(
        periods, read_table(spark, input_dir, "company_info")
    )


SHARES_LOOKUP_SQL = f"""
    SELECT ticker, period_end, nullif(shares_outstanding, 0) / 1e6 AS shares_out_mm
    FROM ({INCOME_PERIODS_SQL}) LEFT JOIN company_info USING (ticker)"""


def quarter_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each income period with its calendar quarter and the company's period count in that quarter."""
    return statements.label_quarters(
        statements.get_income_periods(read_table(spark, input_dir, "statements"))
    )


QUARTER_LABEL_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY ticker, quarter) AS periods_in_quarter
    FROM (SELECT *, printf('%04dQ%d', year(period_end), quarter(period_end)) AS quarter
          FROM ({INCOME_PERIODS_SQL}))"""


def ingest_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ingestion status and quarter count per universe ticker. A failure rejects only that ticker."""
    return standardize.ingest_status(read_vendor_data(spark, input_dir))


INGEST_STATUS_SQL = f"""
    SELECT ticker, CASE WHEN detail IS NOT NULL THEN 'rejected' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
           if(status = 'ok', n, 0) AS quarters, detail
    FROM (SELECT ticker, n,
                 CASE WHEN fetch_error IS NOT NULL THEN 'the fetch failed: ' || fetch_error
                      WHEN ticker IN (SELECT ticker FROM statements
                                      WHERE statement = 'income' AND period_end IS NULL)
                      THEN 'an income statement has an unreadable period end' END AS detail
          FROM universe LEFT JOIN company_info USING (ticker)
          LEFT JOIN (SELECT ticker, count(*) AS n FROM ({INCOME_PERIODS_SQL}) GROUP BY ticker) USING (ticker))"""


def standardize_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the standard company-quarter panel for the universe from statements, bars and share counts."""
    return standardize.standardize_panel(read_vendor_data(spark, input_dir))


STANDARDIZE_PANEL_SQL = f"""
    SELECT ticker, period_end, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
           shares_out_mm, eps_reported, quarter_end_price
    FROM ({QUARTER_LABEL_SQL})
    JOIN ({STATEMENT_JOIN_SQL}) USING (ticker, period_end)
    JOIN ({SHARES_LOOKUP_SQL}) USING (ticker, period_end)
    JOIN ({EPS_FALLBACK_SQL}) USING (ticker, period_end)
    JOIN ({ASOF_PRICE_SQL}) USING (ticker, period_end)
    WHERE ticker IN (SELECT ticker FROM ({INGEST_STATUS_SQL}) WHERE status = 'ok')"""


def restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statement values that changed between consecutive vendor pulls."""
    return statements.restatements(read_table(spark, input_dir, "statements"))


RESTATEMENTS_SQL = """
    SELECT ticker, period_end, statement, line_item, pulled_at, lag(pulled_at) OVER w AS previous_pulled_at,
           lag(new_value) OVER w AS old_value, new_value,
           CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'blanked'
                ELSE 'restated' END AS change
    FROM (SELECT DISTINCT ticker, period_end, statement, line_item, pulled_at,
                 if(isnan(value), NULL, value) AS new_value
          FROM statements WHERE period_end IS NOT NULL)
    WINDOW w AS (PARTITION BY ticker, period_end, statement, line_item ORDER BY pulled_at)
    QUALIFY previous_pulled_at IS NOT NULL AND old_value IS DISTINCT FROM new_value"""


def unbalanced_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statements where liabilities plus equity differ from assets, or expenses plus net income from revenue."""
    return statements.unbalanced_statements(read_table(spark, input_dir, "statements"))


UNBALANCED_STATEMENTS_SQL = f"""
    WITH cells AS ({LATEST_CELLS_SQL}),
    identities(statement, whole, first_part, second_part) AS (
        VALUES ('balance', 'Total Assets', 'Total Liabilities', 'Stockholders Equity'),
               ('income', 'Total Revenue', 'Total Expenses', 'Net Income'))
    SELECT ticker, period_end, statement, t.figure AS total, a.figure + b.figure AS sum_of_parts,
           abs(sum_of_parts - total) / abs(total) AS gap
    FROM identities JOIN cells t USING (statement)
    JOIN cells a USING (ticker, period_end, statement) JOIN cells b USING (ticker, period_end, statement)
    WHERE t.line_item = whole AND a.line_item = first_part AND b.line_item = second_part
          AND gap > 0.001 AND NOT isnan(gap)"""


def strip_timezone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert price bar timestamps to the exchange's timezone-naive local time."""
    return bars.local_bar_times(read_table(spark, input_dir, "price_bars"))


STRIP_TIMEZONE_SQL = f"""
    SELECT DISTINCT bar_id, ticker, local_ts, local_ts::DATE AS local_date FROM ({LOCAL_BARS_SQL})"""


def quarterly_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate price bars of any interval into quarterly bars."""
    return bars.quarterly_bars(read_table(spark, input_dir, "price_bars"))


QUARTERLY_BARS_SQL = f"""
    SELECT ticker, quarter, first(open ORDER BY local_ts, bar_id) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY local_ts, bar_id) AS close, sum(volume)::BIGINT AS volume,
           sum(dividends) AS dividends, count(*) AS bars
    FROM (SELECT * FROM ({LOCAL_BARS_SQL})
          QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY bar_id DESC) = 1)
    WHERE complete GROUP BY ticker, quarter"""


def price_freshness(
    spark: SparkSession, input_dir: str, check_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Report the freshness of each company's latest complete price bar as of ``check_date``."""
    universe, price_bars = (
        read_table(spark, input_dir, table) for table in ("universe", "price_bars")
    )
    return bars.price_freshness(universe, price_bars, check_date)


PRICE_FRESHNESS_SQL = f"""
    SELECT ticker, last_bar_ts, (DATE '2026-01-01' - last_bar_ts::DATE)::INT AS age_days,
           CASE WHEN age_days IS NULL THEN 'none' WHEN age_days > 92 THEN 'stale' ELSE 'fresh' END AS status
    FROM universe
    LEFT JOIN (SELECT ticker, max(local_ts) AS last_bar_ts FROM ({LOCAL_BARS_SQL})
               WHERE complete AND local_ts <= TIMESTAMP '2026-01-01' GROUP BY ticker) USING (ticker)"""


def _read_dated_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "statements").where("period_end IS NOT NULL")
