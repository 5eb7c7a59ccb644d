"""Declared schemas of the panel and of every input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelwatch.functions.sql import quoted

KEY = ("ticker", "quarter")
STATEMENT_MEASURES = (
    "revenue_mm",
    "net_income_mm",
    "total_equity_mm",
    "total_assets_mm",
)
MEASURES = (*STATEMENT_MEASURES, "shares_out_mm", "eps_reported", "quarter_end_price")
PANEL_COLUMNS = (*KEY, *MEASURES)

# Measures with low quarter-over-quarter volatility, unlike earnings.
STABLE_MEASURES = (
    "revenue_mm",
    "total_equity_mm",
    "total_assets_mm",
    "shares_out_mm",
    "quarter_end_price",
)

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _TIME = DateType(), TimestampNTZType()
_PANEL_TYPES = dict.fromkeys(KEY, _TEXT) | dict.fromkeys(MEASURES, _DOUBLE)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PANEL_SCHEMA = _build_schema(**_PANEL_TYPES)
STORED_PANEL_SCHEMA = _build_schema(row_id=_LONG, **_PANEL_TYPES)
MERGED_PANEL_SCHEMA = _build_schema(row_id=_LONG, update_id=_LONG, **_PANEL_TYPES)
DELIVERED_PANEL_SCHEMA = _build_schema(line_id=_LONG, **_PANEL_TYPES)
LANDED_PANEL_SCHEMA = _build_schema(file_name=_TEXT, line_no=_LONG, **_PANEL_TYPES)
VENDOR_PANEL_SCHEMA = _build_schema(
    ticker=_TEXT, period_end=_DATE, quarter=_TEXT, **dict.fromkeys(MEASURES, _DOUBLE)
)
REPORT_SCHEMA = _build_schema(
    ticker=_TEXT, quarter=_TEXT, exception_type=_TEXT, reason=_TEXT
)
LATEST_UPDATES_SCHEMA = _build_schema(
    ticker=_TEXT, quarter=_TEXT, issued_at=_TIME, update_id=_LONG
)
RECEIPTS_SCHEMA = _build_schema(
    file_name=_TEXT,
    line_count=_LONG,
    ok_lines=_LONG,
    bad_lines=_LONG,
    skipped_lines=_LONG,
    first_bad_line=_LONG,
    last_bad_line=_LONG,
)
FROZEN_RUNS_SCHEMA = _build_schema(
    ticker=_TEXT, first_date=_DATE, last_date=_DATE, run_length=_LONG, close=_DOUBLE
)
PULL_HEALTH_SCHEMA = _build_schema(
    hour_start=_TIME,
    replies=_LONG,
    failures=_LONG,
    failed_tickers=_LONG,
    failure_rate=_DOUBLE,
    updated_at=TimestampType(),
)

INPUT_SCHEMAS = {
    "universe": _build_schema(ticker=_TEXT),
    "company_info": _build_schema(
        ticker=_TEXT, shares_outstanding=_LONG, sector=_TEXT, fetch_error=_TEXT
    ),
    "statements": _build_schema(
        ticker=_TEXT,
        period_end=_DATE,
        statement=_TEXT,
        line_item=_TEXT,
        value=_DOUBLE,
        currency=_TEXT,
        pulled_at=_TIME,
    ),
    "price_bars": _build_schema(
        bar_id=_LONG,
        ticker=_TEXT,
        bar_ts=_TIME,
        utc_offset_min=_INT,
        open=_DOUBLE,
        high=_DOUBLE,
        low=_DOUBLE,
        close=_DOUBLE,
        volume=_LONG,
        dividends=_DOUBLE,
        stock_splits=_DOUBLE,
        pulled_at=_TIME,
    ),
    "vendor_replies": _build_schema(
        reply_id=_LONG, ticker=_TEXT, pulled_at=_TIME, fetch_error=_TEXT, body=_TEXT
    ),
    "quarterly_financials": STORED_PANEL_SCHEMA,
    "panel_updates": _build_schema(
        update_id=_LONG,
        issued_at=_TIME,
        received_at=_TIME,
        action=_TEXT,
        **_PANEL_TYPES,
    ),
    "panel_csv_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "exchange_closes": _build_schema(ticker=_TEXT, trade_date=_DATE, close=_DOUBLE),
    "fault_plan": _build_schema(
        fault_id=_LONG,
        ticker=_TEXT,
        quarter=_TEXT,
        action=_TEXT,
        column_name=_TEXT,
        value=_DOUBLE,
        anchor_quarter=_TEXT,
    ),
    "review_labels": _build_schema(
        review_id=_LONG, ticker=_TEXT, quarter=_TEXT, verdict=_TEXT, reviewed_at=_TIME
    ),
    "rule_settings": _build_schema(
        sector=_TEXT, std_threshold=_DOUBLE, min_consecutive=_INT, eps_tolerance=_DOUBLE
    ),
    "lineitem": _build_schema(
        l_suppkey=_LONG, l_shipdate=_TIME, l_extendedprice=_DOUBLE
    ),
}

# Compatible source types that can be cast to each declared type.
_CASTABLE_TYPES = {_DOUBLE: NumericType, _LONG: IntegralType, _TIME: TimestampType}


class SchemaError(ValueError):
    """Raised when a table's declared columns are missing or have incompatible types."""


def validate_schema(
    actual: StructType, expected: StructType, table: str = "table"
) -> None:
    """Raise :class:`SchemaError` listing any expected columns that are missing or have incompatible types."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not isinstance(
            actual_type,
            (type(expected_type), NullType, _CASTABLE_TYPES.get(expected_type, ())),
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def cast_to_declared_types(
    df: DataFrame, schema: StructType, table: str = "table"
) -> DataFrame:
    """Validate with :func:`validate_schema` and cast the declared columns, leaving other columns unchanged."""
    validate_schema(df.schema, schema, table)
    casts = {
        field.name: df[quoted(field.name)].cast(field.dataType)
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the declared columns, in schema order and cast to their declared types."""
    return cast_to_declared_types(df, schema).selectExpr(*map(quoted, schema.names))
