"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwatch.schemas import INPUT_SCHEMAS, STORED_PANEL_SCHEMA
from panelwatch.sources.table import Table

NAN, INF = math.nan, math.inf

VALID_MEASURE_VALUES = {
    "revenue_mm": 800.0,
    "net_income_mm": 90.0,
    "total_equity_mm": 1200.0,
    "total_assets_mm": 3100.0,
    "shares_out_mm": 60.0,
    "eps_reported": 1.5,
}


def quarter(number: int) -> str:
    """Return the label of the quarter that is `number` quarters after 2020Q1."""
    return f"{2020 + number // 4}Q{number % 4 + 1}"


def history(
    ticker: str | None = "ACME", /, length: int | None = None, **columns: list
) -> list[dict]:
    """Build rows for consecutive quarters. The defaults pass every rule; `columns` overrides them row by row."""
    length = length or max(map(len, columns.values()), default=1)
    return [
        {
            "ticker": ticker,
            "quarter": quarter(n),
            **VALID_MEASURE_VALUES,
            "quarter_end_price": 20.0 + n,
        }
        | {name: values[n] for name, values in columns.items()}
        for n in range(length)
    ]


def revenue_from_growth(growth_rates: list[float]) -> list[float]:
    """Build a revenue series from year-over-year growth rates, starting with four quarters of 100."""
    revenue = [100.0] * 4
    for rate in growth_rates:
        revenue.append(revenue[-4] * (1 + rate))
    return revenue


def update(
    update_id: int, period: str | None, issued: int, month: int = 3, **overrides: object
) -> dict:
    """Build an upsert with valid measures, issued on day `issued` of March 2026 and received on the 28th of `month`."""
    timestamps = {
        "issued_at": datetime(2026, 3, issued),
        "received_at": datetime(2026, month, 28),
    }
    return {
        **history()[0],
        "update_id": update_id,
        "quarter": period,
        "action": "upsert",
        **timestamps,
        **overrides,
    }


def numbered(rows: Iterable[dict], id_column: str = "row_id") -> list[dict]:
    return [
        {id_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_panel_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, numbered(rows), STORED_PANEL_SCHEMA)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to the directory of each named input table."""
    for table_name, rows in tables.items():
        table_dir = input_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores file names that start with an underscore, so streams never read a partially written file.
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[table_name]), table_dir / "_arriving"
        )
        (table_dir / "_arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(input_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume the data contains none.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', can_have_nan = true)"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicate counts, comparing floats with a relative tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
            if both_floats
            else a == b
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> list[tuple]:
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
    return expected


def versions(table_path: Path | str) -> list[Path]:
    """List the numbered version directories of a stored table."""
    return sorted(Path(table_path).glob("[0-9]*"))


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def interrupt_at_write(
    table_name: str, after_writing: bool = False
) -> AbstractContextManager:
    """Return a context manager that raises `Stopped` before the named table is written, or after if `after_writing`."""
    original_write = Table._write

    def write_or_raise(table: Table, *args) -> None:
        is_target = Path(table.path).name == table_name
        if after_writing or not is_target:
            original_write(table, *args)
        if is_target:
            raise Stopped(table_name)

    return patch.object(Table, "_write", write_or_raise)
