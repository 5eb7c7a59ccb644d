"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory under one input directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelwatch.schemas import INPUT_SCHEMAS, validate_schema
from panelwatch.sources.files import Files

PANEL_TABLE = "quarterly_financials"

_validating_schemas = ContextVar("checking", default=False)


def table_path(input_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if _validating_schemas.get():
        validate_input_schemas(spark, input_dir, table)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(input_dir, table))


def read_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored company-quarter panel."""
    return read_table(spark, input_dir, PANEL_TABLE)


def validate_input_schemas(spark: SparkSession, input_dir: str, *tables: str) -> None:
    """Fail fast on missing tables or schema mismatches. Missing columns would otherwise be read as all null."""
    for table in tables:
        path = table_path(input_dir, table)
        if not Files(spark).exists(path):
            raise FileNotFoundError(f"the input table {path} does not exist")
        validate_schema(spark.read.parquet(path).schema, INPUT_SCHEMAS[table], table)


@contextmanager
def checked_reads() -> Iterator[None]:
    """Run :func:`validate_input_schemas` on every input table read within this context."""
    token = _validating_schemas.set(True)
    try:
        yield
    finally:
        _validating_schemas.reset(token)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # A stream may start before its first file has arrived.
    if _validating_schemas.get() and Files(spark).names(table_path(input_dir, table)):
        validate_input_schemas(spark, input_dir, table)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, so use a glob that can also match a single file.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")
