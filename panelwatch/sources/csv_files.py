"""Read and write CSV exports that are compatible with other tools and round-trip losslessly."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelwatch.functions.numbers import null_if_nan
from panelwatch.functions.sql import quoted
from panelwatch.sources.files import SUCCESS_MARKER_OPTIONS, Files

# Use standard CSV. By default, Spark escapes quotes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size: fields may contain line breaks, so the files are not splittable on read.
ROWS_PER_FILE = 1_000_000

_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory with CSV files that each have a header. File name order preserves row order.

    Nulls, NaNs and empty strings are written as empty fields, and infinities as ``inf`` and ``-inf``.
    Raise ``FileExistsError`` if the directory contains anything other than a previous export.
    """
    unexpected_files = [
        name
        for name in Files(df.sparkSession).names(path)
        if not _EXPORT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is not part of an earlier export"
        )
    select_exprs = [
        (
            f"replace(string({null_if_nan(quoted(name))}), 'Infinity', 'inf') AS {quoted(name)}"
            if data_type == "double"
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    writer = df.selectExpr(*select_exprs).write.options(
        emptyValue="", **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a completed :func:`write_csv` export, failing on malformed rows."""
    if not Files(spark).is_complete(path):
        raise FileNotFoundError(f"no complete CSV export in {path}")
    reader = spark.read.schema(schema).options(
        multiLine=True,
        mode="FAILFAST",
        positiveInf="inf",
        negativeInf="-inf",
        **_CSV_OPTIONS,
    )
    return reader.csv(path)
