"""Parse incoming panel CSV files and classify each line as valid or malformed.

Spark's built-in CSV parser repairs unclosed quotes and accepts numbers such as ``1d`` or ``0x1p3``.
Incoming files need stricter validation, so fields and numbers are matched with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.numbers import null_if_nan
from panelwatch.functions.sql import (
    aliased_exprs,
    concat_matching_labels,
    literal,
    aliased_columns,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.schemas import KEY, MEASURES, PANEL_COLUMNS
from panelwatch.session import checkpoint

HEADER = ",".join(PANEL_COLUMNS)

# Matches a field and its trailing comma: either quoted with inner quotes doubled, or not starting with a quote.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_MEASURE_PATTERN = r"\A *+(?:NaN|-?inf|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)? *+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, assigning a sequential ``line_id`` ordered by file name and then position."""
    return add_line_numbers(spark.read.text(path)).select(
        "line_id", "file_name", "line"
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers: ``line_no`` within each ``file_path`` and ``line_id`` across all files.

    Large files are read in parallel blocks. Only the per-block counts are sorted, not the lines.
    """
    block_key = ("file_path", "block_start")
    lines = checkpoint(
        text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS tick",
            "value AS line",
        )
    )

    def build_offset_expr(window: str) -> str:
        return f"sum(lines) OVER ({window}) - lines - first_tick + 1"

    file_offset = build_offset_expr("PARTITION BY file_path ORDER BY block_start")
    global_offset = build_offset_expr("ORDER BY file_path, block_start")
    offsets = (
        lines.groupBy(*block_key)
        .agg(*aliased_columns(lines="count(*)", first_tick="min(tick)"))
        .selectExpr(
            *block_key, *aliased_exprs(in_file=file_offset, overall=global_offset)
        )
    )
    return lookup_join(lines, offsets, block_key).selectExpr(
        "tick + overall AS line_id",
        "file_path",
        "file_name",
        "tick + in_file AS line_no",
        "line",
    )


def parse_panel_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``cause`` and the nine panel columns to each line, dropping blank lines and headers.

    ``status`` is ``ok``, ``bad_shape`` (invalid quoting or field count) or ``bad_number``. The panel
    columns are null for malformed lines, and ``cause`` is null for valid lines.
    """
    quoted_split_expr = (
        f"regexp_extract_all(concat(line, ','), {literal(_FIELD_PATTERN)})"
    )
    split_lines = lines.where(
        f"trim(line) <> '' AND line <> {literal(HEADER)}"
    ).selectExpr(
        "*",
        f"""if(contains(line, '"'), {quoted_split_expr}, split(line, ',')) AS _fields""",
    )
    raw_fields = split_lines.selectExpr(
        "*",
        f"""CASE WHEN concat_ws(',', _fields) <> line THEN 'a quoted field is not closed properly'
                 WHEN size(_fields) <> {len(PANEL_COLUMNS)}
                 THEN concat(size(_fields), ' fields instead of {len(PANEL_COLUMNS)}') END AS _bad_shape""",
        *aliased_exprs(
            **{
                name: _unquote(f"get(_fields, {index})")
                for index, name in enumerate(PANEL_COLUMNS)
            }
        ),
    )
    invalid_measures_expr = concat_matching_labels(
        {name: f"{name} NOT RLIKE {literal(_MEASURE_PATTERN)}" for name in MEASURES},
        ", ",
    )
    classified_lines = raw_fields.selectExpr(
        "*", f"{invalid_measures_expr} AS _not_numbers"
    ).selectExpr(
        "*",
        """CASE WHEN _bad_shape IS NOT NULL THEN 'bad_shape'
                WHEN _not_numbers <> '' THEN 'bad_number' ELSE 'ok' END AS status""",
    )
    value_exprs = {name: f"nullif({name}, '')" for name in KEY}
    value_exprs |= {
        name: null_if_nan(f"try_cast(nullif(trim({name}), '') AS double)")
        for name in MEASURES
    }
    return classified_lines.selectExpr(
        *lines.columns,
        "status",
        "if(status = 'bad_number', concat('not a number: ', _not_numbers), _bad_shape) AS cause",
        *aliased_exprs(
            **{
                name: f"if(status = 'ok', {expr}, NULL)"
                for name, expr in value_exprs.items()
            }
        ),
    )


def _unquote(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
