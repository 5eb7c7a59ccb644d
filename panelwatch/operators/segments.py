"""Mitigate data skew by splitting series that are too long for one task into consecutive segments.

As in Spark's range partitioning, boundaries come from a sample. Sampling only affects which task
gets a row: every row is processed, and any choice of boundaries gives the same results. Rows that
tie on every order column stay in one segment, so the last order column should be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr, lit

from panelwatch.functions.sql import literal, aliased_columns, quoted, named_struct
from panelwatch.session import checkpoint, get_shuffle_partitions
from panelwatch.sources.files import Files

SEGMENT_ROWS_SETTING = "spark.panelwatch.segmentRows"
DEFAULT_SEGMENT_ROWS = 100_000

# Caps both the number of boundaries and the number of series split; beyond it, segments grow instead.
# This bounds the segment metadata that is collected or broadcast.
MAX_SEGMENTS = 16_384

_DRAWS_PER_SEGMENT = 16
_STORED_BYTES_PER_ROW = 40


def segment_long_series(
    rows: DataFrame, entity: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, str] | None:
    """Return the rows of long series, checkpointed with a ``_segment`` number, and a predicate selecting them.

    The predicate lists the entity values, so it can be pushed down to the scan. Return None if every
    series fits in one task.
    """
    size = _get_segment_rows(rows.sparkSession)
    long_series = [] if _is_small(rows) else _find_long_series(rows, entity, size)
    if not long_series:
        return None

    is_long = _series_predicate(long_series, rows, entity)
    sort_key = _sort_key(_series_id(entity), order)
    long_series_df = rows.where(is_long)
    keys_df = long_series_df.selectExpr(f"{sort_key} AS key")
    key_type = keys_df.dtypes[0][1]
    boundaries = _compute_segment_boundaries(
        keys_df, max(size, sum(series.length for series in long_series) / MAX_SEGMENTS)
    )
    keyed_df = long_series_df.selectExpr(
        "*", f"CAST({sort_key} AS {key_type}) AS _sort_key"
    )
    return (
        checkpoint(_with_segment(keyed_df, boundaries, key_type).drop("_sort_key")),
        is_long,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint large inputs to avoid recomputing them when series are sized and aggregated."""
    return rows if _is_small(rows) else checkpoint(rows)


def _get_segment_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def _is_small(rows: DataFrame) -> bool:
    """Return whether the total input file size is below the estimated size of a series that needs splitting."""
    spark = rows.sparkSession
    return Files(spark).reads_less_than(
        rows, 2 * _get_segment_rows(spark) * _STORED_BYTES_PER_ROW
    )


def _sample_fraction(size: float) -> float:
    return min(1.0, _DRAWS_PER_SEGMENT / size)


def _series_id(entity: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, entity))})"


def _find_long_series(rows: DataFrame, entity: Sequence[str], size: int) -> list[Row]:
    """Return the ``series_id``, entity ``values`` as strings and estimated ``length`` of each series to split.

    A series is split if it is larger than an average shuffle partition, but never below two segments
    and always above twenty. If more than MAX_SEGMENTS series qualify, each one left unsplit holds
    less than 1/MAX_SEGMENTS of the rows.
    """
    fraction = _sample_fraction(size)
    entity_values = ", ".join(f"string({quoted(name)})" for name in entity)
    length_estimates = (
        rows.selectExpr(*map(quoted, entity))
        .sample(fraction, seed=1)
        .selectExpr(
            f"{_series_id(entity)} AS series_id", f"array({entity_values}) AS `values`"
        )
        .rollup("series_id")
        .agg(
            *aliased_columns(
                values="first(`values`)", length=f"count(*) / {literal(fraction)}"
            )
        )
        .where(f"length > {2 * size}")
        .orderBy(desc("length"))
        .take(MAX_SEGMENTS + 1)
    )
    total_rows = length_estimates[0].length if length_estimates else 0
    split_threshold = min(
        total_rows / get_shuffle_partitions(rows.sparkSession), 20 * size
    )
    return [
        series
        for series in length_estimates
        if series.series_id is not None and series.length > split_threshold
    ]


def _series_predicate(
    selected_series: list[Row], rows: DataFrame, entity: Sequence[str]
) -> str:
    """Build a predicate that matches the selected series and never evaluates to null."""
    conditions = []
    for index, name in enumerate(entity):
        column, data_type = quoted(name), rows.schema[name].dataType.simpleString()
        values = {series.values[index] for series in selected_series}
        in_list = ", ".join(
            f"CAST({literal(value)} AS {data_type})"
            for value in sorted(values - {None})
        )
        in_condition = f"{column} IN ({in_list})" if in_list else "false"
        conditions.append(
            f"{column} IS NULL OR {in_condition}"
            if None in values
            else f"{column} IS NOT NULL AND {in_condition}"
        )
    if len(entity) > 1:
        conditions.append(
            f"{_series_id(entity)} IN ({', '.join(f'{series.series_id}L' for series in selected_series)})"
        )
    return f"(({') AND ('.join(conditions)}))"


def _sort_key(series_id: str, order: Sequence[str]) -> str:
    """Build a struct expression that sorts by series and then by the order columns, nulls last."""
    fields = {"series_id": series_id}
    for index, name in enumerate(order):
        fields[f"null_{index}"] = f"{quoted(name)} IS NULL"
        fields[f"value_{index}"] = quoted(name)
    return named_struct(**fields)


def _compute_segment_boundaries(keys_df: DataFrame, size: float) -> list[str]:
    """Collect ascending keys about ``size`` rows apart, as JSON. As constants, they are stable across task retries."""
    fraction = _sample_fraction(size)
    sample_df = keys_df.sample(fraction, seed=2).selectExpr(
        "sort_array(collect_list(key)) AS drawn"
    )
    step = (
        f"greatest({max(1, int(fraction * size))}, ceil(size(drawn) / {MAX_SEGMENTS}))"
    )
    boundaries_expr = f"filter(drawn, (cut, i) -> (i + 1) % {step} = 0)"
    return sample_df.selectExpr(
        f"transform({boundaries_expr}, cut -> to_json(cut))"
    ).first()[0]


def _with_segment(rows: DataFrame, boundaries: list[str], key_type: str) -> DataFrame:
    """Add ``_segment``, the number of boundaries at or before each ``_sort_key``, by binary search (one bit per step)."""
    rows = rows.withColumn("_segment", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = f"get(from_json({literal(f'[{midpoints}]')}, {literal(f'array<{key_type}>')}), _segment)"
        rows = rows.withColumn(
            "_segment", expr(f"2 * _segment + int(({midpoint} <= _sort_key) IS TRUE)")
        )
    return rows
