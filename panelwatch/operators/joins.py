"""Joins that handle null and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelwatch.functions.sql import quoted

MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_KEY = 32


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table only if its measured size allows. Otherwise the null-safe condition
    forces a separate shuffle on each side, even when the table was just grouped by the same keys.
    Adaptive query execution needs that plan shape to split a skewed partition across tasks.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def fits_broadcast(keys: DataFrame) -> bool:
    """Measure whether a DataFrame with a single string column is small enough to broadcast."""
    size_expr = (
        f"coalesce(sum(octet_length({quoted(keys.columns[0])}) + {_BYTES_PER_KEY}), 0)"
    )
    return keys.selectExpr(size_expr).first()[0] <= MAX_BROADCAST_BYTES


def filter_by_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter to ``tickers`` with a null-safe semi join. A small list is broadcast to drop rows before any shuffle."""
    return lookup_join(
        rows,
        broadcast(tickers) if fits_broadcast(tickers) else tickers,
        ["ticker"],
        "left_semi",
    )


def asof_join(rows: DataFrame, history: DataFrame, by: str, on: str) -> DataFrame:
    """Add to each row the non-key columns of the latest ``history`` row dated on or before it.

    Both sides must have at most one row per ``by`` and date ``on``, so the calendar bounds each partition's size.
    The sides are unioned and sorted, and the latest match is forward-filled, which avoids a range join.
    """
    left_columns, right_columns = (
        ", ".join(quoted(name) for name in df.columns if name not in (by, on))
        for df in (rows, history)
    )
    by, on = quoted(by), quoted(on)
    combined = rows.selectExpr(
        by, on, f"struct({left_columns}) AS _row", "NULL AS _match"
    ).union(
        history.selectExpr(by, on, "NULL AS _row", f"struct({right_columns}) AS _match")
    )
    window_spec = (
        f"PARTITION BY {by} ORDER BY {on}, _match IS NULL ROWS UNBOUNDED PRECEDING"
    )
    return (
        combined.selectExpr(
            by, on, "_row", f"last(_match, true) OVER ({window_spec}) AS _match"
        )
        .where("_row IS NOT NULL")
        .selectExpr(by, on, "_row.*", "_match.*")
    )
