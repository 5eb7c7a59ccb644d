"""Detect runs of unchanged quarter-end prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import finite_or_null, null_if_nan
from panelwatch.operators.layout import Layout
from panelwatch.operators.series import Series


def with_price_runs(series: Series) -> Series:
    """Add ``run_no`` and ``run_length``. A missing or infinite price breaks a run; a gap between quarters does not."""
    return series.runs(finite_or_null("quarter_end_price"))


def price_runs(panel: DataFrame) -> DataFrame:
    """Return each row's price with its run number and run length, computed per company."""
    layout = Layout.of(panel)
    return with_price_runs(
        layout.histories(panel, "quarter_end_price")
    ).rows.selectExpr(
        *layout.columns,
        f"{null_if_nan('quarter_end_price')} AS quarter_end_price",
        "run_no",
        "run_length",
    )
