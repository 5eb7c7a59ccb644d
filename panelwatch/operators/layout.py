"""Define a table's entity key and sort columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelwatch.functions.sql import quoted
from panelwatch.operators.series import Series
from panelwatch.schemas import MEASURES

# Candidate keys that record the arrival order of a panel's rows, in order of preference.
_ARRIVAL_ORDER_KEYS = (
    ("row_id", "copy_no"),
    ("row_id",),
    ("line_id",),
    ("period_end",),
)


@dataclass(frozen=True)
class Layout:
    """A table's ``entity`` and ``period`` key columns, plus the ``tie_break`` columns that order duplicate keys.

    With ``one_row_per_period`` the calendar bounds the length of every series, so none needs to be sized or split.
    """

    entity: str = "ticker"
    period: str = "quarter"
    tie_break: tuple[str, ...] = ()
    one_row_per_period: bool = False

    @classmethod
    def of(cls, panel: DataFrame) -> Layout:
        """Infer the layout of a company-quarter panel. Without an arrival-order key, the measures break ties."""
        columns = set(panel.columns)
        measure_columns = tuple(name for name in MEASURES if name in columns)
        return cls(
            tie_break=next(
                filter(columns.issuperset, _ARRIVAL_ORDER_KEYS), measure_columns
            )
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that together identify a row."""
        return (*self.tie_break, self.entity, self.period)

    def series(self, df: DataFrame) -> Series:
        """Build one series per entity. Rows with a null entity form their own series."""
        factory = Series if self.one_row_per_period else Series.of
        return factory(df, (self.entity,), (self.period, *self.tie_break))

    def histories(self, df: DataFrame, *columns: str) -> Series:
        """Build one series per non-null entity. Given ``columns``, keep only those and the identifying columns."""
        df = df.where(f"{quoted(self.entity)} IS NOT NULL")
        return self.series(self.narrowed(df, columns) if columns else df)

    def narrowed(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Select only the identifying columns and ``columns``, to avoid materializing unused data for long series."""
        return df.selectExpr(*map(quoted, dict.fromkeys((*self.columns, *columns))))
