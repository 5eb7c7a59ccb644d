"""Skew-aware window functions that stay parallel when one entity holds a large share of the rows.

A plain window sends all rows of an entity to one task, so a hot key such as the ``UNKNOWN``
placeholder overloads that task. :class:`Series` splits skewed entities into segments and evaluates
every window per segment. State that crosses segment boundaries, such as a row count, a last value
or an unfinished run, is computed on one summary row per segment and broadcast back. The number of
segments is bounded regardless of table size, and so is every broadcast. Results match plain windows.

When no entity is skewed, each method uses a plain window, and they all share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from panelwatch.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    quoted,
    named_struct,
)
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.segments import segment_long_series
from panelwatch.session import checkpoint

_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that merge a segment's running aggregate with the aggregate of the preceding segments.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Series:
    """Rows partitioned by the ``entity`` columns and ordered by the ``order`` columns, nulls last.

    Methods take SQL expressions, add columns, and return a new series. ``is_cut`` is a predicate that
    matches the segmented entities. ``cut_rows`` reads their rows from a materialized copy, so that
    summaries never rescan the input; it is None if no entity is segmented.
    """

    rows: DataFrame
    entity: tuple[str, ...]
    order: tuple[str, ...]
    cut_rows: DataFrame | None = None
    is_cut: str = "false"

    @classmethod
    def of(cls, df: DataFrame, entity: Sequence[str], order: Sequence[str]) -> Series:
        """Build a series from a deterministic DataFrame, detecting and segmenting skewed entities."""
        segmentation = segment_long_series(df, entity, order)
        if segmentation is None:
            return cls(df, tuple(entity), tuple(order))
        segmented_df, is_segmented = segmentation
        unsegmented_df = df.where(f"NOT {is_segmented}").selectExpr(
            "*", "0 AS _segment"
        )
        return cls(
            unsegmented_df.union(segmented_df),
            tuple(entity),
            tuple(order),
            segmented_df,
            is_segmented,
        )

    @classmethod
    def of_all(cls, df: DataFrame, order: Sequence[str]) -> Series:
        """Build a single global series from all rows, segmenting it if it is large."""
        return cls.of(df.selectExpr("*", "true AS _all"), ["_all"], order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation that preserves all columns, such as a filter."""
        segmented_df = None if self.cut_rows is None else func(self.cut_rows)
        return replace(self, rows=func(self.rows), cut_rows=segmented_df)

    def where(self, condition: str) -> Series:
        """Filter rows by the condition. Subsequent windows see only the matching rows."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, /, **expressions: str) -> Series:
        """Add new columns computed from each row."""
        return self.transform(
            lambda df: df.selectExpr("*", *aliased_exprs(**expressions))
        )

    def without(self, *columns: str) -> Series:
        """Drop columns."""
        return self.transform(lambda df: df.drop(*columns))

    def select(self, /, *columns: str, **expressions: str) -> Series:
        """Select the entity, order and named columns, and add new ones."""
        selected_cols = dict.fromkeys((*columns, *self._segment_key, *self.order))
        return self.transform(
            lambda df: df.selectExpr(
                *map(quoted, selected_cols), *aliased_exprs(**expressions)
            )
        )

    def gathered(self) -> Series:
        """Repartition by entity and segment up front, so a first window on a finer key needs no extra shuffle."""
        return replace(
            self, rows=self.rows.repartition(*map(quoted, self._segment_key))
        )

    def widened(self, df: DataFrame) -> Series:
        """Replace the rows with ``df``: the same rows plus pass-through columns that later methods cannot read.

        Segment summaries then do not depend on those columns, so the two are computed in parallel.
        """
        return replace(self, rows=df)

    def separately(self, func: Callable[[Series], DataFrame]) -> DataFrame:
        """Apply ``func`` to unsegmented and segmented entities separately, so only the latter incur the overhead."""
        if self.cut_rows is None:
            return func(self)
        unsegmented = Series(
            self.rows.where(f"NOT {self.is_cut}").drop("_segment"),
            self.entity,
            self.order,
        )
        return func(unsegmented).unionByName(func(replace(self, rows=self.cut_rows)))

    def reordered(self, order: Sequence[str]) -> Series:
        """Change the sort order. If any entity is segmented, checkpoint the rows and segment them again."""
        if self.cut_rows is None:
            return replace(self, order=tuple(order))
        return Series.of(checkpoint(self.rows.drop("_segment")), self.entity, order)

    def joined(self, dim_df: DataFrame) -> Series:
        """Left join a dimension table with one row per entity, reusing the shuffle that the windows need."""
        if self.cut_rows is None:
            return replace(self, rows=self.rows.join(dim_df, list(self.entity), "left"))

        dim_cols = [name for name in dim_df.columns if name not in self.entity]
        series = replace(
            self,
            rows=self.rows.join(
                dim_df.selectExpr("*", "0 AS _segment"), list(self._segment_key), "left"
            ),
            cut_rows=self.cut_rows.selectExpr(
                "*", *aliased_exprs(**dict.fromkeys(dim_cols, "NULL"))
            ),
        )
        corrections = {
            name: f"coalesce({quoted(name)}, _carry.{quoted(name)})"
            for name in dim_cols
        }
        return series._corrected(
            dim_df.where(self.is_cut), "struct(*)", corrections, self.entity
        )

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each entity."""
        return self.running(**{name: ("sum", "1L")})

    def running(self, /, **aggregates: tuple[str, str]) -> Series:
        """Add running aggregates, each given as ``("sum" | "min" | "max", value)``."""
        agg_exprs = {
            name: f"{function}({value})"
            for name, (function, value) in aggregates.items()
        }
        series = self.with_columns(
            **{
                name: f"{expr} {self._along(_RUNNING_FRAME)}"
                for name, expr in agg_exprs.items()
            }
        )
        if self.cut_rows is None:
            return series

        preceding_aggs, corrections = {}, {}
        for name, (function, _) in aggregates.items():
            preceding_aggs[name] = (
                f"{function}({quoted(name)}) {self._across(_PRECEDING_FRAME)}"
            )
            corrections[name] = _COMBINE_TEMPLATES[function].format(
                quoted(name), f"_carry.{quoted(name)}"
            )
        return series._corrected(
            self._per_segment(**agg_exprs), named_struct(**preceding_aggs), corrections
        )

    def filled(self, value: str, /, **offsets: int) -> Series:
        """Forward-fill: add the last non-null value as of the current row (offset 0) or ``offset`` rows earlier."""
        frames = {
            name: f"ROWS BETWEEN UNBOUNDED PRECEDING AND {n} PRECEDING"
            for name, n in offsets.items()
        }
        with_value = self.with_columns(_known=value)
        series = with_value.with_columns(
            **{
                name: f"last(_known, true) {self._along(frame)}"
                for name, frame in frames.items()
            }
        ).without("_known")
        if self.cut_rows is None:
            return series

        # Fill remaining nulls from preceding segments: use the filled value of the row at the offset,
        # or, if that row is in the current segment, of the last row before the segment.
        tail_size = max(1, *offsets.values())
        tails = with_value._tails(
            f"last(_known, true) {self._along(_RUNNING_FRAME)}", tail_size
        )
        tails = tails.withColumn(
            "_value",
            F.expr(f"last(_value, true) {self._across_tails(frame=_RUNNING_FRAME)}"),
        )
        corrections = {
            name: f"coalesce({quoted(name)}, element_at(_carry, least(_place - {n} - 1, -1)))"
            for name, n in offsets.items()
        }
        return series._with_predecessors(tails, tail_size, corrections)

    def shifted(self, offset: int, /, **values: str) -> Series:
        """Add the values lagged by ``offset`` rows. A negative offset acts as a lead."""
        series = self.with_columns(
            **{
                name: f"lag({value}, {offset}) {self._along()}"
                for name, value in values.items()
            }
        )
        if self.cut_rows is None:
            return series

        tail_size, backward = abs(offset), offset < 0
        tails = self._tails(named_struct(**values), tail_size, backward)
        corrections = {
            name: f"coalesce({quoted(name)}, get(_carry, _place - 1).{quoted(name)})"
            for name in values
        }
        return series._with_predecessors(tails, tail_size, corrections, backward)

    def with_neighbours(self, value: str) -> Series:
        """Add the previous row's value as ``before`` and the next row's value as ``after``."""
        return self.shifted(1, before=value).shifted(-1, after=value)

    def runs(self, value: str) -> Series:
        """Add ``run_no`` and ``run_length`` for runs of consecutive equal values; each null is its own run.

        Also adds ``row_order``, which is strictly increasing but not necessarily consecutive.
        """
        window = self._along()
        running_window = self._along(_RUNNING_FRAME)
        segment_offset = (
            "0L" if self.cut_rows is None else "shiftleft(bigint(_segment), 32)"
        )
        series = (
            self.with_columns(_value=value)
            .with_columns(
                row_order=f"{segment_offset} + row_number() {window}",
                _before=f"lag(_value) {window}",
                _after=f"lead(_value) {window}",
            )
            .with_columns(
                _start="if(_value = _before, NULL, row_order)",
                _end="if(_value = _after, NULL, row_order)",
            )
            .with_columns(
                run_no=f"count(_start) {running_window}",
                run_length=f"coalesce(_end, lead(_end) IGNORE NULLS {window}) - max(_start) {running_window} + 1",
            )
        )
        if self.cut_rows is not None:
            boundary_run_length = "CASE run_no WHEN 1 THEN _carry._first WHEN _carry._runs THEN _carry._last END"
            corrections = {
                "run_no": "run_no + coalesce(_carry._offset, 0)",
                "run_length": f"coalesce({boundary_run_length}, run_length)",
            }
            series = series._corrected(
                series._edge_runs(),
                "struct(_offset, _runs, _first, _last)",
                corrections,
            )
        return series.without("_value", "_before", "_after", "_start", "_end")

    def totals(self, group_cols: Sequence[str] = (), /, **aggregates: str) -> Series:
        """Add aggregates per entity, or per ``group_cols`` within it. Each group's rows must be contiguous."""
        window = (
            _over_clause((*self._segment_key, *group_cols))
            if group_cols
            else self._along(_FULL_FRAME)
        )
        series = self.with_columns(
            **{name: f"{expr} {window}" for name, expr in aggregates.items()}
        )
        if self.cut_rows is None:
            return series

        # At most one group spans each segment boundary; all other groups are already correct.
        key = (*self.entity, *group_cols)
        cross_segment_totals = (
            self.cut_rows.groupBy(*map(quoted, key))
            .agg(
                *aliased_columns(
                    _totals=named_struct(**aggregates),
                    _straddles="min(_segment) < max(_segment)",
                )
            )
            .where("_straddles")
        )
        corrections = {
            name: f"if(_carry IS NULL, {quoted(name)}, _carry.{quoted(name)})"
            for name in aggregates
        }
        return series._corrected(cross_segment_totals, "_totals", corrections, key)

    def quantiles(self, /, **probabilities: float) -> Series:
        """Add ``series_length`` and exact, interpolated quantiles of the first order column, which must be non-null."""
        value = quoted(self.order[0])
        bounds = {}
        interpolated = {}
        for i, (name, probability) in enumerate(probabilities.items()):
            rank = f"(1 + {literal(probability)} * (series_length - 1))"
            low, high = f"_low_{i}", f"_high_{i}"
            bounds[low] = f"max(if(_rank = floor({rank}), {value}, NULL))"
            bounds[high] = f"max(if(_rank = ceil({rank}), {value}, NULL))"
            interpolated[name] = f"{low} + ({high} - {low}) * ({rank} - floor({rank}))"
        series = (
            self.totals(series_length="count(*)").numbered("_rank").totals(**bounds)
        )
        return series.with_columns(**interpolated).without("_rank", *bounds)

    @property
    def _segment_key(self) -> tuple[str, ...]:
        return self.entity if self.cut_rows is None else (*self.entity, "_segment")

    def _along(self, frame: str = "", backward: bool = False) -> str:
        """Build the OVER clause for the rows within a segment."""
        direction = "DESC NULLS FIRST" if backward else "ASC NULLS LAST"
        return _over_clause(
            self._segment_key,
            ", ".join(f"{quoted(c)} {direction}" for c in self.order),
            frame,
        )

    def _across(self, frame: str = "") -> str:
        """Build the OVER clause for an entity's segment summaries."""
        return _over_clause(self.entity, "_segment", frame)

    def _per_segment(self, /, **aggregates: str) -> DataFrame:
        return self.cut_rows.groupBy(*map(quoted, self._segment_key)).agg(
            *aliased_columns(**aggregates)
        )

    def _across_tails(self, backward: bool = False, frame: str = "") -> str:
        """Build the OVER clause for the :meth:`_tails` of an entity's segments."""
        return _over_clause(
            self.entity,
            f"_segment {'DESC' if backward else 'ASC'}, _from_end DESC",
            frame,
        )

    def _tails(self, value: str, tail_size: int, backward: bool = False) -> DataFrame:
        """Return each segment's last ``tail_size`` rows (first, if ``backward``), with ``value`` as ``_value``."""
        return (
            self.cut_rows.selectExpr("*", f"{value} AS _value")
            .selectExpr(
                "*", f"row_number() {self._along(backward=not backward)} AS _from_end"
            )
            .where(f"_from_end <= {tail_size}")
        )

    def _with_predecessors(
        self,
        tails: DataFrame,
        tail_size: int,
        corrections: dict[str, str],
        backward: bool = False,
    ) -> Series:
        """Correct columns using a row's position in its segment (``_place``) and the values preceding the segment.

        In ``tails``, the rows just before a segment's own are also its predecessors in the full series,
        even if they span several short segments. ``_carry`` is an array of their values, nearest last.
        """
        tails_window = self._across_tails(backward)
        lag_exprs = ", ".join(
            f"lag(_value, {tail_size - i}) {tails_window}" for i in range(tail_size)
        )
        lagged = tails.selectExpr(
            "*",
            f"array({lag_exprs}) AS _before",
            f"lag(_segment) {tails_window} AS _previous",
        )
        position = f"row_number() {self._along()}"
        if backward:
            position = f"int(count(*) {self._along(_FULL_FRAME)}) + 1 - {position}"
        with_position = self.with_columns(_place=position)
        return with_position._corrected(
            lagged.where("_previous <> _segment"), "_before", corrections
        ).without("_place")

    def _edge_runs(self) -> DataFrame:
        """Compute each segment's run number ``_offset`` and the full lengths of its first and last runs.

        In ``a a | a | a b`` the first run has partial lengths of 2, 1 and 1. All three parts get the same
        run number once offsets are added, so summing by run number gives the full length of 4.
        """
        boundary_runs = self._per_segment(
            _runs="max(run_no)",
            _first_value="min_by(_value, run_no)",
            _last_value="max_by(_value, run_no)",
            _first_length="min_by(run_length, run_no)",
            _last_length="max_by(run_length, run_no)",
        )
        partial_lengths = "stack(2, 1L, if(_runs > 1, _first_length, 0L), _runs, _last_length) AS (_run, _piece)"
        return (
            boundary_runs.selectExpr(
                "*",
                f"(_first_value = lag(_last_value) {self._across()}) IS TRUE AS _continues",
            )
            .selectExpr(
                "*",
                f"sum(_runs - int(_continues)) {self._across(_RUNNING_FRAME)} - _runs AS _offset",
            )
            .selectExpr("*", partial_lengths)
            .selectExpr("*", "_offset + _run AS _run_no")
            .selectExpr(
                "*", f"sum(_piece) {_over_clause((*self.entity, '_run_no'))} AS _length"
            )
            .groupBy(*map(quoted, self._segment_key), "_offset", "_runs")
            .agg(
                *aliased_columns(
                    _first="min_by(_length, _run)", _last="max_by(_length, _run)"
                )
            )
        )

    def _corrected(
        self,
        summary: DataFrame,
        carry_expr: str,
        corrections: dict[str, str],
        join_key: Sequence[str] | None = None,
    ) -> Series:
        """Broadcast join the summary's ``carry_expr`` to each row as ``_carry``, then apply the corrections."""
        join_key = join_key or self._segment_key
        carry_df = broadcast(
            summary.selectExpr(*map(quoted, join_key), f"{carry_expr} AS _carry")
        )
        corrected_cols = {
            name: F.expr(expression) for name, expression in corrections.items()
        }
        return self.transform(
            lambda df: lookup_join(df, carry_df, join_key)
            .withColumns(corrected_cols)
            .drop("_carry")
        )


def _over_clause(
    partition_cols: Sequence[str], order: str = "", frame: str = ""
) -> str:
    order_clause = f"ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_cols))} {order_clause} {frame})"
