"""Render charts as SVG strings, one per row, so that Spark can generate them in parallel.

Each chart has a bounded number of SVG elements: a trend chart has one point per calendar quarter,
and a heatmap page has a fixed number of companies.
"""

from __future__ import annotations

from html import escape
from string import Formatter

from pyspark.sql import DataFrame

from panelwatch.functions.calendar import is_valid_quarter, quarter_to_index
from panelwatch.functions.numbers import finite_or_null
from panelwatch.functions.sql import literal, aliased_columns, quoted
from panelwatch.operators.segments import materialize
from panelwatch.operators.series import Series

COMPANIES_PER_PAGE = 40
MAX_NOTES = 1000

_STYLE = """
svg { --paper: #fcfcfb; --ink: #0b0b0b; --revenue_mm: #2a78d6; --net_income_mm: #eb6834; --heat: #2a78d6 }
@media (prefers-color-scheme: dark) {
  svg { --paper: #1a1a19; --ink: #ffffff; --revenue_mm: #3987e5; --net_income_mm: #d95926; --heat: #3987e5 }
}
svg { background: var(--paper); font: 11px sans-serif }
text { fill: var(--ink) }
path { stroke: #898781 }
polyline { fill: none; stroke: currentColor; stroke-width: 2 }
circle { fill: currentColor; stroke: var(--paper); stroke-width: 2 }
rect { fill: var(--heat) }
"""
_PICTURE = """<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}">
<style>{style}</style>{shapes}</svg>"""

# Trend chart: dimensions, plot area, legend labels and element templates.
_WIDTH, _HEIGHT = 860, 400
_PLOT = {"left": 90, "right": 830, "top": 60, "bottom": 360}
_LINES = {"revenue_mm": "Revenue", "net_income_mm": "Net income"}
_AXES = """<text x="{left}" y="22" font-size="15">{ticker}: revenue and net income in millions{note}</text>
<path d="M{left} {top}V{bottom}M{left} {zero:.1f}H{right}"/>
<text x="{left}" y="{top}" dx="-8" dy="4" text-anchor="end">{high:,.1f}</text>
<text x="{left}" y="{bottom}" dx="-8" dy="4" text-anchor="end">{low:,.1f}</text>
<text x="{left}" y="{bottom}" dy="20">{first}</text>
<text x="{right}" y="{bottom}" dy="20" text-anchor="end">{last}</text>"""
_FLAG = """<path d="M{x:.1f} {top}V{bottom}" stroke-dasharray="4 3"/>
<text transform="translate({x:.1f} {top}) rotate(90)" y="-6" font-size="8">{labels}</text>"""
_LINE = """<g style="color: var(--{measure})"><polyline points="{points}"/>{dots}
<circle cx="{key_x}" cy="40" r="5"/><text x="{key_x}" y="44" dx="9">{legend}</text></g>"""
_DOT = '<circle cx="{x:.1f}" cy="{y:.1f}" r="5"><title>{quarter}: {value:,.2f}</title></circle>'
_NOTE = '<text x="{left}" y="{y}" dy="4">{subject}: {labels}</text>'
_NOTE_HEIGHT = 16

# Heatmap: margins for tickers and headings, cell dimensions and element templates.
_MARGIN = 130
_HEADING = 30
_CELL_WIDTH = 170
_CELL_HEIGHT = 18
_COLUMN_TITLE = '<text x="{middle}" y="20" text-anchor="middle">{name}</text>'
_ROW_TITLE = '<text x="4" y="{y}" dy="12">{ticker}</text>'
_CELL = """<rect x="{x}" y="{y}" width="{width}" height="{height}" opacity="{heat:.2f}"/>
<text x="{middle}" y="{y}" dy="12" text-anchor="middle">{flags}</text>"""


def render_trend_charts(trends: DataFrame, report: DataFrame) -> DataFrame:
    """Render one ``svg`` per ticker showing revenue and net income, with flagged quarters marked.

    Rows with the same quarter are averaged. Rows with an invalid quarter cannot be plotted on the time
    axis, so the title shows their count and notes below the axis list their flags from the report.
    """
    points = trends.groupBy(
        "ticker",
        *aliased_columns(quarter=f"if({is_valid_quarter('quarter')}, quarter, NULL)"),
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            labels="max(labels)",
            **{name: f"avg({finite_or_null(name)})" for name in _LINES},
        )
    )
    window = "OVER (PARTITION BY ticker)"
    time_index = quarter_to_index("quarter")
    y_values = ", ".join(f"if(quarter IS NULL, NULL, {name})" for name in _LINES)
    x = _scale(
        time_index,
        f"min({time_index}) {window}",
        f"max({time_index}) {window}",
        _PLOT["left"],
        _PLOT["right"],
    )
    scaled_points = points.selectExpr(
        "*",
        f"min(least({y_values}, 0D)) {window} AS low",
        f"max(greatest({y_values}, 0D)) {window} AS high",
        f"{x} AS x",
    )
    flags = _concat_by_quarter(
        _format_template(_FLAG, **_PLOT, x="x", labels=_escape_xml("labels")),
        "labels <> ''",
    )
    lines = [_render_line(name, index) for index, name in enumerate(_LINES)]
    plots = scaled_points.groupBy("ticker").agg(
        *aliased_columns(plot=f"concat({', '.join([_render_axes(), flags, *lines])})")
    )
    svg_expr = _render_svg(
        _WIDTH,
        f"{_HEIGHT} + {_NOTE_HEIGHT} * coalesce(note_count, 0)",
        "plot",
        "coalesce(notes, '')",
    )
    return plots.join(
        _build_invalid_quarter_notes(report), "ticker", "left"
    ).selectExpr("ticker", f"{svg_expr} AS svg")


def render_heatmap_pages(
    matrix: DataFrame, per_page: int = COMPANIES_PER_PAGE
) -> DataFrame:
    """Render the exception matrix in ticker order, one ``svg`` per ``page``. Cell opacity increases with flag count."""
    type_columns = [name for name in matrix.columns if name != "ticker"]
    y = f"{_HEADING} + (place - 1) % {per_page} * {_CELL_HEIGHT}"
    titles = []
    row_elements = [_format_template(_ROW_TITLE, y=y, ticker=_escape_xml("ticker"))]
    for index, name in enumerate(type_columns):
        x = _MARGIN + index * _CELL_WIDTH
        count = quoted(name)
        box = {
            "x": x,
            "y": y,
            "middle": x + _CELL_WIDTH // 2,
            "width": _CELL_WIDTH - 2,
            "height": _CELL_HEIGHT - 2,
        }
        titles.append(
            _format_template(_COLUMN_TITLE, **box, name=literal(escape(name)))
        )
        row_elements.append(
            _format_template(
                _CELL,
                **box,
                flags=count,
                heat=f"0.05D + 0.7D * {count} / ({count} + 3)",
            )
        )
    rows = _concat_ordered(f"concat({', '.join(row_elements)})", order="place")
    svg_expr = _render_svg(
        _MARGIN + len(type_columns) * _CELL_WIDTH,
        f"{_HEADING} + count(*) * {_CELL_HEIGHT}",
        *titles,
        rows,
    )
    return (
        Series.of_all(materialize(matrix), ["ticker"])
        .numbered("place")
        .rows.groupBy(*aliased_columns(page=f"(place - 1) DIV {per_page} + 1"))
        .agg(
            *aliased_columns(
                first_ticker="min(ticker)", last_ticker="max(ticker)", svg=svg_expr
            )
        )
    )


def _build_invalid_quarter_notes(report: DataFrame) -> DataFrame:
    """Build a note of flag counts per ticker and invalid quarter. Quarters beyond ``MAX_NOTES`` share a final note."""
    rank = "dense_rank() OVER (PARTITION BY ticker ORDER BY quarter)"
    subject = f"""CASE WHEN place > {MAX_NOTES} THEN 'Other unreadable quarters' WHEN quarter IS NULL THEN 'No quarter'
                       ELSE concat('Quarter "', quarter, '"') END"""
    labels = (
        "array_join(sort_array(collect_list(concat(exception_type, ':', flags))), ',')"
    )
    y = f"{_HEIGHT} + {_NOTE_HEIGHT} * (place - 1)"
    note = _format_template(
        _NOTE,
        **_PLOT,
        y=y,
        subject=_escape_xml("subject"),
        labels=_escape_xml("labels"),
    )
    return (
        report.where(
            f"ticker IS NOT NULL AND ({is_valid_quarter('quarter')}) IS NOT TRUE"
        )
        .groupBy("ticker", "quarter", "exception_type")
        .agg(*aliased_columns(flags="count(*)"))
        .selectExpr("*", f"least({rank}, {MAX_NOTES + 1}) AS place")
        .groupBy("ticker", "place", "exception_type", *aliased_columns(subject=subject))
        .agg(*aliased_columns(flags="sum(flags)"))
        .groupBy("ticker", "place", "subject")
        .agg(*aliased_columns(labels=labels))
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                note_count="count(*)", notes=_concat_ordered(note, order="place")
            )
        )
    )


def _render_axes() -> str:
    invalid_row_count = "sum(if(quarter IS NULL, row_count, NULL))"
    return _format_template(
        _AXES,
        **_PLOT,
        ticker=_escape_xml("ticker"),
        note=f"coalesce(concat(' (rows without a readable quarter: ', {invalid_row_count}, ')'), '')",
        zero=f"max({_scale_y('0')})",
        high="max(high)",
        low="min(low)",
        first="coalesce(min(quarter), '')",
        last="coalesce(max(quarter), '')",
    )


def _render_line(measure: str, legend_index: int) -> str:
    point = {"x": "x", "y": _scale_y(measure)}
    is_not_null = f"{measure} IS NOT NULL"
    return _format_template(
        _LINE,
        measure=literal(measure),
        legend=literal(_LINES[measure]),
        key_x=_PLOT["left"] + 100 * legend_index,
        points=_concat_by_quarter(
            _format_template("{x:.1f},{y:.1f} ", **point), is_not_null
        ),
        dots=_concat_by_quarter(
            _format_template(_DOT, **point, quarter="quarter", value=measure),
            is_not_null,
        ),
    )


def _render_svg(width: int, height: int | str, *shapes: str) -> str:
    return _format_template(
        _PICTURE,
        width=width,
        height=height,
        style=literal(_STYLE),
        shapes=f"concat({', '.join(shapes)})",
    )


def _format_template(template: str, /, **values: int | str) -> str:
    """Build a SQL expression that fills the template's ``{name:format}`` fields from the given expressions."""
    pattern, arguments = "", []
    for text, name, spec, _ in Formatter().parse(template):
        pattern += text
        if name:
            pattern += f"%{spec or 's'}"
            arguments.append(str(values[name]))
    return f"format_string({literal(pattern)}, {', '.join(arguments)})"


def _concat_ordered(element: str, order: str) -> str:
    """Build an aggregate expression that concatenates a group's SVG elements in order, skipping nulls."""
    return f"array_join(sort_array(collect_list(struct({order} AS place, {element} AS shape))).shape, '')"


def _concat_by_quarter(element: str, condition: str) -> str:
    return _concat_ordered(
        f"if(quarter IS NOT NULL AND {condition}, {element}, NULL)", order="quarter"
    )


def _scale_y(value: str) -> str:
    return _scale(value, "low", "high", _PLOT["bottom"], _PLOT["top"])


def _scale(value: str, low: str, high: str, start: int, end: int) -> str:
    return f"{start} + {end - start} * coalesce(try_divide({value} - {low}, {high} - {low}), 0.5D)"


def _escape_xml(text: str) -> str:
    for character in "&<>":
        text = f"replace({text}, '{character}', '{escape(character)}')"
    return rf"regexp_replace({text}, r'\p{{Cntrl}}', ' ')"
