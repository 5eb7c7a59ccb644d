from __future__ import annotations

from xml.etree import ElementTree

from panelwatch import exception_report
from panelwatch.operators import charts, reports
from panelwatch.queries.reports import exception_matrix, trend_charts
from tests.support import NAN, history, make_panel_df, collect_rows


def find_svg_elements(svg: str, tag: str) -> list[ElementTree.Element]:
    return ElementTree.fromstring(svg).findall(f".//{{*}}{tag}")


def charts_of(spark, rows: list[dict]) -> dict[str, str]:
    panel = make_panel_df(spark, rows)
    report = exception_report(panel).checkpoint()
    return dict(
        collect_rows(
            charts.render_trend_charts(reports.flagged_trends(panel, report), report)
        )
    )


def notes(svg: str) -> list[str]:
    """Return the footnotes below the plot, asserting that they fit within the SVG height."""
    footnotes = [
        text for text in find_svg_elements(svg, "text") if float(text.get("y")) >= 400
    ]
    assert all(
        float(text.get("y")) < float(ElementTree.fromstring(svg).get("height"))
        for text in footnotes
    )
    return [text.text for text in footnotes]


def test_trend_chart_positions_points_by_calendar_quarter_and_marks_flags(spark):
    quarters = ["2020Q1", "2020Q2", "2020Q3", "2021Q1", "soon"]
    rows = history(
        "<A&B>", quarter=quarters, revenue_mm=[0.0, 500.0, NAN, 1000.0, 1e9]
    ) + history("CLEAN")
    ((ticker, svg),) = charts_of(spark, rows).items()

    assert ticker == "<A&B>"
    assert find_svg_elements(svg, "polyline")[0].get("points").split() == [
        "90.0,360.0",
        "275.0,210.0",
        "830.0,60.0",
    ]
    texts = [text.text for text in find_svg_elements(svg, "text")]
    assert (
        texts[0]
        == "<A&B>: revenue and net income in millions (rows without a readable quarter: 1)"
    )
    assert "MISSING_FIELD:1" in texts


def test_flags_with_invalid_quarters_are_listed_as_footnotes(spark, monkeypatch):
    monkeypatch.setattr(charts, "MAX_NOTES", 2)
    rows = history("ODD", quarter=["2020Q1", "<Q1 2020>"], revenue_mm=[1.0, None])
    rows += history("NULL", quarter=["2020Q1", None], total_equity_mm=[1.0, -1.0])
    rows += history("MANY", quarter=["a", "a", "b", "c", "d"], revenue_mm=[None] * 5)
    assert {ticker: notes(svg) for ticker, svg in charts_of(spark, rows).items()} == {
        "ODD": ['Quarter "<Q1 2020>": MISSING_FIELD:1'],
        "NULL": ["No quarter: NEGATIVE_EQUITY_OR_REVENUE:1"],
        "MANY": [
            'Quarter "a": DUPLICATE_ROW:2,MISSING_FIELD:2',
            'Quarter "b": MISSING_FIELD:1',
            "Other unreadable quarters: MISSING_FIELD:2",
        ],
    }


def test_renders_valid_chart_for_every_flagged_ticker(spark, awkward_dir):
    flagged_tickers = {
        ticker
        for ticker, *counts in collect_rows(exception_matrix(spark, awkward_dir))
        if any(counts)
    }
    svg_by_ticker = dict(collect_rows(trend_charts(spark, awkward_dir)))
    assert set(svg_by_ticker) == flagged_tickers
    for svg in svg_by_ticker.values():
        assert len(find_svg_elements(svg, "polyline")) == 2
        assert "NaN" not in svg and "null" not in svg


def test_heatmap_pages_contain_full_matrix_in_order(spark, awkward_dir):
    matrix = exception_matrix(spark, awkward_dir)
    pages = sorted(
        collect_rows(charts.render_heatmap_pages(matrix, per_page=4), "page", "svg")
    )
    cells = [
        text.text or ""
        for _, svg in pages
        for text in find_svg_elements(svg, "text")[len(matrix.columns) - 1 :]
    ]
    assert cells == [
        str(value) for row in sorted(collect_rows(matrix)) for value in row
    ]
    assert [page for page, _ in pages] == [1, 2, 3, 4]
