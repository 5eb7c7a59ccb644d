from __future__ import annotations

from datetime import date, datetime

import pytest

from panelwatch.operators import joins
from panelwatch.operators.bars import BAR_VALUE_COLUMNS
from panelwatch.operators.standardize import (
    VendorData,
    ingest_status,
    standardize_panel,
)
from panelwatch.schemas import INPUT_SCHEMAS
from tests.support import NAN, make_df, numbered, collect_rows

MARCH = date(2024, 3, 31)
EARLY = datetime(2024, 5, 1)
LATE = datetime(2024, 8, 1)


def cell(
    ticker,
    line_item="Total Revenue",
    value=1e6,
    day=MARCH,
    statement="income",
    pulled_at=EARLY,
) -> dict:
    fields = (ticker, day, statement, line_item, value, "USD", pulled_at)
    return dict(zip(INPUT_SCHEMAS["statements"].names, fields, strict=True))


def bar(ticker, bar_ts, close, **overrides) -> dict:
    defaults = dict.fromkeys(BAR_VALUE_COLUMNS, 1) | {
        "ticker": ticker,
        "bar_ts": bar_ts,
        "pulled_at": EARLY,
    }
    return defaults | {"close": close} | overrides


@pytest.fixture
def vendor(spark):
    def build(cells, bars=(), facts=(), universe="ABCD") -> VendorData:
        return VendorData(
            make_df(
                spark,
                [{"ticker": ticker} for ticker in universe],
                INPUT_SCHEMAS["universe"],
            ),
            make_df(spark, list(facts), INPUT_SCHEMAS["company_info"]),
            make_df(spark, cells, INPUT_SCHEMAS["statements"]),
            make_df(spark, numbered(bars, "bar_id"), INPUT_SCHEMAS["price_bars"]),
        )

    return build


def column(data: VendorData, name: str) -> dict:
    return dict(collect_rows(standardize_panel(data), "ticker", name))


def test_line_items_pivot_to_one_row_per_period_in_millions(vendor):
    cells = [
        cell("A", "Total Revenue", 8e6),
        cell("A", "Net Income", 2e6),
        cell("A", "Diluted EPS", 0.5),
        cell("A", "Stockholders Equity", 3e6, statement="balance"),
        cell("A", "Total Assets", 9e6, statement="balance", day=date(2024, 3, 30)),
    ]
    data = vendor(
        cells,
        [bar("A", datetime(2021, 1, 1), 12.0)],
        [{"ticker": "A", "shares_outstanding": 4_000_000}],
    )
    assert collect_rows(standardize_panel(data)) == [
        ("A", MARCH, "2024Q1", 8.0, 2.0, 3.0, None, 4.0, 0.5, 12.0)
    ]


def test_falls_back_to_basic_eps_when_diluted_is_absent_or_zero_but_not_nan(vendor):
    diluted = [
        cell("B", "Diluted EPS", 0.0),
        cell("C", "Diluted EPS", NAN),
        cell("D", "Diluted EPS", 1.9),
    ]
    data = vendor([cell(ticker, "Basic EPS", 2.0) for ticker in "ABCD"] + diluted)
    assert column(data, "eps_reported") == {"A": 2.0, "B": 2.0, "C": None, "D": 1.9}


def test_uses_latest_pull_as_of_cutoff_even_if_null(vendor):
    data = vendor(
        [cell("A"), cell("A", value=None, pulled_at=LATE), cell("B", pulled_at=LATE)]
    )
    assert column(data, "revenue_mm") == {"A": None, "B": 1.0}
    assert column(data.as_of(EARLY), "revenue_mm") == {"A": 1.0}


def test_price_uses_latest_complete_bar_as_of_local_midnight(vendor):
    midnight = datetime(2024, 3, 31)
    bars = [
        bar("A", midnight, 1.0),
        bar("A", midnight, 2.0),
        bar("A", midnight.replace(microsecond=1), 3.0),
        bar("B", datetime(2024, 1, 1), 4.0),
        bar("B", midnight, 5.0, dividends=NAN),
        bar("C", midnight.replace(hour=4), 6.0, utc_offset_min=-240),
        bar("D", midnight, 7.0, utc_offset_min=330),
    ]
    data = vendor([cell(ticker) for ticker in "ABCD"], bars)
    assert column(data, "quarter_end_price") == {
        "A": 2.0,
        "B": 4.0,
        "C": 6.0,
        "D": None,
    }


def test_price_lookup_handles_extreme_dates(vendor):
    period_ends = [
        date(1900, 1, 1),
        date(1949, 12, 31),
        date(1950, 1, 1),
        MARCH,
        date(2100, 1, 1),
        date(9999, 12, 31),
    ]
    timestamps = [
        datetime(1949, 12, 31),
        datetime(1949, 12, 31, 9),
        datetime(2099, 6, 1),
        datetime(2100, 1, 1, 9),
    ]
    bars = [bar("A", bar_ts, float(i)) for i, bar_ts in enumerate(timestamps)]
    panel_df = standardize_panel(
        vendor([cell("A", day=period_end) for period_end in period_ends], bars)
    )
    prices = dict(collect_rows(panel_df, "period_end", "quarter_end_price"))
    assert [prices[period_end] for period_end in period_ends] == [
        None,
        0.0,
        1.0,
        1.0,
        2.0,
        3.0,
    ]


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_standardizes_ticker_subset_with_and_without_broadcast(
    vendor, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    data = vendor(
        [cell(ticker) for ticker in "ABX"], [bar("A", datetime(2024, 1, 1), 3.0)]
    )
    tickers_df = data.statements.where("ticker <> 'B'").select("ticker")
    assert column(data.of_tickers(tickers_df), "quarter_end_price") == {"A": 3.0}


def test_rejected_ticker_is_dropped_entirely_without_affecting_others(vendor):
    undated = [cell("B", day=None), cell("A", day=None, statement="balance")]
    data = vendor(
        [cell(ticker) for ticker in "ABCX"] + undated,
        facts=[{"ticker": "C", "fetch_error": "timed out"}],
    )
    assert column(data, "quarter") == {"A": "2024Q1"}
    assert sorted(collect_rows(ingest_status(data))) == [
        ("A", "ok", 1, None),
        ("B", "rejected", 0, "an income statement has an unreadable period end"),
        ("C", "rejected", 0, "the fetch failed: timed out"),
        ("D", "empty", 0, None),
    ]
