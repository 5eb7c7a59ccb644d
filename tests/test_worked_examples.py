"""Query tests on small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from panelwatch.cli import get_named_queries
from panelwatch.operators.segments import SEGMENT_ROWS_SETTING
from panelwatch.schemas import INPUT_SCHEMAS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    revenue_from_growth,
    history,
    numbered,
    quarter,
    collect_rows,
    update,
    write_inputs,
)

MISSING = "MISSING_FIELD"
DUPLICATE = "DUPLICATE_ROW"
NEGATIVE = "NEGATIVE_EQUITY_OR_REVENUE"
GROWTH = "YOY_GROWTH_OUTLIER"
STALE = "STALE_PRICE_FEED"
EPS = "EPS_RECONCILIATION_MISMATCH"

# Revenue doubles in the last of 16 quarters (2023Q4), giving a YoY growth z-score of 11 / sqrt(12) = 3.18.
SPIKE_REVENUE = revenue_from_growth([0.0] * 11 + [1.0])

# Seven exceptions: negative equity for A (3) and a null ticker (1); duplicate rows (2) and a missing field (1) for B.
MIXED_EXCEPTION_ROWS = [
    *history("A", total_equity_mm=[-1.0, -1.0, 5.0, -1.0, 5.0]),
    *history("B", quarter=["2020Q1"] * 2, total_assets_mm=[9.0, None]),
    *history("C"),
    *history(None, total_equity_mm=[-1.0]),
]
SECTORS = [{"ticker": "A", "sector": "tech"}, {"ticker": "B", "sector": "tech"}]

CHANGE_FEED = [
    update(1, "2020Q1", issued=5, revenue_mm=1.0),
    update(2, "2020Q1", issued=5, revenue_mm=2.0),
    update(2, "2020Q1", issued=5, revenue_mm=2.0),
    update(3, "2020Q1", issued=4, action="delete"),
    update(4, "2020Q2", issued=6, action="delete"),
    update(5, "2020Q3", issued=6, action="UPSERT"),
    update(6, "2020Q4", issued=7, revenue_mm=NAN),
    update(7, None, issued=7),
]
BASE_PANEL_ROWS = history(quarter=["2020Q1", "2020Q1", "2020Q2", "2020Q3"])


def cell(
    line_item: str,
    value: float | None,
    ticker: str = "ACME",
    pulled: int = 1,
    **overrides,
) -> dict:
    base_row = {
        "ticker": ticker,
        "period_end": date(2020, 3, 31),
        "statement": "income",
        "currency": "USD",
    }
    return {
        **base_row,
        "line_item": line_item,
        "value": value,
        "pulled_at": datetime(2026, 1, pulled),
        **overrides,
    }


def bar(
    bar_id: int,
    bar_ts: datetime,
    close: float | None,
    ticker: str = "ACME",
    **overrides,
) -> dict:
    base_row = {
        "open": 1.0,
        "high": 9.0,
        "low": 1.0,
        "close": close,
        "volume": 10,
        "dividends": 0.5,
    }
    return {
        "bar_id": bar_id,
        "ticker": ticker,
        "bar_ts": bar_ts,
        "stock_splits": 0.0,
        **base_row,
        **overrides,
    }


@pytest.fixture
def expect(spark, tmp_path_factory):
    """Return a helper that runs a query and asserts on the selected columns. Input tables default to empty."""

    def assert_query_result(
        query_name: str,
        columns: str,
        expected: list[tuple],
        panel: list[dict] = (),
        where: str = "true",
        **tables,
    ):
        inputs = dict.fromkeys(INPUT_SCHEMAS, []) | {
            "quarterly_financials": numbered(panel),
            **tables,
        }
        result_df = get_named_queries()[query_name](
            spark, write_inputs(tmp_path_factory.mktemp("example"), **inputs)
        )
        assert_same_rows(
            collect_rows(result_df.where(where), *columns.split()), expected
        )

    return assert_query_result


def test_configured_exceptions_apply_per_sector_thresholds(expect):
    overrides = {
        "quarter_end_price": [5.0, 5.0, *range(5, 19)],
        "eps_reported": [1.6, 1.515] + [1.5] * 14,
    }
    panel = [
        row
        for ticker in ("lax", "plain", "strict")
        for row in history(ticker, revenue_mm=SPIKE_REVENUE, **overrides)
    ]
    settings = [
        {
            "sector": "lax",
            "std_threshold": 3.5,
            "min_consecutive": 4,
            "eps_tolerance": 0.5,
        },
        {
            "sector": "strict",
            "std_threshold": NAN,
            "min_consecutive": 1,
            "eps_tolerance": 0.005,
        },
    ]
    default_flags = [
        ("2023Q4", GROWTH),
        ("2020Q1", STALE),
        ("2020Q2", STALE),
        ("2020Q3", STALE),
        ("2020Q1", EPS),
    ]
    expected = [
        (ticker, *flag) for ticker in ("plain", "strict") for flag in default_flags
    ] + [("strict", "2020Q2", EPS)]
    sectors = [{"ticker": name, "sector": name} for name in ("lax", "plain", "strict")]
    columns = "ticker quarter exception_type"
    expect(
        "configured_exceptions",
        columns,
        expected,
        panel,
        company_info=sectors,
        rule_settings=settings,
    )


def test_custom_rules_flag_equity_above_assets_and_short_history(expect):
    panel = [
        *history("A", total_equity_mm=[3101.0, 3100.0, NAN] + [1.0] * 12),
        *history("B", 14),
        *history(None),
    ]
    expected = [("A", "2020Q1", "EQUITY_EXCEEDS_ASSETS"), ("A", "2020Q3", MISSING)]
    expected += [
        ("B", quarter(quarter_index), "SHORT_HISTORY") for quarter_index in range(14)
    ]
    expect("custom_rule", "ticker quarter exception_type", expected, panel)


def test_chosen_rules_run_applies_only_selected_rules(expect):
    panel = (
        history(
            total_assets_mm=[-1.0, 5.0],
            quarter_end_price=[-0.0, NAN],
            eps_reported=[1.5, 1.56],
        )
        * 2
    )
    expected = [
        ("NONPOSITIVE_TOTAL_ASSETS_MM", "total_assets_mm is negative"),
        ("NONPOSITIVE_QUARTER_END_PRICE", "quarter_end_price is zero"),
    ]
    expect("chosen_rules_run", "exception_type reason", expected * 2, panel)


def test_unit_error_requires_50x_difference_from_both_adjacent_rows(expect):
    panel = history(total_assets_mm=[100.0, 1e5, 100.0, 4900.0, 100.0, 2.0, 100.0, 1e5])
    reason = "Off by a factor of 50 or more from both adjacent rows: total_assets_mm"
    expect("unit_error", "row_id reason", [(2, reason), (6, reason)], panel)


def test_threshold_sweep_counts_flags_per_threshold(expect):
    prices = [5.0, 5.0, 5.0, *range(5, 18)]
    panel = history(
        revenue_mm=SPIKE_REVENUE,
        quarter_end_price=prices,
        eps_reported=[1.545] + [1.5] * 15,
    )
    flag_counts = {
        "growth_std": {2.0: 1, 2.5: 1, 3.0: 1, 3.5: 0, 4.0: 0},
        "growth_flat": {0.25: 1, 0.5: 1, 1.0: 0},
        "stale_run": {2.0: 4, 3.0: 4, 4.0: 4, 5.0: 0},
        "eps_tolerance": {0.01: 1, 0.02: 1, 0.05: 0, 0.1: 0},
    }
    expected = [
        (rule, threshold, n, min(n, 1))
        for rule, counts in flag_counts.items()
        for threshold, n in counts.items()
    ]
    expect("threshold_sweep", "*", expected, panel)


def test_rule_overlap_counts_rows_flagged_by_both_rules(expect):
    panel = history(total_equity_mm=[-1.0, -1.0, 1.0], total_assets_mm=[None, 1.0, 1.0])
    expected = [
        (MISSING, NEGATIVE, 1, 2, 1, 0.5),
        (NEGATIVE, GROWTH, 2, 0, 0, 0.0),
        (STALE, GROWTH, 0, 0, 0, None),
    ]
    expect(
        "rule_overlap",
        "*",
        expected,
        panel,
        where=f"rows_both > 0 OR type_a > 'N' AND type_b = '{GROWTH}'",
    )


def test_growth_stats_handle_flat_short_and_zero_base_histories(expect):
    panel = (
        history("A", revenue_mm=revenue_from_growth([0, 0, 1, 1]))
        + history("FLAT", 8)
        + history("SHORT", 4)
    )
    panel += history("ZERO", revenue_mm=[0.0, 1.0, 1.0, 1.0, 1.0, 1.0])
    expected = [("A", 4, 0.5, math.sqrt(1 / 3), True), ("FLAT", 4, 0.0, 0.0, False)]
    expect(
        "growth_stats",
        "*",
        [*expected, ("SHORT", 0, None, None, False), ("ZERO", 2, None, None, False)],
        panel,
    )


def test_calendar_growth_uses_prior_year_quarter_across_gaps(expect):
    panel = history(
        quarter=[quarter(n) for n in (0, 1, 3, 4, 5, 6)],
        revenue_mm=[100.0, 200.0, 1.0, 150.0, 100.0, 7.0],
    )
    expected = [
        ("2021Q1", 100.0, 0.5, False),
        ("2021Q2", 200.0, -0.5, True),
        ("2021Q3", None, None, True),
    ]
    expect(
        "calendar_growth",
        "quarter base_revenue_mm calendar_yoy base_shifted",
        expected,
        panel,
        "quarter > '2021'",
    )


def test_quarter_gaps_report_missing_ranges(expect):
    panel = history(
        quarter=["2020Q1", "2020Q3", "2020Q3", "2020Q5", "2021Q2"]
    ) + history("WHOLE", 6)
    expect(
        "quarter_gaps",
        "*",
        [("ACME", "2020Q2", "2020Q2", 1), ("ACME", "2020Q4", "2021Q1", 2)],
        panel,
    )


def test_point_in_time_outliers_differ_from_full_history_outliers(expect):
    panel = history(
        "THEN", revenue_mm=revenue_from_growth([0] * 11 + [1, 1])
    ) + history("NOW", revenue_mm=revenue_from_growth([1] + [0] * 11))
    expected = [("THEN", "2023Q4", True, False), ("NOW", "2021Q1", False, True)]
    expect(
        "point_in_time_outlier",
        "ticker quarter flagged_then flagged_now",
        expected,
        panel,
    )


def test_robust_growth_outlier_handles_short_histories(expect):
    panel = history(revenue_mm=revenue_from_growth([0, 0.25, 0.5, 0.75, 8])) + history(
        "FLAT", revenue_mm=revenue_from_growth([0, 0, 0, 0, 8])
    )
    expect(
        "robust_growth_outlier",
        "*",
        [(9, "ACME", "2022Q1", 8.0, 0.5, 0.25, 30 / 1.4826)],
        panel,
    )


def test_peer_growth_outlier_flags_only_values_beyond_3x_iqr_fence(expect):
    max_growth = {"a": 2.5, "b": 2.25}
    growth = {
        f"{sector}{n}": value
        for sector in max_growth
        for n, value in enumerate([0, 0.25, 0.5, 0.75, max_growth[sector]])
    }
    panel = [
        row
        for ticker, value in growth.items()
        for row in history(ticker, revenue_mm=revenue_from_growth([value]))
    ]
    sectors = [{"ticker": ticker, "sector": ticker[0]} for ticker in growth]
    expect(
        "peer_growth_outlier",
        "*",
        [(25, "a4", "2021Q1", "a", 2.5, 5, 0.25, 0.75)],
        panel,
        company_info=sectors,
    )


@pytest.mark.parametrize("segment_rows", [3, 1000])
def test_iterative_clipping_detects_masked_outliers(expect, settings, segment_rows):
    settings({SEGMENT_ROWS_SETTING: segment_rows})
    panel = history(revenue_mm=revenue_from_growth([0] * 14 + [1, 15, 255]))
    expected = [(21, 255.0, 1), (20, 15.0, 2), (19, 1.0, 3)]
    expect("iterative_outlier_clipping", "row_id revenue_yoy round_no", expected, panel)
    expect("growth_outlier", "row_id", [(21,)], panel)


def test_supplier_growth_outlier_flags_quarterly_revenue_spike(expect):
    shipments = [(n, 1.0) for n in range(16)] + [(15, 0.125), (15, 0.875), (15, INF)]
    line_items = [
        {
            "l_suppkey": 1,
            "l_shipdate": datetime(2020 + n // 4, 1 + n % 4 * 3, 9),
            "l_extendedprice": price,
        }
        for n, price in shipments
    ]
    expected = [(1, "2023Q3", 100, 0.0, False), (1, "2023Q4", 201, 1.01, True)]
    expect(
        "supplier_growth_outlier",
        "*",
        expected,
        where="quarter >= '2023Q3'",
        lineitem=line_items,
    )


def test_flagged_share_flagged_history_and_exception_matrix(expect):
    expect("flagged_share", "*", [(7, 3, 2, 200 / 3)], MIXED_EXCEPTION_ROWS)
    expect(
        "flagged_history",
        "row_id",
        [(row_id,) for row_id in range(1, 8)],
        MIXED_EXCEPTION_ROWS,
    )
    expect(
        "exception_matrix",
        "*",
        [("A", 0, 0, 0, 3, 0, 0), ("B", 1, 2, 0, 0, 0, 0), ("C", 0, 0, 0, 0, 0, 0)],
        MIXED_EXCEPTION_ROWS,
    )


def test_exception_rates_aggregate_by_sector_and_quarter(expect):
    expected = [
        ("sector_quarter", "tech", "2020Q1", 3, 3, 4, 100.0),
        ("sector_quarter", None, "2020Q1", 2, 1, 1, 50.0),
        ("quarter", None, "2020Q1", 5, 4, 5, 80.0),
        ("sector", "tech", None, 7, 5, 6, 500 / 7),
        ("sector", None, None, 2, 1, 1, 50.0),
        ("all", None, None, 9, 6, 7, 600 / 9),
    ]
    expect(
        "exception_rates",
        "*",
        expected,
        MIXED_EXCEPTION_ROWS,
        "quarter IS NULL OR quarter = '2020Q1'",
        company_info=SECTORS,
    )


def test_review_queue_ranks_by_distinct_types_then_count_and_keeps_top_ten(expect):
    tied_rows = [
        row
        for letter in "KJIHGFEDCBA"
        for row in history(f"X{letter}", total_equity_mm=[-1.0])
    ]
    expected = [("tech", 1, "B", 2, 3, "2020Q1"), ("tech", 2, "A", 1, 3, "2020Q4")]
    expected += [
        (None, rank, f"X{letter}", 1, 1, "2020Q1")
        for rank, letter in enumerate("ABCDEFGHIJ", start=1)
    ]
    expect(
        "review_queue",
        "*",
        expected,
        MIXED_EXCEPTION_ROWS + tied_rows,
        company_info=SECTORS,
    )


def test_review_labels_determine_rule_precision_and_routing(expect):
    verdicts = [
        ("A", 0, "data_error"),
        ("A", 0, None),
        ("A", 1, "data_error"),
        ("A", 1, "genuine"),
    ]
    reviews = (
        {
            "ticker": ticker,
            "quarter": quarter(n),
            "verdict": verdict,
            "reviewed_at": datetime(2026, 1, 1),
        }
        for ticker, n, verdict in [
            *verdicts,
            ("C", 0, "data_error"),
            (None, 0, "genuine"),
        ]
    )
    labels = numbered(reviews, "review_id")
    expected = [
        (NEGATIVE, 4, 2, 1, 0.5, 0.5),
        (DUPLICATE, 1, 0, 0, None, 0.0),
        (MISSING, 1, 0, 0, None, 0.0),
    ]
    expect("rule_precision", "*", expected, MIXED_EXCEPTION_ROWS, review_labels=labels)
    expected_routes = [
        ("A", "fix", 1),
        ("A", "finding", 4),
        *((ticker, "open", None) for ticker in ("A", "B", "B", "B", None)),
    ]
    expect(
        "verdict_routing",
        "ticker route review_id",
        expected_routes,
        MIXED_EXCEPTION_ROWS,
        review_labels=labels,
    )


def test_exception_episodes_end_at_unflagged_quarter(expect):
    expected = [
        ("A", NEGATIVE, "2020Q1", "2020Q2", 2, 2),
        ("A", NEGATIVE, "2020Q4", "2020Q4", 1, 1),
        ("B", DUPLICATE, "2020Q1", "2020Q1", 1, 2),
        ("B", MISSING, "2020Q1", "2020Q1", 1, 1),
    ]
    expect("exception_episodes", "*", expected, MIXED_EXCEPTION_ROWS)


def test_load_and_field_profiles_report_summary_statistics(expect):
    expect(
        "load_profile",
        "*",
        [("A", 5, 5, 9, 3), ("B", 2, 1, 9, 3), ("C", 1, 1, 9, 3), (None, 1, 1, 9, 3)],
        MIXED_EXCEPTION_ROWS,
    )
    panel = history(quarter=[None] * 6, eps_reported=[None, NAN, 0.0, -INF, -2.0, 3.0])
    expect(
        "field_profile",
        "*",
        [(None, "eps_reported", 6, 2, 1, 2, 1, -2.0, 3.0)],
        panel,
        "measure = 'eps_reported'",
    )


def test_key_validation_flags_missing_unlisted_and_malformed_keys(expect):
    panel = history(
        ticker=["A", "a", "", "A", None],
        quarter=["2020Q1", "2020Q1", "2020Q1", "2020Q5", ""],
    )
    expected = [
        (2, "unlisted", None),
        (3, "missing", None),
        (4, None, "malformed"),
        (5, "missing", "missing"),
    ]
    expect(
        "panel_key_validation",
        "row_id ticker_problem quarter_problem",
        expected,
        panel,
        universe=[{"ticker": "A"}],
    )


def test_distinguishes_exact_and_conflicting_duplicates(expect):
    panel = history("SAME", quarter=[None] * 2, revenue_mm=[None, NAN]) + history(
        "ALONE"
    )
    panel += history(
        "SPLIT",
        quarter=["2020Q1"] * 3,
        revenue_mm=[1.0, None, 1.0],
        eps_reported=[1.0, 2.0, 1.0],
    )
    expected = [
        ("SAME", None, 2, 1, ""),
        ("SPLIT", "2020Q1", 3, 2, "revenue_mm,eps_reported"),
    ]
    expect(
        "duplicate_conflicts",
        "*",
        expected,
        [row | {"quarter_end_price": 1.0} for row in panel],
    )


def test_restatements_classify_restated_blanked_and_filled_values(expect):
    values = [5.0, 5.0, 6.0, NAN, None, 7.0]
    statement_rows = [
        cell("Net Income", value, pulled=day)
        for day, value in enumerate(values, start=1)
    ] * 2
    changes = [
        (2, 5.0, 6.0, "restated"),
        (3, 6.0, None, "blanked"),
        (5, None, 7.0, "filled"),
    ]
    expected = [(datetime(2026, 1, day), *change) for day, *change in changes]
    expect(
        "restatements",
        "previous_pulled_at old_value new_value change",
        expected,
        statements=statement_rows,
    )


def test_unbalanced_statements_flag_only_complete_statements_outside_tolerance(expect):
    line_items = ("Total Assets", "Total Liabilities", "Stockholders Equity")
    balance_sheets = {
        "OFF": (1000.0, 600.0, 300.0),
        "CLOSE": (1000.0, 600.0, 400.5),
        "PART": (1000.0, 600.0, None),
    }
    statement_rows = [
        cell(*item, ticker, statement="balance")
        for ticker, values in balance_sheets.items()
        for item in zip(line_items, values)
    ]
    expect(
        "unbalanced_statements",
        "*",
        [("OFF", date(2020, 3, 31), "balance", 1000.0, 900.0, 0.1)],
        statements=statement_rows,
    )


def test_bars_aggregate_by_local_quarter_after_corrections(expect):
    bars = [
        bar(1, datetime(2020, 1, 2), 2.0, open=1.5),
        bar(2, datetime(2020, 2, 2), 3.0),
        bar(3, datetime(2020, 2, 2), 4.0, high=12.0),
        bar(4, datetime(2020, 3, 2), 5.0),
        bar(5, datetime(2020, 3, 2), None),
        bar(6, datetime(2020, 3, 31, 23), 6.0, utc_offset_min=60),
    ]
    expected = [
        ("ACME", "2020Q1", 1.5, 12.0, 1.0, 4.0, 20, 1.0, 2),
        ("ACME", "2020Q2", 1.0, 9.0, 1.0, 6.0, 10, 0.5, 1),
    ]
    expect("quarterly_bars", "*", expected, price_bars=bars)


def test_price_feed_is_stale_after_92_days(expect):
    bar_timestamps = {
        "A": datetime(2025, 10, 1),
        "B": datetime(2025, 9, 30, 23),
        "C": datetime(2026, 1, 1, 0, 1),
    }
    bars = [
        bar(bar_id, bar_ts, 1.0, ticker)
        for bar_id, (ticker, bar_ts) in enumerate(bar_timestamps.items())
    ]
    universe = [{"ticker": ticker} for ticker in bar_timestamps]
    expected = [("A", 92, "fresh"), ("B", 93, "stale"), ("C", None, "none")]
    expect(
        "price_freshness",
        "ticker age_days status",
        expected,
        universe=universe,
        price_bars=bars,
    )


def test_warehouse_upsert_applies_latest_update_per_key(expect):
    expected = [
        (None, 2, "2020Q1", 2.0),
        (4, None, "2020Q3", 800.0),
        (None, 6, "2020Q4", None),
    ]
    expect(
        "warehouse_upsert",
        "row_id update_id quarter revenue_mm",
        expected,
        BASE_PANEL_ROWS,
        panel_updates=CHANGE_FEED,
    )


def test_panel_versions_track_validity_intervals(expect):
    versions = [(1, None, 0, 4), (2, None, 0, 4), (3, None, 0, 6), (4, None, 0, 0)]
    versions += [(None, 1, 5, 5), (None, 2, 5, 0), (None, 6, 7, 0)]
    expected = [
        (
            *version[:2],
            *(datetime(2026, 3, day) if day else None for day in version[2:]),
        )
        for version in versions
    ]
    expect(
        "panel_versions",
        "row_id update_id valid_from valid_to",
        expected,
        BASE_PANEL_ROWS,
        panel_updates=CHANGE_FEED,
    )


def test_exception_history_starts_new_interval_when_exception_recurs(expect):
    updates = [
        update(1, "2020Q1", issued=9, month=3),
        update(2, "2020Q1", issued=1, month=4, total_equity_mm=-1.0),
        update(3, "2020Q2", issued=2, month=4, revenue_mm=None),
        update(4, "2020Q1", issued=20, month=5, total_equity_mm=-2.0),
        update(5, "2020Q2", issued=20, month=5, action="delete"),
    ]
    expected = [
        (NEGATIVE, "initial", "2026-03"),
        (NEGATIVE, "2026-05", None),
        (MISSING, "2026-04", "2026-05"),
    ]
    columns = "exception_type raised_in withdrawn_in"
    expect(
        "exception_history",
        columns,
        expected,
        history(total_equity_mm=[-1.0]),
        panel_updates=updates,
    )


def test_growth_outlier_triage_identifies_possible_causes(expect):
    outlier_period_end = date(2023, 12, 31)
    base_period_end = date(2022, 12, 31)
    panel = [
        row
        for ticker in ("SPLIT", "EURO", "REDONE", "NONE")
        for row in history(ticker, revenue_mm=SPIKE_REVENUE)
    ]
    panel += history(
        "LOW", revenue_mm=revenue_from_growth([0] * 7 + [-0.75, 0, 0, 0, 7])
    )
    statement_rows = [
        cell("Net Income", 1.0, "EURO", period_end=base_period_end),
        cell("Net Income", 1.0, "EURO", period_end=outlier_period_end, currency="EUR"),
        *(
            cell(
                "Total Revenue",
                float(day),
                "REDONE",
                day,
                period_end=outlier_period_end,
            )
            for day in (1, 2)
        ),
        *(
            cell("Total Revenue", float(day), "NONE", day, period_end=base_period_end)
            for day in (1, 2)
        ),
    ]
    splits = {"SPLIT": datetime(2023, 10, 1), "NONE": datetime(2023, 9, 30)}
    bars = [
        bar(bar_id, bar_ts, None, ticker, stock_splits=2.0)
        for bar_id, (ticker, bar_ts) in enumerate(splits.items())
    ]
    cause_tickers = ("SPLIT", "EURO", "REDONE", "LOW")
    expected = [
        (ticker, "2022Q4", *(ticker == cause_ticker for cause_ticker in cause_tickers))
        for ticker in (*cause_tickers, "NONE")
    ]
    columns = "ticker base_quarter split_seen currency_changed restated low_base"
    expect(
        "growth_outlier_triage",
        columns,
        expected,
        panel,
        statements=statement_rows,
        price_bars=bars,
    )


def test_eps_mismatch_triage_classifies_causes(expect):
    panel = history(eps_reported=[2.0, 150.0, 0.015, 1.56, 1.6, 1.51])
    statement_rows = [cell("Adjusted EPS", 9.0), cell("Adjusted EPS", 2.01, pulled=2)]
    causes = ["adjusted", "units", "units", "share_convention", "unexplained"]
    expect(
        "eps_mismatch_triage",
        "row_id cause",
        list(enumerate(causes, start=1)),
        panel,
        statements=statement_rows,
    )


def test_share_count_triage_attributes_eps_mismatch_to_buyback(expect):
    companies = {
        "BOUGHT": (1.0, 4e6),
        "WRONG": (1.0, 3e6),
        "UNTOLD": (1.0, 0.0),
        "FINE": (2.0, 4e6),
    }
    statement_rows = [
        cell(line_item, value, ticker)
        for ticker, (eps, shares) in companies.items()
        for line_item, value in {
            "Net Income": 4e6,
            "Diluted EPS": eps,
            "Diluted Average Shares": shares,
        }.items()
    ]
    company_rows = [
        {"ticker": ticker, "shares_outstanding": 2_000_000} for ticker in companies
    ]
    expected = [
        ("BOUGHT", "share_count_changed"),
        ("WRONG", "unexplained"),
        ("UNTOLD", "no_period_count"),
    ]
    expect(
        "share_count_triage",
        "ticker cause",
        expected,
        statements=statement_rows,
        universe=company_rows,
        company_info=company_rows,
    )


def test_stale_price_crosscheck_classifies_runs_using_exchange_closes(expect):
    exchange_prices = {
        "FROZEN": [5.0, 6.0],
        "FLAT": [5.0, 5.0, 5.0],
        "THIN": [5.0, 5.0, NAN],
    }
    panel = [
        row
        for ticker in exchange_prices
        for row in history(ticker, quarter_end_price=[5.0, 5.0, 5.0, 7.0, 7.0])
    ]
    closes = [
        {
            "ticker": ticker,
            "trade_date": date(2020, 3 + 3 * n, day),
            "close": close if day == 30 else close + n,
        }
        for ticker, prices in exchange_prices.items()
        for n, close in enumerate(prices)
        for day in (29, 30)
    ]
    expected = [
        ("FROZEN", 2, 2, "feed_stale"),
        ("FLAT", 3, 1, "truly_flat"),
        ("THIN", 2, 1, "unverified"),
    ]
    columns = "ticker quarters_checked distinct_closes verdict"
    expect("stale_price_crosscheck", columns, expected, panel, exchange_closes=closes)


def test_source_reconciliation_compares_stored_and_vendor_fields(expect):
    missing_fields = {
        "net_income_mm": [None],
        "total_equity_mm": [NAN],
        "total_assets_mm": [None],
    }
    panel = [
        *history("SAME", **missing_fields),
        *history("OFF", total_equity_mm=[None]),
        *history("OURS"),
    ]
    vendor_revenues = {"SAME": 800.005e6, "OFF": 800.02e6, "THEIRS": 1e6}
    statement_rows = [
        cell("Total Revenue", revenue, ticker)
        for ticker, revenue in vendor_revenues.items()
    ]
    expected = [
        ("SAME", "match", ""),
        ("OURS", "stored_only", ""),
        ("THEIRS", "vendor_only", ""),
    ]
    expected.append(("OFF", "mismatch", "revenue_mm,net_income_mm,total_assets_mm"))
    tables = {
        "statements": statement_rows,
        "universe": [{"ticker": ticker} for ticker in vendor_revenues],
    }
    expect(
        "source_reconciliation",
        "ticker status differing_fields",
        expected,
        panel,
        **tables,
    )
