"""Unit tests for each rule on hand-built histories: flagged rows, unflagged rows and exact reason messages."""

from __future__ import annotations

import pytest

from panelwatch import (
    STANDARD_RULES,
    Layout,
    Rule,
    TableRule,
    exception_report,
    flagged_rows,
    message,
    rules,
)
from panelwatch.schemas import PANEL_SCHEMA, REPORT_SCHEMA, SchemaError
from panelwatch.sources.inputs import read_panel
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    history,
    make_panel_df,
    quarter,
    collect_rows,
)

STEADY_GROWTH = [1000 * 1.05**n for n in range(15)]
SPIKE = 10 * 1000 * 1.05**15
QUARTERS_WITH_GAP = [*map(quarter, range(15)), quarter(16)]


@pytest.fixture
def reasons(spark):
    """Return a function that applies a rule and maps each flagged row's 1-based ID to its reason."""
    return lambda rule, rows: dict(
        collect_rows(flagged_rows(make_panel_df(spark, rows), rule), "row_id", "reason")
    )


def growth_reason(percent: str, deviations: int = 3) -> str:
    return f"Revenue YoY growth of {percent}% is a >{deviations}-std-dev outlier vs. this company's own history"


def test_valid_history_returns_empty_report_with_expected_columns(spark):
    report_df = exception_report(make_panel_df(spark, history(length=20)))
    assert report_df.columns == ["ticker", "quarter", "exception_type", "reason"]
    assert collect_rows(report_df) == []


def test_missing_fields_are_listed_in_order(reasons):
    rows = history(
        revenue_mm=[1.0, None, 0.0],
        net_income_mm=[NAN, 1.0, INF],
        total_assets_mm=[1.0, NAN, 1.0],
    )
    assert reasons(rules.missing_field(), rows) == {
        1: "Missing value(s) in: ['net_income_mm']",
        2: "Missing value(s) in: ['revenue_mm', 'total_assets_mm']",
    }


def test_only_statement_fields_are_required(reasons):
    rows = history(
        None,
        quarter=[None],
        shares_out_mm=[None],
        eps_reported=[NAN],
        quarter_end_price=[None],
    )
    assert reasons(rules.missing_field(), rows) == {}


def test_duplicate_key_flags_all_occurrences_regardless_of_values(reasons):
    tickers = ["A", "A", None, None, "a", "A ", ""]
    rows = history(
        ticker=tickers, quarter=["2024Q1"] * 7, revenue_mm=[float(n) for n in range(7)]
    )
    expected = dict.fromkeys(
        [1, 2, 3, 4], "Duplicate (ticker, quarter) record found in source data"
    )
    assert reasons(rules.duplicate_key(), rows) == expected


@pytest.mark.parametrize(
    ("revenue", "expected"),
    [
        pytest.param(
            [*STEADY_GROWTH, SPIKE],
            {16: growth_reason("1115.5")},
            id="base is four rows back",
        ),
        pytest.param(
            [*STEADY_GROWTH[:11], NAN, *STEADY_GROWTH[12:], SPIKE],
            {16: growth_reason("1176.3")},
            id="filled base",
        ),
        pytest.param(
            [0.0, *STEADY_GROWTH[1:], SPIKE], {}, id="infinite growth skips the company"
        ),
        pytest.param([1000.0] * 16, {}, id="no deviation"),
        pytest.param(
            [1000.0] * 13 + [1e6], {}, id="fourteen rows cannot reach three deviations"
        ),
        pytest.param(
            [1000.0] * 14 + [1e6], {15: growth_reason("99900.0")}, id="fifteen rows can"
        ),
        pytest.param(
            [1000.0] * 15 + [100.0], {16: growth_reason("-90.0")}, id="slumps count too"
        ),
    ],
)
def test_growth_outliers(reasons, revenue, expected):
    rows = history(revenue_mm=revenue, quarter=QUARTERS_WITH_GAP[: len(revenue)])
    assert reasons(rules.growth_outlier(), rows) == expected


def test_growth_reason_rounds_threshold_half_to_even(reasons):
    rows = history(revenue_mm=[1000.0] * 13 + [2000.0])
    assert reasons(rules.growth_outlier(2.5), rows) == {
        14: growth_reason("100.0", deviations=2)
    }


def test_growth_outlier_skips_missing_base_without_forward_fill(reasons):
    rows = history(revenue_mm=[1000.0] * 15 + [None, 1000.0, 1000.0, 1000.0, 9000.0])
    assert list(reasons(rules.growth_outlier(), rows)) == [20]
    assert reasons(rules.growth_outlier(fill=False), rows) == {}


def test_negative_equity_takes_precedence_over_negative_revenue(reasons):
    rows = history(
        total_equity_mm=[-100.0, -1.0, None, 0.0, NAN, -INF],
        revenue_mm=[5.0, -2.0, -0.25, 0.0, -0.04, 1.0],
    )
    assert reasons(rules.negative_value(), rows) == {
        1: "Negative total equity (-100.0mm)",
        2: "Negative total equity (-1.0mm)",
        3: "Negative revenue (-0.2mm)",
        5: "Negative revenue (-0.0mm)",
        6: "Negative total equity (-infmm)",
    }


@pytest.mark.parametrize(
    ("prices", "length", "flagged"),
    [
        ([50.0, 50.0, 50.0], 3, [1, 2, 3]),
        ([50.0, 52.0, 48.0], 3, []),
        ([50.0, 50.0, 51.0, 51.0], 3, []),
        ([50.0, 50.0, None, 50.0], 3, []),
        ([NAN, NAN, NAN, INF, INF, INF], 3, []),
        ([49.0, 50.0, 50.0, 51.0], 1, [2, 3]),
    ],
)
def test_stale_price_runs(reasons, prices, length, flagged):
    reason = f"Quarter-end price unchanged for >= {length} consecutive quarters — likely broken/stale data feed"
    actual = reasons(rules.stale_price(length), history(quarter_end_price=prices))
    assert actual == dict.fromkeys(flagged, reason)


def test_duplicate_quarter_extends_stale_run_but_is_flagged_once(reasons):
    rows = history(
        quarter=["2024Q1"] * 3 + ["2025Q4"], quarter_end_price=[1.0, 50.0, 50.0, 50.0]
    )
    assert sorted(reasons(rules.stale_price(), rows)) == [2, 4]


def test_eps_mismatches(reasons):
    cases = [
        (90.0, 60.0, 5.0),
        (90.0, 60.0, 1.53),
        (0.0, 60.0, 1.5),
        (90.0, 60.0, 1.51),
        (90.0, 0.0, 1.5),
        (0.0, 60.0, 0.0),
        (90.0, 60.0, NAN),
    ]
    income, shares, eps = map(list, zip(*cases, strict=True))
    template = (
        "Reported EPS {} vs. computed {} (net income / shares out) — {}% mismatch"
    )
    rows = history(net_income_mm=income, shares_out_mm=shares, eps_reported=eps)
    assert reasons(rules.eps_reconciliation(), rows) == {
        1: template.format("5.00", "1.50", "233.3"),
        2: template.format("1.53", "1.50", "2.0"),
        3: template.format("1.50", "0.00", "inf"),
    }


def test_history_rules_ignore_null_tickers(spark):
    rows = history(
        None, revenue_mm=[*STEADY_GROWTH, SPIKE], quarter_end_price=[5.0] * 16
    )
    assert collect_rows(exception_report(make_panel_df(spark, rows))) == []


def test_row_id_column_is_optional(spark):
    rows = history(quarter=["2024Q1", "2024Q1", "2024Q2"], quarter_end_price=[5.0] * 3)
    report_df = exception_report(make_df(spark, rows, PANEL_SCHEMA))
    assert sorted(collect_rows(report_df, "quarter", "exception_type")) == [
        ("2024Q1", "DUPLICATE_ROW"),
        ("2024Q1", "DUPLICATE_ROW"),
        ("2024Q1", "STALE_PRICE_FEED"),
        ("2024Q2", "STALE_PRICE_FEED"),
    ]


def test_invalid_panel_schema_is_rejected(spark):
    panel_df = (
        make_panel_df(spark, history())
        .drop("revenue_mm", "eps_reported")
        .selectExpr("*", "'1' AS revenue_mm")
    )
    with pytest.raises(
        SchemaError, match="revenue_mm is string, not double; eps_reported is missing"
    ):
        exception_report(panel_df)


def test_report_equals_union_of_rule_results_regardless_of_partitioning(
    spark, awkward_dir
):
    panel_df = read_panel(spark, awkward_dir)
    expected = [
        row
        for rule in STANDARD_RULES
        for row in collect_rows(flagged_rows(panel_df, rule), *REPORT_SCHEMA.names)
    ]
    assert_same_rows(
        collect_rows(exception_report(panel_df.repartition(5, "eps_reported"))),
        expected,
    )


def test_flags_are_independent_across_tickers(spark, awkward_dir):
    panel_df = read_panel(spark, awkward_dir)
    exclude_hot = "ticker IS DISTINCT FROM 'HOT'"
    expected = [
        row for row in collect_rows(exception_report(panel_df)) if row[0] != "HOT"
    ]
    assert_same_rows(
        collect_rows(exception_report(panel_df.where(exclude_hot))), expected
    )


def test_custom_rules_extend_report_without_affecting_standard_rules(spark):
    def flag_annual_totals(panel_df):
        return panel_df.where("revenue_mm > 3000").selectExpr(
            "*", "'Looks like a whole year' AS reason"
        )

    custom_rules = [
        Rule(
            "PENNY_STOCK",
            "quarter_end_price < 1",
            message("Price of {} isn't credible", "quarter_end_price"),
        ),
        TableRule("ANNUAL_TOTAL", flag_annual_totals),
        rules.eps_reconciliation(tolerance=0.5),
    ]
    rows = history(
        revenue_mm=[4000.0, NAN], quarter_end_price=[0.5, NAN], eps_reported=[1.5, 1.6]
    )
    report_df = exception_report(
        make_panel_df(spark, rows), [*STANDARD_RULES, *custom_rules]
    )
    assert sorted(collect_rows(report_df, "quarter", "exception_type")) == [
        ("2020Q1", "ANNUAL_TOTAL"),
        ("2020Q1", "PENNY_STOCK"),
        ("2020Q2", "EPS_RECONCILIATION_MISMATCH"),
        ("2020Q2", "MISSING_FIELD"),
    ]
    assert ("Price of 0.5 isn't credible",) in collect_rows(report_df, "reason")


def test_rules_support_custom_layouts(spark):
    visits_df = spark.createDataFrame(
        [("north", 1, 7), ("north", 1, 8), ("north", 2, 9)], ["store name", "week", "n"]
    )
    flagged_df = flagged_rows(
        visits_df, rules.duplicate_key(), Layout("store name", "week")
    )
    assert sorted(collect_rows(flagged_df, "n")) == [(7,), (8,)]


def test_table_rule_supports_custom_exception_types_and_key_level_flags(spark):
    def classify_by_size(panel_df):
        type_expr = "if(revenue_mm > 9, 'BIG', 'TINY') AS exception_type"
        return panel_df.selectExpr("ticker", "quarter", type_expr, "'?' AS reason")

    report_df = exception_report(
        make_panel_df(spark, history(revenue_mm=[1.0, 10.0])),
        [TableRule("SIZE", classify_by_size)],
    )
    assert sorted(collect_rows(report_df)) == [
        ("ACME", "2020Q1", "TINY", "?"),
        ("ACME", "2020Q2", "BIG", "?"),
    ]
