"""Compare sketch estimates with exact results on groups large enough to force sketch compression."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelwatch.operators import sketches
from panelwatch.schemas import INPUT_SCHEMAS, MEASURES
from panelwatch.sources.inputs import read_panel, read_table
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def panel(spark, awkward_dir):
    """Return the edge-case panel plus 60,000 rows with sentinel values just above and below the frequency cutoffs."""
    measure_exprs = (
        f"""CASE WHEN id % 450 = 0 THEN 999999D WHEN id % 1200 = 1 THEN 77D
                 WHEN id % 400 = 2 THEN if(id % 800 = 2, 0D, -0D) ELSE exp(randn({seed})) END AS {name}"""
        for seed, name in enumerate(MEASURES)
    )
    synthetic_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id AS row_id", "string(id % 3) AS ticker", "'2020Q1'", *measure_exprs
    )
    return read_panel(spark, awkward_dir).union(synthetic_df)


def finite_values(values: pd.Series) -> np.ndarray:
    return np.sort(values[np.isfinite(values)].to_numpy())


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    ranks = np.flatnonzero(values == estimate) + 1
    assert np.abs(ranks - probability * len(values)).min() <= 0.001 * len(values) + 1


def test_measure_quantiles_are_within_rank_error_bound(panel):
    groups = panel.toPandas().groupby("quarter", dropna=False)
    exact = {
        (None if pd.isna(q) else q, name): finite_values(pdf[name])
        for q, pdf in groups
        for name in MEASURES
    }
    actual = collect_rows(sketches.measure_quantiles(panel))
    assert {(q, name): n for q, name, n, *_ in actual} == {
        key: len(v) for key, v in exact.items() if len(v)
    }
    for quarter, name, _, *estimates in actual:
        for estimate, probability in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert_near_quantile(estimate, exact[quarter, name], probability)


def test_quantile_sketches_merge_in_buckets_without_reducing_scan_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_LANES", 7)
    measure_exprs = (f"double(id * 7919 % 200000) AS {name}" for name in MEASURES)
    df = spark.range(0, 200_000, 1, 50).selectExpr(
        "'A' AS ticker", "'2020Q1' AS quarter", *measure_exprs
    )
    quantiles_df = sketches.measure_quantiles(df)
    assert (
        "Coalesce" not in quantiles_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = collect_rows(quantiles_df)
    assert [n for _, _, n, *_ in actual] == [200_000] * len(MEASURES)
    for _, _, _, *estimates in actual:
        for estimate, probability in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert_near_quantile(estimate, np.arange(200_000), probability)


def test_suggested_eps_tolerance_flags_one_percent(spark, panel):
    pdf = panel.toPandas()
    computed_eps = pdf.net_income_mm / pdf.shares_out_mm
    errors = (pdf.eps_reported - computed_eps).abs() / computed_eps.abs()
    exact = {
        "Mills": finite_values(errors[pdf.ticker == "1"]),
        None: finite_values(errors[pdf.ticker != "1"]),
    }

    sectors_df = make_df(
        spark,
        [{"ticker": "1", "sector": "Mills"}, {"ticker": "2"}],
        INPUT_SCHEMAS["company_info"],
    )
    actual = collect_rows(sketches.suggest_eps_tolerance(panel, sectors_df))
    assert len(actual) == len(exact)
    for sector, n, flagged_count, tolerance in actual:
        assert (n, flagged_count) == (len(exact[sector]), (exact[sector] > 0.02).sum())
        assert_near_quantile(tolerance, exact[sector], 0.99)


def test_only_frequent_values_are_reported(panel):
    pdf = panel.toPandas()
    actual = collect_rows(sketches.find_frequent_values(panel))
    for name in MEASURES:
        counts = Counter(finite_values(pdf[name]))
        total = counts.total()
        reported = {
            value: (n, occurrences)
            for measure, value, n, occurrences in actual
            if measure == name
        }
        frequent = {value for value, count in counts.items() if count >= 0.002 * total}
        assert set(reported) == frequent >= {0.0, 999999.0}
        for value, (n, occurrences) in reported.items():
            assert n == total
            assert abs(occurrences - counts[value]) <= 0.0005 * total


def test_ticker_coverage_is_within_five_percent(spark, awkward_dir):
    synthetic_df = spark.range(120_000).selectExpr(
        "string(id DIV 2) AS ticker",
        "date_add(DATE '2020-01-01', int(id % 7) * 91) AS period_end",
        "'Net Income' AS line_item",
        "1D AS value",
    )
    statements_df = (
        read_table(spark, awkward_dir, "statements")
        .select(*synthetic_df.columns)
        .union(synthetic_df)
    )
    exact: dict[tuple, list] = {}
    for ticker, period_end, item, value in collect_rows(statements_df):
        if period_end and value is not None and not np.isnan(value):
            for period in (
                f"{period_end.year}Q{(period_end.month + 2) // 3}",
                str(period_end.year),
                "all",
            ):
                exact.setdefault((item, period), []).append(ticker)

    actual = collect_rows(sketches.ticker_coverage(statements_df))
    assert {(item, period): n for item, period, n, _ in actual} == {
        key: len(tickers) for key, tickers in exact.items()
    }
    for item, period, _, ticker_count in actual:
        assert ticker_count == pytest.approx(len(set(exact[item, period])), rel=0.05)
