"""Validate model fits against dense least squares and model scores against held-out verdicts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelwatch.models import verdicts
from panelwatch.models.features import build_row_features
from panelwatch.models.market import market_adjusted_growth
from panelwatch.models.seasonal import expected_revenue
from panelwatch.operators.growth import revenue_growth
from panelwatch.plans.learning import classify_verdicts, score_anomalies
from panelwatch.sources.inputs import read_panel, read_table
from panelwatch.sources.table import Table
from tests.support import (
    assert_same_rows,
    history,
    make_panel_df,
    quarter,
    collect_rows,
)

KEY = ["ticker", "quarter"]


@pytest.fixture
def labeled(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    return read_panel(spark, input_dir), read_table(spark, input_dir, "review_labels")


def filter_valid_keys(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[
        pdf.ticker.notna() & pdf.quarter.str.fullmatch("[0-9]{4}Q[1-4]", na=False)
    ]


def fit_log_linear(design: pd.DataFrame, values: pd.Series) -> list[float]:
    """Fit log(values) by least squares and return the fitted values on the original scale."""
    matrix = design.to_numpy(dtype=float)
    return np.exp(matrix @ np.linalg.lstsq(matrix, np.log(values))[0]).tolist()


def get_latest_verdicts(labels) -> pd.Series:
    verdicts_pdf = labels.where("verdict IN ('data_error', 'genuine')").toPandas()
    return (
        verdicts_pdf.sort_values(["reviewed_at", "review_id"])
        .groupby(KEY)
        .verdict.last()
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[labels == "data_error"].to_numpy(),
        scores[labels == "genuine"].to_numpy(),
    )
    return (np.sign(margins).mean() + 1) / 2


def test_expected_revenue_matches_least_squares_fit(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    latest_pdf = (
        filter_valid_keys(panel.toPandas())
        .sort_values("row_id")
        .drop_duplicates(KEY, keep="last")
    )
    expected = []
    for _, group in latest_pdf[
        np.isfinite(latest_pdf.revenue_mm) & (latest_pdf.revenue_mm > 0)
    ].groupby("ticker"):
        season = group.quarter.str[5].astype(int)
        if len(group) >= 12 and season.nunique() == 4:
            design = pd.get_dummies(season).assign(
                time=group.quarter.str[:4].astype(int) * 4 + season
            )
            fitted = fit_log_linear(design, group.revenue_mm)
            expected += zip(
                group.ticker,
                group.quarter,
                group.revenue_mm,
                fitted,
                group.revenue_mm / fitted,
                strict=True,
            )
    assert expected
    assert_same_rows(collect_rows(expected_revenue(panel)), expected)


def make_barely_overlapping_histories() -> list[dict]:
    """Build ticker histories that each overlap the next by one growth quarter, plus one with no overlap."""
    rng = np.random.default_rng(0)
    return [
        row
        for start in [*range(0, 12, 2), 60]
        for row in history(
            f"T{start}",
            quarter=[quarter(start + n) for n in range(7)],
            revenue_mm=rng.lognormal(5, 1, 7).tolist(),
        )
    ]


@pytest.mark.parametrize("shape", ["awkward", "chain", "one company"])
def test_market_adjusted_growth_matches_least_squares_fit(spark, awkward_dir, shape):
    rows_by_shape = {
        "chain": make_barely_overlapping_histories(),
        "one company": make_barely_overlapping_histories()[:7],
    }
    panel = (
        make_panel_df(spark, rows_by_shape[shape])
        if shape in rows_by_shape
        else read_panel(spark, awkward_dir)
    )
    growth = filter_valid_keys(revenue_growth(panel).toPandas())
    growth = growth[np.isfinite(growth.revenue_yoy) & (growth.revenue_yoy > -1)]
    ratio = 1 + growth.revenue_yoy
    fitted = fit_log_linear(pd.get_dummies(growth[KEY]), ratio)
    expected = zip(
        growth.row_id,
        growth.ticker,
        growth.quarter,
        ratio,
        fitted,
        ratio / fitted,
        strict=True,
    )
    assert_same_rows(collect_rows(market_adjusted_growth(panel)), expected)


def test_anomaly_scores_rank_errors_high_without_using_labels(spark, labeled, tmp_path):
    panel, labels = labeled
    scores = score_anomalies(panel, labels, str(tmp_path))
    labeled_scores = pd.concat(
        [scores.toPandas().groupby(KEY).score.max(), get_latest_verdicts(labels)],
        axis=1,
        join="inner",
    )
    auc = area_under_curve(labeled_scores.score, labeled_scores.verdict)
    assert auc >= 0.8
    assert collect_rows(
        Table(spark, f"{tmp_path}/anomaly/quality").read(), "roc_auc"
    ) == [(pytest.approx(auc),)]
    assert_same_rows(
        collect_rows(
            score_anomalies(panel, labels.where("false"), f"{tmp_path}/blind")
        ),
        collect_rows(scores),
    )


def test_classifier_ranks_held_out_errors_high_without_label_leakage(
    spark, labeled, tmp_path
):
    panel, labels = labeled
    scores = classify_verdicts(panel, labels, str(tmp_path))
    scores_pdf = scores.toPandas().set_index(KEY)
    assert (
        scores_pdf.verdict.dropna().to_dict()
        == get_latest_verdicts(labels).reindex(scores_pdf.index).dropna().to_dict()
    )
    held_out = scores_pdf[scores_pdf.split == "test"]
    auc = area_under_curve(held_out.error_score, held_out.verdict)
    assert auc >= 0.85
    assert collect_rows(
        Table(spark, f"{tmp_path}/classifier/quality").read(), "roc_auc"
    ) == [(pytest.approx(auc),)]

    scores_without_test_labels = classify_verdicts(
        panel, labels.where("quarter < '2024Q1'"), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(scores_without_test_labels, *KEY, "error_score"),
        collect_rows(scores, *KEY, "error_score"),
    )


def test_every_edge_case_row_has_finite_anomaly_score(spark, awkward_dir, tmp_path):
    panel = read_panel(spark, awkward_dir)
    scores = score_anomalies(
        panel, read_table(spark, awkward_dir, "review_labels"), str(tmp_path)
    ).toPandas()
    assert len(scores) == scores.row_id.nunique() == panel.count()
    assert np.isfinite(scores.score).all()


@pytest.mark.parametrize(("verdict", "score"), [("genuine", 0.0), ("data_error", 1.0)])
def test_classifier_handles_edge_case_rows_and_single_class_labels(
    spark, awkward_dir, verdict, score
):
    labels = read_table(spark, awkward_dir, "review_labels").where(
        f"verdict = '{verdict}'"
    )
    examples = verdicts.build_examples(
        build_row_features(read_panel(spark, awkward_dir)), labels, "2024Q1"
    ).checkpoint()
    assert set(
        collect_rows(
            verdicts.score_keys(examples, verdicts.fit_classifier(examples)),
            "error_score",
        )
    ) == {(score,)}
