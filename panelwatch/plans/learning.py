"""Jobs that fit and save a model, score the panel with the saved model, and write evaluation metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_columns
from panelwatch.models import anomaly, verdicts
from panelwatch.models.features import build_row_features
from panelwatch.models.quality import evaluate_ranking
from panelwatch.operators.reviews import get_latest_verdicts
from panelwatch.schemas import KEY
from panelwatch.session import checkpoint
from panelwatch.sources.table import Table

# Default start of the test split. Verdicts from this quarter onward are held out from training.
TEST_START_QUARTER = "2024Q1"


def score_anomalies(panel: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Fit the anomaly model, store ``model``, ``scores`` and ``quality`` under ``anomaly``, and return the scores.

    Labels are used only for evaluation, which takes the maximum anomaly score per key.
    """
    spark = panel.sparkSession
    model, scores, quality = (
        Table(spark, f"{output_dir}/anomaly/{name}")
        for name in ("model", "scores", "quality")
    )
    features = checkpoint(build_row_features(panel))
    model.replace(anomaly.fit_histograms(features))
    scores.replace(anomaly.score_rows(features, model.read()))
    key_scores = scores.read().groupBy(*KEY).agg(*aliased_columns(score="max(score)"))
    quality.replace(
        evaluate_ranking(
            key_scores.join(get_latest_verdicts(labels), list(KEY)), "score"
        )
    )
    return scores.read()


def classify_verdicts(
    panel: DataFrame,
    labels: DataFrame,
    output_dir: str,
    test_from: str = TEST_START_QUARTER,
) -> DataFrame:
    """Train the verdict classifier and return its scores.

    Stores ``model``, ``scores`` and test set ``quality`` under ``classifier``. Each model is saved
    in a directory named after its training timestamp, so earlier models are retained.
    """
    spark = panel.sparkSession
    classifier_dir = f"{output_dir}/classifier"
    examples = checkpoint(
        verdicts.build_examples(build_row_features(panel), labels, test_from)
    )
    model = verdicts.fit_classifier(examples)
    if model is not None:
        model_path = f"{classifier_dir}/model/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        model.save(model_path)
        model = RandomForestClassificationModel.load(model_path)
    scores = Table(spark, f"{classifier_dir}/scores")
    scores.replace(verdicts.score_keys(examples, model))
    test_scores = scores.read().where("split = 'test'")
    Table(spark, f"{classifier_dir}/quality").replace(
        evaluate_ranking(test_scores, "error_score")
    )
    return scores.read()
