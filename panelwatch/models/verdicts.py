"""Train a classifier on analyst verdicts to predict the probability of a data error per company-quarter."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from panelwatch.functions.sql import literal, aliased_columns
from panelwatch.models.features import FEATURES
from panelwatch.operators.reviews import get_latest_verdicts
from panelwatch.schemas import KEY
from panelwatch.session import get_shuffle_partitions

_METADATA_COLUMNS = (*KEY, "split", "verdict")


def build_examples(features: DataFrame, labels: DataFrame, test_from: str) -> DataFrame:
    """Build one example per company-quarter with the maximum of each feature, its ``verdict`` and its ``split``.

    Verdicts on quarters from ``test_from`` onwards are held out as an out-of-time test set.
    """
    return (
        features.where("ticker IS NOT NULL AND quarter IS NOT NULL")
        .groupBy(*KEY)
        .agg(*aliased_columns(**{name: f"max({name})" for name in FEATURES}))
        .join(get_latest_verdicts(labels), list(KEY), "left")
        .selectExpr(
            "*",
            f"""CASE WHEN verdict IS NULL THEN 'unlabeled'
                     WHEN quarter < {literal(test_from)} THEN 'train' ELSE 'test' END AS split""",
        )
    )


def fit_classifier(
    examples: DataFrame, num_trees: int = 24, max_depth: int = 6
) -> RandomForestClassificationModel | None:
    """Fit a random forest on the ``train`` split, or return None if it is empty.

    Rows are repartitioned and sorted by key, so random sampling does not depend on input partitioning or order.
    """
    train_df = examples.where("split = 'train'").selectExpr(
        "*", "double(verdict = 'data_error') AS label"
    )
    if train_df.isEmpty():
        return None
    train_df = train_df.repartition(
        get_shuffle_partitions(examples.sparkSession), *KEY
    ).sortWithinPartitions(*KEY)
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=7).fit(
        _with_feature_vector(train_df)
    )


def score_keys(
    examples: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Predict each key's ``error_score``, from 0 to 1. Without a model, every key scores 0.5."""
    if model is None:
        return examples.selectExpr(*_METADATA_COLUMNS, "0.5D AS error_score")
    predictions_df = model.transform(_with_feature_vector(examples)).withColumn(
        "chances", vector_to_array("probability")
    )
    # A model trained without positive examples only outputs a probability for class 0.
    return predictions_df.selectExpr(
        *_METADATA_COLUMNS, "coalesce(get(chances, 1), 0D) AS error_score"
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
