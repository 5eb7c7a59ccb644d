"""Unsupervised anomaly scoring with one histogram per feature.

A row's score is the sum of the negative log upper-tail probabilities of its feature values
(based on Goldstein and Dengel's histogram-based outlier score, 2012). Fitting takes one
aggregation, and the model has a few hundred parameters regardless of panel size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_exprs, literal, aliased_columns
from panelwatch.models.features import FEATURES

# Bins double in width from this size, up to the maximum feature value.
MIN_BIN_WIDTH = 0.02
_NUM_BINS = 32


def fit_histograms(features: DataFrame) -> DataFrame:
    """Compute the row count and ``surprise`` (negative log upper-tail probability) per feature and bin."""
    partition_clause = "PARTITION BY feature"
    return (
        features.selectExpr(
            *aliased_exprs(**{name: _bin_index(name) for name in FEATURES})
        )
        .unpivot([], list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(*aliased_columns(row_count="count(*)"))
        .selectExpr(
            "*",
            f"ln(sum(row_count) OVER ({partition_clause}) / sum(row_count) OVER ({partition_clause} ORDER BY bin DESC)) AS surprise",
        )
    )


def score_rows(features: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the feature columns with one ``score``. Unseen bins fall back to the nearest lower bin."""
    bin_scores = {name: [0.0] * _NUM_BINS for name in FEATURES}
    for name, first_bin, score in sorted(
        model.select("feature", "bin", "surprise").collect()
    ):
        bin_scores[name][first_bin:] = [score] * (_NUM_BINS - first_bin)
    terms = (
        f"array({', '.join(map(literal, scores))})[{_bin_index(name)}]"
        for name, scores in bin_scores.items()
    )
    return features.selectExpr(
        f"* EXCEPT ({', '.join(FEATURES)})", f"{' + '.join(terms)} AS score"
    )


def _bin_index(feature: str) -> str:
    return f"int(log2(1 + {feature} / {literal(MIN_BIN_WIDTH)}))"
