"""Document quality scoring that combines a text classifier with site-level priors.

The classifier uses only the text and outputs a log-likelihood ratio. This updates a prior estimated from
the corpus by hierarchical empirical Bayes: each path shrinks toward its host, and each host toward the
whole corpus. The shrinkage strength is also estimated. When sites vary widely, a few documents determine a
site's prior; when they do not, every site gets the global prior.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.functions.sql import literal, aliased_columns, quoted
from panelwatch.llm.arrays import (
    count_within_rows,
    to_ragged_bytes,
    lengths_to_offsets,
    sigmoid,
    split_words,
)
from panelwatch.llm.batches import map_texts, iter_slices
from panelwatch.llm.labels import sample_labelled_texts
from panelwatch.operators.joins import lookup_join
from panelwatch.session import checkpoint

# SQL expressions that extract the host and the top-level path directory from the ``url`` column.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/', 1)"

# Log-likelihood ratios are clipped to this magnitude.
MAX_EVIDENCE = 12.0

# Character classes whose frequencies are used as features. All other bytes form one additional class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_KNOT_QUANTILES = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_EM_STEPS = 200

# Bounds on prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e9


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over piecewise linear functions of text statistics."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihood ratio of good to poor quality, or ``-MAX_EVIDENCE`` if it has no words."""
        features = compute_text_statistics(texts)
        log_ratios = np.clip(
            _build_design_matrix(features, self.knots, self.scales) @ self.weights,
            -MAX_EVIDENCE,
            MAX_EVIDENCE,
        )
        return pa.array(np.where(features[:, 0] > 0, log_ratios, -MAX_EVIDENCE))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 5000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit a model on documents labelled 0 or 1, sampling at most ``max_rows`` and ``max_bytes`` per class.

    If either class is missing, the model returns zero evidence for any text that contains words.
    """
    texts, targets = sample_labelled_texts(docs, labels, label_col, max_rows, max_bytes)
    if len(np.unique(targets)) < 2:
        scales = np.ones(compute_text_statistics(pa.array([""])).shape[1])
        return QualityModel(np.zeros((1, len(scales))), scales, np.zeros(1))

    features = np.vstack(
        [
            compute_text_statistics(texts[batch_slice])
            for batch_slice in iter_slices(texts)
        ]
    )
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    scales = features.std(axis=0) + 1e-3
    design = _build_design_matrix(features, knots, scales)
    weights = np.zeros(design.shape[1])
    ridge = np.append(1e-6, np.full(len(weights) - 1, _RIDGE_PENALTY))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge * weights
        )
    # Subtract the sample's prior log-odds so the model outputs a log-likelihood ratio.
    weights[0] -= math.log(targets.mean() / (1 - targets.mean()))
    return QualityModel(knots, scales, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, host: str = URL_HOST, path: str = URL_PATH
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``evidence`` and the :func:`apply_site_priors` columns for each row.

    ``host`` and ``path`` are SQL expressions. Null text is scored as empty text. Duplicate rows are each
    counted and scored. Other columns are dropped, and the text is never shuffled.
    """
    evidence = map_texts(model.evidence, "text", "double").alias("evidence")
    return apply_site_priors(
        docs.select("doc_id", *aliased_columns(host=host, path=path), evidence)
    )


def apply_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior``, ``path_prior``, ``score`` and ``keep`` to rows with ``host``, ``path`` and ``evidence``.

    ``host_prior`` is the expected fraction of good documents given the host's other paths, and ``path_prior``
    updates it with the path's other documents, so no evidence is counted twice. ``score`` is the posterior
    probability of good quality, and ``keep`` is ``score >= 0.5``. Null evidence is treated as zero. A null
    host is unknown and gets the global prior; a null path is treated as a separate path within its host.
    """
    passthrough_cols = ", ".join(
        map(quoted, df.drop("host_prior", "path_prior", "score", "keep").columns)
    )
    clipped_evidence = f"greatest({-MAX_EVIDENCE}D, least({MAX_EVIDENCE}D, coalesce(nanvl(evidence, NULL), 0)))"
    projected = df.selectExpr(
        f"struct({passthrough_cols}) AS row",
        "host",
        "path",
        f"{clipped_evidence} AS evidence",
    )
    df = checkpoint(projected.hint("rebalance"))

    global_prior = _estimate_global_prior(df)
    df = df.selectExpr("*", f"{_posterior(literal(global_prior))} AS good")
    path_stats = (
        df.where("host IS NOT NULL")
        .groupBy("host", "path")
        .agg(*aliased_columns(path_n="count(*)", path_good="sum(good)"))
    )
    host_stats = path_stats.groupBy("host").agg(
        *aliased_columns(
            host_n="sum(path_n)", host_good="sum(path_good)", paths="count(*)"
        )
    )
    site_stats = checkpoint(lookup_join(path_stats, host_stats, ["host"]))
    host_strength, path_strength = (
        literal(strength)
        for strength in _estimate_prior_strengths(site_stats, global_prior)
    )

    host_prior = f"({host_strength} * {literal(global_prior)} + host_good - path_good) / ({host_strength} + host_n - path_n)"
    path_prior = f"({path_strength} * host_prior + path_good - good) / ({path_strength} + path_n - 1)"
    return (
        lookup_join(df, site_stats, ["host", "path"])
        .selectExpr(
            "*", f"coalesce({host_prior}, {literal(global_prior)}) AS host_prior"
        )
        .selectExpr("*", f"coalesce({path_prior}, host_prior) AS path_prior")
        .selectExpr("*", f"{_posterior('path_prior')} AS score")
        .selectExpr(
            "row.*", "host_prior", "path_prior", "score", "score >= 0.5 AS keep"
        )
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute per-text features: log word count, word length, diversity, repetition, compression and character mix."""
    data, offsets = to_ragged_bytes(texts)
    spans = [data[start:end] for start, end in pairwise(offsets.tolist())]
    sizes = np.maximum(np.diff(offsets), 1)
    histograms = np.array([np.bincount(span, minlength=256) for span in spans])
    char_ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / sizes
        for chars in _CHARACTER_KINDS
    ]
    compressor = zstandard.ZstdCompressor(1)
    compressed_sizes = np.array([len(compressor.compress(span)) for span in spans])

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    distinct_counts = np.diff(count_within_rows(words.numbers, words.offsets)[2])
    is_repeat = np.diff(words.numbers, prepend=-1, append=-1) == 0
    is_repeat[words.offsets] = False
    repeat_counts = np.diff(lengths_to_offsets(is_repeat)[words.offsets])
    per_word = [
        np.log(sizes / (word_counts + 1)),
        distinct_counts / (word_counts + 1),
        repeat_counts / (word_counts + 1),
    ]
    return np.column_stack(
        [
            np.log1p(word_counts),
            *per_word,
            np.minimum(compressed_sizes / sizes, 1),
            *char_ratios,
            1 - sum(char_ratios),
        ]
    )


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Build an intercept and a linear spline basis for each feature. The basis is flat outside the training range."""
    basis = [
        (np.clip(features, knot, knots[-1]) - knot) / scales for knot in knots[:-1]
    ]
    return np.column_stack([np.ones(len(features)), *basis])


def _posterior(prior: str) -> str:
    return f"{prior} / ({prior} + (1 - {prior}) * exp(-evidence))"


def _estimate_global_prior(df: DataFrame) -> float:
    """Estimate the overall fraction of good documents by EM on an evidence histogram of at most 2,401 bins."""
    histogram = df.groupBy(F.round("evidence", 2)).count().collect()
    evidence, counts = np.array(sorted(histogram), float).reshape(-1, 2).T
    prior = 0.5
    for _ in range(_EM_STEPS):
        prior = (1 + counts @ sigmoid(evidence + math.log(prior / (1 - prior)))) / (
            2 + counts.sum()
        )
    return float(prior)


def _estimate_prior_strengths(
    site_stats: DataFrame, global_prior: float
) -> tuple[float, float]:
    """Estimate the host-level and path-level prior strengths, as pseudo-counts, by the method of moments.

    In a beta-binomial group of size n, the variance is 1 + (n - 1) / (strength + 1) times the binomial variance.
    """
    host_rate = "host_good / host_n"
    host_variance = f"{host_rate} * (1 - {host_rate})"
    global_variance = literal(global_prior * (1 - global_prior))
    moments = site_stats.selectExpr(
        f"sum((pow(host_good - host_n * {literal(global_prior)}, 2) / host_n / {global_variance} - 1) / paths)",
        "sum((host_n - 1) / paths)",
        f"sum(pow(path_good - path_n * {host_rate}, 2) / path_n - {host_variance} * (1 - path_n / host_n))",
        f"sum({host_variance} * (path_n - 1) * (1 - path_n / host_n))",
    ).first()

    def compute_strength(
        excess_variance: float | None, max_excess_variance: float | None
    ) -> float:
        if not max_excess_variance or excess_variance <= 0:
            return _MAX_STRENGTH
        return min(
            max(max_excess_variance / excess_variance - 1, _MIN_STRENGTH), _MAX_STRENGTH
        )

    return compute_strength(*moments[:2]), compute_strength(*moments[2:])
