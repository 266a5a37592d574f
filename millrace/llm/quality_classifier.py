"""A quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the labelled positives. The corpus is a mixture of positives (good texts) and
negatives (bad texts), and the fraction of positives is the class prior. The loss on negatives is
therefore the corpus loss minus the prior times the loss on trusted texts. This estimate is unbiased
but overfitting can drive it below zero, so training keeps it non-negative (Kiryo et al., 2017).

The prior is estimated with a preliminary model that separates trusted from unlabelled texts. The
top score range contains almost no negatives, so the prior is the fraction of the corpus in that
range divided by the fraction of trusted texts in it (best-bin estimation, Garg et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, lit, tanh, xxhash64

from millrace.llm.common.frames import materialize
from millrace.llm.common.tasks import make_text_udf
from millrace.llm.common.training import optimize_adam, bottom_k_sample, sigmoid
from millrace.llm.text_features import FEATURES, extract_features

SCORE_BINS = 200
# Clip the prior away from 0 and 1, where one class would contribute no loss.
LOWEST_PRIOR, HIGHEST_PRIOR = 0.01, 0.99

# Maps the margins of trusted and unlabelled texts to the risk gradient with respect to each margin.
_LossGradientFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration. The trusted and unlabelled samples are each capped at `sample_rows`.

    If `prior` is not set, it is estimated from the scores of all documents.
    """

    sample_rows: int = 10_000
    prior: float | None = None
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `text_features.FEATURES`, with the class prior used to train it."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)

    def score_column(self, features: Column) -> Column:
        margin = sum(
            features[i] * weight for i, weight in enumerate(self.weights.tolist())
        )
        return (1 + tanh((margin + self.bias) / 2)) / 2


def _fit(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    loss_grad_fn: _LossGradientFunction,
    prior: float,
    config: TrainingConfig,
) -> QualityModel:
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.01
    x_trusted = (trusted - mean) / scale
    x_unlabelled = (unlabelled - mean) / scale
    weights, bias = np.zeros(len(mean)), np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        grad_trusted, grad_unlabelled = loss_grad_fn(
            x_trusted @ weights + bias, x_unlabelled @ weights + bias
        )
        grad_weights = (
            grad_trusted @ x_trusted
            + grad_unlabelled @ x_unlabelled
            + config.decay * weights
        )
        return [grad_weights, grad_trusted.sum(keepdims=True) + grad_unlabelled.sum()]

    optimize_adam([weights, bias], compute_gradients, config.steps, config.rate)
    return QualityModel(
        weights / scale, float(bias[0] - weights @ (mean / scale)), prior
    )


def fit_provenance(
    trusted: np.ndarray, unlabelled: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Fit a trusted-versus-unlabelled logistic regression that ranks texts by quality."""

    def compute_loss_gradients(
        y_trusted: np.ndarray, y_unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -sigmoid(-y_trusted) / len(y_trusted), sigmoid(y_unlabelled) / len(
            y_unlabelled
        )

    return _fit(trusted, unlabelled, compute_loss_gradients, 0.5, config)


def fit_non_negative(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float, config: TrainingConfig
) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk under the sigmoid loss."""

    def compute_loss_gradients(
        y_trusted: np.ndarray, y_unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        y_trusted = sigmoid(y_trusted)
        y_unlabelled = sigmoid(y_unlabelled)
        grad_trusted = prior * y_trusted * (1 - y_trusted) / len(y_trusted)
        grad_unlabelled = y_unlabelled * (1 - y_unlabelled) / len(y_unlabelled)
        negative_class_risk = y_unlabelled.mean() - prior * y_trusted.mean()
        # An estimate below zero indicates overfitting, so take a gradient ascent step on it instead.
        return (
            (-2 * grad_trusted, grad_unlabelled)
            if negative_class_risk >= 0
            else (grad_trusted, -grad_unlabelled)
        )

    return _fit(trusted, unlabelled, compute_loss_gradients, prior, config)


def best_bin_prior(trusted_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    """Estimate the prior from score histograms at the cutoff with the lowest upper confidence bound."""
    trusted_tail = np.cumsum(trusted_counts[::-1]) / trusted_counts.sum()
    corpus_tail = np.cumsum(corpus_counts[::-1]) / corpus_counts.sum()
    error_bound = trusted_counts.sum() ** -0.5 + corpus_counts.sum() ** -0.5
    corpus_tail = corpus_tail[trusted_tail > 0]
    trusted_tail = trusted_tail[trusted_tail > 0]
    best_idx = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return float(
        np.clip(
            corpus_tail[best_idx] / trusted_tail[best_idx], LOWEST_PRIOR, HIGHEST_PRIOR
        )
    )


def _estimate_prior(features_df: DataFrame, ranking_model: QualityModel) -> float:
    score_bin = floor(ranking_model.score_column(col("features")) * SCORE_BINS)
    histograms = np.zeros((2, SCORE_BINS + 1))
    for bin_idx, *bin_counts in (
        features_df.groupBy(score_bin).agg(count("trusted"), count("*")).collect()
    ):
        histograms[:, bin_idx] = bin_counts
    return best_bin_prior(*histograms)


def _sample_features(features_df: DataFrame, config: TrainingConfig) -> np.ndarray:
    sample_key = xxhash64(lit(config.seed), "doc_id", "features")
    rows = (
        bottom_k_sample(features_df, sample_key, config.sample_rows)
        .select("features")
        .collect()
    )
    return np.array([row["features"] for row in rows]).reshape(-1, len(FEATURES))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    values = extract_features(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(FEATURES)), values
    )


def train_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model with the documents in `trusted_ids` as positives and all documents as unlabelled.

    Features are derived from the text only. Null and unmatched trusted IDs are ignored, and the
    rest are deduplicated; duplicate documents are kept. If no document is trusted, the model
    scores every text 0.5.
    """
    features_udf = make_text_udf(
        docs.sparkSession, _extract_feature_lists, "array<double>"
    )
    features_df = docs.select(id_column, features_udf(col(text_column))).toDF(
        "doc_id", "features"
    )
    labels_df = (
        trusted_ids.select(id_column, lit(True)).toDF("doc_id", "trusted").distinct()
    )
    features_df = materialize(features_df.join(labels_df, "doc_id", "left"), "features")

    trusted = _sample_features(features_df.filter("trusted"), config)
    unlabelled = _sample_features(features_df, config)
    if not len(trusted):
        return QualityModel(np.zeros(len(FEATURES)), 0.0, 0.5)
    prior = config.prior
    if prior is None:
        prior = _estimate_prior(
            features_df, fit_provenance(trusted, unlabelled, config)
        )
    return fit_non_negative(trusted, unlabelled, prior, config)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `quality` score in [0, 1], computed from each document's full text without a shuffle.

    Rows are scored independently, and null text is treated as empty.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.score(extract_features(texts))),
        "double",
    )
    return docs.withColumn("quality", score_udf(col(text_column)))
