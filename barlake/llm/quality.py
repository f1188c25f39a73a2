"""Score document quality with regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text statistics. Its covariance is shrunk toward the
pooled covariance and the identity (Friedman, "Regularized Discriminant Analysis", 1989). Executors
aggregate the moments of all labelled rows, and the driver factorises two small matrices once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from barlake.llm.frames import (
    nest_rows,
    apply_arrow_udf,
    materialize_table,
    unnest_rows,
    sanitize_text,
)
from barlake.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from barlake.operators.joins import skew_join
from barlake.storage.scratch import scratch_scope

QUALITY_THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitening` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the posterior probability of the good class for each text."""
        return self.scores_at(compute_text_statistics(texts))

    def scores_at(self, features: np.ndarray) -> pa.Array:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on every document whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `pooling` is the weight of the pooled covariance in each class covariance, and `shrinkage` is
    the weight of the identity, with each feature scaled to unit variance. An id counts once per row
    of `docs`, using its majority label; ties, nulls and other values are ignored. One
    pseudo-observation per class keeps the model well defined when labels are scarce. With no
    labels, every score is 0.5.
    """
    with scratch_scope():
        return _fit_from_features(
            _materialize_features(docs), labels, pooling, shrinkage
        )


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> tuple[QualityModel, DataFrame]:
    """Fit the model as in `fit_quality_model` and score every row, reading the texts only once.

    Returns the model and a DataFrame of `doc_id`, `score` and `predicted`. Scores are computed from
    materialized features, which remain available until the caller's `scratch_scope` exits.
    """
    features = _materialize_features(docs)
    model = _fit_from_features(features, labels, pooling, shrinkage)
    score = apply_arrow_udf(
        lambda vectors: model.scores_at(_to_feature_matrix(vectors)),
        "double",
        col("point"),
    )
    scored = features.select("doc_id", score.alias("score"))
    return model, scored.withColumn("predicted", _predict_label(threshold))


def quality_score(model: QualityModel) -> Column:
    """Return a column that scores `text` from 0 to 1. Null text is scored as an empty string."""
    return apply_arrow_udf(model.scores, "double", sanitize_text())


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold`, else 0."""
    scored = nest_rows(docs, score=quality_score(model))
    return unnest_rows(scored, score=col("score"), predicted=_predict_label(threshold))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`. Requires no shuffle."""
    return docs.filter(quality_score(model) >= threshold)


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int")


def _materialize_features(docs: DataFrame) -> DataFrame:
    features = apply_arrow_udf(_extract_features, "array<double>", sanitize_text())
    return materialize_table(
        docs.select("doc_id", features.alias("point")), "statistics"
    )


def _fit_from_features(
    features: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> QualityModel:
    valid_labels = labels.filter(col("quality").isin(0, 1))
    votes = valid_labels.groupBy("doc_id").agg(avg("quality").alias("vote"))
    majority_labels = votes.filter("vote != 0.5").select(
        "doc_id", (col("vote") > 0.5).alias("good")
    )
    with scratch_scope():
        labelled = skew_join(features, majority_labels, "doc_id", spread_by=["point"])
        partial_sums = labelled.mapInArrow(
            _compute_moments, "cell bigint, total double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
    size = len(FEATURE_NAMES) + 1
    moments = np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), 2 * size * size
    )
    return QualityModel(
        *_fit_gaussians(moments.reshape(2, size, size), pooling, shrinkage)
    )


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _extract_features(texts: pa.Array) -> pa.Array:
    features = compute_text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(features) + 1) * len(FEATURE_NAMES), features.ravel()
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of `[1, *features]` per class: count, sums and sums of products."""
    size = len(FEATURE_NAMES) + 1
    moments = np.zeros((2, size, size))
    for batch in batches:
        features = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["point"])]
        )
        is_good = batch["good"].to_numpy(zero_copy_only=False)
        for class_moments, rows in zip(
            moments, (features[~is_good], features[is_good])
        ):
            class_moments += rows.T @ rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _fit_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Iterator[Gaussian]:
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    cross_products = moments[:, 1:, 1:]
    total = max(counts.sum(), 1)
    global_mean = sums.sum(axis=0) / total
    # The variance floor stops a feature that was constant in training from dominating predictions.
    global_var = np.diag(
        np.maximum(np.diag(cross_products.sum(axis=0)) / total - global_mean**2, 1e-3)
    )

    # Add one pseudo-observation per class, with the global mean and variance.
    weights = counts + 1
    means = (sums + global_mean) / weights[:, None]
    scatters = cross_products + global_var + np.outer(global_mean, global_mean)
    scatters -= weights[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatters.sum(axis=0) / weights.sum()
    for weight, mean, scatter in zip(weights, means, scatters):
        covariance = (1 - pooling) * scatter / weight + pooling * pooled
        covariance = (1 - shrinkage) * covariance + shrinkage * global_var
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        yield Gaussian(mean, whitening, np.log(weight / weights.sum()))
