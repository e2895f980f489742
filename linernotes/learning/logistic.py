"""Logistic regression for low-cardinality features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of distinct (features, label) combinations collected to the driver.
MAX_PATTERNS = 50_000

REGULARIZATION = 1e-4
MAX_ITERATIONS = 100
TOLERANCE = 1e-9


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimize log loss by Newton's method, with an L2 penalty on all weights but the intercept."""
    sample_weights = counts / counts.sum()
    weights = np.zeros(features.shape[1])
    penalty = REGULARIZATION * np.diag(np.arange(len(weights)) > 0)
    for _ in range(MAX_ITERATIONS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + penalty @ weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted)) @ features
            + penalty
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a model and return the predicted probability of ``label`` as a column expression.

    The counts per (features, label) combination are sufficient statistics. They are computed in a
    single aggregation, so the training data is scanned once rather than once per iteration.
    If there is only one class, its label is returned as a constant. If there are no training rows,
    ``fallback`` is returned.
    """
    features = [F.lit(1.0), *(F.col(name).cast("double") for name in feature_cols)]
    patterns_df = train_df.groupBy(*features, label.cast("double")).count()
    patterns = np.array(sorted(patterns_df.take(MAX_PATTERNS + 1)))
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"{', '.join(feature_cols)} form too many patterns; use coarser steps."
        )
    if not len(patterns):
        return fallback
    labels, counts = patterns[:, -2], patterns[:, -1]
    if labels.min() == labels.max():
        return F.lit(float(labels[0]))
    weights = _fit_weights(patterns[:, :-2], labels, counts)
    return 1 / (
        1
        + F.exp(
            -sum(
                feature * weight for feature, weight in zip(features, weights.tolist())
            )
        )
    )
