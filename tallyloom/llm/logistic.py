"""Fit logistic regression on a bounded sample and apply the fitted weights as column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
    prior: Sequence[float] | None = None,
) -> list[float]:
    """Fit weights that minimize logistic loss plus `penalty` / 2 times their squared distance from `prior`.

    The L2 penalty keeps the weights finite when the classes are linearly separable. Empty input returns the prior,
    which defaults to zero. No intercept is fitted unless one of the features is constant.
    """
    prior_weights = (
        np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)
    )

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalty / 2 * (
            (weights - prior_weights) ** 2
        ).sum()

    weights = prior_weights
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * (
            weights - prior_weights
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights.tolist()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def weighted_sum(features: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights."""
    return sum(
        (features[index] * weight for index, weight in enumerate(weights)), F.lit(0.0)
    )


def probability(margin: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return 1 / (1 + F.exp(-margin))
