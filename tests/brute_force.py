"""Brute-force reference implementations of the statistics, for small test inputs."""

from itertools import combinations

import numpy as np
import pandas as pd


def kendall(x, y) -> float | None:
    """Compute Kendall's tau-b by comparing all pairs."""
    x, y = np.asarray(x), np.asarray(y)
    dx, dy = ((v[:, None] > v).astype(np.int8) - (v[:, None] < v) for v in (x, y))
    untied_product = float(np.count_nonzero(dx)) * np.count_nonzero(dy)
    return (
        float((dx * dy).sum(dtype=np.int64) / np.sqrt(untied_product))
        if untied_product
        else None
    )


def pearson(x, y) -> float | None:
    return (
        float(np.corrcoef(x, y)[0, 1]) if len(set(x)) > 1 and len(set(y)) > 1 else None
    )


def spearman(x, y) -> float | None:
    return pearson(pd.Series(x).rank(), pd.Series(y).rank())


def least_absolute_error(x, y) -> float:
    """Return the minimum mean absolute error of a linear fit. Some optimal line passes through two data points."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    return min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )


def rater_effects(raters, subjects, scores, penalty: float) -> dict:
    """Estimate rater effects by ridge regression on one-hot encoded raters and subjects."""
    rater_dummies = pd.get_dummies(pd.Series(raters), dtype=float)
    design = np.hstack(
        [rater_dummies, pd.get_dummies(pd.Series(subjects), dtype=float)]
    )
    centred_scores = np.asarray(scores) - np.mean(scores)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]), design.T @ centred_scores
    )
    return dict(zip(rater_dummies.columns, effects, strict=False))


def log_loss(probabilities, labels) -> float:
    probabilities = np.asarray(probabilities)
    return float(-np.log(np.where(labels, probabilities, 1 - probabilities)).mean())


def min_log_loss(x, labels) -> float:
    """Return the minimum log loss from a grid search over logistic regression intercepts and slopes."""
    x = np.asarray(x)
    labels = np.asarray(labels, dtype=float)
    logits = (
        np.linspace(-8, 8, 161)[:, None, None] + np.linspace(-4, 4, 161)[:, None] * x
    )
    return float((np.logaddexp(0, logits) - labels * logits).mean(axis=-1).min())


def bootstrap_predictions(x, y, x_new, resamples: int) -> np.ndarray:
    """Return least-squares predictions at `x_new`, with one row per bootstrap resample."""
    sample_indices = np.random.default_rng(0).integers(len(x), size=(resamples, len(x)))
    x, y = (
        np.asarray(x, dtype=float)[sample_indices],
        np.asarray(y, dtype=float)[sample_indices],
    )
    x, y = (values[np.ptp(x, axis=1) > 0] for values in (x, y))
    mean_x = x.mean(axis=1, keepdims=True)
    mean_y = y.mean(axis=1, keepdims=True)
    slopes = ((x - mean_x) * (y - mean_y)).sum(axis=1, keepdims=True) / (
        (x - mean_x) ** 2
    ).sum(axis=1, keepdims=True)
    return mean_y + slopes * (np.asarray(x_new) - mean_x)
