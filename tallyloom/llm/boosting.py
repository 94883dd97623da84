"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a single SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyloom.llm.logistic import sigmoid

# Feature values are integers from 0 to LEVELS - 1.
LEVELS = 64

_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


class Split(NamedTuple):
    """A split node: rows with `feature` <= `limit` go to `low`, the rest to `high`. Leaves are log-odds values."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit `count` trees, each taking a damped Newton step on the logistic loss of the ensemble so far."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's log-odds, summed over all trees."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a SQL expression that sums the trees' log-odds for the feature array `features_expr`."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features_expr}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"({' + '.join(map(tree_to_sql, trees))})"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if max_depth:
        num_features = features.shape[1]
        bin_indices = (features + LEVELS * np.arange(num_features)).ravel()
        left_residual, left_hessian = (
            np.bincount(bin_indices, values.repeat(num_features), num_features * LEVELS)
            .reshape(num_features, LEVELS)
            .cumsum(1)
            for values in (residuals, hessians)
        )
        gains = (
            left_residual**2 / (left_hessian + _L2_PENALTY)
            + (residual_sum - left_residual) ** 2
            / (hessian_sum - left_hessian + _L2_PENALTY)
            - residual_sum**2 / (hessian_sum + _L2_PENALTY)
        )
        feature, threshold = divmod(int(gains.argmax()), LEVELS)
        if gains[feature, threshold] > _MIN_GAIN:
            left_mask = features[:, feature] <= threshold
            subtrees = (
                _grow_tree(
                    features[mask],
                    residuals[mask],
                    hessians[mask],
                    max_depth - 1,
                    learning_rate,
                )
                for mask in (left_mask, ~left_mask)
            )
            return Split(feature, threshold, *subtrees)
    return float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
