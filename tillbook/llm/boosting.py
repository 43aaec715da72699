"""Gradient-boosted trees, trained on a bounded sample and compiled to SQL for JVM scoring."""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0
_NEWTON_STEPS = 25


class Split(NamedTuple):
    """A split node that routes rows whose feature is at most `bound` to `low`. Leaves are floats."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss. Features must be small non-negative integers."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the uncalibrated log-odds for each row."""
    return sum(_predict_tree(tree, features) for tree in trees)


def margin_sql(trees: list[Tree], features_col: str) -> str:
    """Return the SQL equivalent of `predict_margins` over the array column `features_col`."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"IF({features_col}[{tree.feature}] <= {tree.bound}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([margins, np.ones_like(margins)])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(coefs @ design)
        hessian = design * (probs * (1 - probs)) @ design.T + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design @ (targets - probs) - _L2_PENALTY * coefs
        )
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    def leaf_score(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    best_score = leaf_score(total_residual, total_hessian) + _MIN_SPLIT_GAIN
    best_feature = None
    threshold = None
    for feature_index, values in enumerate(features.T if max_depth else ()):
        left_residuals = np.bincount(values, residuals).cumsum()
        left_hessians = np.bincount(values, hessians).cumsum()
        scores = leaf_score(left_residuals, left_hessians) + leaf_score(
            total_residual - left_residuals, total_hessian - left_hessians
        )
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_feature = feature_index
            threshold = int(scores.argmax())
    if best_feature is None:
        return float(learning_rate * total_residual / (total_hessian + _L2_PENALTY))
    left_mask = features[:, best_feature] <= threshold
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
    return Split(best_feature, threshold, *subtrees)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.bound
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
