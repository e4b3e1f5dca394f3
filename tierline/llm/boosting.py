"""Gradient-boosted trees, trained on a small table of counts and scored as a SQL expression.

Training examples are pre-aggregated: distinct rows of small non-negative integer features, each with a label of
0 or 1 and an occurrence count. Trees take Newton steps on the logistic loss (Friedman, 2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# L2 regularization on leaf values, and the minimum gain required to split a node.
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Examples:
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> Examples:
        return Examples(self.features[mask], self.labels[mask], self.weights[mask])


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """Decision node that routes a row to `low` if its `feature` is at most `limit`, otherwise to `high`."""

    feature: int
    limit: int
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.limit
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, feature_exprs: Sequence[str]) -> str:
        return f"if({feature_exprs[self.feature]} <= {self.limit}, {self.low.sql(feature_exprs)}, {self.high.sql(feature_exprs)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose log odds of label 1 are `slope` times the summed tree outputs, plus `intercept`."""

    trees: tuple[Leaf | Split, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: Examples,
        n_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        trees = []
        margins = np.zeros(len(examples.labels))
        for _ in range(n_trees):
            gradients, hessians = _derivatives(
                margins, examples.labels, examples.weights
            )
            trees.append(
                _grow(examples.features, gradients, hessians, max_depth, learning_rate)
            )
            margins += trees[-1].predict(examples.features)
        return cls(tuple(trees))

    def calibrated(self, held_out: Examples) -> BoostedTrees:
        """Return a copy with the slope and intercept fitted to held-out examples (Platt scaling)."""
        design_matrix = np.column_stack(
            [self._margins(held_out.features), np.ones(len(held_out.labels))]
        )
        coefs = np.zeros(2)
        for _ in range(30):
            gradients, hessians = _derivatives(
                design_matrix @ coefs, held_out.labels, held_out.weights
            )
            hessian_matrix = (
                design_matrix.T * hessians @ design_matrix + _L2_PENALTY * np.eye(2)
            )
            coefs -= np.linalg.solve(
                hessian_matrix,
                design_matrix.T @ gradients + _L2_PENALTY * (coefs - (1, 0)),
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the predicted probability, given a SQL expression for each feature."""
        margin = " + ".join(tree.sql(feature_exprs) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


def threshold_for_precision(
    probabilities: np.ndarray,
    examples: Examples,
    precision: float,
    min_threshold: float,
) -> float:
    """Return the lowest decision threshold, at least `min_threshold`, that achieves `precision` on `examples`."""
    unique_probs = np.unique(probabilities[probabilities > min_threshold])
    for threshold in [
        min_threshold,
        *((unique_probs[1:] + unique_probs[:-1]) / 2).tolist(),
    ]:
        predicted_positives = examples.where(probabilities > threshold)
        if (
            predicted_positives.weights @ predicted_positives.labels
            >= precision * predicted_positives.weights.sum()
        ):
            return threshold
    return 1.0


def _grow(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Leaf | Split:
    total_gradient = gradients.sum()
    total_hessian = hessians.sum()
    leaf = Leaf(float(-learning_rate * total_gradient / (total_hessian + _L2_PENALTY)))
    if depth == 0 or not len(features):
        return leaf
    n_features = features.shape[1]
    n_bins = features.max() + 1
    bin_ids = (features + n_bins * np.arange(n_features)).ravel()
    low_gradient, low_hessian = (
        np.bincount(bin_ids, np.repeat(values, n_features), n_features * n_bins)
        .reshape(n_features, n_bins)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    gains = (
        low_gradient**2 / (low_hessian + _L2_PENALTY)
        + (total_gradient - low_gradient) ** 2
        / (total_hessian - low_hessian + _L2_PENALTY)
        - total_gradient**2 / (total_hessian + _L2_PENALTY)
    )
    if gains.max() < _MIN_GAIN:
        return leaf
    feature, threshold = divmod(int(gains.argmax()), int(n_bins))
    is_low = features[:, feature] <= threshold
    children = (
        _grow(features[mask], gradients[mask], hessians[mask], depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)


def _derivatives(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(margins)
    return weights * (probabilities - labels), weights * probabilities * (
        1 - probabilities
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
