"""Gradient-boosted trees for binary classification, with per-feature monotonic constraints."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskgauge.llm.arrays import sigmoid


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    ridge: float = 1.0
    feature_share: float = 0.5
    seed: int = 42


class Forest(NamedTuple):
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves from a node to its ``left`` child, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so traversal can be vectorized as ``depth`` steps
    over all rows and trees.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return self.prior + self.value[nodes].sum(axis=1)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit boosted trees to binary labels using Newton steps on the logistic loss.

    ``constraints`` has one entry per feature: the margin is non-decreasing in the feature for 1,
    non-increasing for -1 and unconstrained for 0. With empty input, every margin is 0.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    sorted_indices = np.argsort(features.T, kind="stable")
    rng = np.random.default_rng(settings.seed)
    features_per_tree = max(1, round(len(constraints) * settings.feature_share))
    roots, nodes = [], []

    def build_forest(base_margin: float, root_ids: list[int]) -> Forest:
        return Forest(
            base_margin, settings.depth, np.array(root_ids), *map(np.array, zip(*nodes))
        )

    for _ in range(settings.trees):
        probabilities = sigmoid(margins)
        derivatives = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        feature_ids = rng.permutation(len(constraints))[:features_per_tree]
        roots.append(len(nodes))
        nodes.append(None)
        builder = _TreeBuilder(
            features,
            feature_ids,
            constraints[feature_ids, None],
            derivatives,
            settings,
            nodes,
        )
        builder.grow(
            roots[-1], sorted_indices[feature_ids], settings.depth, -np.inf, np.inf
        )
        margins += build_forest(0.0, roots[-1:]).margins(features)
    return build_forest(prior, roots)


class _TreeBuilder(NamedTuple):
    """Builds one tree on the ``chosen`` features, appending to the shared ``nodes`` list."""

    features: np.ndarray
    chosen: np.ndarray
    directions: np.ndarray
    derivatives: np.ndarray
    settings: ForestSettings
    nodes: list

    def grow(
        self, node: int, sorted_indices: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        """Build the subtree at ``node``, with leaf values clipped to [low, high].

        ``sorted_indices`` holds the node's row indices, sorted by each sampled feature.
        """
        grad_sum, hess_sum = self.derivatives[:, sorted_indices[0]].sum(axis=1)
        value, parent_gain = self._leaf(grad_sum, hess_sum, low, high)
        self.nodes[node] = (0, np.inf, node, self.settings.learning_rate * value)
        n_rows = sorted_indices.shape[1]
        min_rows = self.settings.min_leaf_rows
        if depth == 0 or n_rows < 2 * min_rows:
            return

        values = self.features[sorted_indices, self.chosen[:, None]]
        left_grad, left_hess = self.derivatives[:, sorted_indices[:, :-1]].cumsum(
            axis=2
        )
        left, left_gain = self._leaf(left_grad, left_hess, low, high)
        right, right_gain = self._leaf(
            grad_sum - left_grad, hess_sum - left_hess, low, high
        )
        is_valid_split = (values[:, 1:] > values[:, :-1]) & (
            self.directions * (right - left) >= 0
        )
        is_valid_split[:, : min_rows - 1] = is_valid_split[:, n_rows - min_rows :] = (
            False
        )
        gains = (left_gain + right_gain - parent_gain) * is_valid_split
        feature_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature_idx, split_idx] <= 1e-9:
            return

        feature = self.chosen[feature_idx]
        threshold = values[feature_idx, split_idx : split_idx + 2].mean()
        left_child = len(self.nodes)
        self.nodes[node] = (feature, threshold, left_child, 0.0)
        self.nodes.extend([None, None])
        # To preserve monotonicity, a constrained split bounds both subtrees' leaves at the midpoint.
        midpoint = (left[feature_idx, split_idx] + right[feature_idx, split_idx]) / 2
        lower = (low, midpoint)
        upper = (midpoint, high)
        full = (low, high)
        bounds = {1: (lower, upper), -1: (upper, lower), 0: (full, full)}[
            self.directions[feature_idx, 0]
        ]
        goes_right = self.features[sorted_indices, feature] > threshold
        for side in (0, 1):
            child_indices = sorted_indices[goes_right == side].reshape(
                len(sorted_indices), -1
            )
            self.grow(left_child + side, child_indices, depth - 1, *bounds[side])

    def _leaf(
        self, grad_sum, hess_sum, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within [low, high] and its loss reduction.

        ``grad_sum`` and ``hess_sum`` are the sums of the loss's negative gradients and Hessians.
        """
        hess_sum = hess_sum + self.settings.ridge
        value = np.clip(grad_sum / hess_sum, low, high)
        return value, value * (grad_sum - hess_sum * value / 2)
