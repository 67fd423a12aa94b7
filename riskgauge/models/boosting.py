"""Histogram-based softmax gradient boosting on binned rows.

MLlib's boosted trees support only binary classification and one model at a time. Here each tree
level needs only sums per leaf, feature and bin, which :mod:`riskgauge.models.distributed` aggregates
with Spark. Only the smaller of two sibling leaves is aggregated; the other's histogram is derived
by subtracting it from the parent's.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd

from riskgauge.columns import RISK_CLASSES
from riskgauge.functions.scalars import MIN_PROBABILITY
from riskgauge.models.binning import BinEdges
from riskgauge.models.trees import (
    BoostingSettings,
    Columns,
    Node,
    RiskModel,
    Tree,
    probabilities,
)

# Histogram statistics: the gradient and hessian of the loss, and the row count.
SUMS = GRADIENT, HESSIAN, ROWS = (0, 1, 2)

# Updating all class margins at once overshoots unless the step is damped by classes / (classes - 1).
_DAMPING = 1.5
_MIN_LEAF_HESSIAN = 1e-3
_EPSILON = 1e-9

# Leaves identified by (tree index, node position) pairs.
Leaves = Sequence[tuple[int, int]]


class FitSpec(NamedTuple):
    """The inputs for fitting one model. ``edges[feature][k]`` is the upper edge of bin k.

    Boosting resumes from the margins of ``start``, which has no trees when training from scratch.
    """

    edges: BinEdges
    class_weights: np.ndarray
    start: RiskModel


class TreeLevel(NamedTuple):
    """The partially grown trees of one fit, and the leaves that need histograms next."""

    trees: Sequence[Tree]
    leaves: Leaves


class HistogramSource(Protocol):
    """Local or distributed training data for several fits that can be aggregated by leaf."""

    def histograms(self, levels: Sequence[TreeLevel]) -> list[np.ndarray]:
        """Return each fit's histograms, indexed by statistic, leaf, feature and bin."""

    def add(self, trees: Sequence[Sequence[Tree]]) -> None:
        """Update each fit's margins with its finished trees."""


@dataclass
class BinnedRows:
    """A batch of rows, stored as their ``bins`` per feature and the ``groups`` they belong to.

    Rows in a group share a label and have reached the same leaves so far, so ``labels``, the
    per-class ``margins`` and the loss derivatives are needed only once per group.
    """

    bins: np.ndarray
    groups: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    edges: BinEdges
    class_weights: np.ndarray

    @classmethod
    def from_values(
        cls, columns: Columns, labels: np.ndarray, fit: FitSpec
    ) -> "BinnedRows":
        """Bin the feature values and initialize the margins from the fit's starting model."""
        bins = np.stack(
            [np.searchsorted(edges, columns[name]) for name, edges in fit.edges.items()]
        )
        if fit.start.trees:
            groups = np.arange(len(labels))
        else:
            groups, labels = labels, np.array(RISK_CLASSES)
        margins = fit.start.margins(columns, len(labels))
        return cls(
            *map(_downcast, (bins, groups, labels)),
            margins,
            fit.edges,
            fit.class_weights
        )

    def add(self, trees: Sequence[Tree]) -> None:
        """Update the margins with one round's trees, splitting the groups by leaf assignment."""
        row_leaves = (tree.leaves(dict(zip(self.edges, self.bins))) for tree in trees)
        shape = len(self.labels), *(len(tree.nodes) for tree in trees)
        group_keys = np.ravel_multi_index((self.groups, *row_leaves), shape)
        groups, unique_keys = pd.factorize(group_keys)
        parent_groups, *group_leaves = np.unravel_index(unique_keys, shape)
        self.groups, self.labels = _downcast(groups), self.labels[parent_groups]
        self.margins = self.margins.take(parent_groups, axis=1)
        for tree, positions in zip(trees, group_leaves):
            self.margins[tree.risk_class] += tree.values(positions)

    def histograms(self, trees: Sequence[Tree], leaves: Leaves) -> np.ndarray:
        """Compute histograms indexed by statistic, leaf, feature and bin."""
        hist = np.zeros(histogram_shape(leaves, self.edges))
        probs = probabilities(self.margins)
        num_bins = hist.shape[-1]
        weights = self.class_weights.take(self.labels)
        tree_ids, positions = np.array(leaves, int).reshape(-1, 2).T
        for tree_id in np.unique(tree_ids):
            tree = trees[tree_id]
            leaf_indices = np.flatnonzero(tree_ids == tree_id)
            groups, slots = self._in_leaves(
                tree, positions[leaf_indices].tolist(), num_bins
            )
            p = probs[tree.risk_class]
            is_class = self.labels == tree.risk_class
            # Pack gradient and hessian into a complex number to gather and accumulate both at once.
            derivatives = weights * (p - is_class) + 1j * (
                _DAMPING * weights * p * (1 - p)
            )
            row_derivatives = derivatives.take(groups)
            totals = np.zeros((len(self.bins), len(leaf_indices) * num_bins), complex)
            counts = np.empty(totals.shape)
            for feature, feature_slots in enumerate(slots):
                feature_slots = feature_slots.astype(np.intp)
                np.add.at(totals[feature], feature_slots, row_derivatives)
                counts[feature] = np.bincount(feature_slots, minlength=counts.shape[1])
            by_feature = np.reshape(
                [totals.real, totals.imag, counts], (3, -1, len(leaf_indices), num_bins)
            )
            hist[:, leaf_indices] = by_feature.swapaxes(1, 2)
        return hist

    def _in_leaves(
        self, tree: Tree, positions: Sequence[int], num_bins: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups and per-feature histogram slots of the rows in the given leaves.

        Each leaf occupies ``num_bins`` consecutive slots.
        """
        if len(tree.nodes) == 1:
            return self.groups, self.bins
        leaf_indices = tree.leaves(dict(zip(self.edges, self.bins)), positions)
        rows = np.flatnonzero(leaf_indices >= 0)
        offsets = (
            leaf_indices.take(rows).astype(
                np.min_scalar_type(len(positions) * num_bins)
            )
            * num_bins
        )
        return self.groups.take(rows), offsets + self.bins.take(rows, axis=1)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


class InMemoryRows(NamedTuple):
    """A histogram source for a single fit whose rows are held in the training task's memory."""

    rows: BinnedRows

    def histograms(self, levels: Sequence[TreeLevel]) -> list[np.ndarray]:
        """Compute the histograms for the single fit."""
        return [self.rows.histograms(*levels[0])]

    def add(self, trees: Sequence[Sequence[Tree]]) -> None:
        """Update the margins with the fit's finished trees."""
        self.rows.add(trees[0])


def histogram_shape(leaves: Leaves, edges: BinEdges) -> tuple[int, ...]:
    """Return the shape of the histogram array for the given leaves."""
    return len(SUMS), len(leaves), len(edges), max(map(len, edges.values())) + 1


def balanced_class_weights(class_counts: np.ndarray) -> np.ndarray:
    """Return per-class row weights that give present classes equal totals; absent classes get 0."""
    is_present = class_counts > 0
    return is_present * class_counts[is_present].mean() / np.maximum(class_counts, 1)


def boost(
    source: HistogramSource, fits: Sequence[FitSpec], settings: BoostingSettings
) -> Iterator[list[RiskModel]]:
    """Yield the models of all fits after each new boosting round, up to ``settings.rounds``.

    The trees of all classes and fits are grown together, with one histogram call per level.
    """
    models = [replace(fit.start, settings=settings) for fit in fits]
    for boost_round in range(models[0].rounds + 1, settings.rounds + 1):
        growers = [_BoostingRound(boost_round, fit, settings) for fit in fits]
        for _ in range(settings.max_depth):
            if any(grower.wanted for grower in growers):
                histograms = source.histograms(
                    [TreeLevel(grower.trees, grower.wanted) for grower in growers]
                )
                for grower, hist in zip(growers, histograms):
                    grower.grow(hist)
        finished_trees = [grower.finished() for grower in growers]
        source.add(finished_trees)
        for fit_index, (model, fit, trees) in enumerate(
            zip(models, fits, finished_trees)
        ):
            new_trees = tuple(_bins_to_thresholds(tree, fit.edges) for tree in trees)
            models[fit_index] = replace(model, trees=model.trees + new_trees)
        yield list(models)


class _BoostingRound:
    """Grows the three per-class trees for one boosting round of one fit."""

    def __init__(self, boost_round: int, fit: FitSpec, settings: BoostingSettings):
        self._fit, self._settings = fit, settings
        self._preference = np.random.default_rng(settings.seed).permutation(
            len(fit.edges)
        )
        self.trees = [
            Tree(boost_round, risk_class, (Node(),)) for risk_class in RISK_CLASSES
        ]
        self.wanted = [(tree_id, 0) for tree_id in range(len(self.trees))]
        self._siblings, self._parent_sums = [], None

    def grow(self, requested_hist: np.ndarray) -> None:
        """Grow one level from the ``wanted`` leaves' histograms; queue each split's smaller child."""
        if not self.wanted:
            return
        leaves = self.wanted + self._siblings
        hist = requested_hist
        if self._siblings:
            hist = np.concatenate(
                [requested_hist, self._parent_sums - requested_hist], axis=1
            )
        feature_names = [self._fit.start.features[f] for f in self._preference]
        splits = _find_best_splits(hist[:, :, self._preference], leaves, self._settings)
        trees = [
            _grow_tree(tree, splits[t], feature_names, self._settings)
            for t, tree in enumerate(self.trees)
        ]
        split_indices = [
            i
            for i, (t, position) in enumerate(leaves)
            if trees[t].nodes[position].feature
        ]
        self.trees, self._parent_sums = trees, hist[:, split_indices]
        self.wanted, self._siblings = [], []
        for tree_id, position in (leaves[i] for i in split_indices):
            nodes = trees[tree_id].nodes
            children = nodes[position].left_node, nodes[position].right_node
            smaller, larger = sorted(
                children, key=lambda child: nodes[child].train_rows
            )
            self.wanted.append((tree_id, smaller))
            self._siblings.append((tree_id, larger))

    def finished(self) -> list[Tree]:
        """Return the trees, suppressing classes without training rows in the first round."""
        if self.trees[0].boost_round > 1:
            return self.trees
        weights = self._fit.class_weights
        return [
            tree if weights[tree.risk_class] else _suppress_absent_class(tree)
            for tree in self.trees
        ]


class _Split(NamedTuple):
    """The best split of the leaf at ``position``, with the statistics of its two children."""

    gain: float
    position: int
    feature: int
    last_left_bin: int
    left: Sequence[float]
    right: Sequence[float]


def _find_best_splits(
    hist: np.ndarray, leaves: Leaves, settings: BoostingSettings
) -> dict[int, list[_Split]]:
    """Return the best split of each leaf, grouped by tree. Ties go to the first feature."""

    def compute_leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[GRADIENT] ** 2 / np.maximum(stats[HESSIAN], _EPSILON)

    tree_ids, positions = np.transpose(leaves)
    left = hist.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    min_child = np.minimum(left, right)
    is_valid = (min_child[ROWS] >= settings.min_leaf_rows) & (
        min_child[HESSIAN] >= _MIN_LEAF_HESSIAN
    )
    gains = (
        compute_leaf_score(left)
        + compute_leaf_score(right)
        - (compute_leaf_score(parent) * (1 + _EPSILON) + _EPSILON)
    )
    # Casting to float32 hides summation-order noise, so tie-breaking does not depend on partitioning.
    gains = (gains * is_valid).astype(np.float32).reshape(len(tree_ids), -1)

    features, bins = np.divmod(gains.argmax(axis=1), hist.shape[-1])
    child_stats = (
        stats[:, np.arange(len(tree_ids)), features, bins].T for stats in (left, right)
    )
    fields = (tree_ids, gains.max(axis=1), positions, features, bins, *child_stats)
    splits = defaultdict(list)
    for tree_id, *split in zip(*(field.tolist() for field in fields)):
        splits[tree_id].append(_Split(*split))
    return splits


def _grow_tree(
    tree: Tree,
    splits: list[_Split],
    features: Sequence[str],
    settings: BoostingSettings,
) -> Tree:
    """Apply the splits with positive gain, highest first, up to ``settings.max_leaves`` leaves."""

    def make_leaf(gradient: float, hessian: float, row_count: float) -> Node:
        step = -settings.learning_rate * gradient / max(hessian, _MIN_LEAF_HESSIAN)
        # Round so that floating-point summation noise does not break ties between classes.
        return Node(leaf_value=round(step, 12), train_rows=round(row_count))

    nodes = list(tree.nodes)
    if len(nodes) == 1 and splits:
        nodes[0] = make_leaf(*map(sum, zip(splits[0].left, splits[0].right)))
    max_splits = settings.max_leaves - (len(nodes) + 1) // 2
    for split in sorted((s for s in splits if s.gain > 0), key=lambda s: -s.gain)[
        :max_splits
    ]:
        nodes[split.position] = Node(
            feature=features[split.feature],
            threshold=split.last_left_bin,
            left_node=len(nodes),
            right_node=len(nodes) + 1,
            train_rows=nodes[split.position].train_rows,
        )
        nodes += [make_leaf(*split.left), make_leaf(*split.right)]
    return tree._replace(nodes=tuple(nodes))


def _suppress_absent_class(tree: Tree) -> Tree:
    """Return a first-round tree that prevents a class with no training rows from being predicted."""
    min_probability_leaf = Node(
        leaf_value=math.log(MIN_PROBABILITY), train_rows=tree.nodes[0].train_rows
    )
    return tree._replace(nodes=(min_probability_leaf,))


def _bins_to_thresholds(tree: Tree, edges: BinEdges) -> Tree:
    """Convert a tree's split thresholds from bin indices to feature values."""
    nodes = list(tree.nodes)
    for position, node in enumerate(nodes):
        if node.feature is not None:
            nodes[position] = node._replace(
                threshold=float(edges[node.feature][node.threshold])
            )
    return tree._replace(nodes=tuple(nodes))
