"""Gradient-boosted trees for binary classification with monotonic constraints, in NumPy.

Trees are complete, stored as flat arrays and grown level-wise from histograms, with Newton steps
on the log loss. A split on a constrained feature must order its child values accordingly, and
their midpoint bounds all descendants. This makes every tree, and so the ensemble, monotonic.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as arrays with one row per tree.

    Node ``n`` routes values above its threshold to child ``2n + 2`` and the rest to ``2n + 1``.
    ``features`` and ``thresholds`` describe the internal nodes; ``leaves`` are numbered after them.
    """

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing all samples and trees level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.intercept + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> BoostedTrees:
    """Fit an ensemble to finite-valued ``samples``. With no samples, every prediction is 0.5.

    ``constraints`` sets each feature's monotonic constraint on the prediction: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    # The last threshold is infinite: it sends every sample left, which represents no split.
    thresholds = np.full((samples.shape[1], config.bins), np.inf)
    for feature_thresholds, column in zip(thresholds, samples.T, strict=True):
        candidates = _candidate_thresholds(column, config.bins - 1)
        feature_thresholds[: len(candidates)] = candidates
    binned = np.stack(
        [
            np.searchsorted(t, column)
            for t, column in zip(thresholds, samples.T, strict=True)
        ]
    )

    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), intercept)
    trees = []
    for _ in range(config.trees):
        probs = sigmoid(logits)
        features, bins, leaf_values, leaf_ids = _grow(
            binned, labels, probs, constraints, config
        )
        logits += config.rate * leaf_values[leaf_ids]
        trees.append((features, thresholds[features, bins], config.rate * leaf_values))
    return BoostedTrees(intercept, *map(np.stack, zip(*trees, strict=True)))


def _candidate_thresholds(column: np.ndarray, max_thresholds: int) -> np.ndarray:
    """Return midpoints between adjacent values, chosen by both quantile and uniform spacing."""
    values = np.unique(column)
    if len(values) < 2:
        return values[:0]
    fractions = np.linspace(0, 1, max_thresholds // 2, endpoint=False)
    low, high = np.quantile(column, [0.005, 0.995])
    targets = np.append(np.quantile(column, fractions), low + (high - low) * fractions)
    upper_indices = np.unique(
        np.searchsorted(values, targets, "right").clip(1, len(values) - 1)
    )
    return (values[upper_indices - 1] + values[upper_indices]) / 2


def _grow(
    binned: np.ndarray,
    labels: np.ndarray,
    probs: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, ...]:
    """Grow one tree; return its split features, split bins, leaf values and each sample's leaf."""
    histogram_weights = (labels - probs, probs * (1 - probs), None)
    sample_nodes, features, bins = np.zeros(len(labels), np.int64), [], []
    low = np.array([-np.inf])
    high = np.array([np.inf])
    for level in range(config.depth):
        nodes = np.arange(1 << level)
        # Each array is indexed by (side, feature, node, split bin).
        neg_gradient, hessian, counts = (
            _left_right_sums(binned, sample_nodes, weights, len(nodes), config.bins)
            for weights in histogram_weights
        )
        values = np.clip(
            neg_gradient / (hessian + config.l2), low[:, None], high[:, None]
        )
        gain = (2 * neg_gradient * values - (hessian + config.l2) * values**2).sum(
            axis=0
        )
        is_valid = constraints[:, None, None] * (values[1] - values[0]) >= 0
        is_valid &= counts.min(axis=0) >= config.min_leaf_rows
        is_valid[:, :, -1] = True
        feature, split_bin = _find_best_splits(np.where(is_valid, gain, -np.inf))

        child_values = values[:, feature, nodes, split_bin]
        midpoint = child_values.mean(axis=0)
        direction = constraints[feature] * (split_bin < config.bins - 1)
        is_upper = np.stack([-direction, direction])
        low = np.where(is_upper > 0, midpoint, low).T.ravel()
        high = np.where(is_upper < 0, midpoint, high).T.ravel()
        sample_nodes = 2 * sample_nodes + (
            binned[feature[sample_nodes], np.arange(len(labels))]
            > split_bin[sample_nodes]
        )
        features.append(feature)
        bins.append(split_bin)
    return (
        np.concatenate(features),
        np.concatenate(bins),
        child_values.T.ravel(),
        sample_nodes,
    )


def _left_right_sums(
    binned: np.ndarray,
    sample_nodes: np.ndarray,
    weights: np.ndarray | None,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    offsets = sample_nodes * n_bins
    histograms = np.stack(
        [np.bincount(offsets + column, weights, n_nodes * n_bins) for column in binned]
    )
    left = histograms.reshape(len(binned), n_nodes, n_bins).cumsum(axis=2)
    return np.stack([left, left[:, :, -1:] - left])


def _find_best_splits(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split bin with the highest gain for each node."""
    feature = gain.max(axis=2).argmax(axis=0)
    return feature, gain[feature, np.arange(len(feature))].argmax(axis=1)
