"""Random forests and gradient boosting for datasets too small to justify a Spark job per tree.

Training is vectorised across trees, with one tree per row of a sample weight matrix. A zero weight
holds a sample out, so all cross-validation folds share the same array operations. Boosting fits
only one tree per fold at a time, so it also batches several datasets together.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

MAX_BINS = 32
# Approximate total row count per batch of trees.
ROWS_AT_ONCE = 20_000

# Binned features, labels and per-fold training masks.
DataSet = tuple[np.ndarray, np.ndarray, np.ndarray]


def bin_features(x: np.ndarray) -> np.ndarray:
    """Bin each column by dense rank, scaled to at most ``MAX_BINS`` bins."""
    ranks = np.column_stack(
        [np.unique(column, return_inverse=True)[1] for column in x.T]
    )
    return ranks * MAX_BINS // np.maximum(ranks.max(axis=0) + 1, MAX_BINS)


def forest_predictions(
    bins: np.ndarray,
    y: np.ndarray,
    train: np.ndarray,
    seed: int,
    trees: int = 100,
    depth: int = 7,
) -> np.ndarray:
    """Fit one forest per boolean mask in ``train`` and return its predictions for all samples."""
    rng = np.random.default_rng(seed)
    predictions = np.zeros(train.shape)
    folds = np.repeat(np.arange(len(train)), trees)
    for batch in np.array_split(
        folds, min(len(folds), 1 + len(folds) * len(y) // ROWS_AT_ONCE)
    ):
        train_sizes = train[batch].sum(axis=1)
        sample_counts = (
            rng.multinomial(train_sizes, train[batch] / train_sizes[:, None])
            * train[batch]
        )
        np.add.at(predictions, batch, fit_predict_trees(bins, y, sample_counts, depth))
    return predictions / trees


def boosted_predictions(
    bins: np.ndarray,
    y: np.ndarray,
    train: np.ndarray,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
) -> np.ndarray:
    """Like :func:`forest_predictions`, for gradient boosting with squared loss."""
    return _boost([(bins, y, train)], trees, depth, rate)[0]


def fit_predict_boosted_batch(
    datasets: Sequence[DataSet], trees: int = 100, depth: int = 3, rate: float = 0.1
) -> Iterator[np.ndarray]:
    """Yield :func:`boosted_predictions` for each dataset; fastest when they are sorted by size."""
    batch, n_rows = [], 0
    for position, (bins, y, train) in enumerate(datasets, 1):
        batch.append((bins, y, train))
        n_rows += train.size
        if n_rows >= ROWS_AT_ONCE or position == len(datasets):
            yield from _boost(batch, trees, depth, rate)
            batch, n_rows = [], 0


def fit_predict_trees(
    bins: np.ndarray, targets: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit one tree to ``targets`` per row of ``weights`` and return predictions for all samples."""
    cuts, feature_of = _build_candidate_splits(bins)
    roots = np.repeat(np.arange(len(weights)), len(bins))
    amounts = weights.ravel().astype(float), (weights * targets).ravel()
    predictions = _grow(np.tile(cuts, len(weights)), feature_of, roots, amounts, depth)
    return predictions.reshape(weights.shape)


def _boost(
    datasets: Sequence[DataSet], trees: int, depth: int, rate: float
) -> list[np.ndarray]:
    bins, labels, train_masks = zip(
        *[(x, y, mask) for x, y, train in datasets for mask in train]
    )
    cuts, feature_of = _build_candidate_splits(np.concatenate(bins))
    roots = np.repeat(np.arange(len(labels)), [len(y) for y in labels])
    labels, weights = np.concatenate(labels), np.concatenate(train_masks).astype(float)
    means = [train @ y / train.sum(axis=1) for _, y, train in datasets]
    predictions = np.concatenate(means)[roots]
    for _ in range(trees):
        amounts = weights, weights * (labels - predictions)
        predictions += rate * _grow(cuts, feature_of, roots, amounts, depth)
    chunks = np.split(predictions, np.cumsum([train.size for _, _, train in datasets]))
    return [
        chunk.reshape(train.shape) for chunk, (_, _, train) in zip(chunks, datasets)
    ]


def _build_candidate_splits(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cut index per feature, and the feature index of each cut.

    A cut is a candidate split on one bin of one feature: rows at or below that bin go left.
    """
    n_bins = bins.max(axis=0) + 1
    cuts = (bins + np.cumsum(n_bins) - n_bins).T.astype(
        np.min_scalar_type(n_bins.sum()), "C"
    )
    return cuts, np.repeat(np.arange(len(n_bins)), n_bins)


def _grow(
    cuts: np.ndarray,
    feature_of: np.ndarray,
    roots: np.ndarray,
    amounts: Sequence[np.ndarray],
    depth: int,
) -> np.ndarray:
    """Grow the trees and return the mean target of each row's leaf.

    ``amounts`` holds the sample weights and the weighted targets. The split search only uses rows
    with positive weight, and nodes that cannot be split are skipped at deeper levels.
    """
    leaves, has_weight = roots.copy(), amounts[0] > 0
    rows, nodes = np.arange(len(roots)), roots
    n_nodes = next_node_id = roots[-1] + 1
    for level in range(1, depth + 1):
        train_indices = np.flatnonzero(has_weight[rows])
        train_rows = rows[train_indices]
        train_stats = [stat[train_rows] for stat in amounts]
        best = _best_cuts(
            cuts.take(train_rows, axis=1),
            feature_of,
            nodes[train_indices],
            train_stats,
            n_nodes,
        )
        goes_right = (
            cuts.take((feature_of[best] * len(roots))[nodes] + rows) > best[nodes]
        )
        children = 2 * nodes + goes_right
        leaves[rows] = next_node_id + children
        next_node_id += 2 * n_nodes
        is_splittable = np.bincount(children[train_indices], minlength=2 * n_nodes) > 1
        is_splittable &= np.repeat(best < len(feature_of) - 1, 2)
        if level == depth or not is_splittable.any():
            break
        active_indices = np.flatnonzero(is_splittable[children])
        rows = rows[active_indices]
        nodes = (np.cumsum(is_splittable) - 1)[children[active_indices]]
        n_nodes = is_splittable.sum()
    weight_sum, target_sum = (np.bincount(leaves, stat) for stat in amounts)
    return target_sum[leaves] / weight_sum[leaves]


def _best_cuts(
    cuts: np.ndarray,
    feature_of: np.ndarray,
    nodes: np.ndarray,
    amounts: Sequence[np.ndarray],
    count: int,
) -> np.ndarray:
    """Return each node's highest-gain cut, or the last cut (all rows left) if there is no gain."""
    weight_sum, target_sum = (np.bincount(nodes, stat, count) for stat in amounts)
    sums = np.zeros((len(feature_of), len(amounts), count))
    for feature_cuts in cuts:
        flat_indices = feature_cuts * np.intp(sums[0].size)
        flat_indices += nodes
        for stat_index, stat in enumerate(amounts):
            np.add.at(sums.ravel()[stat_index * count :], flat_indices, stat)
    # Row-wise addition is several times faster than cumsum, which iterates column by column.
    for previous_row, row in pairwise(sums):
        row += previous_row

    gains = np.zeros((count, len(feature_of)))
    feature_ends = np.cumsum(np.bincount(feature_of)).tolist()
    for feature, (start, end) in enumerate(pairwise([0, *feature_ends])):
        if end - start > 1:
            left_weight = sums[start : end - 1, 0] - weight_sum * feature
            gain = sums[start : end - 1, 1] - target_sum * feature
            gain *= weight_sum
            gain -= target_sum * left_weight
            gain *= gain
            weight_product = left_weight * (weight_sum - left_weight)
            gain *= weight_product > 0
            gain /= np.maximum(weight_product, 1, out=weight_product)
            gains[:, start : end - 1] = gain.T
    best = gains.argmax(axis=1)
    return np.where(gains[np.arange(count), best] > 0, best, len(feature_of) - 1)
