"""Gradient-boosted trees for binary classification (Friedman, 2001), grown level-wise on feature histograms."""

from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 2048


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` regularizes leaf values, and a split's log-likelihood gain must exceed `min_gain`."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees as arrays, one row per tree. Node 1 is the root; node `i` has children `2i` and `2i + 1`.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorized over rows and trees, level by level."""
        n_trees, n_leaves = self.leaf.shape
        tree_indices = np.arange(n_trees)
        log_odds = np.full(len(features), self.base)
        for start in range(0, len(features), _ROW_BATCH_SIZE):
            batch = features[start : start + _ROW_BATCH_SIZE]
            node = np.ones((len(batch), n_trees), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                values = np.take_along_axis(
                    batch, self.feature[tree_indices, node], axis=1
                )
                node = 2 * node + (values > self.threshold[tree_indices, node])
            log_odds[start : start + len(batch)] += self.leaf[
                tree_indices, node - n_leaves
            ].sum(axis=1)
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between each quantile and the next value. Unused edges and the last are infinite."""
    sorted_values = np.sort(values)
    quantiles = (
        np.unique(sorted_values[np.arange(1, n_bins) * len(sorted_values) // n_bins])
        if len(sorted_values)
        else sorted_values
    )
    edges = (
        quantiles
        + np.append(sorted_values, np.inf)[
            np.searchsorted(sorted_values, quantiles, side="right")
        ]
    ) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histograms = np.empty((2, len(binned), n_nodes, params.n_bins))
    for feature, bins in enumerate(binned):
        flat_bins = node * params.n_bins + bins
        for i, weights in enumerate(derivatives):
            histograms[i, feature] = np.bincount(
                flat_bins, weights, n_nodes * params.n_bins
            ).reshape(n_nodes, -1)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2) / 2

    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    gain = (
        (leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total))
        .swapaxes(0, 1)
        .reshape(n_nodes, -1)
    )
    feature, last_bin = np.divmod(gain.argmax(axis=1), params.n_bins)
    return feature, np.where(
        gain.max(axis=1) > params.min_gain, last_bin, params.n_bins - 1
    )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5."""
    edges = np.array(
        [_compute_bin_edges(values, params.n_bins) for values in features.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    shape = (params.n_trees, 2**params.depth)
    row_indices = np.arange(len(labels))
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ensemble = TreeEnsemble(
        base_log_odds, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    log_odds = np.full(len(labels), base_log_odds)
    for tree in range(params.n_trees):
        probs = sigmoid(log_odds)
        derivatives, node = (labels - probs, probs * (1 - probs)), np.zeros(
            len(labels), np.intp
        )
        for n_nodes in 2 ** np.arange(params.depth):
            feature, last_bin = _find_best_splits(
                binned, node, n_nodes, derivatives, params
            )
            ensemble.feature[tree, n_nodes : 2 * n_nodes] = feature
            ensemble.threshold[tree, n_nodes : 2 * n_nodes] = edges[feature, last_bin]
            node = 2 * node + (binned[feature[node], row_indices] > last_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, weights, shape[1]) for weights in derivatives
        )
        ensemble.leaf[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.l2)
        )
        log_odds += ensemble.leaf[tree, node]
    return ensemble
