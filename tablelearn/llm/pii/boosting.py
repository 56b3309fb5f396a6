"""Gradient-boosted trees with log loss, and score calibration."""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees, one per row. Node ``k`` (1-based) has children ``2k`` and ``2k + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
    ) -> "BoostedTrees":
        """Grow trees level by level from gradient histograms, with Newton-step leaf values."""
        n_leaves, n_features = 1 << depth, rows.shape[1]
        bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)], axis=1
        )
        global_bins = bins + _MAX_BINS * np.arange(n_features)
        features = np.zeros((n_trees, n_leaves), np.intp)
        thresholds, leaves = np.zeros((2, n_trees, n_leaves))
        margins = np.zeros(len(rows))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            derivatives = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(rows), np.intp)
            for n_nodes in (1 << level for level in range(depth)):
                feature, split_bin = _find_best_splits(
                    global_bins, nodes, n_nodes, derivatives
                )
                features[tree, n_nodes : 2 * n_nodes] = feature
                thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[np.arange(len(rows)), feature[nodes]] > split_bin[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, values, n_leaves) for values in derivatives
            )
            leaves[tree] = -rate * gradient / (hessian + _LEAF_PENALTY)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's raw margin: the sum of its leaf values across all trees."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return coefficients


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between distinct values, or quantiles if there are too many."""
    values = np.unique(column)
    if len(values) > _MAX_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _MAX_BINS), method="nearest")
        )
    midpoints = (values[1:] + values[:-1]) / 2
    return np.pad(midpoints, (0, _MAX_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    global_bins: np.ndarray, nodes: np.ndarray, n_nodes: int, derivatives: tuple
) -> tuple:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    n_features = global_bins.shape[1]
    hist_indices = (global_bins + nodes[:, None] * (n_features * _MAX_BINS)).ravel()
    gradient, hessian = (
        np.bincount(
            hist_indices,
            np.repeat(values, n_features),
            n_nodes * n_features * _MAX_BINS,
        )
        .reshape(n_nodes, n_features, _MAX_BINS)
        .cumsum(axis=2)
        for values in derivatives
    )
    child_sums = (gradient, hessian), (
        gradient[..., -1:] - gradient,
        hessian[..., -1:] - hessian,
    )
    gains = sum(
        grad_sum**2 / (hess_sum + _LEAF_PENALTY) for grad_sum, hess_sum in child_sums
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _MAX_BINS)
