"""Gradient-boosted trees and isotonic calibration, fitted on a size-bounded dense feature matrix."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 5.0
_MIN_CHILD_WEIGHT = 0.5


class BoostedTrees(NamedTuple):
    """Complete binary trees of equal depth, stored one per row in 1-indexed heap order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        tree_ids = np.arange(len(self.values))
        n_leaves = self.values.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), int)
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = np.take_along_axis(
                samples, self.features[tree_ids, nodes], 1
            )
            nodes = 2 * nodes + (feature_values > self.thresholds[tree_ids, nodes])
        return self.base + self.values[tree_ids, nodes - n_leaves].sum(1)


class Calibration(NamedTuple):
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    thresholds = np.array([_bin_thresholds(column) for column in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(thresholds, samples.T)])
    base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    shape = n_trees, 2**depth
    model = BoostedTrees(
        base_margin, np.zeros(shape, int), np.zeros(shape), np.zeros(shape)
    )
    margins = np.full(len(labels), base_margin)
    for tree_id in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), int)
        for width in 2 ** np.arange(depth):
            features, splits = _find_best_splits(
                nodes * _BINS + bins, residuals, hessians, width
            )
            model.features[tree_id, width : 2 * width] = features
            model.thresholds[tree_id, width : 2 * width] = thresholds[features, splits]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(nodes))] > splits[nodes]
            )
        leaf_resid, leaf_hess = (
            np.bincount(nodes, stat, shape[1]) for stat in (residuals, hessians)
        )
        model.values[tree_id] = learning_rate * leaf_resid / (leaf_hess + _L2_PENALTY)
        margins += model.values[tree_id, nodes]
    return model


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input maps all margins to 0."""
    if not len(labels):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    pool_stats = np.array(pools)
    return Calibration(
        pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)
    )


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds midway between distinct values. The last is infinite, meaning no split."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _find_best_splits(
    node_bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split per node in a level."""

    def cumulative_histogram(stat: np.ndarray) -> np.ndarray:
        histogram = np.array(
            [np.bincount(column, stat, width * _BINS) for column in node_bins]
        )
        return histogram.reshape(len(node_bins), width, _BINS).swapaxes(0, 1).cumsum(2)

    left_resid = cumulative_histogram(residuals)
    left_hess = cumulative_histogram(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_resid**2 / (left_hess + _L2_PENALTY) + right_resid**2 / (
        right_hess + _L2_PENALTY
    )
    gains[..., :-1][
        np.minimum(left_hess, right_hess)[..., :-1] < _MIN_CHILD_WEIGHT
    ] = -1
    return np.divmod(gains.reshape(width, -1).argmax(1), _BINS)
