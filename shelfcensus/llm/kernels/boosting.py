"""Gradient-boosted trees for binary classification, with probability calibration."""

from typing import NamedTuple

import numpy as np

from shelfcensus.llm.kernels.pu_learning import sigmoid

_NUM_BINS = 32


class ObliviousTrees(NamedTuple):
    """An ensemble of oblivious trees, one per row: all nodes at a level split on the same feature and threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        total = np.zeros(len(examples))
        for features, thresholds, leaves in zip(*self):
            total += leaves[
                (examples[:, features] > thresholds) @ (1 << np.arange(len(thresholds)))
            ]
        return total


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    count: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
    l2_reg: float = 1.0,
) -> ObliviousTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from quantile-binned feature histograms."""
    bin_edges = np.quantile(
        examples, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), axis=0, method="lower"
    ).T
    for edges, column in zip(bin_edges, examples.T):
        if len(values := np.unique(column)) < _NUM_BINS:
            edges[:] = np.pad(values, (0, len(edges) - len(values)), "edge")
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, examples.T)]
    )
    flat_bins = (bins + np.arange(len(bins))[:, None] * _NUM_BINS).T

    trees = ObliviousTrees(
        np.zeros((count, depth), int),
        np.zeros((count, depth)),
        np.zeros((count, 2**depth)),
    )
    margins = np.zeros(len(labels))
    for tree in range(count):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        hist_weights = [
            np.repeat(values, len(bins)) for values in (residuals, hessians)
        ]
        leaf_indices = np.zeros(len(labels), int)
        for level in range(depth):
            shape = (2**level, len(bins), _NUM_BINS)
            hist_indices = (
                flat_bins + leaf_indices[:, None] * (len(bins) * _NUM_BINS)
            ).ravel()
            cum_residual, cum_hessian = (
                np.bincount(hist_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for weights in hist_weights
            )
            gain = cum_residual**2 / (cum_hessian + l2_reg) + (
                cum_residual[..., -1:] - cum_residual
            ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + l2_reg)
            feature, split_bin = divmod(gain.sum(0)[:, :-1].argmax(), _NUM_BINS - 1)
            trees.features[tree, level], trees.cuts[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            leaf_indices |= (bins[feature] > split_bin) << level
        leaf_sums = [
            np.bincount(leaf_indices, values, 2**depth)
            for values in (residuals, hessians)
        ]
        trees.leaves[tree] = learning_rate * leaf_sums[0] / (leaf_sums[1] + l2_reg)
        margins += trees.leaves[tree][leaf_indices]
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds (Platt scaling, 1999), using held-out examples."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - (coefficients - [1, 0])
        )
    return coefficients


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, where ``false_negative_cost`` is relative to the cost of a false positive.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """
    thresholds = np.arange(1, 20) / 20
    thresholds = thresholds[
        np.argsort(abs(thresholds - 1 / (1 + false_negative_cost)), kind="stable")
    ]
    predictions = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            (
                (predictions & ~labels).sum(1)
                + false_negative_cost * (~predictions & labels).sum(1)
            ).argmin()
        ]
    )
