"""Gradient-boosted oblivious trees for binary classification.

All nodes at one level share the same split, so evaluating a tree takes a few array comparisons and
a lookup. The task that parses a page can therefore score it too, and DOM nodes are never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0
_MAX_NEWTON_STEP = 4.0


class ObliviousTree(NamedTuple):
    """A decision tree with one split feature and threshold per level, and one value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray


def predict_log_odds(
    trees: Sequence[ObliviousTree], features: np.ndarray
) -> np.ndarray:
    """Return the sum of the trees' leaf values for each sample (column) in ``features``."""
    log_odds = np.zeros(features.shape[1])
    for tree in trees:
        leaf_indices = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in zip(tree.features, tree.thresholds):
            leaf_indices += leaf_indices + (features[feature] > threshold)
        log_odds += tree.values.take(leaf_indices)
    return log_odds


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    rows_per_tree: int = 6000,
) -> list[ObliviousTree]:
    """Minimise logistic loss with Newton boosting, sampling each tree's rows by absolute residual."""
    bin_edges = np.quantile(
        features, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    trees, scores = [], np.zeros(len(labels))
    for _ in range(count):
        probs = 1 / (1 + np.exp(-scores.clip(-30, 30)))
        residuals = labels - probs
        sample_probs = np.minimum(
            np.abs(residuals) * rows_per_tree / np.abs(residuals).sum(), 1
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        gradients, hessians = (
            v[rows] / sample_probs[rows] for v in (residuals, probs * (1 - probs))
        )
        split_features, split_bins, newton_steps = _grow_tree(
            bins[:, rows], gradients, hessians, depth
        )
        leaf_values = learning_rate * newton_steps.clip(
            -_MAX_NEWTON_STEP, _MAX_NEWTON_STEP
        )
        trees.append(
            ObliviousTree(
                split_features, bin_edges[split_features, split_bins], leaf_values
            )
        )
        scores += predict_log_odds(trees[-1:], features)
    return trees


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split feature and bin for each level, and the Newton step for each leaf."""
    offset_bins = bins + np.arange(len(bins))[:, None] * _NUM_BINS
    leaf_indices, splits = np.zeros(len(gradients), int), []
    for level in range(depth):
        shape = (2**level, len(bins), _NUM_BINS)
        hist_indices = (offset_bins + leaf_indices * len(bins) * _NUM_BINS).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, np.tile(values, len(bins)), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        child_sums = (
            (grad_sum, hess_sum),
            (grad_sum[..., -1:] - grad_sum, hess_sum[..., -1:] - hess_sum),
        )
        gains = sum(g**2 / (h + _LEAF_L2_PENALTY) for g, h in child_sums).sum(0)[:, :-1]
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((feature, split_bin))
        leaf_indices = 2 * leaf_indices + (bins[feature] > split_bin)
    grad_sum, hess_sum = (
        np.bincount(leaf_indices, values, 2**depth) for values in (gradients, hessians)
    )
    return *np.array(splits).T, grad_sum / (hess_sum + _LEAF_L2_PENALTY)
