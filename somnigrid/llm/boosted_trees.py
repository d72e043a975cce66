"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples ``feature_share`` of the features to avoid relying on a single one."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    leaf_penalty: float = 0.3
    min_gain: float = 1e-3
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node n are 2n + 1 and 2n + 2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized over samples and trees per level."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), tree_count), np.int32)
        for _ in range(internal_node_count.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.base + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges, which resolve dense ranges, with equal-width edges, which cover the gaps between them."""
    quantiles = np.quantile(values, np.linspace(0, 1, _BINS // 2))
    return np.sort(
        np.concatenate(
            [quantiles, np.linspace(quantiles[0], quantiles[-1], _BINS // 2 - 1)]
        )
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    neg_grads: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split column and the last bin of the left child for each node in a tree level."""
    column_count = binned.shape[1]
    flat_bins = (
        (nodes[:, None] * column_count + np.arange(column_count)) * _BINS + binned
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(values, column_count), width * column_count * _BINS
        )
        return histogram.reshape(width, column_count, _BINS).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.leaf_penalty)

    left_grad = build_cumulative_histogram(neg_grads)
    left_hess = build_cumulative_histogram(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score_leaf(total_grad, total_hess)
    best_column = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(width), best_column]
    # Empty bins produce tied gains; choose the middle one for the widest margin.
    tie_counts = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * tie_counts > tie_counts[:, -1:]).argmax(axis=1)
    return best_column, np.where(
        gains.max(axis=1) > params.min_gain, middle_bin, _BINS - 1
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising log loss with Newton steps. With no training samples, it always predicts 0.5."""
    internal_node_count = 2**params.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, internal_node_count), np.int32),
        thresholds=np.full((params.trees, internal_node_count), np.inf),
        leaves=np.zeros((params.trees, internal_node_count + 1)),
    )
    if not len(labels):
        return forest
    edges = np.array(
        [np.append(_compute_bin_edges(values), np.inf) for values in samples.T]
    )
    binned = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(params.seed)
    rows = np.arange(len(labels))
    margins = np.full(len(labels), forest.base)
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        neg_grads, hessians = labels - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(edges))[
            : int(np.ceil(params.feature_share * len(edges)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(params.depth):
            column, split_bin = _find_best_splits(
                binned[:, sampled_features], nodes, width, neg_grads, hessians, params
            )
            feature = sampled_features[column]
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[rows, feature[nodes]] > split_bin[nodes])
        neg_grad_sum, hess_sum = (
            np.bincount(nodes, values, internal_node_count + 1)
            for values in (neg_grads, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * neg_grad_sum / (hess_sum + params.leaf_penalty)
        )
        margins += forest.leaves[tree, nodes]
    return forest
