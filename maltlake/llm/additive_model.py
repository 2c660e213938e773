"""A generalised additive model (GAM) with pairwise interactions for binary classification.

The log odds are an intercept plus one table lookup per feature and per selected feature pair, so
every term can be plotted and interpreted. Terms are fitted by cyclic boosting: each in turn gets a
small update from a shallow tree fitted on its bins. See Lou, Caruana, Gehrke and Hooker, "Accurate
intelligible models with pairwise interactions", KDD 2013.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, to shrink updates for leaves with few rows.
_LEAF_DAMPING = 1.0
# Skip a term's update unless its gain is close to the best gain. Otherwise weak features would
# overfit rare examples before the predictive feature has explained them.
_MIN_SHARE_OF_BEST = 0.5
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training stops early if no tree reaches the minimum gain."""

    cycles: int = 200
    learning_rate: float = 0.05
    tree_depth: int = 2
    feature_bins: int = 64
    pair_bins: int = 16
    pairs: int = 6


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels must be 0 or 1. With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def init_terms(order: int, n_bins: int) -> list[Term]:
        edges = [_compute_bin_edges(column, n_bins) for column in samples.T]
        return [
            Term(
                c, tuple(edges[f] for f in c), np.zeros([len(edges[f]) + 1 for f in c])
            )
            for c in combinations(range(samples.shape[1]), order)
        ]

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit a tree for one term and return its per-cell step and gain (loss reduction)."""
        predicted = sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        step = _fit_tree(residuals, hessians, config.tree_depth)
        return step, float((step * residuals).sum())

    def boost(terms: list[Term]) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        gains = [fit_tree(term, cells)[1] for term, cells in zip(terms, cells_by_term)]
        for _ in range(config.cycles):
            for i, (term, cells) in enumerate(zip(terms, cells_by_term)):
                step, gains[i] = fit_tree(term, cells)
                if gains[i] >= max(_MIN_SHARE_OF_BEST * max(gains), _MIN_GAIN):
                    term.table[...] += config.learning_rate * step
                    log_odds[...] += config.learning_rate * step.ravel()[cells]
            if max(gains, default=0) < _MIN_GAIN:
                break

    main_effects = init_terms(1, config.feature_bins)
    boost(main_effects)
    interactions = init_terms(2, config.pair_bins)
    interactions = sorted(
        interactions, key=lambda term: -fit_tree(term, term.cells(samples))[1]
    )[: config.pairs]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return interior bin edges, each at the midpoint of two adjacent observed values.

    Most edges are at quantiles. The rest are placed in the widest gaps to isolate outliers.
    """
    distinct, n_gaps = np.unique(values), n_bins // 4
    quantiles = np.linspace(0, 1, n_bins - n_gaps + 1)[1:-1]
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    lower_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct))[:n_gaps]
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to one term's histograms and return the Newton step for every cell.

    Each node splits on all axes at once. For a feature pair, this captures interactions with no
    marginal effect, which a greedy split on a single axis would miss.
    """
    if depth <= 0 or min(residuals.shape) < 2:
        return np.full(
            residuals.shape, residuals.sum() / (hessians.sum() + _LEAF_DAMPING)
        )
    sides = list(np.ndindex((2,) * residuals.ndim))
    gains = sum(
        _compute_split_sums(residuals, side) ** 2
        / (_compute_split_sums(hessians, side) + _LEAF_DAMPING)
        for side in sides
    )
    splits = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    step = np.empty(residuals.shape)
    for side in sides:
        region = tuple(
            slice(split, None) if is_right else slice(split)
            for split, is_right in zip(splits, side)
        )
        step[region] = _fit_tree(
            residuals[region], hessians[region], depth - residuals.ndim
        )
    return step


def _compute_split_sums(histogram: np.ndarray, side: tuple[int, ...]) -> np.ndarray:
    """Sum the histogram to the left (0) or right (1) of every candidate split on each axis."""
    for axis, is_right in enumerate(side):
        left_sums = np.delete(histogram.cumsum(axis), -1, axis)
        histogram = (
            histogram.sum(axis, keepdims=True) - left_sums if is_right else left_sums
        )
    return histogram
