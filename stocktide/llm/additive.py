"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Features are
binned. Cyclic boosting fits a shallow tree over each feature's bins and adds it to that feature's
lookup table. The feature pairs that best explain the residuals are then fitted in the same way.
The log odds of a sample are the intercept plus one entry from each table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to a leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_PENALTY = 5.0
# Minimum split gain, on a chi-square scale, to keep the tree from fitting noise.
_MIN_GAIN = 6.0
_MAX_DEPTH = 2


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size, boosting rounds and learning rate."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 60
    rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialized term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(bin_edges, samples[:, f])
            for f, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus additive terms. Model size depends only on the features and bins."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit a model to 0/1 labels. With no training samples, it always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        edges = _compute_bin_edges(samples, params.bins)
        main_effects = [
            Term.blank((feature,), edges) for feature in range(samples.shape[1])
        ]
        _boost(main_effects, samples, labels, log_odds, params)
        interactions = _select_interaction_terms(samples, labels, log_odds, params)
        _boost(interactions, samples, labels, log_odds, params)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(samples: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return [
        np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins))
        for values in samples.T
    ]


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the residuals and Hessians in each cell of a term, stacked along the first axis."""
    sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the terms and ``log_odds`` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(params.cycles):
        for term, cells in term_cells:
            step = params.rate * _fit_tree(
                _build_histogram(term, cells, _compute_derivatives(labels, log_odds))
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _select_interaction_terms(
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> list[Term]:
    """Return zero-initialized terms for the feature pairs with the highest quadrant split gain."""
    edges = _compute_bin_edges(samples, params.pair_bins)
    derivatives = _compute_derivatives(labels, log_odds)
    bins = [
        np.searchsorted(bin_edges, values)
        for bin_edges, values in zip(edges, samples.T)
    ]

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index([bins[f] for f in term.features], term.table.shape)
        return _find_best_split(_build_histogram(term, cells, derivatives))[0]

    terms = [Term.blank(pair, edges) for pair in combinations(range(len(edges)), 2)]
    return sorted(terms, key=compute_gain, reverse=True)[: params.pairs]


def _fit_tree(histogram: np.ndarray, depth: int = _MAX_DEPTH) -> np.ndarray:
    """Return the Newton step of each cell's leaf. A two-feature split counts as two levels."""
    residual, hessian = histogram.reshape(2, -1).sum(axis=1)
    steps = np.full(histogram.shape[1:], residual / (hessian + _L2_PENALTY))
    if depth > 0:
        gain, split = _find_best_split(histogram)
        if gain >= _MIN_GAIN:
            for sides in np.ndindex(*[2] * len(split)):
                leaf = tuple(
                    slice(idx, None) if is_right else slice(idx)
                    for idx, is_right in zip(split, sides)
                )
                steps[leaf] = _fit_tree(histogram[:, *leaf], depth - len(split))
    return steps


def _find_best_split(histogram: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """Return the gain of the best joint split and, per feature, the first bin to its right."""
    if min(histogram.shape[1:]) < 2:
        return 0.0, ()
    leaves = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [np.delete(leaf.cumsum(axis), -1, axis) for leaf in leaves]
        leaves = left_sums + [
            leaf.sum(axis, keepdims=True) - left
            for leaf, left in zip(leaves, left_sums)
        ]
    residual, hessian = histogram.reshape(2, -1).sum(axis=1)
    gains = sum(leaf[0] ** 2 / (leaf[1] + _L2_PENALTY) for leaf in leaves)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return gains[best] - residual**2 / (hessian + _L2_PENALTY), tuple(
        idx + 1 for idx in best
    )
