"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair, so
every score decomposes into per-term contributions (Lou, Caruana, Gehrke and Hooker, "Accurate
intelligible models with pairwise interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from gridtriage.llm.labels import sigmoid

FEATURE_BINS, PAIR_BINS = 256, 32
PAIR_COUNT = 8
BOOSTING_ROUNDS = 60
LEARNING_RATE = 0.1
TREE_DEPTH = 2
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature and bin edges given by `cuts`."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(
        cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]
    ) -> "Term":
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, feature_matrix[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds, with shape (n_rows, n_terms)."""
        return np.column_stack(
            [term.table.take(term.cells(feature_matrix)) for term in self.terms]
        )

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(feature_matrix).sum(axis=1))


def fit_additive_model(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    pair_count: int = PAIR_COUNT,
    num_rounds: int = BOOSTING_ROUNDS,
) -> AdditiveModel:
    """Fit a main effect per feature, then the interactions that best explain the residuals.

    `labels` must be 0 or 1. With no training rows, the model always predicts a probability of 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), intercept)
    features = range(feature_matrix.shape[1])

    fine_edges = [
        _quantile_bin_edges(column, FEATURE_BINS) for column in feature_matrix.T
    ]
    main_effects = [Term.empty((feature,), fine_edges) for feature in features]
    _boost(main_effects, feature_matrix, labels, logits, num_rounds)

    probabilities = sigmoid(logits)

    def interaction_gain(term: Term) -> float:
        return _fit_interaction_tree(
            _sums(term, term.cells(feature_matrix), labels, probabilities)
        )[0]

    coarse_edges = [
        _quantile_bin_edges(column, PAIR_BINS) for column in feature_matrix.T
    ]
    splittable_features = [
        feature for feature in features if len(coarse_edges[feature])
    ]
    candidates = [
        Term.empty(pair, coarse_edges) for pair in combinations(splittable_features, 2)
    ]
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[:pair_count]
    _boost(interactions, feature_matrix, labels, logits, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _boost(
    terms: Sequence[Term],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
) -> None:
    """Boost the terms round-robin with shallow trees, updating their tables and `logits` in place.

    Cycling through the terms with a low learning rate spreads effects across correlated features.
    """
    cell_indices_by_term = [term.cells(feature_matrix) for term in terms]
    for _, (term, cell_indices) in product(
        range(num_rounds), zip(terms, cell_indices_by_term)
    ):
        histogram = _sums(term, cell_indices, labels, sigmoid(logits))
        tree = (
            _fit_single_feature_tree(histogram, TREE_DEPTH)
            if term.table.ndim == 1
            else _fit_interaction_tree(histogram)[1]
        )
        term.table[...] += LEARNING_RATE * tree
        logits += LEARNING_RATE * tree.take(cell_indices)


def _quantile_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for up to `max_bins` quantile bins, each midway between two observed values."""
    values, counts = np.unique(column.astype(np.float64), return_counts=True)
    bin_indices = (np.cumsum(counts) - counts / 2) * max_bins // max(len(column), 1)
    last_in_bin = np.flatnonzero(np.diff(bin_indices))
    return (values[last_in_bin] + values[last_in_bin + 1]) / 2


def _sums(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return per-cell histograms of the residuals and Hessians, stacked along the first axis."""
    residuals_and_hessians = (
        labels - probabilities,
        probabilities * (1 - probabilities),
    )
    histograms = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in residuals_and_hessians
    ]
    return np.reshape(histograms, (2, *term.table.shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return the leaf value for each bin."""
    num_bins = histogram.shape[1]
    total = histogram.sum(axis=1, keepdims=True)
    if depth == 0 or num_bins == 1:
        return np.full(num_bins, _leaf_value(total))
    left_sums = histogram.cumsum(axis=1)[:, :-1]
    split_index = np.argmax(_gain(left_sums) + _gain(total - left_sums)) + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], 1)
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits two features once each; return its gain and cell values."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    low_low = prefix_sums[:, :-1, :-1]
    low_high = prefix_sums[:, :-1, -1:] - low_low
    high_low = prefix_sums[:, -1:, :-1] - low_low
    high_high = prefix_sums[:, -1:, -1:] - low_low - low_high - high_low
    quadrants = np.stack([low_low, low_high, high_low, high_high], axis=-1)

    gains = _gain(quadrants).sum(axis=-1)
    first_split, second_split = np.unravel_index(np.argmax(gains), gains.shape)
    first_bins, second_bins = np.indices(histogram.shape[1:])
    quadrant_indices = 2 * (first_bins > first_split) + (second_bins > second_split)
    return (
        gains[first_split, second_split],
        _leaf_value(quadrants[:, first_split, second_split])[quadrant_indices],
    )
