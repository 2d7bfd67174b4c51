"""A generalised additive model with pairwise interactions, stored as binned lookup tables.

See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013).
"""

from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

_BINS, _PAIR_BINS = 64, 16
_TREE_DEPTH = 2
_LEAF_PENALTY = 2.0


class Term(NamedTuple):
    """The log-odds contribution of a feature or pair, as a table with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape).astype(np.int16)


def probabilities(
    intercept: float, terms: Sequence[Term], samples: np.ndarray
) -> np.ndarray:
    """Predict the probability of label 1, using one table lookup and addition per term."""
    log_odds = np.full(len(samples), intercept)
    for term in terms:
        log_odds += term.table.ravel()[term.cells(samples)]
    return _sigmoid(log_odds)


def fit_additive(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int,
    learning_rate: float,
    num_pairs: int,
) -> tuple[float, list[Term]]:
    """Fit the intercept, one main effect per feature, and the top ``num_pairs`` interactions."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> list[Term]:
        cells = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, term_cells in zip(terms, cells, strict=True):
                sums = _histogram(
                    term_cells, term.table.shape, _derivatives(labels, log_odds)
                )
                step = learning_rate * fit_tree(sums)
                term.table[...] += step
                log_odds[...] += step.ravel()[term_cells]
        return terms

    fine_edges = [
        _compute_bin_edges(samples[:, feature], _BINS) for feature in features
    ]
    main_effects = boost(
        [_init_term((feature,), fine_edges) for feature in features], _interval_tree
    )

    coarse_edges = [
        _compute_bin_edges(samples[:, feature], _PAIR_BINS) for feature in features
    ]
    bins = [_init_term((feature,), coarse_edges).cells(samples) for feature in features]
    derivatives = _derivatives(labels, log_odds)

    def score_interaction(pair: tuple[int, int]) -> float:
        cells = bins[pair[0]] * _PAIR_BINS + bins[pair[1]]
        return _quadrant_gains(
            _histogram(cells, (_PAIR_BINS, _PAIR_BINS), derivatives)
        ).max()

    top_pairs = sorted(combinations(features, 2), key=score_interaction, reverse=True)[
        :num_pairs
    ]
    interactions = boost(
        [_init_term(pair, coarse_edges) for pair in top_pairs], _quadrant_tree
    )
    return intercept, main_effects + interactions


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx + 1 < len(distinct)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's log loss."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _histogram(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the negative gradients and the Hessians per cell, stacked along the first axis."""
    sums = [np.bincount(cells, values, np.prod(shape)) for values in derivatives]
    return np.reshape(sums, (2, *shape))


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    """Return the regularised Newton step for a leaf covering these cells, repeated per cell."""
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _LEAF_PENALTY))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _interval_tree(sums: np.ndarray, depth: int = _TREE_DEPTH) -> np.ndarray:
    """Fit a shallow regression tree over one feature's bins and return its value per bin."""
    if not depth or sums.shape[1] < 2:
        return _leaf_values(sums)
    left = np.cumsum(sums, axis=1)
    split = 1 + np.argmax((_gain(left) + _gain(left[:, -1:] - left))[:-1])
    return np.concatenate(
        [_interval_tree(child, depth - 1) for child in np.split(sums, [split], 1)]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features once, after each pair of bins."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once; return its value per bin pair."""
    row, column = np.unravel_index(np.argmax(_quadrant_gains(sums)), sums.shape[1:])
    halves = np.split(sums, [row + 1], axis=1)
    return np.block(
        [
            [_leaf_values(quadrant) for quadrant in np.split(half, [column + 1], 2)]
            for half in halves
        ]
    )
