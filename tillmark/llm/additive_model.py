"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Cyclic gradient boosting updates each table in turn with a shallow tree scaled by the learning rate.
The trees are fitted on gradient and Hessian histograms, so only the tables need to be stored.
"""

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_RIDGE = 1.0
_LEAVES = 3
# Prior probability that a document is good, before any labels are seen.
_PRIOR = 0.8


class AdditiveModel(NamedTuple):
    """Bin edges per feature, and a log-odds lookup table per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, using one lookup and addition per table."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 32,
    n_rounds: int = 60,
    pairs: int = 6,
) -> AdditiveModel:
    """Boost the main effects, then the top `pairs` interactions ranked by gain on the residuals."""
    base_rate = (labels.sum() + _PRIOR) / (len(labels) + 1)
    edges = [_bin_edges(column, max_bins) for column in features.T]
    model = AdditiveModel(float(np.log(base_rate / (1 - base_rate))), edges, {})
    binned = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def build_histograms(term: tuple[int, ...]) -> np.ndarray:
        shape = [len(edges[feature]) + 1 for feature in term]
        flat_bin = np.ravel_multi_index([binned[f] for f in term], shape)
        p = sigmoid(log_odds)
        sums = [
            np.bincount(flat_bin, weights, np.prod(shape))
            for weights in (labels - p, p * (1 - p))
        ]
        return np.reshape(sums, [2, *shape])

    def boost(
        terms: list[tuple[int, ...]], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        for term in terms * n_rounds:
            step = _LEARNING_RATE * fit_tree(build_histograms(term))
            model.tables[term] = model.tables.get(term, 0) + step
            np.add(
                log_odds, step[tuple(binned[feature] for feature in term)], out=log_odds
            )

    non_constant = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in non_constant], _fit_interval_tree)
    ranked_pairs = sorted(
        combinations(non_constant, 2),
        key=lambda pair: -_fit_pair_tree(build_histograms(pair))[0],
    )
    boost(ranked_pairs[:pairs], lambda sums: _fit_pair_tree(sums)[1])
    return model


def _bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges, half by quantile and half by equal width.

    Equal-width edges are needed because low-quality documents lie far out in sparse tails. Each
    edge is moved to the midpoint between the two distinct values around it.
    """
    values = np.unique(column)
    if len(values) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, max_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(column, fractions), values[0] + fractions * np.ptp(values)]
    )
    upper_idx = np.unique(
        np.searchsorted(values, candidates, side="right").clip(1, len(values) - 1)
    )
    return (values[upper_idx - 1] + values[upper_idx]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _RIDGE)


def _fit_interval_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a shallow tree on one feature, best split first, and return its value for each bin."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = np.array([0, sums.shape[1]])
    candidates = np.arange(1, sums.shape[1])
    for _ in range(_LEAVES - 1):
        leaf = np.searchsorted(splits, candidates)
        left = prefix_sums[:, candidates] - prefix_sums[:, splits[leaf - 1]]
        right = prefix_sums[:, splits[leaf]] - prefix_sums[:, candidates]
        splits = np.union1d(
            splits,
            candidates[np.argmax(_gain(left) + _gain(right) - _gain(left + right))],
        )
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best tree that splits each of two features once."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = prefix_sums[:, :-1, :-1]
    top = prefix_sums[:, :-1, -1:]
    left = prefix_sums[:, -1:, :-1]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        prefix_sums[:, -1:, -1:] - top - left + top_left,
    )
    gains = sum(map(_gain, quadrants))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(sums.shape[1:])
    return gains[row, column], leaf_values[2 * (rows > row) + (columns > column)]
