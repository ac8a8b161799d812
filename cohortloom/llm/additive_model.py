"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup tables: one over the bins of each feature, and one over the 2D bins of each selected
feature pair. The tables are trained by cyclic boosting: each cycle updates every table in turn with a shallow tree,
fitted to that table's gradient histogram and scaled by the learning rate.
"""

import functools
import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cohortloom.llm.arrays import sigmoid

_L2_PENALTY = 1.0


class BoostingParams(NamedTuple):
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 80
    pair_cycles: int = 30
    learning_rate: float = 0.1
    depth: int = 2


class Term(NamedTuple):
    """A lookup table with one axis per feature and upper bin edges given by ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(
        self, cell_indices: np.ndarray, labels: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Sum the log-likelihood gradients and negated Hessians per cell, stacked along the last axis."""
        probs = sigmoid(margins)
        sums = [
            np.bincount(cell_indices, weights, self.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.stack(sums, axis=-1).reshape(*self.table.shape, 2)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        margins = np.full(len(rows), self.intercept)
        for term in self.terms:
            margins += term.table.ravel()[term.cells(rows)]
        return sigmoid(margins)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the interactions that best explain the residuals. Both classes must be present."""
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    margins = np.full(len(labels), intercept)
    features = range(rows.shape[1])
    main_effects = [
        _init_term((feature,), (_compute_bin_edges(rows[:, feature], params.bins),))
        for feature in features
    ]
    boost = functools.partial(
        _boost,
        rows=rows,
        labels=labels,
        margins=margins,
        learning_rate=params.learning_rate,
    )
    boost(
        main_effects,
        functools.partial(_fit_single_feature_tree, depth=params.depth),
        params.cycles,
    )

    def score_interaction(pair: Term) -> float:
        return (
            _split_gain(
                _quadrant_sums(pair.histogram(pair.cells(rows), labels, margins))
            )
            .sum(axis=(0, 1))
            .max()
        )

    coarse_edges = [_compute_bin_edges(column, params.pair_bins) for column in rows.T]
    candidates = [
        _init_term((a, b), (coarse_edges[a], coarse_edges[b]))
        for a, b in itertools.combinations(features, 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : params.pairs
    ]
    boost(interactions, _fit_interaction_tree, params.pair_cycles)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges, half from quantiles and half evenly spaced so that some fall in gaps between classes."""
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + np.ptp(values) * fractions
    )


def _init_term(features: tuple[int, ...], bin_edges: tuple[np.ndarray, ...]) -> Term:
    return Term(features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges]))


def _boost(
    terms: list[Term],
    tree: Callable[[np.ndarray], np.ndarray],
    cycles: int,
    rows: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``margins`` in place."""
    indexed_terms = [(term, term.cells(rows)) for term in terms]
    for term, cell_indices in indexed_terms * cycles:
        step = learning_rate * tree(term.histogram(cell_indices, labels, margins))
        term.table[...] += step
        margins += step.ravel()[cell_indices]


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + _L2_PENALTY)


def _split_gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _newton_step(sums)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return each bin's leaf value. Ties are broken by taking the middle split."""
    total = histogram.sum(axis=0)
    left_sums = histogram.cumsum(axis=0)[:-1]
    gains = _split_gain(left_sums) + _split_gain(total - left_sums)
    if not depth or gains.max(initial=0) <= _split_gain(total):
        return np.full(len(histogram), _newton_step(total))
    best = np.flatnonzero(gains == gains.max())
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(histogram, [best[len(best) // 2] + 1])
        ]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the 2x2 quadrant sums obtained by splitting both features after each cell."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:]
    total = top_left[-1:, -1:]
    return np.array(
        [[top_left, top - top_left], [left - top_left, total - top - left + top_left]]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return each cell's leaf value."""
    quadrants, (rows, columns) = _quadrant_sums(histogram), np.indices(
        histogram.shape[:-1]
    )
    split_row, split_column = np.unravel_index(
        _split_gain(quadrants).sum(axis=(0, 1)).argmax(), rows.shape
    )
    return _newton_step(quadrants[:, :, split_row, split_column])[
        (rows > split_row).astype(int), (columns > split_column).astype(int)
    ]
