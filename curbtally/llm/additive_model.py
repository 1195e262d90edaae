"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair. The tables are
learned by cyclic gradient boosting: each iteration updates one table with a shallow tree scaled by the learning rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from curbtally.llm.training import sigmoid

_BINS = 64
_INTERACTION_BINS = 16
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and a lookup table per term (a feature or feature pair)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        *,
        cycles: int = 40,
        pairs: int = 8,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit main effects, then the top ``pairs`` interactions on the residuals. Both classes must be present."""
        weights = weights / weights.mean()
        edges = [_compute_bin_edges(column, labels) for column in features.T]
        model = cls(
            edges, math.log(weights[labels == 1].sum() / weights[labels == 0].sum()), {}
        )
        bins = model._bins(features)
        logits = np.full(len(labels), model.intercept)

        def fit_tree(term: Term) -> tuple[np.ndarray, float]:
            probs = sigmoid(logits)
            cells = _cells(bins, term)
            shape = _term_shape(term)
            gradient, hessian = (
                np.bincount(cells, weights * values, math.prod(shape)).reshape(shape)
                for values in (labels - probs, probs * (1 - probs))
            )
            leaf_values = _grow_tree(gradient, hessian, _TREE_DEPTH)
            return leaf_values, float((leaf_values * gradient).sum())

        def boost(terms: list[Term]) -> None:
            for term in terms * cycles:
                update = learning_rate * fit_tree(term)[0]
                model.tables[term] = model.tables.get(term, 0) + update
                logits[:] += update.ravel()[_cells(bins, term)]

        boost([(feature,) for feature in range(len(edges))])
        boost(
            sorted(
                combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
            )[:pairs]
        )
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cells(bins, term)]
        return sigmoid(logits)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, features[:, feature])
            for feature, edges in enumerate(self.edges)
        ]


def _compute_bin_edges(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return midpoints between per-class quantiles, so that a gap between the classes is split in the middle."""
    levels = np.linspace(0, 1, _BINS // 2)
    quantiles = np.unique(
        [
            np.quantile(values[labels == label], levels, method="nearest")
            for label in (0, 1)
        ]
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_INTERACTION_BINS, _INTERACTION_BINS)


def _cells(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    first, second = (bins[feature] // (_BINS // _INTERACTION_BINS) for feature in term)
    return first * _INTERACTION_BINS + second


def _grow_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Grow a tree on the gradient and Hessian histograms and return each cell's leaf value (a Newton step)."""
    total_gradient = gradient.sum()
    total_hessian = hessian.sum()
    best_gain = total_gradient**2 / (total_hessian + _LEAF_PENALTY)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_gradient = gradient.sum(other_axes).cumsum()[:-1]
        left_hessian = hessian.sum(other_axes).cumsum()[:-1]
        gains = left_gradient**2 / (left_hessian + _LEAF_PENALTY)
        gains += (total_gradient - left_gradient) ** 2 / (
            total_hessian - left_hessian + _LEAF_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, total_gradient / (total_hessian + _LEAF_PENALTY))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_grow_tree(*child, depth - 1) for child in children], best_split[1]
    )
