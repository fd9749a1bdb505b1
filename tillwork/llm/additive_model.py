"""A generalized additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. Cyclic gradient boosting adds a depth-two tree to each table in turn, so every table can
be interpreted as the contribution of its term.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Interaction tables merge this many adjacent bins per feature to avoid sparse cells.
PAIR_BIN_FACTOR = 4


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and a log-odds table per term (one or two feature indices)."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_term_indices(bins, term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to ``features`` and 0/1 ``labels``. If either class is missing, predict the smoothed base rate."""
    intercept = float(
        np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25))
    )
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [], {})
    edges = [_bin_edges(column, params.bins) for column in features.T]
    booster = _Booster(_bin_features(features, edges), labels, intercept, params)
    main_effects = booster.boost([(i,) for i in range(len(edges))], params.cycles)
    pairs = sorted(
        combinations(range(len(edges)), 2), key=booster.strength, reverse=True
    )[: params.pairs]
    return AdditiveModel(
        intercept, edges, main_effects | booster.boost(pairs, params.pair_cycles)
    )


class _Booster:
    """Boosting state: the binned training data and each row's current negative gradient and Hessian of the loss."""

    def __init__(
        self,
        bins: list[np.ndarray],
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self._bins = bins
        self._labels = labels
        self._boosting = params
        self._log_odds = np.zeros(len(labels))
        self._move(intercept)

    def boost(
        self, terms: list[tuple[int, ...]], cycles: int
    ) -> dict[tuple[int, ...], np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for _ in range(cycles):
            for term, table in tables.items():
                hist = self._histogram(term)
                ridge = self._boosting.ridge
                tree = (
                    _fit_tree(hist, ridge, depth=2)
                    if len(term) == 1
                    else _fit_pair_tree(hist, ridge)[1]
                )
                step = self._boosting.learning_rate * tree
                table += step
                self._move(step[_term_indices(self._bins, term)])
        return tables

    def strength(self, pair: tuple[int, int]) -> float:
        """Return the interaction strength of a feature pair, measured as the gain of one tree fitted on both."""
        return _fit_pair_tree(self._histogram(pair), self._boosting.ridge)[0]

    def _move(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        predicted = _sigmoid(self._log_odds)
        self._derivatives = (self._labels - predicted, predicted * (1 - predicted))

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        return (
            (self._boosting.bins,)
            if len(term) == 1
            else (-(-self._boosting.bins // PAIR_BIN_FACTOR),) * 2
        )

    def _histogram(self, term: tuple[int, ...]) -> np.ndarray:
        """Sum the negative gradients and Hessians per cell of the term's table, stacked along the last axis."""
        shape = self._shape(term)
        cells = np.ravel_multi_index(_term_indices(self._bins, term), shape)
        return np.stack(
            [
                np.bincount(cells, deriv, np.prod(shape)).reshape(shape)
                for deriv in self._derivatives
            ],
            -1,
        )


def _split_gains(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Return the gain of splitting after each bin. The last entry corresponds to no split."""
    left = np.cumsum(hist, axis=-2)
    return sum(
        side[..., 0] ** 2 / (side[..., 1] + ridge)
        for side in (left, left[..., -1:, :] - left)
    )


def _fit_tree(hist: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Fit a tree on one feature and return each bin's leaf value (Newton step)."""
    split = int(_split_gains(hist, ridge).argmax()) + 1 if depth else len(hist)
    if split == len(hist):
        neg_gradient, hessian = hist.sum(axis=0)
        return np.full(len(hist), neg_gradient / (hessian + ridge))
    return np.concatenate(
        [
            _fit_tree(hist[:split], ridge, depth - 1),
            _fit_tree(hist[split:], ridge, depth - 1),
        ]
    )


def _fit_pair_tree(hist: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then each child on the other."""

    def fit_rows_first(grid: np.ndarray) -> tuple[float, np.ndarray]:
        left = np.cumsum(grid, axis=0)
        right = left[-1] - left
        gains = _split_gains(left, ridge).max(axis=1) + _split_gains(right, ridge).max(
            axis=1
        )
        split = int(gains.argmax())
        is_left = np.arange(len(grid))[:, None] <= split
        return gains[split], np.where(
            is_left,
            _fit_tree(left[split], ridge, depth=1),
            _fit_tree(right[split], ridge, depth=1),
        )

    (row_gain, row_steps), (col_gain, col_steps) = fit_rows_first(hist), fit_rows_first(
        hist.swapaxes(0, 1)
    )
    return (row_gain, row_steps) if row_gain >= col_gain else (col_gain, col_steps.T)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, features.T)
    ]


def _term_indices(
    bins: list[np.ndarray], term: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    return (
        (bins[term[0]],)
        if len(term) == 1
        else tuple(bins[i] // PAIR_BIN_FACTOR for i in term)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
