"""A generalised additive model with pairwise interactions, learned by cyclic boosting.

Each feature is cut into bins. Shallow trees over one feature at a time are
boosted in turn and summed into a lookup table per feature; then the pairs of
features that still explain most get small tables of their own. A score is the
sum of one entry from every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

LEARNING_RATE = 0.15
SMOOTHING = 2.0


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    bias: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T, strict=True)])

    def _total(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.bias)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        return 1 / (1 + np.exp(-self._total(self.bins(features))))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best split of consecutive bins in two."""
    if len(gradient) < 2:
        return 0.0, 0
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING) - g[-1] ** 2 / (w[-1] + SMOOTHING)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values per bin of a regression tree with a few leaves over the bins of one feature."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best tree that cuts each of two features once."""
    g, w = (np.cumsum(np.cumsum(x, axis=0), axis=1) for x in (gradient, weight))
    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)

    def parts(x):
        low = x[:-1, :-1]
        return np.stack([low, x[:-1, -1:] - low, x[-1:, :-1] - low, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + low])

    sums, weights = parts(g), parts(w)
    gain = (sums**2 / (weights + SMOOTHING)).sum(axis=0) - g[-1, -1] ** 2 / (w[-1, -1] + SMOOTHING)
    a, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = sums[:, a, b] / (weights[:, a, b] + SMOOTHING)
    values = np.empty(gradient.shape)
    values[: a + 1, : b + 1], values[: a + 1, b + 1 :], values[a + 1 :, : b + 1], values[a + 1 :, b + 1 :] = leaf
    return float(gain[a, b]), values


def fit(features: np.ndarray, labels: np.ndarray, n_bins: int = 32, cycles: int = 150, n_pairs: int = 6, pair_cycles: int = 50) -> AdditiveModel:
    """Learn a model of 0/1 ``labels`` from the rows of ``features``."""
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.bias = float(np.log(share / (1 - share)))
    bins, sizes = model.bins(features), [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(size) for size in sizes]
    total = np.full(len(labels), model.bias)

    def slope():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(cycles):
        for k, size in enumerate(sizes):
            gradient, weight = slope()
            step = LEARNING_RATE * shallow_tree(np.bincount(bins[k], gradient, size), np.bincount(bins[k], weight, size))
            model.tables[k] += step
            total += step[bins[k]]

    def grid(pair, gradient, weight):
        a, b = pair
        cells, shape = bins[a] * sizes[b] + bins[b], (sizes[a], sizes[b])
        return (np.bincount(cells, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight))

    gradient, weight = slope()
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda pair: -_quadrants(*grid(pair, gradient, weight))[0])
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in ranked[:n_pairs]}
    for _ in range(pair_cycles):
        for pair, table in model.pairs.items():
            step = LEARNING_RATE * _quadrants(*grid(pair, *slope()))[1]
            table += step
            total += step[bins[pair[0]], bins[pair[1]]]
    return model
