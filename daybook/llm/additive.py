"""A generalised additive model with pairwise interactions, made of lookup tables.

Features are put into bins. Boosting visits the features in turn, and each visit
adds a shallow tree on that one feature to the feature's table. The pairs of features
that explain most of what is left then get two-dimensional tables in the same
way. A score is the sum of one table cell per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Bins of a feature, and of each side of a pair.
BINS, PAIR_BINS = 32, 8
SHRINK = 1.0  # added to the curvature of every leaf


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + SHRINK)


def _cut(gradient: np.ndarray, curvature: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what it gains."""
    left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
    all_g, all_h = gradient.sum(), curvature.sum()
    gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
    at = int(gains.argmax())
    return at + 1, float(gains[at])


def tree_on_bins(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a shallow tree over ordered bins, one value per bin."""
    if depth and len(gradient) > 1:
        at, gain = _cut(gradient, curvature)
        if gain > 1e-9:
            return np.concatenate(
                [tree_on_bins(g, h, depth - 1) for g, h in zip(np.split(gradient, [at]), np.split(curvature, [at]), strict=True)]
            )
    return np.full(len(gradient), gradient.sum() / (curvature.sum() + SHRINK))


def tree_on_grid(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of a tree that cuts a grid once by rows and each part once by columns, and its gain."""
    best, values = -1.0, np.zeros_like(gradient)
    for at in range(1, len(gradient)):
        gain, parts = 0.0, []
        for rows in (slice(0, at), slice(at, None)):
            g, h = gradient[rows].sum(axis=0), curvature[rows].sum(axis=0)
            gain += _cut(g, h)[1] + _gain(g.sum(), h.sum())
            parts.append(np.tile(tree_on_bins(g, h, 1), (len(gradient[rows]), 1)))
        if gain > best:
            best, values = gain, np.concatenate(parts)
    return values, best - float(_gain(gradient.sum(), curvature.sum()))


def bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Edges of at most ``n_bins`` bins with about equal numbers of values; a frequent value has a bin of its own."""
    if not len(values):
        return np.zeros(0)
    edges, often = np.unique(np.quantile(values, np.linspace(0, 1, n_bins + 1)[1:-1], method="lower"), return_counts=True)
    return np.union1d(edges, np.nextafter(edges[often > 1], np.inf))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives probabilities of label 1."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    pair_edges: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray, edges: list[np.ndarray] | None = None) -> np.ndarray:
        edges = self.edges if edges is None else edges
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(edges)], axis=1)

    def _margin(self, features: np.ndarray) -> np.ndarray:
        bins, coarse = self.bins(features), self.bins(features, self.pair_edges)
        margin = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            margin += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            margin += table[coarse[:, i], coarse[:, j]]
        return margin

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._margin(features)))


def fit_additive(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, n_pairs: int = 6, rate: float = 0.15
) -> AdditiveModel:
    """Fit the tables to labels 0 and 1 by Newton boosting on the logistic loss.

    Without both labels the model gives the smoothed share of label 1 everywhere.
    """
    width = features.shape[1]
    edges, pair_edges = ([bin_edges(features[:, i], n) for i in range(width)] for n in (BINS, PAIR_BINS))
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in range(width)], pair_edges=pair_edges)
    if len(np.unique(labels)) < 2:
        return model
    bins, margin = model.bins(features), model._margin(features)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i in range(width):
            gradient, curvature = (np.bincount(bins[:, i], x, BINS) for x in slopes())
            step = rate * tree_on_bins(gradient, curvature)
            model.tables[i] += step
            margin += step[bins[:, i]]

    coarse = model.bins(features, pair_edges)
    cell = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(width), 2)}

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return tree_on_grid(*(np.bincount(cell[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, -1) for x in slopes()))

    strongest = sorted(cell, key=lambda pair: -grid(pair)[1])[:n_pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in strongest}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * grid(pair)[0]
            table += step
            margin += step.ravel()[cell[pair]]
    return model
