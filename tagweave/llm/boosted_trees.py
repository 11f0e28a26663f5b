"""Small gradient-boosted trees for binary labels, on numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
LEAVES = 1 << DEPTH


@dataclass
class BoostedTrees:
    """Full trees of equal depth: node i splits into 2i + 1 and 2i + 2."""

    bias: float
    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray
    value: np.ndarray  # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        score = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), dtype=int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += value[node - (LEAVES - 1)]
        return 1 / (1 + np.exp(-score))


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The feature and cut that lower the loss most; (0, inf) keeps all rows left."""
    best, gain = (0, np.inf), 1e-6
    total, mass = gradient.sum(), weight.sum() + 1
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        values = x[order, j]
        ends = np.flatnonzero(values[1:] > values[:-1])
        if not len(ends):
            continue
        left, left_mass = np.cumsum(gradient[order])[ends], np.cumsum(weight[order])[ends] + 1
        gains = left ** 2 / left_mass + (total - left) ** 2 / (mass + 1 - left_mass) - total ** 2 / mass
        at = int(np.argmax(gains))
        if gains[at] > gain:
            best, gain = (j, (values[ends[at]] + values[ends[at] + 1]) / 2), gains[at]
    return best


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss; both labels must occur."""
    share = y.mean()
    bias = float(np.log(share / (1 - share)))
    score = np.full(len(y), bias)
    features = np.zeros((trees, LEAVES - 1), dtype=int)
    cuts = np.full((trees, LEAVES - 1), np.inf)
    values = np.zeros((trees, LEAVES))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), dtype=int)
        for inner in range(LEAVES - 1):
            rows = np.flatnonzero(node == inner)
            if len(rows) > 1:
                features[t, inner], cuts[t, inner] = _best_split(x[rows], gradient[rows], weight[rows])
            node[rows] = 2 * inner + 1 + (x[rows, features[t, inner]] > cuts[t, inner])
        leaf = node - (LEAVES - 1)
        values[t] = rate * np.bincount(leaf, gradient, LEAVES) / (np.bincount(leaf, weight, LEAVES) + 1)
        score += values[t][leaf]
    return BoostedTrees(bias, features, cuts, values)
