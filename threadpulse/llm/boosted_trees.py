"""Gradient-boosted trees for two classes, fitted and scored in numpy.

Features are cut into bins once. Every tree grows level by level by second-order
gains of the logistic loss. A feature with constraint +1 (or -1) can only raise
(or lower) the score as it grows: a split that would break this is not made, and
both children are bounded by the middle of their values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees flattened into node arrays: node ``i`` of tree ``t`` has children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; greater values go right
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(features), self.start)
        rows, inner = np.arange(len(features)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(features: np.ndarray, label: np.ndarray, constraints: list[int], trees: int = 60,
                      depth: int = 3, rate: float = 0.2, bins: int = 48, least_rows: int = 10,
                      shrink: float = 2.0) -> BoostedTrees:
    """Fit to labels 0 and 1; without rows, or with one class only, the score is constant."""
    n, width = features.shape
    inner = (1 << depth) - 1
    rate_of_ones = (label.sum() + 1) / (n + 2)
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, inner + 1)), start)
    if n < 2 * least_rows or len(np.unique(label)) < 2:
        return out
    cuts = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, features[:, f], side="left") for f, c in enumerate(cuts)])
    flat = binned + np.arange(width) * bins
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = label - p, p * (1 - p)
        node, bounds = np.zeros(n, np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = bounds[i]
            here = np.flatnonzero(node == i)
            best = _best_split(flat[here], slope[here], bend[here], (width, bins), constraints, (low, high),
                               least_rows, shrink, cuts)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if best is not None:
                f, cut, left, right = best
                out.feature[t, i], out.threshold[t, i] = f, cuts[f][cut]
                middle = (left + right) / 2
                if constraints[f] > 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, middle), (middle, high)
                elif constraints[f] < 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (middle, high), (low, middle)
                node[here] = 2 * i + 1 + (binned[here, f] > cut)
            else:
                node[here] = 2 * i + 1
        for leaf in range(inner + 1):
            here = node == inner + leaf
            value = slope[here].sum() / (bend[here].sum() + shrink)
            out.value[t, leaf] = rate * np.clip(value, *bounds[inner + leaf])
        total += out.value[t, node - inner]
    return out


def _best_split(flat, slope, bend, shape, constraints, limits, least_rows, shrink, cuts):
    """Feature, cut, and the two child values of the split with the highest gain, or None."""
    width, bins = shape
    if len(flat) < 2 * least_rows:
        return None

    def sums(weight):
        each = np.bincount(flat.ravel(), np.repeat(weight, width), width * bins).reshape(width, bins)
        left = np.cumsum(each, axis=1)
        return left, left[:, -1:] - left

    (g_left, g_right), (h_left, h_right), (n_left, n_right) = sums(slope), sums(bend), sums(np.ones(len(flat)))
    left = np.clip(g_left / (h_left + shrink), *limits)
    right = np.clip(g_right / (h_right + shrink), *limits)

    def gain(g, h, value):
        return g * value - (h + shrink) * value * value / 2

    whole = np.clip(slope.sum() / (bend.sum() + shrink), *limits)
    gains = gain(g_left, h_left, left) + gain(g_right, h_right, right) - gain(slope.sum(), bend.sum(), whole)
    usable = (n_left >= least_rows) & (n_right >= least_rows)
    usable &= np.arange(bins) < np.array([len(c) for c in cuts])[:, None]
    usable &= np.array(constraints)[:, None] * (right - left) >= 0
    gains = np.where(usable, gains, 0)
    f, cut = np.unravel_index(np.argmax(gains), gains.shape)
    return (int(f), int(cut), left[f, cut], right[f, cut]) if gains[f, cut] > 1e-6 else None
