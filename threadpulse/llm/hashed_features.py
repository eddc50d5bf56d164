"""Hashed text features and the fitting of linear models on them, in numpy."""

from __future__ import annotations

import numpy as np

from threadpulse.llm.text_blocks import Words, mix

BUCKETS = 1 << 18


def hashed_features(words: Words, heads: tuple[int, ...] = (), tails: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Counted features of each text: row, bucket, count (in the order of rows).

    Features are the words, their first and last bytes of the given lengths,
    and whether a word repeats the one before it.
    """
    text, starts, ends = words.text, words.starts, words.ends
    kinds = [(text, words.hash)]
    for k in heads:
        long = ends - starts > k
        kinds.append((text[long], mix(words.span_hash(starts[long], starts[long] + k) + np.uint64(k))))
    for k in tails:
        long = ends - starts > k
        kinds.append((text[long], mix(words.span_hash(ends[long] - k, ends[long]) + np.uint64(100 + k))))
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1]))
    kinds.append((text[again], np.full(len(again), 1, np.uint64)))
    rows, hashes = (np.concatenate(x) for x in zip(*kinds, strict=True))
    keys, counts = np.unique((rows.astype(np.int64) * BUCKETS) + (hashes % np.uint64(BUCKETS)).astype(np.int64),
                             return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


class Sparse:
    """A sparse matrix of rows and features with the two products that fitting needs."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.features, self.values, self.shape = rows, features, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, self.values * errors[self.rows], self.shape[1])


def descend(gradient, size: int, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Minimise by gradient steps scaled per weight (Adam), starting from zeros."""
    x, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(x)
        first = 0.9 * first + 0.1 * g
        second = 0.99 * second + 0.01 * g * g
        x = x - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(data: Sparse, target: np.ndarray, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept for targets between 0 and 1."""
    n = max(len(target), 1)

    def gradient(x: np.ndarray) -> np.ndarray:
        error = (sigmoid(data.times(x[:-1]) + x[-1]) - target) / n
        return np.append(data.back(error) + decay * x[:-1], error.sum())

    x = descend(gradient, data.shape[1] + 1)
    return x[:-1], float(x[-1])
