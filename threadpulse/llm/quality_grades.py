"""Quality grades by ordinal regression on hashed text.

Ratings have an order: a document of grade 2 is also at least of grade 1. All
grades share one weight per text feature, and ordered thresholds cut the sum of
weights into grades. So a document gets an expected grade, and the probability
of reaching a given one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.hashed_features import BUCKETS, Sparse, descend, hashed_features, sigmoid
from threadpulse.llm.labelled import labelled_sample
from threadpulse.llm.tables import texts
from threadpulse.llm.text_blocks import Words, blocks, words_of

MAX_LABELLED = 4_000
GOOD_GRADE = 1
LEAST_PROBABILITY = 0.5


def _weighted_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of words with the root of their share in the text, which keeps long texts comparable."""
    rows, buckets, counts = hashed_features(words, heads=(4,), tails=(1, 2, 3))
    return rows, buckets, np.sqrt(counts / np.maximum(words.counts[rows], 1))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; grade k needs more than thresholds[k - 1]

    def probabilities(self, words: Words) -> np.ndarray:
        """For each text, the probability of at least grade 1, 2, ..."""
        rows, buckets, values = _weighted_features(words)
        total = np.bincount(rows, values * self.weights[buckets], words.n_texts)
        return sigmoid(total[:, None] - self.thresholds[None, :])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block)
        rows, buckets, values = _weighted_features(words)
        offsets = np.searchsorted(rows, np.arange(words.n_texts + 1)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id"), "grade": block.column("grade"),
            "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(offsets, values.astype(np.float32))})


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int = 3, max_rows: int = MAX_LABELLED) -> GradeModel:
    """Fit to ``ratings`` (doc_id, grade 0 to ``grades`` - 1), of which at most ``max_rows`` are used.

    Without ratings, every text has the same probabilities.
    """
    rated = ratings.select("doc_id", ratings.grade.cast("int").alias("grade")).where(F.col("grade").between(0, grades - 1))
    rows = (labelled_sample(docs, rated, max_rows)
            .mapInArrow(_training_rows, "doc_id long, grade int, buckets array<int>, shares array<float>")
            .toArrow().sort_by("doc_id"))
    n = rows.num_rows
    if not n:
        return GradeModel(np.zeros(BUCKETS), np.arange(grades - 1, dtype=float))
    lists = rows["buckets"].combine_chunks()
    features = lists.flatten().to_numpy().astype(np.int64)
    at = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    values = rows["shares"].combine_chunks().flatten().to_numpy().astype(float)
    common = np.bincount(features, minlength=BUCKETS)[features] >= max(3, n // 500)
    data = Sparse(at[common], features[common], values[common], (n, BUCKETS))
    reached = rows["grade"].to_numpy()[:, None] > np.arange(grades - 1)[None, :]

    def thresholds(x: np.ndarray) -> np.ndarray:
        # The first is free, and each further one lies above the last.
        return np.cumsum(np.append(x[:1], np.exp(np.clip(x[1:], -20, 20))))

    def gradient(x: np.ndarray) -> np.ndarray:
        weights, cuts = x[:BUCKETS], x[BUCKETS:]
        error = (sigmoid(data.times(weights)[:, None] - thresholds(cuts)[None, :]) - reached) / n
        above = -error.sum(axis=0)[::-1].cumsum()[::-1]
        above[1:] *= np.exp(np.clip(cuts[1:], -20, 20))
        return np.append(data.back(error.sum(axis=1)) + 1e-4 * weights, above)

    x = descend(gradient, BUCKETS + grades - 1)
    return GradeModel(x[:BUCKETS], thresholds(x[BUCKETS:]))


def grade_documents(docs: DataFrame, model: GradeModel, good_grade: int = GOOD_GRADE,
                    least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per document: its ``expected_grade``, ``good_probability`` and ``kept``.

    ``good_probability`` is that of reaching ``good_grade``. ``kept`` is true
    from ``least_probability`` on. Texts without words are never kept.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block)
            reach = model.probabilities(words)
            good = reach[:, good_grade - 1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "expected_grade": reach.sum(axis=1), "good_probability": good,
                "kept": (good >= least_probability) & (words.counts > 0)})

    return texts(docs).mapInArrow(grade, "doc_id long, expected_grade double, good_probability double, kept boolean")
