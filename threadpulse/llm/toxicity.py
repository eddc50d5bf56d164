"""Toxicity by weak supervision.

Many voters judge a document: lists of insults, patterns, and lexicons drawn
from labelled documents. None is reliable by itself, and some repeat each other.
A generative label model estimates each voter's accuracy, and how voters agree
beyond what the label explains, from the votes alone. Its posterior labels train
a linear classifier on hashed words and word beginnings, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.hashed_features import BUCKETS, Sparse, fit_logistic, hashed_features, sigmoid
from threadpulse.llm.labelled import labelled_sample
from threadpulse.llm.tables import texts
from threadpulse.llm.text_blocks import Words, blocks, text_buffer, words_of

MAX_LABELLED = 8_000
DRAWN_LEXICONS = 8
_HEADS = (3, 4, 6)

# English insults, by what they attack.
INSULTS = {
    "intellect": "idiot idiots moron morons stupid dumb imbecile fool foolish brainless clueless dimwit halfwit",
    "worth": "worthless useless loser losers pathetic failure nobody garbage trash waste",
    "disgust": "disgusting scum filth filthy vermin vile gross creep sick revolting",
    "ridicule": "clown clowns joke ridiculous laughable coward cowards ugly freak weirdo",
}


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features present in each text; one found three times or more counts as a second feature."""
    rows, buckets, counts = hashed_features(words, heads=_HEADS)
    often = counts > 2
    return np.concatenate((rows, rows[often])), np.concatenate((buckets, (buckets[often] + BUCKETS // 2) % BUCKETS))


def _insult_buckets() -> list[set[int]]:
    out = []
    for line in INSULTS.values():
        # Each word with its punctuation-free form and the usual marks behind it.
        forms = " ".join(w + end for w in line.split() for end in ("", ".", ",", "!", "?"))
        words = Words(*text_buffer(pa.array([forms])), lower=True)
        out.append(set((words.hash % np.uint64(BUCKETS)).astype(int).tolist()))
    return out


def _shouts(words: Words) -> np.ndarray:
    """Texts with more than one exclamation mark in ten words."""
    return 10 * words.per_text(words.data == ord("!")) > words.counts


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block, lower=True)
        rows, buckets = _buckets(words)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(words.n_texts + 1)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id"), "toxic": block.column("toxic"), "shouts": _shouts(words),
            "buckets": pa.ListArray.from_arrays(offsets, buckets[order].astype(np.int32))})


def _drawn_lexicons(data: Sparse, toxic: np.ndarray) -> list[set[int]]:
    """Features that stand out in documents labelled toxic, dealt into several lexicons."""
    width = data.shape[1]
    seen = np.bincount(data.features, minlength=width)
    bad = np.bincount(data.features, toxic[data.rows], width)
    share = (bad + 0.5) / (seen + 1)
    expected = toxic.mean()
    strength = (bad - seen * expected) / np.sqrt(seen * expected * (1 - expected) + 1)
    chosen = np.flatnonzero((seen >= 4) & (share > 0.6) & (strength > 3))
    chosen = chosen[np.argsort(-strength[chosen], kind="stable")][:40 * DRAWN_LEXICONS]
    return [set(chosen[k::DRAWN_LEXICONS].tolist()) for k in range(DRAWN_LEXICONS)]


def posterior_labels(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of label 1 for each row of 0/1 votes, learned from the votes alone.

    Expectation maximisation on each voter's rate of votes under either label.
    Voters that agree beyond what the label explains share their weight.
    """
    n, voters = votes.shape
    if not n:
        return np.zeros(0)
    label = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip(label.mean(), 0.001, 0.5)
        rate_1 = (label @ votes + 1) / (label.sum() + 2)
        rate_0 = ((1 - label) @ votes + 0.1) / ((1 - label).sum() + 2)
        rate_1 = np.maximum(rate_1, rate_0)  # a vote never speaks for label 0
        rest = votes - np.outer(label, rate_1) - np.outer(1 - label, rate_0)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        shared = np.clip((rest.T @ rest) / n / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 1)
        weight = 1 / shared.sum(axis=1)
        for_1 = votes * np.log(rate_1 / rate_0) + (1 - votes) * np.log((1 - rate_1) / (1 - rate_0))
        label = sigmoid(np.log(prior / (1 - prior)) + for_1 @ weight)
    return label


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per bucket
    intercept: float

    def score(self, words: Words) -> np.ndarray:
        rows, buckets = _buckets(words)
        return sigmoid(np.bincount(rows, self.weights[buckets], words.n_texts) + self.intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Fit to ``labels`` (doc_id, toxic 0 or 1), of which at most ``max_rows`` are used.

    Labels only serve to draw lexicons. Without any, the insult lists remain.
    """
    marked = labels.select("doc_id", labels.toxic.cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = (labelled_sample(docs, marked, max_rows)
            .mapInArrow(_training_rows, "doc_id long, toxic int, shouts boolean, buckets array<int>")
            .toArrow().sort_by("doc_id"))
    lists = rows["buckets"].combine_chunks()
    n = rows.num_rows
    features = lists.flatten().to_numpy().astype(np.int64) if n else np.zeros(0, np.int64)
    at = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())) if n else np.zeros(0, np.int64)
    data = Sparse(at, features, np.ones(len(at)), (n, BUCKETS))
    toxic = rows["toxic"].to_numpy().astype(float)
    lexicons = _insult_buckets() + (_drawn_lexicons(data, toxic) if n else [])
    votes = [np.bincount(at, np.isin(features, list(lexicon)), n) > 0 for lexicon in lexicons]
    label = posterior_labels(np.column_stack([*votes, rows["shouts"].to_numpy()]).astype(float))
    # The classifier sees the features that tell the posterior labels apart, and the insults.
    seen, bad = np.bincount(features, minlength=BUCKETS), np.bincount(features, label[at], BUCKETS)
    expected = label.mean() if n else 0
    strength = (bad - seen * expected) / np.sqrt(seen * expected * (1 - expected) + 1)
    used = np.zeros(BUCKETS, bool)
    used[np.argsort(-strength, kind="stable")[:2_000]] = True
    used &= (seen >= 3) & (strength > 2)
    kept = used[features]
    weights, intercept = fit_logistic(Sparse(at[kept], features[kept], np.ones(kept.sum()), (n, BUCKETS)), label)
    for lexicon in _insult_buckets():
        unseen = [b for b in lexicon if seen[b] < 3]
        weights[unseen] = max(1.0, float(np.median(weights[weights > 0.1])) if (weights > 0.1).any() else 1.0)
    return ToxicityModel(weights, intercept if n else -3.0)


def held_out(doc_id: Column) -> Column:
    """The fifth of ids whose labels are kept for measuring: crc32 of the id's digits is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without any sign of toxicity.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": block.column("doc_id"), "score": model.score(words_of(block, lower=True))})

    return texts(docs).mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
