"""Quality rules: boosted trees over document statistics, behind two fixed rules.

The statistics are counted in numpy for whole blocks of texts. The trees are
fitted to a bounded sample of labelled documents. More symbols, repeated lines
or repeated words can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadpulse.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from threadpulse.llm.labelled import labelled_sample
from threadpulse.llm.tables import texts
from threadpulse.llm.text_blocks import Words, blocks, words_of

MAX_LABELLED = 20_000
REJECT_BELOW = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes after the first of a UTF-8 character

# The features of the trees, and how the score may change as each one grows.
FEATURES = {
    "words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "upper_case": -1, "digits": 0, "punctuation": 0, "distinct_words": 0, "words_per_line": 0,
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which are the first of their kind."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return counts[inverse] > 1, leads


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that have a word, and those of them equal to an earlier line."""
    edge = np.zeros(len(words.data) + 1, bool)
    edge[words.offsets] = True
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(np.flatnonzero(edge), breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.searchsorted(words.offsets, starts, side="right")
    ends = words.offsets[ends]
    after = np.searchsorted(breaks, starts)
    ends = np.minimum(ends, np.append(breaks, len(words.data))[after])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(words.offsets, starts, side="right") - 1
    _, leads = _repeats(words.within(text, words.span_hash(starts, ends)))
    return tuple(np.bincount(lines, minlength=words.n_texts) for lines in (text, text[~leads]))


def statistics(words: Words) -> dict[str, np.ndarray]:
    """Counts of each text of a block."""
    at, hashes = words.windows(3)
    repeated, _ = _repeats(words.within(words.text[at], hashes))
    covered = np.zeros(len(words.hash) + 2, bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    _, leads = _repeats(words.within(words.text, words.hash))
    lines, repeated_lines = _line_counts(words)
    data = words.data
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.inside & ~_CONTINUES[data]),
        "n_symbols": words.per_text(_SYMBOL[data]),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(words.text[covered[:len(words.hash)]], minlength=words.n_texts),
        "n_lines": lines,
        "n_upper": words.per_text(_UPPER[data]),
        "n_digits": words.per_text(_DIGIT[data]),
        "n_punctuation": words.per_text(_PUNCTUATION[data]),
        "n_distinct": np.bincount(words.text[leads], minlength=words.n_texts),
    }


def _features(s: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (np.maximum(s[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        s["n_words"], s["word_chars"] / words, s["n_symbols"] / words, s["n_dup_lines"] / lines,
        s["n_repeat_words"] / words, s["n_upper"] / chars, s["n_digits"] / chars, s["n_punctuation"] / words,
        s["n_distinct"] / words, s["n_words"] / lines])


def _fails_base(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = _features(statistics(words_of(block)))
        yield pa.RecordBatch.from_pydict({"label": block.column("quality"), "features": pa.array(list(rows))})


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> BoostedTrees:
    """Fit the trees to ``labels`` (doc_id, quality 0 or 1), of which at most ``max_rows`` are used."""
    rated = labels.select("doc_id", labels.quality.cast("int").alias("quality")).where("quality in (0, 1)")
    rows = (labelled_sample(docs, rated, max_rows)
            .mapInArrow(_feature_rows, "label int, features array<double>").toPandas())
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)  # the same model however the rows arrive
    return fit_boosted_trees(features[order], rows["label"].to_numpy(float)[order], list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: BoostedTrees, reject_below: float = REJECT_BELOW) -> DataFrame:
    """One row per document: its counts, ``base_failed``, the trees' ``score`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than
    half of its words stand in three-word windows that the text repeats. It is
    kept if it passes them and scores at least ``reject_below``. Texts that are
    null or empty have no words and fail.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = statistics(words_of(block))
            failed, score = _fails_base(found), trees.score(_features(found))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": block.column("doc_id")} | {k: pa.array(found[k], pa.int64()) for k in COUNTS}
                | {"base_failed": failed, "kept": ~failed & (score >= reject_below), "score": score})

    counts = ", ".join(f"{k} long" for k in COUNTS)
    return texts(docs).mapInArrow(judge, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def with_good_quality(docs: DataFrame, trees: BoostedTrees, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns and without a shuffle."""
    columns = docs.columns
    if "text" not in columns:
        raise ValueError("documents need a text column")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = statistics(words_of(block))
            good = ~_fails_base(found) & (trees.score(_features(found)) >= reject_below)
            yield block.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
