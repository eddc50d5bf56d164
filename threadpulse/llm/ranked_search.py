"""Ranked lexical search of all documents for many queries, one term at a time.

Only a query's rare terms may bring in documents. Its terms are taken rarest first, and each
document met gets an accumulator. Once the terms that remain cannot lift a new document to the
score of the k-th best so far, no accumulators are added, and those that exist are completed.

1. One pass over the documents keeps the postings of the queries' terms, by blocks of a few
   megabytes of text, and adds up what the weights need.
2. Each task ranks its blocks one after another, so that later blocks start with the k-th score
   of earlier ones. It returns at most k documents a query, and Spark merges these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.tables import saved, texts
from threadpulse.llm.text_blocks import EMPTY, blocks, byte_table, words_of

BEST = 20
TERMS_PER_PASS = 1 << 20  # about how many query terms are held at once; more queries take more passes

_OUTSIDE = byte_table(range(0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))
_POSTINGS = ("doc_ids array<long>, lengths array<long>, terms array<int>, starts array<int>, docs array<int>, "
             "times array<int>, n_docs long, n_terms long")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block, lower=True, outside=_OUTSIDE)
        terms = pa.ListArray.from_arrays(words.first.astype(np.int32), words.hash.view(np.int64))
        yield pa.RecordBatch.from_arrays([block.column("item_id"), terms], ["item_id", "terms"])


def _one_row(numbers: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(numbers)], pa.array(numbers, kind))


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """A row per block of documents: their ids and lengths, and for each known term where and how often it occurs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block, lower=True, outside=_OUTSIDE)
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[at] == words.hash
            pairs, times = np.unique(at[known] * words.n_texts + words.text[known], return_counts=True)
            terms, starts = np.unique(pairs // words.n_texts, return_index=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.ListArray.from_arrays([0, block.num_rows], block.column("doc_id")),
                "lengths": _one_row(words.counts, pa.int64()), "terms": _one_row(terms, pa.int32()),
                "starts": _one_row(np.append(starts, len(pairs)), pa.int32()),
                "docs": _one_row(pairs % words.n_texts, pa.int32()), "times": _one_row(times, pa.int32()),
                "n_docs": pa.array([np.count_nonzero(words.counts)], pa.int64()),
                "n_terms": pa.array([len(words.hash)], pa.int64())})

    return texts(docs).mapInArrow(find, _POSTINGS)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their documents; equal scores by ascending id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _accumulate(query: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray, int]], n_docs: int,
                least: int, k: int) -> np.ndarray:
    """Scores of a block's documents for one query, 0 for those that cannot be among its k best.

    ``query`` has terms, rarest first, with their repeats, and ``postings`` each term's documents,
    their scores and the highest of these. ``least`` is the k-th best score of earlier documents.
    """
    found = [(repeats, *postings[term]) for term, repeats in query if term in postings]
    rest = sum(repeats * highest for repeats, _, _, highest in found)
    scores, adding = np.zeros(n_docs, np.int64), True
    for repeats, docs, values, highest in found:
        if adding and rest < max(least, int(scores.max())):
            kth = int(np.partition(scores, n_docs - k)[n_docs - k]) if n_docs >= k else 0
            adding = rest >= max(least, kth)
        if adding:
            scores[docs] += repeats * values
        else:
            met = scores[docs] > 0
            scores[docs[met]] += repeats * values[met]
        rest -= repeats * highest
    return scores


def _rank(blocks_of_postings: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], weights: np.ndarray,
          n_docs: int, n_terms: int, k: int) -> DataFrame:

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            ids, lengths, terms, starts, docs, times = (
                row.column(c).flatten() for c in ("doc_ids", "lengths", "terms", "starts", "docs", "times"))
            named = ids.is_valid().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            lengths, terms, starts, docs, times = (x.to_numpy() for x in (lengths, terms, starts, docs, times))
            size = 100 - 25 + 25 * lengths * n_docs // max(n_terms, 1)
            times = times.astype(np.int64)
            values = np.repeat(weights[terms], np.diff(starts)) * (
                1_000_000_000 * times // (1000 * times + 12 * size[docs]))
            values[~named[docs]] = 0  # rows without an id are no results
            postings = {t: (docs[a:b], values[a:b], int(values[a:b].max())) for t, a, b in zip(
                terms.tolist(), starts.tolist(), starts[1:].tolist(), strict=False)}
            for q, (_, query) in enumerate(queries):
                scores, found = best[q]
                new = _accumulate(query, postings, len(ids), int(scores[-1]) if len(scores) == k else 0, k)
                met = np.flatnonzero(new)
                best[q] = _best(np.concatenate((scores, new[met])), np.concatenate((found, ids[met])), k)
        for (item, _), (scores, found) in zip(queries, best, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)],
                ["item_id", "doc_id", "score"])

    return blocks_of_postings.mapInArrow(rank, "item_id long, doc_id long, score long")


def _search(docs: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The best documents of each task, for queries that fit into memory."""
    vocabulary = np.unique(np.concatenate([EMPTY, *[terms for _, terms in queries]]))
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    found = saved(_postings(docs, vocabulary), "postings")
    total = found.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = (int(x or 0) for x in total)
    # How many documents hold a term; every term is one of the queries'.
    sizes = F.zip_with("terms", F.sequence(F.lit(0), F.size("terms") - 1), lambda term, i: F.struct(
        term.alias("term"), (F.get("starts", i + 1) - F.get("starts", i)).alias("docs")))
    held = (found.where(F.size("terms") > 0).select(F.explode(sizes).alias("s"))
            .groupBy("s.term").agg(F.sum("s.docs").alias("docs")).toArrow())
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held["term"].to_numpy()] = held["docs"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()],
                       np.int64)
    ordered = []
    for item, terms in queries:
        numbers, repeats = np.unique(np.searchsorted(vocabulary, terms), return_counts=True)
        order = np.argsort(frequency[numbers], kind="stable")
        ordered.append((item, list(zip(numbers[order].tolist(), repeats[order].tolist(), strict=True))))
    return _rank(found, ordered, weights, n_docs, n_terms, k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in
    lower case. A term weighs more the fewer documents hold it, and counts for more the more often it
    occurs in a document and the shorter that document is. Equal scores stand in the order of ids.

    Null and empty texts have no terms: such items find nothing, and such documents are not found.
    Rows of items that are alike count once; different texts of one id are searched together. Items
    without an id are passed over. Documents without an id count for the weights only.
    """
    distinct = items.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    terms = saved(distinct.mapInArrow(_query_terms, "item_id long, terms array<long>")
                  .groupBy("item_id").agg(F.flatten(F.collect_list("terms")).alias("terms")), "query-terms")
    passes = int(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS + 1
    found = None
    for number in range(passes):
        held = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow().sort_by("item_id")
        queries = [(item, np.array(hashes, np.int64).view(np.uint64)) for item, hashes in zip(
            held["item_id"].to_pylist(), held["terms"].to_pylist(), strict=True)]
        best = _search(docs, queries, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


SEARCH_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM occurrences, totals GROUP BY term),
queries AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM queries JOIN occurrences USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""
