"""Phrase mining, the shingle set join and ranked search: against SQL, and brute force on odd rows."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection
from threadpulse.llm import phrases, ranked_search, similar_sets
from threadpulse.sources.files import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_phrases_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = phrases.mine_phrases(read_table(spark, path, "documents"))
    assert diff(found, duck_connection(path), phrases.MINE_PHRASES_SQL) == ({}, {})


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_search_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = ranked_search.search_documents(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
    assert diff(found, duck_connection(path), ranked_search.SEARCH_DOCUMENTS_SQL) == ({}, {})


def test_phrases_keep_to_pieces_and_languages(spark):
    rows = [("Red  wine,\tgood wine. red", "en", 1)] * 3 + [("red wine", None, 2), (None, "en", 3), ("", "", 4)] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, score long")
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.mine_phrases(docs, least_count=3).collect()}
    assert found == {("en", "red wine"): (3, 6, 6, 15, 500_000), ("en", "good wine"): (3, 3, 6, 15, 666_666),
                     ("und", "red wine"): (3, 3, 3, 6, 1_000_000)}
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_phrase_mining_neither_shuffles_nor_leaves_occurrences(spark, monkeypatch):
    plans, write = [], phrases.bucketed

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(phrases, "bucketed", noted)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 40)
    shared, threshold = (spark.conf.get(k) for k in ("spark.checkpoint.dir", "spark.sql.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    before = set(os.listdir(f"{shared}/runs")) if os.path.isdir(f"{shared}/runs") else set()
    try:
        docs = spark.createDataFrame([("red wine and good bread", "en")] * 9, "text string, lang string")
        assert {r.phrase: r.a for r in phrases.mine_phrases(docs, least_count=3).collect()} == {"red wine and good": 9, "wine and good bread": 9}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 + phrases.LONGEST
    for plan in plans[1:]:
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning(block") == 1
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(f"{shared}/runs")) - before}
    assert left == {"language-words", *(f"phrases-{size}" for size in range(1, phrases.LONGEST + 1))}


def test_counts_of_rare_groups_take_little_room():
    ids = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 100_000, np.uint64))
    groups = phrases.Groups(ids, np.append(np.arange(len(ids)), [7, 7, 99_000]), np.empty(0, bool), None)
    count = phrases._counts_by_range(lambda row: groups, 5)
    counted = pa.Table.from_batches(count(iter([pa.RecordBatch.from_pydict({"block": [1]})])))
    assert len(counted) == 5
    assert sum(len(run) for name in ("ids", "counts") for run in counted[name].to_pylist()) < 7 * len(ids)
    codes, totals = [], []
    for i in range(5):
        frequent = phrases._frequent_in_range(2)(counted.slice(i, 1))
        codes += np.frombuffer(b"".join(frequent["codes"].to_pylist()), np.int32).tolist()
        totals += np.frombuffer(b"".join(frequent["totals"].to_pylist()), np.int64).tolist()
    assert (codes, totals) == ([7, 99_000], [3, 2])


def test_search_on_odd_rows(spark):
    docs = spark.createDataFrame([(3, "Alpha beta", 1), (1, "alpha-BETA", 1), (2, "alpha alpha gamma", 1), (4, None, 1),
                                  (None, "beta beta", 1), (5, "", 1)], "doc_id long, text string, rank long")
    items = spark.createDataFrame([(7, "beta"), (7, "beta"), (8, None), (9, "nowhere"), (None, "beta"), (10, "alpha")],
                                  "item_id long, text string")
    found = ranked_search.search_documents(docs, items, k=2)
    assert [(r.item_id, r.rank, r.doc_id) for r in found.orderBy("item_id", "rank").collect()] == [
        (7, 1, 1), (7, 2, 3), (10, 1, 2), (10, 2, 1)]
    assert ranked_search.search_documents(docs.where("false"), items).count() == 0
    assert ranked_search.search_documents(docs, items.where("false")).count() == 0


def test_search_in_several_passes_finds_the_same(spark, sf0001, monkeypatch):
    tables = [read_table(spark, sf0001, name) for name in ("documents", "benchmark")]
    once = ranked_search.search_documents(*tables).collect()
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 3_000)
    assert sorted(ranked_search.search_documents(*tables).collect()) == sorted(once)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("unit", [similar_sets.UNIT_SHINGLES, 400])
def test_similar_sets_equal_brute_force(spark, monkeypatch, unit):
    """Chains of edited copies, whose ends are no longer similar; small units split them."""
    monkeypatch.setattr(similar_sets, "UNIT_SHINGLES", unit)
    rng, rows = random.Random(5), [None, "", " \n", "One two", "one TWO", "one two three"]
    for size in (12, 60, 150):
        words = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(25):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(size)] = f"new{rng.randrange(9_999)}"
    rng.shuffle(rows)
    sets, least = [shingles(t) for t in rows], list(range(len(rows)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 90 * len(a | b)]
    for _ in rows:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(rows)], "doc_id long, text string, keys long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_set_groups(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert similar_sets.similar_set_groups(docs.where(F.lit(False))).count() == 0


def test_many_copies_are_linked_by_their_differences():
    """A longer set among thousands of edited copies, which are then not measured against it."""
    rng = np.random.default_rng(3)
    common, edits = np.arange(400) * 10, np.minimum(rng.integers(0, 60, 3000), 30)
    sets = [np.arange(3000, 9000, 10)]
    for count in edits.tolist():
        sets.append(common.copy())
        sets[-1][rng.choice(400, count, replace=False)] += rng.integers(1, 10, count)
    started = time.process_time()
    pairs = list(similar_sets.linking_pairs([np.sort(s).astype(np.uint64) for s in sets]))
    assert time.process_time() - started < 12
    linked = {i for pair in pairs for i in pair}
    assert len(pairs) == len(linked) - 1
    assert linked.issuperset((np.flatnonzero(edits <= 10) + 1).tolist()) and 0 not in linked
