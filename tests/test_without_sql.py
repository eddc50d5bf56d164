"""Queries without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import spark_rows
from conftest import data_dir
from threadpulse.plans import collection, dashboard, topics

TABLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_encode_envelope(spark, tables):
    path = data_dir(tables)
    got = Counter((r["document_type"], r["document_id"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in collection.encode_envelope(spark, path).collect())
    want = Counter((d["document_type"], d["document_id"], json.dumps(bf.envelope(d), sort_keys=True))
                   for d in bf.thread_documents(bf.rows(path, "threads")))
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_collect_threads(spark, tables):
    path = data_dir(tables)
    import re

    wanted = {t for r in bf.rows(path, "target_lists") for t in re.findall(r"[^\W]+", r["targets"] or "")}
    chosen = [t for t in bf.rows(path, "threads") if t["post_id"] in wanted]
    want = Counter((d["document_type"], d["document_id"], d["parent_document_id"],
                    json.dumps(bf.envelope(d), sort_keys=True))
                   for d in bf.thread_documents(chosen) if not bf.errors(d))
    got = Counter((r["document_type"], r["document_id"], r["parent_document_id"],
                   json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in collection.collect_threads(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_decode_envelope(spark, tables):
    path = data_dir(tables)
    fields = ["document_type", "document_id", "document_url", "parent_document_id", "user_id", "username",
              "document_time", "document_text", "shares"]
    want = Counter()
    for r in bf.rows(path, "raw_messages"):
        data = bf.decode_data(r["value"]) or {}
        reactions = data.get("reactions")
        reactions = tuple(sorted(reactions.items())) if isinstance(reactions, dict) else None
        want[(r["partition"], r["offset"], *[bf.as_text(data.get(f)) for f in fields], reactions)] += 1
    got = Counter()
    for r in topics.decode_envelope(spark, path).collect():
        reactions = tuple(sorted(r["reactions"].items())) if r["reactions"] is not None else None
        got[(r["partition"], r["offset"], *[r[f] for f in fields], reactions)] += 1
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_encode_rows(spark, tables):
    path = data_dir(tables)
    fields = ["document_type", "document_id", "parent_document_id", "user_id", "username", "document_text",
              "document_time"]
    want = {}
    for r in bf.rows(path, "raw_messages"):
        data = bf.decode_data(r["value"]) or {}
        want[(r["partition"], r["offset"])] = {f: bf.as_text(data[f]) for f in fields if data.get(f) is not None}
    got = {(r["partition"], r["offset"]): json.loads(r["value"]) for r in topics.encode_rows(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_drop_transport_fields(spark, tables):
    path = data_dir(tables)
    want = {}
    for r in bf.rows(path, "raw_messages"):
        obj = bf.decode_object(r["value"])
        if obj is not None:
            want[(r["partition"], r["offset"])] = {k: v for k, v in obj.items()
                                                   if k not in ("host", "port", "@timestamp", "@version")}
    got = {(r["partition"], r["offset"]): json.loads(r["value"])
           for r in topics.drop_transport_fields(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_resolve_thread_roots(spark, tables):
    path = data_dir(tables)
    want = bf.roots(bf.thread_documents(bf.rows(path, "threads"), replies=True))
    got = {r["document_id"]: (r["document_type"], r["root_document_id"], r["depth"])
           for r in collection.resolve_thread_roots(spark, path).collect()}
    assert got == want


def test_resolve_roots_on_broken_chains(spark):
    from threadpulse.operators.roots import resolve_roots

    # Made-up documents with broken chains: a missing parent, a loop, a self-parent, a dangling
    # comment and an id stored under two parents.
    docs = spark.createDataFrame(
        [
            ("post", "p1", None), ("comment", "c1", "p1"), ("reply", "r1", "c1"), ("reply", "r2", "r1"),
            ("comment", "orphan", "missing"), ("comment", "loop1", "loop2"), ("comment", "loop2", "loop1"),
            ("comment", "into_loop", "loop1"), ("comment", "dangling", None),
            ("post", "p2", None), ("comment", "twice", "p2"), ("comment", "twice", "p1"), ("reply", "under_twice", "twice"),
            ("comment", "self", "self"),
        ],
        "document_type string, document_id string, parent_document_id string",
    )
    got = {r["document_id"]: (r["root_document_id"], r["depth"]) for r in resolve_roots(docs).collect()}
    assert got["p1"] == ("p1", 0) and got["c1"] == ("p1", 1) and got["r1"] == ("p1", 2) and got["r2"] == ("p1", 3)
    for broken in ["orphan", "loop1", "loop2", "into_loop", "dangling", "twice", "under_twice", "self"]:
        assert got[broken] == (None, None), broken
    assert got["p2"] == ("p2", 0)


def test_approx_distinct_commenters_within_bounds(spark):
    path = data_dir("sf0.01")
    df = pd.read_parquet(f"{path}/indexed_documents.parquet")
    exact = df[df.parent_document_id.notna()].groupby("parent_document_id")["user_id"].nunique()
    got = {r["parent_document_id"]: r["commenters"]
           for r in dashboard.approx_distinct_commenters_per_post(spark, path).collect()}
    assert set(got) == set(exact.index)
    for post, n in exact.items():
        assert abs(got[post] - n) <= 0.05 * n, post


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_top_terms_within_bounds(spark, tables):
    path = data_dir(tables)
    exact = {r["term"]: r["documents"]
             for r in dashboard.analyze_text(spark, path).select(F.explode(F.array_distinct("terms")).alias("term"))
             .groupBy("term").count().withColumnRenamed("count", "documents").collect()}
    n = spark.read.parquet(f"{path}/indexed_documents.parquet").where("document_text IS NOT NULL").count()
    got = {r["term"]: r["documents"] for r in dashboard.approx_top_terms(spark, path).collect()}
    assert len(got) == min(20, len(exact))
    slack = 0.001 * n
    for term, est in got.items():
        assert exact[term] <= est <= exact[term] + slack
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for term, count in exact.items():
        if count > twentieth + slack:
            assert term in got
        if count < twentieth - slack:
            assert term not in got


def test_approx_top_items_with_many_rare_and_some_local_ones(spark):
    from threadpulse.operators.analytics import approx_top_items

    # Made-up documents of 41 terms: 40 rare ones, and a common one that only a part of the table holds.
    n = 20_000
    rare = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.concat(F.lit("rare"), F.xxhash64("id", i) % 200_000))
    docs = spark.range(0, n, 1, 8).select(F.array_append(rare, F.concat(F.lit("local"), F.floor(F.col("id") / 800)))
                                          .alias("terms"))
    items = docs.select(F.explode("terms").alias("term"))
    got = {r["term"]: r["estimate"] for r in approx_top_items(items, "term", 20).collect()}
    assert len(got) == 20 and all(term.startswith("local") for term in got)
    assert all(800 <= estimate <= 800 + 0.001 * n for estimate in got.values())


def test_ingest_delay_quantiles_ranks(spark):
    path = data_dir("sf0.01")
    delays = []
    for r in bf.rows(path, "raw_messages"):
        data = bf.decode_data(r["value"])
        t = data.get("document_time") if data else None
        if isinstance(t, str) and len(t) == 19 and t[10] == " ":
            try:
                doc = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
            delays.append((r["timestamp"] - doc).total_seconds())
    n = len(delays)
    got = {r["quantile"]: r["delay_seconds"] for r in topics.approx_ingest_delay_quantiles(spark, path).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        rank = sum(1 for d in delays if d <= v)
        assert abs(rank - q * n) <= 0.01 * n + 1, q


def test_upsert_serving_documents(spark, tmp_path):
    path = data_dir("sf0.01")
    conformed = topics.serving.scored_to_store(topics.scored(spark, path), keep=("timestamp", "partition", "offset"))
    updates = conformed.where("document_id IS NOT NULL").toPandas()
    winners = updates.sort_values(["timestamp", "partition", "offset"]).groupby("document_id").tail(1)
    store = pd.read_parquet(f"{path}/indexed_documents.parquet")
    kept = store[~store.document_id.isin(set(winners.document_id))]
    got = topics.upsert_serving_documents(spark, path, f"{tmp_path}/store")
    assert got.count() == len(kept) + len(winners)
    per_id = got.groupBy("document_id").count().where("document_id IS NOT NULL AND count > 1")
    repeated_kept = kept[kept.document_id.notna()].document_id.value_counts()
    assert {r["document_id"] for r in per_id.collect()} == set(repeated_kept[repeated_kept > 1].index)
    again = topics.upsert_serving_documents(spark, path, f"{tmp_path}/store")
    assert spark_rows(again) == spark_rows(got)


def test_backfill_rerun_replaces_rather_than_adds(spark):
    import tempfile

    path = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="backfill-")
    first = topics.backfill_serving_table(spark, path, f"{run}/store", f"{run}/rejects")
    once = bf_counter(first)
    second = topics.backfill_serving_table(spark, path, f"{run}/store", f"{run}/rejects")
    assert bf_counter(second) == once
    rejected = topics.reject_report(spark, path).agg(F.sum("records")).first()[0] or 0
    from threadpulse.sources.marks import read_marked

    assert read_marked(spark, f"{run}/rejects").count() == rejected


def bf_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_quarantine_split_is_exhaustive_and_disjoint(spark):
    import tempfile

    from threadpulse.operators import threads as ops

    path = data_dir("odd")
    docs = ops.flatten_threads(collection.threads_table(spark, path))
    valid, quarantined = collection.split_documents(docs, tempfile.mkdtemp(prefix="split-") + "/out")
    v, q = spark.read.parquet(valid), spark.read.parquet(quarantined)
    assert v.count() + q.count() == docs.count()
    assert v.where(F.size("errors") > 0).count() == 0
    assert q.where(F.size("errors") == 0).count() == 0


def test_ingest_delay_by_day_ranks(spark):
    path = data_dir("sf0.01")
    per_day = {}
    for r in bf.rows(path, "raw_messages"):
        data = bf.decode_data(r["value"])
        t = data.get("document_time") if data else None
        if isinstance(t, str) and len(t) == 19 and t[10] == " ":
            try:
                doc = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
            day = r["timestamp"].astimezone(dt.timezone.utc).date()
            per_day.setdefault(day, []).append((r["timestamp"] - doc).total_seconds())
    got = {r["arrival_date"]: r for r in topics.ingest_delay_by_day(spark, path).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        row = got[day]
        assert row["records"] == len(delays)
        for q, v in ((0.5, row["median_delay_seconds"]), (0.9, row["p90_delay_seconds"])):
            rank = sum(1 for d in delays if d <= v)
            assert abs(rank - q * len(delays)) <= 0.01 * len(delays) + 1, (day, q)
