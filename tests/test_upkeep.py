"""Keeping the store in step with exports, feeding the raw topic, and validating the trained model."""

import json
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import spark_rows
from conftest import data_dir
from threadpulse import schemas
from threadpulse.functions import envelopes
from threadpulse.operators import messages, serving, training
from threadpulse.operators.threads import target_ids
from threadpulse.plans import collection, modeling, topics
from threadpulse.sources.files import read_table
from threadpulse.sources.marks import current_state, read_marked
from threadpulse.sources.store import append_documents, read_documents
from threadpulse.sources.topics import LandedTopic
from threadpulse.streaming import jobs

WHOLE = ['{"data":{"document_id":"a"}}', ' {"data": {"document_id": "b", "host": 1}, "host": "x"} ', "{}"]
# Made-up damaged messages: text behind an object, several values, other kinds of JSON, single quotes, cut text.
BROKEN = [x.replace("@", WHOLE[0]) for x in (
    "@]", "@] junk", "@]}", "@}", "@ @", "@,@", "@x", "[@]", '@,"w":1')] + [
    "1", "null", "", " ", '"text"', "{'data':{'document_id':'a'}}", WHOLE[0][:-1]]


def test_only_whole_objects_are_accepted(spark, tmp_path):
    values = [(0, n, bytearray(v.encode())) for n, v in enumerate(WHOLE + BROKEN)] + [(0, 99, None), (0, 98, bytearray(b"\\xff{}"))]
    records = spark.createDataFrame(values, "partition int, offset long, value binary")
    good = set(range(len(WHOLE)))
    assert {r["offset"] for r in serving.decode_scored(records).collect()} == good
    assert {r["offset"] for r in messages.drop_transport_fields(records).collect()} == good
    decoded = messages.decode_documents(records, ["document_id"]).where("document_id is not null")
    assert {r["offset"] for r in decoded.collect()} == {0, 1}
    spark.createDataFrame([(v,) for v in WHOLE + BROKEN], "value string").write.text(f"{tmp_path}/in")
    jobs.await_all(jobs.relay_envelopes(jobs.lines_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out",
                                        f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    assert read_marked(spark, f"{tmp_path}/out").count() == len(WHOLE)
    assert read_marked(spark, f"{tmp_path}/rejects").count() == len(BROKEN)


def test_repeated_keys_are_relayed(spark):
    line = spark.createDataFrame([('{"a":1,"a":2,"host":"h","n":null}',)], "value string")
    assert line.select(envelopes.drop_top_level_keys(F.col("value"))).first()[0] == '{"a":1,"a":2,"n":null}'


def expected_changes(spark, path):
    """The changes found by walking the exports and the store."""
    targets = {r[0] for r in target_ids(read_table(spark, path, "target_lists")).collect()}
    watched = [t for t in bf.rows(path, "threads") if t["post_id"] in targets]
    complete = {t["post_id"] for t in watched if t["comments_full"] is not None}
    exported, valid, stored, below = set(), {}, {}, set()
    for doc in bf.thread_documents(watched):
        exported.add(doc["document_id"])
        if not bf.errors(doc):
            valid.setdefault(doc["document_id"], set()).add(doc["document_text"])
    for row in bf.rows(path, "indexed_documents"):
        stored.setdefault(row["document_id"], set()).add(row["document_text"])
        if row["parent_document_id"] in complete:
            below.add(row["document_id"])
    found = {i: "added" if i not in stored else "changed" for i, t in valid.items() if not t & stored.get(i, set())}
    return {i: c for i, c in (found | {i: "removed" for i in below - exported}).items() if i is not None}


def test_synchronised_store_matches_the_exports(spark, tmp_path, odd):
    """Stored comments are made up from the exports: some edited, some since deleted, some missing."""
    docs = collection.score_collected_threads(spark, odd).where("document_type = 'comment'").cache()
    part = F.pmod(F.xxhash64("document_id"), F.lit(4))
    stored = docs.where(part > 0).withColumn("document_text", F.when(part == 1, "old text").otherwise(F.col("document_text")))
    gone = docs.where(part == 2).limit(5).withColumn("document_id", F.concat(F.lit("gone"), "document_id"))
    other = read_table(spark, odd, "indexed_documents").select(*schemas.SERVING_COLUMNS)
    tables = tmp_path / "tables"
    for name in ("threads", "target_lists"):
        read_table(spark, odd, name).coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    stored.union(gone).union(other).coalesce(1).write.parquet(f"{tables}/indexed_documents.parquet")
    want = expected_changes(spark, str(tables))
    assert set(want.values()) == {"added", "changed", "removed"}

    store, model = f"{tmp_path}/store", topics.fixed_model(spark, odd)
    before = read_table(spark, str(tables), "indexed_documents")
    append_documents(before, store)
    args = (collection.threads_table(spark, str(tables)), collection.targets_table(spark, str(tables)), model, store)
    changes = collection.sync_threads(*args, f"{tmp_path}/quarantine")
    assert {r["document_id"]: r["change"] for r in changes.collect()} == want
    after = read_documents(spark, store)
    ids = changes.select("document_id")
    assert spark_rows(after.join(ids, "document_id", "left_anti")) == spark_rows(before.join(ids, "document_id", "left_anti"))
    assert Counter(r["document_id"] for r in after.join(ids, "document_id", "left_semi").collect()) == Counter(
        i for i, change in want.items() if change != "removed")
    parts = current_state(spark, store).parts
    assert collection.sync_threads(*args, f"{tmp_path}/quarantine").count() == 0
    assert current_state(spark, store).parts == parts


def test_both_feeds_reach_the_topic_once(spark, tmp_path):
    path = data_dir("sf0.001")
    threads, targets = collection.threads_table(spark, path), collection.targets_table(spark, path)
    lines = read_table(spark, path, "raw_messages").where("value is not null").select(F.col("value").cast("string"))
    halves = [F.pmod(F.xxhash64(c), F.lit(2)) for c in ("post_id", "value")]
    for half in (0, 1):  # the second run resumes from the checkpoints
        threads.where(halves[0] == half).write.mode("append").parquet(f"{tmp_path}/exports")
        lines.where(halves[1] == half).write.mode("append").text(f"{tmp_path}/lines")
        jobs.await_all(jobs.publish_raw_topic(
            spark.readStream.schema(schemas.RAW_THREAD).parquet(f"{tmp_path}/exports"),
            jobs.lines_stream(spark, f"{tmp_path}/lines"), targets, LandedTopic(f"{tmp_path}/topic", "scraper"),
            f"{tmp_path}/quarantine", f"{tmp_path}/rejects", f"{tmp_path}/checkpoints"))
    collected = collection.collected_documents(threads.where(halves[0].isNotNull()), targets).where("status = 'valid'")
    relayed = topics.drop_transport_fields(spark, path)
    found = read_marked(spark, f"{tmp_path}/topic")
    assert {(r["topic"], r["key"]) for r in found.select("topic", "key").distinct().collect()} == {("scraper", None)}

    def parsed(*frames):
        return Counter(json.dumps(json.loads(r["value"]), sort_keys=True) for df in frames for r in df.select("value").collect())

    assert parsed(found) == parsed(collected, relayed)


def test_folds_keep_texts_together_and_add_up(spark, sf001):
    rows = training.training_rows(modeling.labeled(spark, sf001))
    folds = training.with_fold(rows).groupBy("text").agg(F.count_distinct("fold").alias("folds"), F.max("fold").alias("fold"))
    assert folds.where("folds > 1").count() == 0
    texts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(texts) == {1, 2, 3, 4, 5} and max(texts.values()) < 1.2 * min(texts.values())
    found = modeling.cross_validate_sentiment_model(spark, sf001).collect()
    assert {r["training_rows"] + r["test_rows"] for r in found} == {rows.count()} == {sum(r["test_rows"] for r in found)}
    assert sum(r["positives"] for r in found) == rows.where("positive = 1").count()
    assert all(r["accuracy"] == pytest.approx(r["correct"] / r["test_rows"]) for r in found)
    assert training.cross_validate(rows.where("false")).where("accuracy is null").count() == 5


def test_folds_are_trained_side_by_side(spark, monkeypatch):
    rows = spark.createDataFrame([(f"buono {i} bello", i % 2) for i in range(60)], "text string, positive int")
    fit, all_started = training.fit_sentiment, threading.Barrier(3, timeout=60)

    def fit_together(*args, **params):
        all_started.wait()
        return fit(*args, **params)

    monkeypatch.setattr(training, "fit_sentiment", fit_together)
    found = training.cross_validate(rows, folds=3, min_count=1, vector_size=5).collect()
    assert [r["fold"] for r in found] == [1, 2, 3] and sum(r["test_rows"] for r in found) == 60
