"""Streams give the batch result, resume from their checkpoints, and survive bad messages."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from threadpulse import schemas
from threadpulse.functions.labels import name_polarity
from threadpulse.functions.times import parse_strict_time, utc_hour
from threadpulse.operators import serving
from threadpulse.plans import topics
from threadpulse.sources.marks import read_marked
from threadpulse.sources.store import append_documents, read_documents, replace_documents
from threadpulse.sources.topics import kafka_sink_options, kafka_source_options
from threadpulse.streaming import jobs, tables


def test_score_stream_equals_batch(spark):
    path = data_dir("sf0.01")
    batch = topics.score_documents(spark, path).select(*schemas.SCORER_FIELDS, "polarity")
    assert spark_rows(tables.score_stream(spark, path)) == spark_rows(batch)


def test_index_stream_equals_batch(spark):
    path = data_dir("odd")
    assert spark_rows(tables.index_stream(spark, path)) == spark_rows(topics.conform_serving(spark, path))


def test_score_and_index_stream_equals_backfill(spark):
    path = data_dir("sf0.01")
    assert spark_rows(tables.score_and_index_stream(spark, path)) == spark_rows(topics.backfill_serving_table(spark, path))


def test_live_counters_equal_batch_aggregates(spark):
    path = data_dir("odd")
    decoded = serving.decode_scored(topics.scored(spark, path), keep=())
    named = name_polarity(F.col("polarity"))
    per_post = decoded.where("parent_document_id IS NOT NULL").groupBy("parent_document_id").agg(
        F.count_if(named == "positive").cast("bigint").alias("positive"),
        F.count_if(named == "negative").cast("bigint").alias("negative"),
    )
    assert spark_rows(tables.live_post_polarity_counts(spark, path)) == spark_rows(per_post)
    timeline = (
        decoded.select(parse_strict_time(F.col("document_time")).alias("t"), named.alias("polarity"))
        .where("t IS NOT NULL")
        .groupBy(utc_hour(F.col("t")).alias("bucket_start"), "polarity")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    assert spark_rows(tables.live_polarity_timeline(spark, path)) == spark_rows(timeline)


def test_restart_continues_without_repeats_and_survives_bad_messages(spark):
    run = tempfile.mkdtemp(prefix="restart-")
    landing, sink, rejects, ckpt = f"{run}/raw", f"{run}/scored", f"{run}/rejects", f"{run}/ckpt"
    model = topics.fixed_model(spark, data_dir("sf0.001"))
    records = topics.raw(spark, data_dir("sf0.001"))
    # Made-up broken messages placed between good ones.
    bad = spark.createDataFrame(
        [("scraper", 9, 1, None, None, bytearray(b"{truncated")), ("scraper", 9, 2, None, None, bytearray(b"{}")),
         ("scraper", 9, 3, None, None, None), ("scraper", 9, 4, None, None, bytearray(b'{"data":{"document_id":"x"}}'))],
        schemas.TOPIC_RECORD,
    )
    early = F.col("timestamp") < F.lit("2024-04-01 00:00:00").cast("timestamp")
    first = records.where(early).unionByName(bad)
    second = records.where(~early)
    first.write.parquet(landing, mode="append")
    jobs.await_all(jobs.score(jobs.topic_stream(spark, landing), model, sink, rejects, ckpt))
    after_first = read_marked(spark, sink).count()
    second.write.parquet(landing, mode="append")
    jobs.await_all(jobs.score(jobs.topic_stream(spark, landing), model, sink, rejects, ckpt))
    out = read_marked(spark, sink)
    batch = topics.scored_documents(records, model)
    assert Counter((r["partition"], r["offset"]) for r in out.collect()) == Counter(
        (r["partition"], r["offset"]) for r in batch.collect())
    assert after_first == topics.scored_documents(records.where(early), model).count()
    assert read_marked(spark, rejects).where("partition = 9").count() == 4


def test_relay_rejects_lines_that_are_not_objects(spark):
    run = tempfile.mkdtemp(prefix="relay-")
    landing = f"{run}/landing"
    # Made-up relay lines: one with transport fields, then junk.
    lines = ['{"host":"h","@version":"1","data":{"a":1}}', "not json", "[1]", '{"data":null}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(landing)
    jobs.await_all(jobs.relay_envelopes(jobs.lines_stream(spark, landing), f"{run}/out", f"{run}/rejects", f"{run}/c"))
    import json

    relayed = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in read_marked(spark, f"{run}/out").collect())
    assert relayed == sorted([json.dumps({"data": {"a": 1}}), json.dumps({"data": None})])
    assert read_marked(spark, f"{run}/rejects").count() == 2


def test_kafka_options():
    src = kafka_source_options("b:9092", "scraper", max_offsets_per_trigger=1000)
    assert src["startingOffsets"] == "earliest" and src["failOnDataLoss"] == "false"
    assert src["subscribe"] == "scraper" and src["maxOffsetsPerTrigger"] == "1000"
    sink = kafka_sink_options("b:9092", "spark", "/ckpt")
    assert sink == {"kafka.bootstrap.servers": "b:9092", "topic": "spark", "checkpointLocation": "/ckpt"}


def test_live_counts_resume_from_checkpoint(spark):
    path = data_dir("sf0.01")
    run = tempfile.mkdtemp(prefix="live-resume-")
    landing, changelog, ckpt = f"{run}/scored", f"{run}/changelog", f"{run}/ckpt"
    records = topics.scored(spark, path)
    early = F.col("timestamp") < F.lit("2024-04-01 00:00:00").cast("timestamp")
    for part in (records.where(early), records.where(~early)):
        part.write.parquet(landing, mode="append")
        jobs.await_all([jobs.live_post_polarity_counts(jobs.topic_stream(spark, landing), changelog, ckpt)])
    got = jobs.latest_counts(spark, changelog, ["parent_document_id"]).select("parent_document_id", "positive", "negative")
    assert spark_rows(got) == spark_rows(tables.live_post_polarity_counts(spark, path))
    batches = spark.read.parquet(changelog).select("batch_id").distinct().count()
    assert batches >= 2


def test_generic_stream_reader_and_writer_round_trip(spark):
    from threadpulse.sources.files import read_threads
    from threadpulse.sources.topics import read_stream, write_stream

    run = tempfile.mkdtemp(prefix="generic-")
    path = data_dir("sf0.001")
    spark.read.parquet(f"{path}/threads.parquet").write.parquet(f"{run}/in")
    stream = read_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, schema=schemas.RAW_THREAD, path=f"{run}/in")
    q = write_stream(stream.select("post_id", "text"), "parquet",
                     {"path": f"{run}/out", "checkpointLocation": f"{run}/ckpt"}, trigger={"availableNow": True})
    q.awaitTermination()
    assert spark_rows(spark.read.parquet(f"{run}/out")) == spark_rows(
        read_threads(spark, f"{path}/threads.parquet").select("post_id", "text"))
    assert read_threads(spark, f"{run}/in", stream=True).isStreaming


def test_streams_score_with_a_vocabulary_of_any_size(spark, tmp_path):
    path = data_dir("sf0.001")
    model = topics.fixed_model(spark, path)
    # Made-up words beside the known ones.
    filler = spark.range(250_000).select(
        F.concat(F.lit("filler"), "id").alias("word"), F.array_repeat(F.lit(1.0).cast("float"), 100).alias("vector"))
    model.word_vectors = model.word_vectors.select("word", "vector").union(filler)
    topics.raw(spark, path).write.parquet(f"{tmp_path}/raw")
    jobs.await_all(jobs.score(jobs.topic_stream(spark, f"{tmp_path}/raw"), model, f"{tmp_path}/scored",
                              f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    columns = [*schemas.SCORER_FIELDS, "polarity"]
    assert spark_rows(read_marked(spark, f"{tmp_path}/scored").select(*columns)) == spark_rows(
        topics.score_documents(spark, path).select(*columns))


def test_indexing_into_a_rebuilt_store_adds_each_row_once(spark, tmp_path):
    path, store = data_dir("sf0.001"), f"{tmp_path}/store"
    rows = spark.read.parquet(f"{path}/indexed_documents.parquet")
    replace_documents(rows.limit(10), store)
    append_documents(rows.limit(7), store)
    for _ in range(2):  # the second replays the named batch
        append_documents(rows.limit(5), store, "replayed")
    records = jobs.topic_stream(spark, tables.table_files(path, "scored_messages"))
    jobs.await_all(jobs.index(records, store, f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    assert read_documents(spark, store).count() == 22 + topics.conform_serving(spark, path).count()


@pytest.fixture
def written_plans(monkeypatch):
    """Per output of a stream's micro-batches, in order, the plan above what was kept of the micro-batch."""
    plans, write = [], jobs.write_batch

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        write(df, *args)

    monkeypatch.setattr(jobs, "write_batch", noted)
    return plans


def test_lines_are_parsed_once_for_both_outputs(spark, tmp_path, written_plans):
    # Made-up relay lines: whole objects, one of them twice, then junk and an empty line.
    lines = ['{"host":"h","data":{"a":1}}', '{"host":"h","data":{"a":1}}', '{"data":null}', "junk", "junk", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/in")
    jobs.await_all(jobs.relay_envelopes(jobs.lines_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out",
                                        f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    assert len(written_plans) == 2 and not any("from_json" in plan or "Generate" in plan for plan in written_plans)
    assert sorted(r["value"] for r in read_marked(spark, f"{tmp_path}/out").collect()) == [
        '{"data":null}', '{"data":{"a":1}}', '{"data":{"a":1}}']
    assert sorted(r["value"] for r in read_marked(spark, f"{tmp_path}/rejects").collect()) == ["", "junk", "junk"]


def test_threads_are_selected_and_flattened_once_for_both_outputs(spark, tmp_path, written_plans):
    # Made-up exports: a watched post twice, one without an id, one that nobody watches; none has all its fields.
    comment = ("c1", "url", "u2", "Ada", "2024-03-01 10:00:00", "ciao", None)
    posts = [(i, "url", "u1", "Bo", "2024-03-01 09:00:00", "testo", None, None, [comment]) for i in ("p1", "p1", None, "p2")]
    spark.createDataFrame(posts, schemas.RAW_THREAD).write.parquet(f"{tmp_path}/in")
    targets = spark.createDataFrame([(1, None, None, "p1 p1"), (2, None, None, None)], schemas.TARGET_LIST)
    stream = spark.readStream.schema(schemas.RAW_THREAD).parquet(f"{tmp_path}/in")
    jobs.await_all(jobs.collect(stream, targets, f"{tmp_path}/out", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"))
    assert len(written_plans) == 2 and not any("Join" in plan or "Generate" in plan for plan in written_plans)
    assert [r["document_id"] for r in read_marked(spark, f"{tmp_path}/out").collect()] == ["c1", "c1"]
    invalid = read_marked(spark, f"{tmp_path}/quarantine").collect()
    assert [(r["document_id"], r["errors"]) for r in invalid] == [("p1", ["shares", "reactions"])] * 2


def topic_records(spark, path):
    """Records made up for the test: one delivered twice, an empty text, and five without text, one of them damaged."""
    values = ['{"data":{"document_id":"a","document_text":"che bello","document_time":"2024-03-01 10:00:00"}}'] * 2 + [
        '{"data":{"document_id":"b","document_text":""}}', '{"data":{"document_id":"c"}}', '{"data":null}', "{}", "{cut", None]
    rows = [("scraper", 0, n, None, None, v and bytearray(v.encode())) for n, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.TOPIC_RECORD).write.parquet(path)
    return jobs.topic_stream(spark, path)


REASONS = {3: "no_text", 4: "undecodable", 5: "undecodable", 6: "undecodable", 7: "undecodable"}


def test_records_are_decoded_once_for_scores_and_rejects(spark, tmp_path, written_plans):
    records = topic_records(spark, f"{tmp_path}/raw")
    jobs.await_all(jobs.score(records, topics.fixed_model(spark, data_dir("sf0.001")), f"{tmp_path}/scored",
                              f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    rejects, scored = written_plans
    assert "from_json" not in scored and "Filter isnull(document_text" in rejects.split("Generate")[-1]
    found = read_marked(spark, f"{tmp_path}/scored").collect()
    assert sorted((r["offset"], r["document_id"], r["document_text"]) for r in found) == [
        (0, "a", "che bello"), (1, "a", "che bello"), (2, "b", "")]
    rejected = read_marked(spark, f"{tmp_path}/rejects")
    assert rejected.columns == [*schemas.TOPIC_RECORD.fieldNames(), "reason"]
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == REASONS
    assert {r["offset"]: r["value"] and bytes(r["value"]) for r in rejected.collect()}[6] == b"{cut"


def test_scoring_into_the_store_keeps_decoded_records_only(spark, tmp_path, monkeypatch):
    def persisted():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    steps, kept = [], []
    for name in ("write_batch", "append_documents"):
        def noted(df, *args, name=name, write=getattr(jobs, name)):
            steps.append(name)
            write(df, *args)
            kept.append(len(persisted() - before))

        monkeypatch.setattr(jobs, name, noted)
    records = topic_records(spark, f"{tmp_path}/raw")
    before = persisted()
    jobs.await_all(jobs.score_and_index(records, topics.fixed_model(spark, data_dir("sf0.001")), f"{tmp_path}/store",
                                        f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"))
    # The first output reads the records once, and so fills what the second reads twice.
    assert steps == ["write_batch", "append_documents"] and kept == [1, 1]
    stored = read_documents(spark, f"{tmp_path}/store").collect()
    assert sorted((r["document_id"], r["document_text"], str(r["document_date"])) for r in stored) == [
        ("a", "che bello", "2024-03-01"), ("a", "che bello", "2024-03-01"), ("b", "", "None")]
    rejected = read_marked(spark, f"{tmp_path}/rejects")
    assert rejected.columns == [*schemas.TOPIC_RECORD.fieldNames(), "reason"]
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == REASONS


def test_stored_word_scores_judge_texts_alike_without_the_vectors(spark):
    model = topics.fixed_model(spark, data_dir("sf0.001"))
    known = model.word_vectors.first()["word"]
    texts = spark.createDataFrame([(f"{known} {known} zzz",), (known,), (known,), ("",), (None,)], "document_text string")
    stored = model.with_stored_scores().score(texts)
    assert "vector" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert spark_rows(stored) == spark_rows(model.score(texts)) and stored.count() == 4
