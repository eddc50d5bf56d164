"""Readers and writers: the labelled CSV and the date-partitioned store."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from threadpulse import schemas
from threadpulse.sources.files import read_labeled_csv, write_labeled_csv
from threadpulse.sources.batches import broker_records, drop_replayed
from threadpulse.sources.marks import current_state, read_parts, write_marked
from threadpulse.sources.store import (
    append_documents, compact_documents, erase_users, merge_documents, read_documents, replace_documents)


def test_labelled_csv_round_trip_keeps_quotes_breaks_nulls_and_empties(spark):
    # Made-up training rows with commas, doubled quotes, line breaks, padding, empties and nulls.
    rows = [
        ('Bello, "davvero" bello', "1"),
        ("riga uno\nriga due", " 1"),
        ("", "1.0"),
        (None, "0"),
        ("  spazi  ", ""),
        ("emoji 😀", None),
        ("ripetuto", "yes"),
        ("ripetuto", "yes"),
    ]
    df = spark.createDataFrame(rows, schemas.LABELED_TEXT)
    path = tempfile.mkdtemp(prefix="csv-") + "/labelled"
    write_labeled_csv(df, path)
    assert Counter(tuple(r) for r in read_labeled_csv(spark, path).collect()) == Counter(rows)


def test_append_adds_rows_and_dates_prune(spark):
    store = spark.read.parquet(f"{data_dir('sf0.001')}/indexed_documents.parquet")
    path = tempfile.mkdtemp(prefix="append-") + "/store"
    append_documents(store, path)
    append_documents(store, path)
    back = read_documents(spark, path)
    once = spark_rows(store)
    assert spark_rows(back) == Counter({k: 2 * v for k, v in once.items()})
    day = store.where("document_date IS NOT NULL").select("document_date").first()["document_date"]
    one_day = back.where(F.col("document_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(document_date" in one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == 2 * store.where(F.col("document_date") == F.lit(day)).count()


def indexed(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/indexed_documents.parquet").cache()


def test_replacing_deletes_nothing(spark, tmp_path):
    rows, path = indexed(spark), f"{tmp_path}/store"
    replace_documents(rows, path)
    earlier = current_state(spark, path).parts
    replace_documents(rows.limit(10), path)
    assert read_documents(spark, path).count() == 10
    assert spark_rows(read_parts(spark, path, earlier, schemas.SERVING).select(*rows.columns)) == spark_rows(rows)


def test_a_half_written_batch_is_completed_on_replay(spark, tmp_path, monkeypatch):
    rows, path = indexed(spark), f"{tmp_path}/store"
    append_documents(rows.limit(5), path, "first")
    # The writer dies when some files of the batch are in place and others are not.
    rows.limit(50).write.partitionBy("document_date").parquet(f"{path}/_data/write=died")
    assert read_documents(spark, path).count() == 5
    for _ in range(2):  # the second time it is complete
        append_documents(rows, path, "second")
    assert read_documents(spark, path).count() == 5 + rows.count()


def test_a_plainly_written_store_is_taken_over(spark, tmp_path):
    rows, path = indexed(spark), f"{tmp_path}/store"
    rows.write.partitionBy("document_date").parquet(path)
    assert spark_rows(read_documents(spark, path)) == spark_rows(rows)
    append_documents(rows, path)
    assert spark_rows(read_documents(spark, path)) == spark_rows(rows.union(rows))
    replace_documents(rows.limit(3), path)
    assert read_documents(spark, path).count() == 3


def test_of_two_writes_that_replace_the_same_part_one_counts(spark, tmp_path):
    rows, path = indexed(spark), f"{tmp_path}/store"
    append_documents(rows, path)
    parts = current_state(spark, path).parts
    write_marked(rows.limit(3), path, ["document_date"], removed=parts)
    with pytest.raises(RuntimeError):
        write_marked(rows.limit(4), path, ["document_date"], removed=parts)
    assert read_documents(spark, path).count() == 3


def test_merging_rewrites_only_days_that_change(spark, tmp_path):
    rows, path = indexed(spark), f"{tmp_path}/store"
    append_documents(rows, path)
    before = current_state(spark, path).parts
    old = rows.where("document_id is not null and document_date is not null").first()
    new = rows.where(F.col("document_id") == old["document_id"]).limit(1).withColumn("document_text", F.lit("edited"))
    days = {str(r["document_date"]) for r in rows.where(F.col("document_id") == old["document_id"]).collect()}
    rewritten = merge_documents(new, new.select("document_id"), path)
    assert {part.rsplit("=", 1)[1] for part in rewritten} == days
    assert current_state(spark, path).parts >= before - rewritten
    rest = rows.where(~F.col("document_id").eqNullSafe(F.lit(old["document_id"])))
    assert spark_rows(read_documents(spark, path)) == spark_rows(rest.union(new))


@pytest.mark.parametrize("file_bytes", [128 << 20, 6_000])
def test_compaction_keeps_rows_and_settles(spark, tmp_path, file_bytes):
    rows, path = indexed(spark), f"{tmp_path}/store"
    for part in rows.randomSplit([1.0] * 4, seed=1):
        append_documents(part, path)
    first = compact_documents(spark, path, file_bytes).collect()
    assert sum(r["documents"] for r in first) == rows.count()
    assert all(r["files_after"] <= r["files_before"] for r in first) and any(r["files_before"] > 1 for r in first)
    if file_bytes > 6_000:
        assert {r["files_after"] for r in first} == {1}
    parts = current_state(spark, path).parts
    second = {r["document_date"]: r for r in compact_documents(spark, path, file_bytes).collect()}
    assert all(second[r["document_date"]]["files_after"] == r["files_after"] for r in first)
    assert current_state(spark, path).parts == parts
    assert spark_rows(read_documents(spark, path)) == spark_rows(rows)
    append_documents(rows.limit(2), path)
    assert read_documents(spark, path).count() == rows.count() + 2


def test_small_days_are_compacted_by_many_tasks(spark, tmp_path):
    rows, path = indexed(spark), f"{tmp_path}/store"
    for part in rows.randomSplit([1.0] * 2, seed=1):
        append_documents(part, path)
    compact_documents(spark, path)
    writers = {file.rsplit("/", 1)[1].split("-")[1] for file in read_documents(spark, path).inputFiles()}
    assert len(writers) >= spark.sparkContext.defaultParallelism > 1


def test_erased_rows_are_in_no_file(spark, tmp_path):
    rows, path, cleaned = indexed(spark), f"{tmp_path}/store", f"{tmp_path}/cleaned"
    user = rows.where("user_id is not null").first()["user_id"]
    append_documents(rows, path)
    erase_users(spark, path, [user, "nobody"], cleaned)
    assert spark_rows(read_documents(spark, cleaned)) == spark_rows(rows.where(~F.col("user_id").eqNullSafe(F.lit(user))))
    every_file = spark.read.option("recursiveFileLookup", "true").parquet(f"{cleaned}/_data")
    assert every_file.where(F.col("user_id") == user).count() == 0
    with pytest.raises(ValueError):
        erase_users(spark, path, [user], cleaned)


def test_replayed_broker_records_are_recognised(spark):
    batch = spark.createDataFrame([("a",), ("a",), ("b",)], "value string")
    sent = broker_records(batch, "scraper", "stream-7")
    later = broker_records(batch, "scraper", "stream-8")
    unmarked = sent.withColumn("headers", F.lit(None).cast(sent.schema["headers"].dataType))
    topic = sent.limit(2).union(sent).union(later).union(unmarked)
    values = [r["value"] for r in drop_replayed(topic).collect()]
    assert sorted(values) == ["a"] * 6 + ["b"] * 3


def test_rows_appended_after_a_rebuild_are_read(spark, sf0001, tmp_path):
    from threadpulse.sources.store import append_documents, read_documents, replace_documents

    rows = spark.read.parquet(f"{sf0001}/indexed_documents.parquet")
    replace_documents(rows.limit(10), f"{tmp_path}/store")
    append_documents(rows.limit(7), f"{tmp_path}/store")
    assert read_documents(spark, f"{tmp_path}/store").count() == 17


def test_collecting_without_targets_gives_no_rows(spark, sf0001, tmp_path):
    from threadpulse.plans.collection import collect_threads

    for name in ("threads", "target_lists"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table if name == "threads" else table.where("false")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_threads(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
