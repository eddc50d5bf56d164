"""Micro-batches written once each, to a folder or a Kafka topic.

A stream that restarts after a failure replays its last micro-batch. In a folder a mark says which
batches are complete (see ``sources.marks``), so a replay completes a half-written one and skips a
complete one. A broker has no such mark. There each record carries one of its own in a header, by
which ``drop_replayed`` recognises records that a replay published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.sources.marks import write_marked
from threadpulse.sources.topics import KafkaTopic, LandedTopic

RECORD_MARK = "record"


def broker_records(df: DataFrame, topic: str, batch: str) -> DataFrame:
    """The ``value`` column as records for a topic, each marked with its batch, digest and copy number.

    Equal values of a batch are numbered, so they stay separate records, and a replay of the batch
    marks its records alike in whatever order they come.
    """
    digest = F.sha2(F.col("value").cast("binary"), 256)
    copy = F.row_number().over(Window.partitionBy("value").orderBy(F.lit(0)))
    mark = F.concat_ws("/", F.lit(batch), digest, copy)
    header = F.struct(F.lit(RECORD_MARK).alias("key"), mark.cast("binary").alias("value"))
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.col("value").cast("string").alias("value"), F.array(header).alias("headers"))


def drop_replayed(records: DataFrame) -> DataFrame:
    """Topic records, read with their ``headers``, without those that a replay published again."""
    mark = F.get(F.filter("headers", lambda h: h["key"] == RECORD_MARK), F.lit(0))["value"]
    marked = records.withColumn("_mark", mark)
    once = marked.where("_mark is not null").dropDuplicates(["_mark"])
    return once.unionByName(marked.where("_mark is null")).drop("_mark")


def write_batch(df: DataFrame, target: str | KafkaTopic | LandedTopic, batch: str, partition_by: list[str] | None = None) -> None:
    """Write one batch to a folder unless it is complete there, or its ``value`` column to a topic."""
    if isinstance(target, KafkaTopic):
        (broker_records(df, target.topic, batch).write.format("kafka")
         .options(**target.options(), includeHeaders="true").save())
    elif isinstance(target, LandedTopic):
        write_marked(broker_records(df, target.topic, batch), target.folder, name=batch)
    else:
        write_marked(df, target, partition_by, batch)
