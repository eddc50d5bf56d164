"""Streaming jobs. Each returns the started ``StreamingQuery`` objects.

The transformations are the batch operators, applied to each micro-batch.
Accepted rows and rejects come from one read of it. Every target is a folder
or a ``KafkaTopic``; the store is always a folder. No job keeps state except
the live counters, which aggregate without a watermark because late records
must still be counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse import schemas
from threadpulse.functions import envelopes
from threadpulse.functions.labels import name_polarity
from threadpulse.functions.times import parse_strict_time, utc_hour
from threadpulse.operators import messages, serving
from threadpulse.operators.sentiment import FixedSentimentModel
from threadpulse.plans.collection import QUARANTINED, VALID, collected_documents
from threadpulse.sources.batches import write_batch
from threadpulse.sources.store import append_documents
from threadpulse.sources.topics import KafkaTopic, LandedTopic


Target = str | KafkaTopic | LandedTopic


@dataclass
class Trigger:
    """How a stream runs: ``available_now`` drains what has arrived then stops; else a fixed interval, or at once."""

    available_now: bool = True
    processing_time: str | None = None

    def options(self) -> dict:
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {"availableNow": True} if self.available_now else {"processingTime": "0 seconds"}


def _batch_by_batch(records: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, trigger: Trigger,
                    name: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> list[StreamingQuery]:
    """Call ``write`` with each micro-batch and its name, which a replay repeats and no other stream uses.

    ``prepare`` does the work that several outputs of a micro-batch share. Its result is kept until all are
    written, in place of the micro-batch itself.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write_named(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch).persist()
        try:
            write(prepared, f"{stream}-{batch_id}")
        finally:
            prepared.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger.options())
    return [writer.foreachBatch(write_named).queryName(name).start()]


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic (files of topic records) read as a stream from the first file."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Text lines arriving in a landing folder, one record per line."""
    return spark.readStream.text(path)


def relay_envelopes(lines: DataFrame, sink: Target, rejects: Target, checkpoint_root: str,
                    trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Relay JSON-object lines without transport fields; other lines go to rejects."""

    def parse(batch: DataFrame) -> DataFrame:
        parsed = envelopes.evaluate_once(batch, ["value"], relayed=envelopes.drop_top_level_keys(F.col("value")))
        return parsed.select("relayed", F.when(F.col("relayed").isNull(), F.col("value")).alias("rejected"))

    def write(parsed: DataFrame, name: str) -> None:
        write_batch(parsed.where(F.col("relayed").isNotNull()).select(F.col("relayed").alias("value")), sink, name)
        write_batch(parsed.where(F.col("relayed").isNull()).select(F.col("rejected").alias("value")), rejects, name)

    return _batch_by_batch(lines, write, f"{checkpoint_root}/relay", trigger, "relay_envelopes", parse)


def _for_batches(model: FixedSentimentModel) -> FixedSentimentModel:
    """The model with the work done that all micro-batches share."""
    return model.with_stored_scores() if isinstance(model, FixedSentimentModel) else model


def scored_messages(decoded: DataFrame, model: FixedSentimentModel) -> DataFrame:
    """Decoded records with text, scored: position, seven fields, polarity and the flat JSON value.

    ``model`` is a ``FixedSentimentModel`` or a ``training.PipelineScorer``.
    """
    verdicts = model.score(decoded.select("partition", "offset", *schemas.SCORER_FIELDS)).select(
        "partition", "offset", *schemas.SCORER_FIELDS, "polarity")
    value = envelopes.encode_flat(*[F.col(c) for c in schemas.SCORER_FIELDS], F.col("polarity"))
    return verdicts.withColumn("value", value)


def score(records: DataFrame, model: FixedSentimentModel, sink: Target, rejects: Target,
          checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Score raw records continuously; undecodable or textless records go to rejects.

    A folder keeps the record position beside the published flat JSON
    ``value``; a topic gets only the value.
    """
    model = _for_batches(model)

    def decode(batch: DataFrame) -> DataFrame:
        decoded = messages.decode_documents(batch, schemas.SCORER_FIELDS, keep=batch.columns)
        # Rejects have no text, and only they are written with the value that came.
        return decoded.withColumn("value", F.when(F.col("document_text").isNull(), F.col("value")))

    def write(decoded: DataFrame, name: str) -> None:
        # Scoring reads the decoded records twice at a time. The rejects come first, so that they are kept by then.
        without_text = decoded.where(F.col("document_text").isNull()).drop(*schemas.SCORER_FIELDS)
        write_batch(messages.rejected(without_text), rejects, name)
        write_batch(scored_messages(decoded, model), sink, name)

    return _batch_by_batch(records, write, f"{checkpoint_root}/score", trigger, "score_stream", decode)


def index(records: DataFrame, store: str, rejects: Target, checkpoint_root: str,
          trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Append scored-topic records to the store's current version; non-objects and ``{}`` go to rejects."""

    def write(batch: DataFrame, name: str) -> None:
        append_documents(serving.scored_to_store(batch), store, name)
        write_batch(serving.scored_rejects(batch), rejects, name)

    return _batch_by_batch(records, write, f"{checkpoint_root}/index", trigger, "index_stream")


def score_and_index(records: DataFrame, model: FixedSentimentModel, store: str, rejects: Target,
                    checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Raw topic straight to the store: decode, score, name polarity, parse time, write by date."""

    model = _for_batches(model)

    def write(judged: DataFrame, name: str) -> None:
        # As in ``score``, the rejects come first, so that the decoded records are kept when scoring reads them twice.
        write_batch(judged.where(F.col("reason").isNotNull()).drop(*schemas.SCORER_FIELDS), rejects, name)
        accepted = judged.where(F.col("reason").isNull()).select(*schemas.SCORER_FIELDS)
        append_documents(serving.conform_serving(model.score(accepted)), store, name)

    return _batch_by_batch(records, write, f"{checkpoint_root}/store", trigger, "score_and_index",
                           messages.decode_and_judge)


def collect(threads: DataFrame, target_lists: DataFrame, landing: Target, quarantine: Target,
            checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Collect thread files as they arrive: valid envelopes to ``landing``, invalid ones to ``quarantine``."""

    def write(docs: DataFrame, name: str) -> None:
        valid = docs.where(F.col("status") == VALID)
        write_batch(valid.select("document_type", "document_id", "parent_document_id", "value"), landing, name)
        write_batch(docs.where(F.col("status") == QUARANTINED).drop("status"), quarantine, name)

    return _batch_by_batch(threads, write, f"{checkpoint_root}/collect", trigger, "collect_threads",
                           lambda batch: collected_documents(batch, target_lists))


def publish_raw_topic(threads: DataFrame, lines: DataFrame, target_lists: DataFrame, topic: KafkaTopic | LandedTopic,
                      quarantine: Target, rejects: Target, checkpoint_root: str,
                      trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Feed the raw topic from two sides: collected thread documents, and relayed envelope lines.

    Each feed has a checkpoint of its own and resumes from it. Its records carry a mark, so that those of a
    batch that is published again after a failure are recognised (see ``sources.batches``). Invalid documents
    go to ``quarantine`` and lines that are no JSON objects to ``rejects``.
    """
    return (collect(threads, target_lists, topic, quarantine, checkpoint_root, trigger)
            + relay_envelopes(lines, topic, rejects, checkpoint_root, trigger))


def _changelog_writer(path: str):
    """foreachBatch body: write the keys a micro-batch updated to ``path/batch_id=N/attempt=<id>``.

    A batch replayed after a failure recomputes the same rows from the same
    offsets and state, so a second attempt's folder holds the same values and
    reading the latest row per key is unaffected; nothing is overwritten.
    """
    import uuid

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def _running_counts(counts: DataFrame, changelog: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    opts = trigger.options()
    if opts:
        writer = writer.trigger(**opts)
    return writer.foreachBatch(_changelog_writer(changelog)).queryName(name).start()


def live_post_polarity_counts(records: DataFrame, changelog: str, checkpoint: str,
                              trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running positive/negative comment counts per post from scored-topic records."""
    decoded = serving.decode_scored(records, keep=())
    named = name_polarity(F.col("polarity"))
    counts = (
        decoded.where(F.col("parent_document_id").isNotNull())
        .groupBy("parent_document_id")
        .agg(
            F.count_if(named == "positive").cast("bigint").alias("positive"),
            F.count_if(named == "negative").cast("bigint").alias("negative"),
        )
    )
    return _running_counts(counts, changelog, checkpoint, trigger, "live_post_polarity_counts")


def live_polarity_timeline(records: DataFrame, changelog: str, checkpoint: str,
                           trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running hourly counts per polarity by document time; late records update their hour."""
    decoded = serving.decode_scored(records, keep=())
    time = parse_strict_time(F.col("document_time"))
    counts = (
        decoded.select(utc_hour(time).alias("bucket_start"), name_polarity(F.col("polarity")).alias("polarity"))
        .where(F.col("bucket_start").isNotNull())
        .groupBy("bucket_start", "polarity")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    return _running_counts(counts, changelog, checkpoint, trigger, "live_polarity_timeline")


def latest_counts(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The current state of a running count: per key, the row of the latest batch that updated it."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c not in ("batch_id", "attempt")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in values])


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for ``availableNow`` queries to drain and stop, raising the first failure."""
    for q in queries:
        if timeout_seconds is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_seconds)
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


__all__ = [
    "Trigger",
    "topic_stream",
    "lines_stream",
    "relay_envelopes",
    "score",
    "index",
    "score_and_index",
    "collect",
    "publish_raw_topic",
    "live_post_polarity_counts",
    "live_polarity_timeline",
    "latest_counts",
    "await_all",
]
