"""Streaming jobs run over landed topic tables, returning what they wrote.

Each job reads a topic table's files as a file stream (``availableNow``:
drain everything that has arrived, then stop), keeps its progress in a fresh
checkpoint under the session's shared folder, and returns its sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.operators.sentiment import load_fixed_model
from threadpulse.sources.files import read_table
from threadpulse.sources.marks import read_marked
from threadpulse.sources.store import read_documents
from threadpulse.sources.workspace import new_run_dir
from threadpulse.streaming import jobs


def table_files(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly the files of one table (file streams need a pattern or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _model(spark, tables_dir):
    return load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the raw topic as a stream; return the scored messages written."""
    run = new_run_dir(spark, "score-stream")
    records = jobs.topic_stream(spark, table_files(tables_dir, "raw_messages"))
    jobs.await_all(jobs.score(records, _model(spark, tables_dir), f"{run}/scored", f"{run}/rejects", f"{run}/_checkpoints"))
    out = read_marked(spark, f"{run}/scored")
    return out.select(*schemas.SCORER_FIELDS, "polarity")


def index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the scored topic as a stream into a date-partitioned store; return the store."""
    run = new_run_dir(spark, "index-stream")
    records = jobs.topic_stream(spark, table_files(tables_dir, "scored_messages"))
    jobs.await_all(jobs.index(records, f"{run}/store", f"{run}/rejects", f"{run}/_checkpoints"))
    return read_documents(spark, f"{run}/store")


def score_and_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic to store in one stream; return the store."""
    run = new_run_dir(spark, "score-and-index")
    records = jobs.topic_stream(spark, table_files(tables_dir, "raw_messages"))
    jobs.await_all(
        jobs.score_and_index(records, _model(spark, tables_dir), f"{run}/store", f"{run}/rejects", f"{run}/_checkpoints")
    )
    return read_documents(spark, f"{run}/store")


def live_post_polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running positive/negative comment counts per post; return the final state."""
    run = new_run_dir(spark, "live-post-counts")
    records = jobs.topic_stream(spark, table_files(tables_dir, "scored_messages"))
    jobs.await_all([jobs.live_post_polarity_counts(records, f"{run}/changelog", f"{run}/_checkpoint")])
    return _latest_or_empty(spark, f"{run}/changelog", ["parent_document_id"],
                            "parent_document_id string, positive bigint, negative bigint")


def live_polarity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly counts per polarity; return the final state."""
    run = new_run_dir(spark, "live-timeline")
    records = jobs.topic_stream(spark, table_files(tables_dir, "scored_messages"))
    jobs.await_all([jobs.live_polarity_timeline(records, f"{run}/changelog", f"{run}/_checkpoint")])
    return _latest_or_empty(spark, f"{run}/changelog", ["bucket_start", "polarity"],
                            "bucket_start timestamp, polarity string, documents bigint")


def _latest_or_empty(spark: SparkSession, changelog: str, keys: list[str], schema: str) -> DataFrame:
    """The counters' current state; empty when no micro-batch has written a changelog yet."""
    from pyspark.errors import AnalysisException

    names = [f.split()[0] for f in schema.split(",")]
    try:
        out = jobs.latest_counts(spark, changelog, keys)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return out.select(*[F.col(n) for n in names])
