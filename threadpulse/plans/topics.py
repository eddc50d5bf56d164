"""Jobs over the landed raw topic (``raw_messages``) and scored topic (``scored_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions.labels import name_polarity
from threadpulse.functions.times import parse_strict_time, utc_date
from threadpulse.operators import messages, serving
from threadpulse.operators.analytics import delay_by_day, delay_quantiles
from threadpulse.operators.sentiment import FixedSentimentModel, least_certain, load_fixed_model, vocabulary_coverage
from threadpulse.plans.model_sql import FIXED_MODEL_SCORING, MODEL_TERMS, NAMED_POLARITY, RAW_DECODED, SCORED_DECODED, STRICT_TIME
from threadpulse.sources.files import read_table
from threadpulse.sources.marks import current_state, write_marked
from threadpulse.sources.store import append_documents, merge_documents, read_documents, reconcile_documents, replace_documents
from threadpulse.sources.workspace import new_run_dir, written


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw topic."""
    return read_table(spark, tables_dir, "raw_messages")


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed scored topic."""
    return read_table(spark, tables_dir, "scored_messages")


def fixed_model(spark: SparkSession, tables_dir: str) -> FixedSentimentModel:
    """The fixed sentiment model from its word-vector and classifier tables."""
    return load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))


def read_raw_topic(spark, tables_dir) -> DataFrame:
    """Raw-topic records with position and the seven scorer fields."""
    return messages.read_raw_topic(raw(spark, tables_dir))


def decode_envelope(spark, tables_dir) -> DataFrame:
    """Raw-topic records decoded into all ten document fields."""
    return messages.decode_documents(raw(spark, tables_dir))


def flatten_envelope(spark, tables_dir) -> DataFrame:
    """The scorer fields with the text column named ``text``."""
    return messages.flatten_envelope(raw(spark, tables_dir))


def encode_rows(spark, tables_dir) -> DataFrame:
    """Decoded raw records re-encoded as flat JSON without null fields."""
    decoded = messages.decode_documents(raw(spark, tables_dir), schemas.SCORER_FIELDS)
    return messages.encode_rows(decoded)


def drop_transport_fields(spark, tables_dir) -> DataFrame:
    """Raw-topic JSON objects without relay transport keys."""
    return messages.drop_transport_fields(raw(spark, tables_dir))


def reject_report(spark, tables_dir) -> DataFrame:
    """Raw-topic records the scorer rejects, counted by reason."""
    return messages.reject_report(raw(spark, tables_dir))


def redelivered_messages(spark, tables_dir) -> DataFrame:
    """Values delivered more than once, with copies and first/last arrival."""
    return messages.redelivered_messages(raw(spark, tables_dir))


def deduplicate_messages(spark, tables_dir) -> DataFrame:
    """One record per distinct value, the first delivered."""
    return messages.deduplicate_messages(raw(spark, tables_dir))


def label_polarity(spark, tables_dir) -> DataFrame:
    """Scored-topic polarity named for the store."""
    decoded = serving.decode_scored(scored(spark, tables_dir))
    return decoded.select("partition", "offset", name_polarity(F.col("polarity")).alias("polarity"))


def parse_document_time(spark, tables_dir) -> DataFrame:
    """Scored-topic document time parsed with the strict pattern."""
    decoded = serving.decode_scored(scored(spark, tables_dir))
    return decoded.select("partition", "offset", parse_strict_time(F.col("document_time")).alias("document_time"))


def conform_serving(spark, tables_dir) -> DataFrame:
    """Scored-topic records converted to store rows."""
    return serving.scored_to_store(scored(spark, tables_dir))


def ingest_delays(spark, tables_dir) -> DataFrame:
    """Broker time minus document time, in seconds, for records whose document time is strict."""
    decoded = messages.decode_documents(raw(spark, tables_dir), ["document_time"], keep=("timestamp",))
    doc_time = parse_strict_time(F.col("document_time"))
    return decoded.select(
        F.col("timestamp").alias("arrival"),
        ((F.unix_micros("timestamp") - F.unix_micros(doc_time)) / F.lit(1_000_000.0)).alias("delay_seconds"),
    ).where(F.col("delay_seconds").isNotNull())


def approx_ingest_delay_quantiles(spark, tables_dir) -> DataFrame:
    """Quantiles of broker time minus document time, over records with a strict time."""
    return delay_quantiles(ingest_delays(spark, tables_dir).select("delay_seconds"))


def ingest_delay_by_day(spark, tables_dir) -> DataFrame:
    """Crawler lag per UTC arrival day: records with a strict time, median and 90th percentile delay."""
    return delay_by_day(ingest_delays(spark, tables_dir))


def scored_documents(records: DataFrame, model: FixedSentimentModel) -> DataFrame:
    """Records with text, decoded to the seven fields and scored 1.0/0.0 (position kept)."""
    decoded = written(messages.decode_documents(records, schemas.SCORER_FIELDS), "decoded-documents")
    return model.score(decoded).select("partition", "offset", *schemas.SCORER_FIELDS, "polarity")


def score_documents(spark, tables_dir) -> DataFrame:
    """Every raw-topic document with text scored by the fixed model."""
    return scored_documents(raw(spark, tables_dir), fixed_model(spark, tables_dir))


def post_comment_polarity(spark, tables_dir) -> DataFrame:
    """Per post, comments on the raw topic the fixed model scores positive and negative."""
    decoded = messages.decode_documents(raw(spark, tables_dir), ["document_type", "parent_document_id", "document_text"],
                                        keep=())
    comments = decoded.where((F.col("document_type") == "comment") & F.col("parent_document_id").isNotNull())
    verdicts = fixed_model(spark, tables_dir).score(written(comments, "decoded-comments"))
    return verdicts.groupBy("parent_document_id").agg(
        F.count_if(F.col("polarity") == 1.0).cast("bigint").alias("positive"),
        F.count_if(F.col("polarity") == 0.0).cast("bigint").alias("negative"),
    )


def rebuild_store(records: DataFrame, model: FixedSentimentModel, store_path: str, rejects_path: str) -> None:
    """Replace the store at ``store_path`` with all raw records scored; rejects go to ``rejects_path``.

    Each record is read and decoded once. A rerun over the same records leaves
    the same current tables, and nothing earlier is deleted.
    """
    judged = written(messages.decode_and_judge(records), "judged-records")
    rejects = judged.where(F.col("reason").isNotNull()).select(*records.columns, "reason")
    write_marked(rejects, rejects_path, removed=current_state(records.sparkSession, rejects_path).parts)
    verdicts = model.score(judged.where(F.col("reason").isNull()).select(*schemas.SCORER_FIELDS))
    replace_documents(serving.conform_serving(verdicts), store_path)


def backfill_serving_table(spark, tables_dir, store_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Rebuild the store from the raw topic with the fixed model; return it read back."""
    run = new_run_dir(spark, "backfill") if store_path is None or rejects_path is None else None
    store_path = store_path or f"{run}/store"
    rejects_path = rejects_path or f"{run}/rejects"
    rebuild_store(raw(spark, tables_dir), fixed_model(spark, tables_dir), store_path, rejects_path)
    return read_documents(spark, store_path)


def upsert_serving_documents(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Merge conformed scored messages into the store by document id; write and read back.

    The store at ``output`` begins with the indexed documents unless it holds some. Only days with
    rescored documents are written anew.
    """
    output = output or new_run_dir(spark, "upserted-store")
    append_documents(read_table(spark, tables_dir, "indexed_documents"), output, "indexed-documents")
    latest = serving.latest_updates(
        serving.scored_to_store(scored(spark, tables_dir), keep=("timestamp", "partition", "offset")))
    merge_documents(latest, latest.select("document_id"), output)
    return read_documents(spark, output)


def model_vocabulary_coverage(spark, tables_dir) -> DataFrame:
    """Per arrival day, how many tokens the fixed model knows, and documents without a known one."""
    decoded = messages.decode_documents(raw(spark, tables_dir), ["document_text"], keep=("timestamp",))
    texts = decoded.where(F.col("document_text").isNotNull()).select(utc_date(F.col("timestamp")).alias("day"), "document_text")
    return vocabulary_coverage(written(texts, "texts-by-day"), read_table(spark, tables_dir, "word_vectors"), "day")


def select_texts_to_label(spark, tables_dir, most: int = 1000) -> DataFrame:
    """The incoming texts that people should label next: new ones whose polarity the fixed model is least sure of."""
    decoded = messages.decode_documents(raw(spark, tables_dir), ["document_text"], keep=())
    texts = (decoded.where(F.col("document_text").isNotNull()).groupBy("document_text")
             .agg(F.count(F.lit(1)).alias("records")))
    labelled = read_table(spark, tables_dir, "labeled_texts").select(F.col("text").alias("document_text"))
    new = written(texts.join(labelled, "document_text", "left_anti"), "unlabelled-texts")
    return least_certain(new, fixed_model(spark, tables_dir), most).select("document_text", "probability", "records")


def repair_store(records: DataFrame, store_path: str) -> DataFrame:
    """Make the store hold each row as often as the scored topic yields it; per changed day the copies added and removed.

    Rows that no record yields stay, since a topic forgets old records.
    """
    return reconcile_documents(serving.scored_to_store(records), store_path)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used to check the jobs above.


READ_RAW_TOPIC_SQL = """
WITH""" + RAW_DECODED + """
SELECT topic, "partition", "offset", "timestamp", document_type, document_id, parent_document_id, user_id,
       username, document_text, document_time FROM decoded
"""

FLATTEN_ENVELOPE_SQL = """
WITH""" + RAW_DECODED + """
SELECT document_type, document_id, parent_document_id, user_id, username, document_text AS text, document_time
FROM decoded
"""

REJECT_REPORT_SQL = """
WITH""" + RAW_DECODED + """
SELECT reason, count(*) AS records FROM (
  SELECT CASE WHEN obj IS NULL THEN 'undecodable' WHEN document_text IS NULL THEN 'no_text' END AS reason
  FROM decoded) WHERE reason IS NOT NULL GROUP BY reason
"""

REDELIVERED_MESSAGES_SQL = """
WITH""" + RAW_DECODED + """
SELECT value, any_value(document_id) AS document_id, count(*) AS copies,
       min(r."timestamp") AS first_timestamp, max(r."timestamp") AS last_timestamp
FROM decoded d JOIN raw_messages r USING ("partition", "offset")
WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

DEDUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS k
  FROM raw_messages WHERE value IS NOT NULL) WHERE k = 1
UNION ALL
SELECT topic, "partition", "offset", "timestamp", key, value FROM raw_messages WHERE value IS NULL
"""

LABEL_POLARITY_SQL = """
WITH""" + SCORED_DECODED + """
SELECT "partition", "offset", """ + NAMED_POLARITY + """ AS polarity FROM flat
"""

PARSE_DOCUMENT_TIME_SQL = """
WITH""" + SCORED_DECODED + """
SELECT "partition", "offset", """ + STRICT_TIME.replace("{t}", "document_time") + """ AS document_time FROM flat
"""

CONFORM_SERVING_SQL = """
WITH""" + SCORED_DECODED + """,
  rows AS (SELECT *, """ + STRICT_TIME.replace("{t}", "document_time") + """ AS t FROM flat
           WHERE NOT regexp_full_match(v, '\\s*\\{\\s*\\}\\s*'))
SELECT document_type, document_id, parent_document_id, user_id, username, document_text,
       t AS document_time, """ + NAMED_POLARITY + """ AS polarity, CAST(t AS DATE) AS document_date
FROM rows
"""

SCORE_DOCUMENTS_SQL = """
WITH""" + RAW_DECODED + """,
  docs AS (SELECT "partition" * 10000000000 + "offset" AS rid, document_text AS text FROM decoded),""" + FIXED_MODEL_SCORING + """
SELECT "partition", "offset", document_type, document_id, parent_document_id, user_id, username,
       document_text, document_time, s.polarity
FROM decoded d JOIN scored s ON s.rid = d."partition" * 10000000000 + d."offset"
"""

POST_COMMENT_POLARITY_SQL = """
WITH""" + RAW_DECODED + """,
  docs AS (SELECT "partition" * 10000000000 + "offset" AS rid, document_text AS text FROM decoded
           WHERE document_type = 'comment' AND parent_document_id IS NOT NULL),""" + FIXED_MODEL_SCORING + """
SELECT parent_document_id, count(*) FILTER (WHERE s.polarity = 1.0) AS positive,
       count(*) FILTER (WHERE s.polarity = 0.0) AS negative
FROM decoded d JOIN scored s ON s.rid = d."partition" * 10000000000 + d."offset"
GROUP BY parent_document_id
"""

BACKFILL_SERVING_TABLE_SQL = """
WITH""" + RAW_DECODED + """,
  docs AS (SELECT "partition" * 10000000000 + "offset" AS rid, document_text AS text FROM decoded),""" + FIXED_MODEL_SCORING + """,
  rows AS (SELECT d.*, s.polarity AS p, """ + STRICT_TIME.replace("{t}", "d.document_time") + """ AS t
           FROM decoded d JOIN scored s ON s.rid = d."partition" * 10000000000 + d."offset")
SELECT document_type, document_id, parent_document_id, user_id, username, document_text,
       t AS document_time, CASE WHEN p = 1.0 THEN 'positive' ELSE 'negative' END AS polarity,
       CAST(t AS DATE) AS document_date
FROM rows
"""

MODEL_VOCABULARY_COVERAGE_SQL = """
WITH""" + RAW_DECODED + """,
  docs AS (SELECT CAST(r."timestamp" AS DATE) AS day, """ + MODEL_TERMS.replace("{text}", "document_text") + """ AS terms
           FROM decoded JOIN raw_messages r USING ("partition", "offset") WHERE document_text IS NOT NULL),
  known AS (SELECT list(word) AS words FROM word_vectors),
  counts AS (SELECT day, len(terms) AS tokens, len(list_filter(terms, lambda t: list_contains(words, t))) AS known
             FROM docs, known)
SELECT day, count(*) AS documents, sum(tokens)::BIGINT AS tokens, sum(known)::BIGINT AS known_tokens,
       sum(known) / nullif(sum(tokens), 0) AS known_share, count(*) FILTER (WHERE known = 0) AS blind_documents
FROM counts GROUP BY day
"""

SELECT_TEXTS_TO_LABEL_SQL = "WITH" + RAW_DECODED + """,
  docs AS (SELECT document_text AS rid, document_text AS text, count(*) AS records FROM decoded
           WHERE document_text IS NOT NULL
             AND document_text NOT IN (SELECT text FROM labeled_texts WHERE text IS NOT NULL)
           GROUP BY document_text),""" + FIXED_MODEL_SCORING + """
SELECT text AS document_text, probability, records
FROM docs JOIN scored USING (rid) JOIN (SELECT DISTINCT rid FROM hits) USING (rid), classifier c
ORDER BY abs(probability - c.threshold), document_text LIMIT 1000
"""
