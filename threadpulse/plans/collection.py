"""Jobs over exported threads and watch lists: flatten, validate, collect, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions.labels import polarity_from_score
from threadpulse.functions.times import truncate_to_second, utc_date
from threadpulse.operators import messages, threads as ops
from threadpulse.operators.roots import resolve_roots
from threadpulse.operators.sentiment import FixedSentimentModel, load_fixed_model
from threadpulse.plans.model_sql import FIXED_MODEL_SCORING, LENIENT_TIME
from threadpulse.sources.files import read_table, table_path
from threadpulse.sources.marks import write_marked
from threadpulse.sources.store import merge_documents, read_documents
from threadpulse.sources.workspace import new_run_dir, written

VALID = "valid"
QUARANTINED = "quarantined"


def threads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported threads, read with the raw thread schema."""
    return spark.read.schema(schemas.RAW_THREAD).parquet(table_path(tables_dir, "threads"))


def targets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch lists."""
    return read_table(spark, tables_dir, "target_lists")


def parse_targets(spark, tables_dir) -> DataFrame:
    """One row per post id named in each watch list."""
    return ops.parse_targets(targets_table(spark, tables_dir))


def missing_targets(spark, tables_dir) -> DataFrame:
    """Per watch list, requested post ids with no exported thread."""
    return ops.missing_targets(targets_table(spark, tables_dir), threads_table(spark, tables_dir))


def normalize_posts(spark, tables_dir) -> DataFrame:
    """Exported posts as normalized documents."""
    return ops.normalize_posts(threads_table(spark, tables_dir))


def explode_comments(spark, tables_dir) -> DataFrame:
    """Top-level comments as normalized documents parented to their post."""
    return ops.explode_comments(threads_table(spark, tables_dir))


def explode_replies(spark, tables_dir) -> DataFrame:
    """Replies as normalized documents parented to their comment."""
    return ops.explode_replies(threads_table(spark, tables_dir))


def flatten_threads(spark, tables_dir) -> DataFrame:
    """Posts and top-level comments in one document feed."""
    return ops.flatten_threads(threads_table(spark, tables_dir))


def flatten_threads_with_replies(spark, tables_dir) -> DataFrame:
    """Posts, comments and replies in one document feed."""
    return ops.flatten_threads(threads_table(spark, tables_dir), replies=True)


def validate_documents(spark, tables_dir) -> DataFrame:
    """The document feed with per-row lists of failing fields."""
    return ops.validate_documents(ops.flatten_threads(threads_table(spark, tables_dir)))


def thread_sizes(spark, tables_dir) -> DataFrame:
    """Per post: exports, distinct comments, replies and commenters."""
    return ops.thread_sizes(threads_table(spark, tables_dir))


def resolve_thread_roots(spark, tables_dir) -> DataFrame:
    """Root post and depth of every document in the feed, replies included."""
    return resolve_roots(ops.flatten_threads(threads_table(spark, tables_dir), replies=True))


def encode_envelope(spark, tables_dir) -> DataFrame:
    """Every thread document wrapped as a raw-topic envelope."""
    docs = ops.flatten_threads(threads_table(spark, tables_dir))
    return messages.encode_documents(docs)


def with_status(validated: DataFrame) -> DataFrame:
    """Tag validated documents ``valid`` or ``quarantined``."""
    return validated.withColumn("status", F.when(F.size("errors") == 0, F.lit(VALID)).otherwise(F.lit(QUARANTINED)))


def split_documents(docs: DataFrame, output: str) -> tuple[str, str]:
    """Write validated documents in one pass into ``status=valid`` and ``status=quarantined``.

    Every row lands in exactly one of the two folders; quarantined rows keep
    their error lists. Returns the two folder paths.
    """
    validated = with_status(ops.validate_documents(docs))
    validated.write.mode("errorifexists").partitionBy("status").parquet(output)
    return f"{output}/status={VALID}", f"{output}/status={QUARANTINED}"


def quarantine_invalid_documents(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Split the flattened feed into valid and quarantined outputs; count failures per reason."""
    output = output or new_run_dir(spark, "validated-documents") + "/documents"
    _, quarantine = split_documents(ops.flatten_threads(threads_table(spark, tables_dir)), output)
    rows = spark.read.parquet(output).where(F.col("status") == QUARANTINED)
    return (
        rows.select("document_type", F.explode("errors").alias("field"))
        .groupBy("document_type", "field")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def collected_documents(threads: DataFrame, target_lists: DataFrame) -> DataFrame:
    """Selected threads flattened and validated, each with its envelope and status."""
    docs = ops.flatten_threads(ops.select_targets(threads, target_lists))
    validated = with_status(ops.validate_documents(docs))
    enveloped = messages.encode_documents(validated, keep=("document_type", "document_id", "parent_document_id",
                                                           "errors", "status"))
    return enveloped


def collect(threads: DataFrame, target_lists: DataFrame, output: str) -> str:
    """Write envelopes of valid documents to ``output/status=valid`` (the landing folder for the
    raw topic) and invalid ones with their errors to ``output/status=quarantined``."""
    collected = collected_documents(threads, target_lists)
    collected.write.mode("append").partitionBy("status").parquet(output)
    return f"{output}/status={VALID}"


def collect_threads(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Collect watched threads: write envelopes of valid documents (and a quarantine), return the envelopes."""
    output = output or new_run_dir(spark, "collected")
    collect(threads_table(spark, tables_dir), targets_table(spark, tables_dir), output)
    # Without valid documents no folder of them exists, so the whole output is read with its schema.
    written = spark.read.schema(
        "document_type string, document_id string, parent_document_id string, value string, status string"
    ).parquet(output)
    return written.where(F.col("status") == VALID).drop("status")


def scored_rows(valid: DataFrame, model: FixedSentimentModel) -> DataFrame:
    """Valid documents scored with the model, as store rows."""
    time = truncate_to_second(F.col("document_time"))
    return model.score(valid).select(
        "document_type",
        "document_id",
        "parent_document_id",
        "user_id",
        "username",
        "document_text",
        time.alias("document_time"),
        polarity_from_score(F.col("polarity")).alias("polarity"),
        utc_date(time).alias("document_date"),
    )


def score_threads(threads: DataFrame, target_lists: DataFrame, model: FixedSentimentModel) -> DataFrame:
    """Valid selected documents scored with the fixed model, as store rows."""
    docs = ops.validate_documents(ops.flatten_threads(ops.select_targets(threads, target_lists)))
    return scored_rows(docs.where(F.size("errors") == 0), model)


def sync_threads(threads: DataFrame, target_lists: DataFrame, model: FixedSentimentModel, store_path: str,
                 quarantine: str) -> DataFrame:
    """Bring the store up to date with exports of watched posts; returns the ids that changed, and how.

    New documents are added, edited ones replaced and deleted comments removed (see
    ``ops.changed_documents``). Only days with a changed document are written anew. Invalid documents go to
    ``quarantine`` with their errors. A second run over the same exports changes nothing.
    """
    spark, watched = threads.sparkSession, ops.select_targets(threads, target_lists)
    docs = written(ops.validate_documents(ops.flatten_threads(watched)), "exported-documents")
    write_marked(docs.where(F.size("errors") > 0), quarantine)
    complete = watched.where(F.col("comments_full").isNotNull()).select("post_id")
    changes = written(ops.changed_documents(docs, complete, read_documents(spark, store_path)), "changed-documents")
    if not changes.isEmpty():
        fresh = docs.where(F.size("errors") == 0).join(changes, "document_id", "left_semi")
        rest = [c for c in fresh.columns if c not in ("document_id", "reactions", "errors")]
        one = fresh.groupBy("document_id").agg(F.max(F.struct(*rest)).alias("d")).select("document_id", "d.*")
        merge_documents(scored_rows(written(one, "fresh-documents"), model), changes.select("document_id"), store_path)
    return changes


def post_engagement(spark, tables_dir) -> DataFrame:
    """Each post's reactions and shares beside how many of its comments are positive and negative."""
    threads = threads_table(spark, tables_dir)
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    comments = model.score(written(ops.distinct_comments(threads), "distinct-comments"), "comment_text")
    counts = comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("polarity") == 1.0).cast("bigint").alias("positive"),
        F.count_if(F.col("polarity") == 0.0).cast("bigint").alias("negative"))
    none = {"comments": 0, "positive": 0, "negative": 0}
    return ops.post_response(threads).join(counts, "post_id", "left").fillna(none)


def score_collected_threads(spark, tables_dir) -> DataFrame:
    """Watched, valid thread documents scored with the fixed model as store rows."""
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    return score_threads(threads_table(spark, tables_dir), targets_table(spark, tables_dir), model)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used to check the jobs above.

_POSTS = """
  posts AS (
    SELECT 'post' AS document_type, post_id AS document_id, post_url AS document_url,
           CAST(NULL AS VARCHAR) AS parent_document_id, user_id, username,
           """ + LENIENT_TIME.replace("{t}", "time") + """ AS document_time, text AS document_text, shares, reactions
    FROM threads)"""

_COMMENTS = """
  comments AS (
    SELECT 'comment' AS document_type, c.comment_id AS document_id, c.comment_url AS document_url,
           post_id AS parent_document_id, c.commenter_id AS user_id, c.commenter_name AS username,
           """ + LENIENT_TIME.replace("{t}", "c.comment_time") + """ AS document_time, c.comment_text AS document_text,
           CAST(NULL AS VARCHAR) AS shares, CAST(NULL AS MAP(VARCHAR, BIGINT)) AS reactions
    FROM (SELECT post_id, unnest(comments_full) AS c FROM threads))"""

_REPLIES = """
  replies AS (
    SELECT 'reply' AS document_type, r.comment_id AS document_id, r.comment_url AS document_url,
           parent AS parent_document_id, r.commenter_id AS user_id, r.commenter_name AS username,
           """ + LENIENT_TIME.replace("{t}", "r.comment_time") + """ AS document_time, r.comment_text AS document_text,
           CAST(NULL AS VARCHAR) AS shares, CAST(NULL AS MAP(VARCHAR, BIGINT)) AS reactions
    FROM (SELECT c.comment_id AS parent, unnest(c.replies) AS r
          FROM (SELECT unnest(comments_full) AS c FROM threads)))"""

_ERRORS = """list_filter([
      CASE WHEN document_id IS NULL THEN 'document_id' END,
      CASE WHEN document_url IS NULL THEN 'document_url' END,
      CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN username IS NULL THEN 'username' END,
      CASE WHEN document_time IS NULL THEN 'document_time' END,
      CASE WHEN document_text IS NULL THEN 'document_text' END,
      CASE WHEN document_type = 'post' AND shares IS NULL THEN 'shares' END,
      CASE WHEN document_type = 'post' AND reactions IS NULL THEN 'reactions' END], lambda x: x IS NOT NULL)"""

_TARGETS = """
  targets AS (SELECT list_id, unnest(regexp_extract_all(targets, '[\\p{L}\\p{Nd}_]+')) AS target FROM target_lists)"""

NORMALIZE_POSTS_SQL = "WITH" + _POSTS + "\nSELECT * FROM posts\n"

EXPLODE_COMMENTS_SQL = "WITH" + _COMMENTS + "\nSELECT * EXCLUDE (shares, reactions) FROM comments\n"

EXPLODE_REPLIES_SQL = "WITH" + _REPLIES + "\nSELECT * EXCLUDE (shares, reactions) FROM replies\n"

FLATTEN_THREADS_SQL = "WITH" + _POSTS + "," + _COMMENTS + """
SELECT * FROM posts UNION ALL SELECT * FROM comments
"""

FLATTEN_THREADS_WITH_REPLIES_SQL = "WITH" + _POSTS + "," + _COMMENTS + "," + _REPLIES + """
SELECT * FROM posts UNION ALL SELECT * FROM comments UNION ALL SELECT * FROM replies
"""

VALIDATE_DOCUMENTS_SQL = "WITH" + _POSTS + "," + _COMMENTS + """,
  docs AS (SELECT * FROM posts UNION ALL SELECT * FROM comments)
SELECT *, """ + _ERRORS + """ AS errors FROM docs
"""

QUARANTINE_INVALID_DOCUMENTS_SQL = "WITH" + _POSTS + "," + _COMMENTS + """,
  docs AS (SELECT * FROM posts UNION ALL SELECT * FROM comments),
  checked AS (SELECT document_type, """ + _ERRORS + """ AS errors FROM docs)
SELECT document_type, field, count(*) AS rows
FROM (SELECT document_type, unnest(errors) AS field FROM checked) GROUP BY document_type, field
"""

PARSE_TARGETS_SQL = "WITH" + _TARGETS + "\nSELECT list_id, target FROM targets\n"

MISSING_TARGETS_SQL = "WITH" + _TARGETS + """
SELECT DISTINCT list_id, target FROM targets
WHERE target NOT IN (SELECT post_id FROM threads WHERE post_id IS NOT NULL)
"""

THREAD_SIZES_SQL = """
WITH exports AS (SELECT post_id, count(*) AS exports FROM threads WHERE post_id IS NOT NULL GROUP BY post_id),
  c AS (SELECT post_id, unnest(comments_full) AS c FROM threads WHERE post_id IS NOT NULL),
  r AS (SELECT post_id, unnest(c.replies) AS r FROM c),
  people AS (SELECT post_id, c.commenter_id AS person FROM c UNION ALL SELECT post_id, r.commenter_id FROM r)
SELECT e.post_id, e.exports,
       (SELECT count(DISTINCT c.comment_id) FROM c WHERE c.post_id = e.post_id) AS comments,
       (SELECT count(DISTINCT r.comment_id) FROM r WHERE r.post_id = e.post_id) AS replies,
       (SELECT count(DISTINCT person) FROM people p WHERE p.post_id = e.post_id) AS commenters
FROM exports e
"""

_SELECTED_VALID = (
    "WITH" + _TARGETS + """,
  chosen AS (SELECT * FROM threads WHERE post_id IN (SELECT target FROM targets)),"""
    + _POSTS.replace("FROM threads)", "FROM chosen)") + ","
    + _COMMENTS.replace("FROM threads))", "FROM chosen))") + """,
  docs AS (SELECT * FROM posts UNION ALL SELECT * FROM comments),
  valid AS (SELECT * FROM docs WHERE len(""" + _ERRORS + """) = 0)"""
)

SCORE_COLLECTED_THREADS_SQL = _SELECTED_VALID + """,
  keyed AS (SELECT row_number() OVER () AS rid, * FROM valid),
  docs2 AS (SELECT rid, document_text AS text FROM keyed),""" + FIXED_MODEL_SCORING.replace(
    "FROM docs WHERE", "FROM docs2 WHERE"
) + """
SELECT document_type, document_id, parent_document_id, user_id, username, document_text,
       to_timestamp(floor(epoch_us(document_time) / 1000000)) AS document_time,
       CASE WHEN s.polarity = 1.0 THEN 'positive' ELSE 'negative' END AS polarity,
       CAST(to_timestamp(floor(epoch_us(document_time) / 1000000)) AS DATE) AS document_date
FROM keyed k JOIN scored s ON s.rid = k.rid
"""

POST_ENGAGEMENT_SQL = """
WITH exports AS (
    SELECT post_id, CAST(CASE WHEN reactions IS NOT NULL THEN coalesce(list_sum(map_values(reactions)), 0) END AS BIGINT)
             AS reactions,
           CASE WHEN regexp_full_match(shares, '[0-9]+') THEN CAST(shares AS BIGINT)
                WHEN regexp_full_match(shares, '[0-9]+(,[0-9])?K')
                THEN CAST(CAST(replace(replace(shares, 'K', ''), ',', '.') AS DECIMAL(18, 1)) * 1000 AS BIGINT) END AS shares
    FROM threads WHERE post_id IS NOT NULL),
  comments AS (
    SELECT DISTINCT post_id, c.comment_id AS comment_id, c.comment_text AS text
    FROM (SELECT post_id, unnest(comments_full) AS c FROM threads WHERE post_id IS NOT NULL) WHERE c.comment_text IS NOT NULL),
  numbered AS (SELECT *, row_number() OVER () AS rid FROM comments),
  docs AS (SELECT rid, text FROM numbered),""" + FIXED_MODEL_SCORING + """,
  counts AS (
    SELECT post_id, count(*) AS comments, count(*) FILTER (WHERE polarity = 1.0) AS positive,
           count(*) FILTER (WHERE polarity = 0.0) AS negative
    FROM numbered JOIN scored USING (rid) GROUP BY post_id)
SELECT post_id, max(reactions) AS reactions, max(shares) AS shares, coalesce(any_value(comments), 0) AS comments,
       coalesce(any_value(positive), 0) AS positive, coalesce(any_value(negative), 0) AS negative
FROM exports LEFT JOIN counts USING (post_id) GROUP BY post_id
"""
