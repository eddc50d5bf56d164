"""Dashboard queries over the searchable store (``indexed_documents``)."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions.labels import NEGATIVE, POSITIVE
from threadpulse.functions.text import index_terms
from threadpulse.operators import analytics, serving
from threadpulse.operators.sentiment import load_fixed_model
from threadpulse.plans.model_sql import FIXED_MODEL_SCORING
from threadpulse.sources import search_engine
from threadpulse.sources.files import read_table
from threadpulse.sources.store import read_documents, replace_documents
from threadpulse.sources.workspace import new_run_dir

# The dashboard's default controls: the watched post, the month shown and a search.
DEFAULT_POST_ID = "100999000000001"
DEFAULT_START = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_QUERY = "Vergogna, che disastro!"


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's rows."""
    return read_table(spark, tables_dir, "indexed_documents").select(*schemas.SERVING_COLUMNS)


def filter_time_range(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored documents published within the dashboard time range."""
    return analytics.filter_time_range(store(spark, tables_dir), start, end)


def filter_post(spark, tables_dir, post_id=DEFAULT_POST_ID) -> DataFrame:
    """The selected post and its comments."""
    return analytics.filter_post(store(spark, tables_dir), post_id)


def polarity_breakdown(spark, tables_dir) -> DataFrame:
    """Documents and share per polarity over the whole store."""
    return analytics.polarity_breakdown(store(spark, tables_dir)).select("polarity", "documents", "share")


def polarity_by_document_type(spark, tables_dir) -> DataFrame:
    """Documents and share per polarity within each document type."""
    out = analytics.polarity_breakdown(store(spark, tables_dir), by=["document_type"])
    return out.select("document_type", "polarity", "documents", "share")


def polarity_by_post(spark, tables_dir) -> DataFrame:
    """Per post: comments, positive and negative."""
    return analytics.polarity_by_parent(store(spark, tables_dir))


def polarity_by_user(spark, tables_dir) -> DataFrame:
    """Per author: documents, positive, negative and positive share."""
    return analytics.polarity_by_user(store(spark, tables_dir))


def polarity_timeline_hourly(spark, tables_dir) -> DataFrame:
    """Documents per UTC hour and polarity."""
    return analytics.polarity_timeline(store(spark, tables_dir), "hour")


def polarity_timeline_daily(spark, tables_dir) -> DataFrame:
    """Documents per date partition and polarity."""
    return analytics.polarity_timeline(store(spark, tables_dir), "day")


def top_terms(spark, tables_dir, k: int = 20) -> DataFrame:
    """The k terms found in the most stored documents."""
    return analytics.top_terms(store(spark, tables_dir), k)


def match_text(spark, tables_dir, query=DEFAULT_QUERY) -> DataFrame:
    """Stored documents sharing an analyzed term with the search string."""
    return analytics.match_text(store(spark, tables_dir), query)


def search_polarity_breakdown(spark, tables_dir, query=DEFAULT_QUERY) -> DataFrame:
    """Polarity breakdown of the documents matching the search string."""
    hits = analytics.match_text(store(spark, tables_dir), query)
    return analytics.polarity_breakdown(hits).select("polarity", "documents", "share")


def _post_window(spark, tables_dir, post_id, start, end) -> DataFrame:
    docs = analytics.filter_post(store(spark, tables_dir), post_id)
    return analytics.filter_time_range(docs, start, end)


def post_dashboard(spark, tables_dir, post_id=DEFAULT_POST_ID, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Polarity breakdown of one post and its comments within the time range."""
    rows = _post_window(spark, tables_dir, post_id, start, end)
    return analytics.polarity_breakdown(rows).select("polarity", "documents", "share")


def post_timeline(spark, tables_dir, post_id=DEFAULT_POST_ID, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Hourly polarity counts of one post and its comments within the time range."""
    return analytics.polarity_timeline(_post_window(spark, tables_dir, post_id, start, end), "hour")


def post_top_terms(spark, tables_dir, post_id=DEFAULT_POST_ID, start=DEFAULT_START, end=DEFAULT_END,
                   k: int = 10) -> DataFrame:
    """The k most widespread terms of one post thread within the time range."""
    return analytics.top_terms(_post_window(spark, tables_dir, post_id, start, end), k)


def top_terms_by_polarity(spark, tables_dir, k: int = 10) -> DataFrame:
    """The k most widespread terms among positive and among negative documents."""
    return analytics.top_terms_by(store(spark, tables_dir), "polarity", [POSITIVE, NEGATIVE], k)


def analyze_text(spark, tables_dir) -> DataFrame:
    """The search analyzer applied to every stored text."""
    docs = store(spark, tables_dir).where(F.col("document_text").isNotNull())
    return docs.select("document_id", index_terms(F.col("document_text")).alias("terms"))


def approx_distinct_commenters_per_post(spark, tables_dir) -> DataFrame:
    """Distinct commenters per post."""
    return analytics.approx_distinct_commenters(store(spark, tables_dir))


def approx_top_terms(spark, tables_dir, k: int = 20) -> DataFrame:
    """The terms that most documents hold, estimated in bounded memory."""
    docs = store(spark, tables_dir).where(F.col("document_text").isNotNull())
    items = docs.select(F.explode(F.array_distinct(index_terms(F.col("document_text")))).alias("term"))
    return analytics.approx_top_items(items, "term", k).select("term", F.col("estimate").alias("documents"))


def duplicate_documents_report(spark, tables_dir) -> DataFrame:
    """Document ids stored more than once, with copies and disagreement."""
    return serving.duplicate_documents_report(store(spark, tables_dir))


def deduplicate_serving_table(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Write the store without replayed copies, partitioned by date, and read it back."""
    output = output or new_run_dir(spark, "deduplicated-store")
    replace_documents(serving.deduplicate_documents(store(spark, tables_dir)), output)
    return read_documents(spark, output)


def rescore_store_changes(spark, tables_dir) -> DataFrame:
    """Stored documents whose polarity differs from the fixed model's verdict."""
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    docs = store(spark, tables_dir).select(
        "document_id", "document_text", F.col("polarity").alias("stored_polarity")
    )
    scored = model.score(docs)
    verdict = F.when(F.col("polarity") == 1.0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
    return scored.select("document_id", "stored_polarity", verdict.alias("model_polarity")).where(
        ~F.col("stored_polarity").eqNullSafe(F.col("model_polarity"))
    )


def thread_polarity_rollup(spark, tables_dir) -> DataFrame:
    """Polarity over whole threads: every stored row counted under the post at the root of its thread."""
    from threadpulse.operators.roots import resolve_roots

    docs = store(spark, tables_dir)
    roots = resolve_roots(docs.select("document_type", "document_id", "parent_document_id"))
    return analytics.thread_polarity_rollup(docs, roots)


def user_polarity_trend(spark, tables_dir) -> DataFrame:
    """Per author and UTC day: documents, positive, negative and positive share."""
    return analytics.user_polarity_trend(store(spark, tables_dir))


def reply_depth_distribution(spark, tables_dir) -> DataFrame:
    """Per thread root and depth (post 0, comment 1, reply 2, ...): stored rows at that depth."""
    from threadpulse.operators.roots import resolve_roots

    docs = store(spark, tables_dir)
    roots = resolve_roots(docs.select("document_type", "document_id", "parent_document_id"))
    resolved = roots.where(F.col("root_document_id").isNotNull()).select("document_id", "root_document_id", "depth")
    placed = docs.join(resolved, "document_id")
    return placed.groupBy("root_document_id", "depth").agg(F.count(F.lit(1)).alias("documents"))


def find_negative_waves(spark, tables_dir) -> DataFrame:
    """Waves of negative comments per post: when, how many, and how many people took part."""
    return analytics.negative_waves(store(spark, tables_dir)).select(
        "parent_document_id", "wave_start", "wave_end", "negative", "comments", "people")


def load_search_engine(spark, tables_dir, server: str | None = None, index: str = "documents") -> DataFrame:
    """The store as documents for the search engine, loaded into ``index`` if a ``server`` is given."""
    documents = search_engine.search_documents(store(spark, tables_dir))
    if server:
        search_engine.load_documents(documents, server, index)
    return documents


def pseudonymize_store(spark, tables_dir, secret: str | None = None, output: str | None = None) -> DataFrame:
    """A copy of the store for researchers, without ids, names, links or mentions; written by date, read back.

    The secret is the argument, or the setting ``spark.threadpulse.pseudonym.secret``. Without either it is
    a random one that nobody keeps, so a later copy cannot be matched with this one.
    """
    secret = secret or spark.conf.get("spark.threadpulse.pseudonym.secret", None) or secrets.token_hex(32)
    output = output or new_run_dir(spark, "pseudonymous-store")
    replace_documents(serving.pseudonymous(store(spark, tables_dir), secret), output)
    return read_documents(spark, output)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, tables as views of the same
# names, session time zone UTC), used to check the jobs above.

_STORE_TERMS = """
  terms AS (
    SELECT *, list_filter(regexp_extract_all(lower(document_text), '\\p{L}+'),
                          lambda t: NOT list_contains([{stop_words}], t)) AS terms
    FROM indexed_documents)"""

_POST_WINDOW = """
    (document_id = '100999000000001' OR parent_document_id = '100999000000001')
    AND document_time >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND document_time < TIMESTAMPTZ '2024-03-01 00:00:00+00'"""

FILTER_TIME_RANGE_SQL = """
SELECT * FROM indexed_documents
WHERE document_time >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND document_time < TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

FILTER_POST_SQL = """
SELECT * FROM indexed_documents
WHERE document_id = '100999000000001' OR parent_document_id = '100999000000001'
"""

POLARITY_BREAKDOWN_SQL = """
SELECT polarity, count(*) AS documents, count(*) / sum(count(*)) OVER () AS share
FROM indexed_documents GROUP BY polarity
"""

POLARITY_BY_DOCUMENT_TYPE_SQL = """
SELECT document_type, polarity, count(*) AS documents,
       count(*) / sum(count(*)) OVER (PARTITION BY document_type) AS share
FROM indexed_documents GROUP BY document_type, polarity
"""

POLARITY_BY_POST_SQL = """
SELECT parent_document_id, count(*) AS comments,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'negative') AS negative
FROM indexed_documents WHERE parent_document_id IS NOT NULL GROUP BY parent_document_id
"""

POLARITY_BY_USER_SQL = """
SELECT user_id, count(*) AS documents,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'negative') AS negative,
       CASE WHEN count(*) FILTER (WHERE polarity IN ('positive', 'negative')) > 0
            THEN count(*) FILTER (WHERE polarity = 'positive')
                 / count(*) FILTER (WHERE polarity IN ('positive', 'negative')) END AS positive_share
FROM indexed_documents WHERE user_id IS NOT NULL GROUP BY user_id
"""

POLARITY_TIMELINE_HOURLY_SQL = """
SELECT date_trunc('hour', document_time) AS bucket_start, polarity, count(*) AS documents
FROM indexed_documents WHERE document_time IS NOT NULL GROUP BY 1, 2
"""

POLARITY_TIMELINE_DAILY_SQL = """
SELECT document_date, polarity, count(*) AS documents
FROM indexed_documents WHERE document_date IS NOT NULL GROUP BY 1, 2
"""

TOP_TERMS_SQL = """
WITH""" + _STORE_TERMS + """,
  counts AS (SELECT term, count(*) AS documents
             FROM (SELECT unnest(list_distinct(terms)) AS term FROM terms WHERE document_text IS NOT NULL)
             GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY documents DESC, term) AS INTEGER) AS rank, term, documents
FROM counts ORDER BY documents DESC, term LIMIT 20
"""

MATCH_TEXT_SQL = """
WITH""" + _STORE_TERMS + """
SELECT * EXCLUDE (terms) FROM terms WHERE list_has_any(terms, ['vergogna', 'disastro'])
"""

SEARCH_POLARITY_BREAKDOWN_SQL = """
WITH""" + _STORE_TERMS + """
SELECT polarity, count(*) AS documents, count(*) / sum(count(*)) OVER () AS share
FROM terms WHERE list_has_any(terms, ['vergogna', 'disastro']) GROUP BY polarity
"""

POST_DASHBOARD_SQL = """
SELECT polarity, count(*) AS documents, count(*) / sum(count(*)) OVER () AS share
FROM indexed_documents WHERE""" + _POST_WINDOW + """
GROUP BY polarity
"""

POST_TIMELINE_SQL = """
SELECT date_trunc('hour', document_time) AS bucket_start, polarity, count(*) AS documents
FROM indexed_documents WHERE""" + _POST_WINDOW + """
GROUP BY 1, 2
"""

POST_TOP_TERMS_SQL = """
WITH""" + _STORE_TERMS + """,
  counts AS (SELECT term, count(*) AS documents
             FROM (SELECT unnest(list_distinct(terms)) AS term FROM terms
                   WHERE document_text IS NOT NULL AND""" + _POST_WINDOW + """)
             GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY documents DESC, term) AS INTEGER) AS rank, term, documents
FROM counts ORDER BY documents DESC, term LIMIT 10
"""

TOP_TERMS_BY_POLARITY_SQL = """
WITH""" + _STORE_TERMS + """,
  counts AS (SELECT polarity, term, count(*) AS documents
             FROM (SELECT polarity, unnest(list_distinct(terms)) AS term FROM terms
                   WHERE document_text IS NOT NULL AND polarity IN ('positive', 'negative'))
             GROUP BY polarity, term),
  ranked AS (SELECT polarity,
                    CAST(row_number() OVER (PARTITION BY polarity ORDER BY documents DESC, term) AS INTEGER) AS rank,
                    term, documents FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""

ANALYZE_TEXT_SQL = """
WITH""" + _STORE_TERMS + """
SELECT document_id, terms FROM terms WHERE document_text IS NOT NULL
"""

APPROX_DISTINCT_COMMENTERS_PER_POST_SQL = """
SELECT parent_document_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS commenters
FROM indexed_documents WHERE parent_document_id IS NOT NULL GROUP BY parent_document_id
"""

DUPLICATE_DOCUMENTS_REPORT_SQL = """
SELECT document_id, count(*) AS copies,
       count(DISTINCT (document_type, document_id, parent_document_id, user_id, username, document_text,
                       document_time, polarity, document_date)) AS distinct_rows,
       count(DISTINCT polarity) AS polarities, count(DISTINCT polarity) > 1 AS conflicting
FROM indexed_documents WHERE document_id IS NOT NULL GROUP BY document_id HAVING count(*) >= 2
"""

DEDUPLICATE_SERVING_TABLE_SQL = """
SELECT DISTINCT * FROM indexed_documents
"""

APPEND_DOCUMENTS_SQL = """
SELECT * FROM indexed_documents UNION ALL SELECT * FROM indexed_documents
"""

RESCORE_STORE_CHANGES_SQL = """
WITH keyed AS (SELECT row_number() OVER () AS rid, * FROM indexed_documents WHERE document_text IS NOT NULL),
  docs AS (SELECT rid, document_text AS text FROM keyed),""" + FIXED_MODEL_SCORING + """
SELECT document_id, k.polarity AS stored_polarity,
       CASE WHEN s.polarity = 1.0 THEN 'positive' ELSE 'negative' END AS model_polarity
FROM keyed k JOIN scored s USING (rid)
WHERE k.polarity IS DISTINCT FROM (CASE WHEN s.polarity = 1.0 THEN 'positive' ELSE 'negative' END)
"""

THREAD_POLARITY_ROLLUP_SQL = """
WITH RECURSIVE
  nodes AS (
    SELECT document_id, any_value(document_type) AS kind, any_value(parent_document_id) AS parent,
           count(DISTINCT (coalesce(document_type, '~'), coalesce(parent_document_id, '~'))) = 1 AS consistent
    FROM indexed_documents WHERE document_id IS NOT NULL GROUP BY document_id),
  tree(document_id, root) AS (
    SELECT document_id, document_id FROM nodes WHERE consistent AND parent IS NULL AND kind = 'post'
    UNION ALL
    SELECT n.document_id, tree.root FROM nodes n JOIN tree ON n.parent = tree.document_id WHERE n.consistent)
SELECT root AS root_document_id, count(*) AS documents,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'negative') AS negative
FROM indexed_documents d JOIN tree USING (document_id) GROUP BY root
"""

USER_POLARITY_TREND_SQL = """
SELECT user_id, document_date, count(*) AS documents,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'negative') AS negative,
       CASE WHEN count(*) FILTER (WHERE polarity IN ('positive', 'negative')) > 0
            THEN count(*) FILTER (WHERE polarity = 'positive')
                 / count(*) FILTER (WHERE polarity IN ('positive', 'negative')) END AS positive_share
FROM indexed_documents WHERE user_id IS NOT NULL AND document_date IS NOT NULL GROUP BY user_id, document_date
"""

REPLY_DEPTH_DISTRIBUTION_SQL = """
WITH RECURSIVE
  nodes AS (
    SELECT document_id, any_value(document_type) AS kind, any_value(parent_document_id) AS parent,
           count(DISTINCT (coalesce(document_type, '~'), coalesce(parent_document_id, '~'))) = 1 AS consistent
    FROM indexed_documents WHERE document_id IS NOT NULL GROUP BY document_id),
  tree(document_id, root, depth) AS (
    SELECT document_id, document_id, 0 FROM nodes WHERE consistent AND parent IS NULL AND kind = 'post'
    UNION ALL
    SELECT n.document_id, tree.root, tree.depth + 1 FROM nodes n JOIN tree ON n.parent = tree.document_id
    WHERE n.consistent)
SELECT root AS root_document_id, CAST(depth AS INTEGER) AS depth, count(*) AS documents
FROM indexed_documents d JOIN tree USING (document_id) GROUP BY root, depth
"""

FIND_NEGATIVE_WAVES_SQL = """
WITH comments AS (
    SELECT DISTINCT * FROM indexed_documents WHERE parent_document_id IS NOT NULL AND document_time IS NOT NULL),
marked AS (
    SELECT parent_document_id, document_time, user_id,
        coalesce(document_time - lag(document_time) OVER w > INTERVAL 60 MINUTE, true) AS starts
    FROM comments WHERE polarity = 'negative' WINDOW w AS (PARTITION BY parent_document_id ORDER BY document_time)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY parent_document_id ORDER BY document_time) AS wave FROM marked),
waves AS (
    SELECT parent_document_id, min(document_time) AS wave_start, max(document_time) AS wave_end,
        count(*) AS negative, count(DISTINCT user_id) AS people
    FROM numbered GROUP BY parent_document_id, wave HAVING count(*) >= 5)
SELECT w.parent_document_id, wave_start, wave_end, negative, count(*) AS comments, people
FROM waves w JOIN comments c ON c.parent_document_id = w.parent_document_id
    AND c.document_time BETWEEN wave_start AND wave_end
GROUP BY ALL
"""
