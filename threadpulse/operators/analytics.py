"""Dashboard queries over the store: filters, breakdowns, timelines, terms, search.

Aggregations rely on map-side partial aggregation, so a hot post or author
is pre-aggregated in every task before the shuffle. Shares are computed on
the (small) aggregated result. Top-k uses a global ordered limit, which Spark
plans as per-partition top-k plus a merge rather than a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.labels import NEGATIVE, POSITIVE
from threadpulse.functions.text import index_terms, query_terms
from threadpulse.functions.times import utc_date, utc_hour

SKETCH_BUCKETS = 64
SKETCH_ITEMS = 10_000


def _utc_literal(t: dt.datetime) -> Column:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def filter_time_range(docs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Documents with start <= document_time < end (null times excluded).

    A redundant predicate on ``document_date`` lets a date-partitioned store
    skip every partition outside the range. It keeps the null-date partition,
    so a row whose date is missing but whose time is in range is still found.
    """
    lo, hi = _utc_literal(start), _utc_literal(end)
    start_utc = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    last_utc = (end if end.tzinfo else end.replace(tzinfo=dt.timezone.utc)) - dt.timedelta(microseconds=1)
    first_day = F.lit(start_utc.astimezone(dt.timezone.utc).date())
    last_day = F.lit(last_utc.astimezone(dt.timezone.utc).date())
    in_days = F.col("document_date").isNull() | F.col("document_date").between(first_day, last_day)
    return docs.where(in_days & (F.col("document_time") >= lo) & (F.col("document_time") < hi))


def filter_post(docs: DataFrame, post_id: str) -> DataFrame:
    """The post and its direct comments (exact string match on id or parent)."""
    return docs.where((F.col("document_id") == post_id) | (F.col("parent_document_id") == post_id))


def polarity_breakdown(docs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Documents and share per polarity, overall or within groups of ``by``."""
    by = by or []
    counts = docs.groupBy(*by, "polarity").agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy(*by)) if by else F.sum("documents").over(Window.partitionBy())
    return counts.withColumn("share", F.col("documents") / total)


def polarity_by_parent(docs: DataFrame, key: str = "parent_document_id", count_col: str = "comments") -> DataFrame:
    """Per parent: all rows, positive rows and negative rows."""
    return (
        docs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(count_col),
            F.count_if(F.col("polarity") == POSITIVE).cast("bigint").alias("positive"),
            F.count_if(F.col("polarity") == NEGATIVE).cast("bigint").alias("negative"),
        )
    )


def polarity_by_user(docs: DataFrame) -> DataFrame:
    """Per author: documents, positive, negative and the positive share of the two (null when both are 0)."""
    out = polarity_by_parent(docs, key="user_id", count_col="documents")
    both = F.col("positive") + F.col("negative")
    return out.withColumn("positive_share", F.when(both > 0, F.col("positive") / both))


def polarity_timeline(docs: DataFrame, interval: str = "hour") -> DataFrame:
    """Documents per UTC bucket and polarity; empty buckets are omitted."""
    if interval == "hour":
        bucket = utc_hour(F.col("document_time")).alias("bucket_start")
        rows = docs.where(F.col("document_time").isNotNull())
    elif interval == "day":
        bucket = F.col("document_date")
        rows = docs.where(F.col("document_date").isNotNull())
    else:
        raise ValueError(f"unsupported interval {interval!r}")
    return rows.groupBy(bucket, "polarity").agg(F.count(F.lit(1)).alias("documents"))


def with_terms(docs: DataFrame, text_col: str = "document_text") -> DataFrame:
    """Add the analyzed ``terms`` of the text column."""
    return docs.withColumn("terms", index_terms(F.col(text_col)))


def term_document_counts(docs: DataFrame, by: list[str] | None = None, text_col: str = "document_text") -> DataFrame:
    """Number of rows containing each term (a term counts once per row)."""
    by = by or []
    terms = docs.where(F.col(text_col).isNotNull()).select(
        *by, F.explode(F.array_distinct(index_terms(F.col(text_col)))).alias("term")
    )
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("documents"))


def top_terms(docs: DataFrame, k: int = 20, text_col: str = "document_text") -> DataFrame:
    """The k terms in most documents, ties by term (code point order), ranked 1..k."""
    top = term_document_counts(docs, text_col=text_col).orderBy(F.desc("documents"), F.asc("term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("documents"), F.asc("term"))).cast("int")
    return top.select(rank.alias("rank"), "term", "documents")


def top_terms_by(docs: DataFrame, by: str, values: list[str], k: int = 10, text_col: str = "document_text",
                 buckets: int = 64) -> DataFrame:
    """Top-k terms for each listed value of ``by``, from one pass over the documents.

    A two-level top-k over the term counts: terms are first ranked within
    (group, hash bucket of the term) and only k per bucket survive, then the
    at most ``buckets * k`` survivors of each group are ranked. No task sorts
    all the terms of a group, even when there are only a few groups.
    """
    counts = term_document_counts(docs.where(F.col(by).isin(values)), by=[by], text_col=text_col)
    order = [F.desc("documents"), F.asc("term")]
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    first = Window.partitionBy(by, "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
    )
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int")
    return survivors.withColumn("rank", rank).where(F.col("rank") <= k).select(by, "rank", "term", "documents")


def match_text(docs: DataFrame, query: str, text_col: str = "document_text") -> DataFrame:
    """Documents sharing at least one analyzed term with the query (no ranking)."""
    wanted = query_terms(docs.sparkSession, query)
    if not wanted:
        return docs.limit(0)
    lit_terms = F.array(*[F.lit(t) for t in wanted])
    return docs.where(F.coalesce(F.arrays_overlap(index_terms(F.col(text_col)), lit_terms), F.lit(False)))


def approx_distinct_commenters(docs: DataFrame) -> DataFrame:
    """Distinct commenters per post, counted exactly.

    A per-post HyperLogLog++ sketch precise enough for a 5% bound on small
    posts needs about 12 KB of registers per post in every task, which is far
    more than the distinct (post, user) pairs a typical post has, and it still
    errs on tiny posts. The exact count is planned as a two-level aggregation
    keyed first on (post, user): duplicates collapse map-side and a post with
    a large share of all comments is spread over many tasks before the final
    per-post count.
    """
    return (
        docs.where(F.col("parent_document_id").isNotNull())
        .groupBy("parent_document_id")
        .agg(F.count_distinct("user_id").cast("double").alias("commenters"))
    )


def delay_quantiles(delays: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks) of ``delay_seconds``."""
    qs = [float(q) for q in quantiles]
    est = delays.agg(F.percentile_approx("delay_seconds", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("delay_seconds"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("delay_seconds").cast("double")
    )


def thread_polarity_rollup(docs: DataFrame, roots: DataFrame) -> DataFrame:
    """Per root post: all stored rows of its thread (post, comments, replies) by polarity.

    ``roots`` maps document_id to root_document_id (documents without a root
    are left out). The store is joined to it by document id, then counted
    per root with map-side partial aggregation, so a viral thread is
    pre-aggregated in every task.
    """
    placed = docs.join(roots.where(F.col("root_document_id").isNotNull()).select("document_id", "root_document_id"),
                       "document_id")
    return polarity_by_parent(placed, key="root_document_id", count_col="documents")


def user_polarity_trend(docs: DataFrame) -> DataFrame:
    """Per author and UTC day: documents, positive, negative and the positive share of the two."""
    rows = docs.where(F.col("user_id").isNotNull() & F.col("document_date").isNotNull())
    counts = rows.groupBy("user_id", "document_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("polarity") == POSITIVE).cast("bigint").alias("positive"),
        F.count_if(F.col("polarity") == NEGATIVE).cast("bigint").alias("negative"),
    )
    both = F.col("positive") + F.col("negative")
    return counts.withColumn("positive_share", F.when(both > 0, F.col("positive") / both))


def delay_by_day(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival day: records, and approximate median and 90th percentile of ``delay_seconds``.

    ``delays`` has ``arrival`` (a timestamp) and ``delay_seconds``. Each day's
    quantiles come from Greenwald-Khanna sketches built per task and merged,
    so a day holding a large share of all records is summarized in many
    tasks before the merge; no day's values are gathered in one place.
    """
    percentile = F.percentile_approx("delay_seconds", [0.5, 0.9], accuracy)
    return (
        delays.groupBy(utc_date(F.col("arrival")).alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("records"), percentile.alias("_q"))
        .select(
            "arrival_date",
            "records",
            F.col("_q")[0].cast("double").alias("median_delay_seconds"),
            F.col("_q")[1].cast("double").alias("p90_delay_seconds"),
        )
    )


def approx_top_items(items: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of a column, with an ``estimate`` that is never below the true count.

    Values are dealt into ``SKETCH_BUCKETS`` by their hash, and each bucket has
    a sketch of at most ``SKETCH_ITEMS`` values. A value's rows all meet in one
    bucket's sketch, so its estimate is too high by a small share of that
    bucket's rows only. Null values are left out.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(k)}, {SKETCH_ITEMS})").alias("top")
    buckets = (items.where(F.col(column).isNotNull())
               .groupBy(F.pmod(F.xxhash64(column), F.lit(SKETCH_BUCKETS)).alias("bucket")).agg(top))
    return (buckets.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("estimate"))
            .orderBy(F.desc("estimate"), F.asc(column)).limit(k))


def negative_waves(store: DataFrame, gap_minutes: int = 60, least: int = 5) -> DataFrame:
    """Runs of negative comments on a post that follow each other within ``gap_minutes``.

    Per wave of ``least`` or more: its first and last negative comment (``wave_start``, ``wave_end``), how many
    there are (``negative``), all comments in that time (``comments``) and the authors of the negative ones
    (``people``). Equal rows count once; comments without a post or a time are left out.

    Negative comments within one slot as long as the gap always share a wave. So only one row per post and
    slot is put in order, and a post that draws most comments is spread over its slots.
    """
    gap = gap_minutes * 60_000_000
    comments = (store.where("parent_document_id is not null and document_time is not null").distinct()
                .select("parent_document_id", F.floor(F.unix_micros("document_time") / gap).alias("slot"), "document_time",
                        "user_id", F.coalesce(F.col("polarity") == NEGATIVE, F.lit(False)).alias("is_negative")))
    time = F.when(F.col("is_negative"), F.col("document_time"))
    slots = (comments.groupBy("parent_document_id", "slot")
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(time).alias("negative"))
             .where("negative > 0"))
    in_order = Window.partitionBy("parent_document_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    wave = Window.partitionBy("parent_document_id", "wave")
    waves = (slots.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
             .withColumn("wave", F.sum("starts").over(in_order))
             .select("parent_document_id", "slot", F.min("first").over(wave).alias("wave_start"),
                     F.max("last").over(wave).alias("wave_end"), F.sum("negative").over(wave).alias("negative"))
             .where(F.col("negative") >= least))
    return (comments.join(waves, ["parent_document_id", "slot"])
            .where(F.col("document_time").between(F.col("wave_start"), F.col("wave_end")))
            .groupBy("parent_document_id", "wave_start", "wave_end", "negative")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_distinct(F.when(F.col("is_negative"), F.col("user_id"))).alias("people")))
