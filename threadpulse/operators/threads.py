"""Exported threads to flat documents: normalize, explode, flatten, validate, select.

A thread row nests its comments (and their replies); flattening and
validation are array expressions on the row itself, evaluated in the task
that reads it, with no shuffle. A very large thread is one row and is
exploded where it is read. Only target selection (a semi join on distinct
ids) and the per-post statistics shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas
from threadpulse.functions.times import parse_lenient_time

# Word characters of a watch list: Unicode letters, digits and underscore.
TARGET_PATTERN = r"[\p{L}\p{Nd}_]+"

REQUIRED_FIELDS = ["document_id", "document_url", "user_id", "username", "document_time", "document_text"]
POST_ONLY_REQUIRED = ["shares", "reactions"]


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_reactions() -> Column:
    return F.lit(None).cast("map<string,bigint>")


def _document(doc_type: str, doc_id: Column, url: Column, parent: Column, user: Column,
              name: Column, time: Column, text: Column, shares: Column, reactions: Column) -> Column:
    return F.struct(
        F.lit(doc_type).alias("document_type"),
        doc_id.alias("document_id"),
        url.alias("document_url"),
        parent.alias("parent_document_id"),
        user.alias("user_id"),
        name.alias("username"),
        parse_lenient_time(time).alias("document_time"),
        text.alias("document_text"),
        shares.alias("shares"),
        reactions.alias("reactions"),
    )


def _post_struct() -> Column:
    return _document("post", F.col("post_id"), F.col("post_url"), _null_str(), F.col("user_id"),
                     F.col("username"), F.col("time"), F.col("text"), F.col("shares"), F.col("reactions"))


def _comment_struct(c: Column, parent: Column, doc_type: str = "comment") -> Column:
    return _document(doc_type, c["comment_id"], c["comment_url"], parent, c["commenter_id"],
                     c["commenter_name"], c["comment_time"], c["comment_text"], _null_str(), _null_reactions())


def _comment_docs() -> Column:
    return F.transform(F.col("comments_full"), lambda c: _comment_struct(c, F.col("post_id")))


def _reply_docs() -> Column:
    return F.flatten(
        F.transform(
            F.col("comments_full"),
            lambda c: F.transform(
                F.coalesce(c["replies"], F.array().cast(T.ArrayType(schemas.REPLY))),
                lambda r: _comment_struct(r, c["comment_id"], "reply"),
            ),
        )
    )


def _inline(threads: DataFrame, docs: Column) -> DataFrame:
    return threads.select(F.inline(docs)).select(*schemas.DOCUMENT_FIELDS)


def normalize_posts(threads: DataFrame) -> DataFrame:
    """One post document per thread row: renamed, typed, null parent, with shares and reactions."""
    return threads.select(_post_struct().alias("d")).select("d.*")


def explode_comments(threads: DataFrame) -> DataFrame:
    """One comment document per ``comments_full`` element, parented to the post."""
    docs = _inline(threads.where(F.size("comments_full") > 0), _comment_docs())
    return docs.drop("shares", "reactions")


def explode_replies(threads: DataFrame) -> DataFrame:
    """One reply document per reply, parented to the enclosing comment."""
    docs = _inline(threads.where(F.size("comments_full") > 0), _reply_docs())
    return docs.drop("shares", "reactions")


def flatten_threads(threads: DataFrame, replies: bool = False) -> DataFrame:
    """Posts and their comments (and replies if asked) as one bag of documents.

    Built in one pass over each thread row: the post, its comments and replies
    are concatenated into one array and inlined, rather than unioning scans.
    """
    empty = F.array().cast(T.ArrayType(schemas.DOCUMENT))
    comments = F.coalesce(_comment_docs(), empty)
    parts = [F.array(_post_struct()), comments]
    if replies:
        parts.append(F.coalesce(_reply_docs(), empty))
    return _inline(threads, F.concat(*parts))


def with_errors(docs: DataFrame, raw_time_ok: Column | None = None) -> DataFrame:
    """Add ``errors``: names of required fields that are null, in a fixed order.

    ``document_time`` fails when it is null (absent or unparseable); posts
    also need ``shares`` and ``reactions``. Empty text is valid; a valid row
    has an empty list.
    """
    is_post = F.col("document_type") == "post"
    checks = [F.when(F.col(f).isNull(), F.lit(f)) for f in REQUIRED_FIELDS]
    checks += [F.when(is_post & F.col(f).isNull(), F.lit(f)) for f in POST_ONLY_REQUIRED]
    return docs.withColumn("errors", F.array_compact(F.array(*checks)))


def validate_documents(docs: DataFrame) -> DataFrame:
    """Flattened documents with their ``errors`` list (empty when valid); no row is dropped."""
    return with_errors(docs)


def parse_targets(target_lists: DataFrame, column: str = "targets") -> DataFrame:
    """One (list_id, target) row per run of word characters in each watch list, in order."""
    return target_lists.select(
        "list_id",
        F.explode(F.regexp_extract_all(F.col(column), F.lit(TARGET_PATTERN), 0)).alias("target"),
    )


def target_ids(target_lists: DataFrame) -> DataFrame:
    """Distinct requested post ids over all watch lists."""
    return parse_targets(target_lists).select(F.col("target").alias("post_id")).distinct()


def select_targets(threads: DataFrame, target_lists: DataFrame) -> DataFrame:
    """Thread rows whose post_id is requested; each row once however often it is named.

    A left semi join: the id side is pre-aggregated to distinct ids, and the
    planner broadcasts it when its measured size is under the broadcast
    threshold (adaptive execution checks the real size at run time); beyond
    that it is a shuffled join.
    """
    return threads.join(target_ids(target_lists), on="post_id", how="left_semi")


def missing_targets(target_lists: DataFrame, threads: DataFrame) -> DataFrame:
    """Per watch list, the requested ids for which no exported thread exists.

    The exported side is first reduced by a semi join against the distinct
    requested ids (a small side the planner can broadcast), so only the ids
    that were found travel to the final anti join, not every exported id.
    """
    wanted = parse_targets(target_lists).distinct()
    ids = wanted.select(F.col("target").alias("post_id")).distinct()
    found = threads.select("post_id").join(ids, "post_id", "left_semi").distinct()
    return wanted.join(found.withColumnRenamed("post_id", "target"), "target", "left_anti").select(
        "list_id", "target"
    )


def thread_sizes(threads: DataFrame) -> DataFrame:
    """Per post_id: exports, distinct comments, distinct replies, distinct commenters.

    One aggregation over a per-thread array of (kind, id, person) items. The
    distinct counts are planned as a two-level aggregation keyed first on
    (post_id, value), so a thread holding a large share of all comments is
    spread over many tasks before the per-post merge.
    """
    def item(kind: str, item_id: Column, person: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), item_id.alias("item_id"), person.alias("person"))

    comments = F.coalesce(F.col("comments_full"), F.array().cast(T.ArrayType(schemas.COMMENT)))
    items = F.concat(
        F.array(item("export", _null_str(), _null_str())),
        F.transform(comments, lambda c: item("comment", c["comment_id"], c["commenter_id"])),
        F.flatten(
            F.transform(
                comments,
                lambda c: F.transform(
                    F.coalesce(c["replies"], F.array().cast(T.ArrayType(schemas.REPLY))),
                    lambda r: item("reply", r["comment_id"], r["commenter_id"]),
                ),
            )
        ),
    )
    flat = threads.where(F.col("post_id").isNotNull()).select("post_id", F.inline(items))
    return flat.groupBy("post_id").agg(
        F.count_if(F.col("kind") == "export").cast("bigint").alias("exports"),
        F.count_distinct(F.when(F.col("kind") == "comment", F.col("item_id"))).alias("comments"),
        F.count_distinct(F.when(F.col("kind") == "reply", F.col("item_id"))).alias("replies"),
        F.count_distinct(F.col("person")).alias("commenters"),
    )


def changed_documents(docs: DataFrame, complete: DataFrame, store: DataFrame) -> DataFrame:
    """Ids by which the store differs from exported documents: ``document_id`` and ``change``.

    ``docs`` are validated documents. A document is ``added`` if a valid copy is exported and no row stored,
    and ``changed`` if no stored row has the text of a valid copy. It is ``removed`` if it is stored below a
    post of ``complete`` (post_id), whose comments were exported in full, and no copy of it is exported.
    Repeats make no difference, and rows without an id are passed over.
    """
    exported = docs.where(F.col("document_id").isNotNull())
    ids = exported.select("document_id").distinct()
    valid = exported.where(F.size("errors") == 0).select(
        "document_id", "document_text", F.lit(True).alias("valid"), F.lit(False).alias("stored"))
    held = store.select("document_id", "document_text").join(ids, "document_id", "left_semi").select(
        "document_id", "document_text", F.lit(False).alias("valid"), F.lit(True).alias("stored"))
    texts = valid.union(held).groupBy("document_id", "document_text").agg(
        F.max("valid").alias("valid"), F.max("stored").alias("stored"))
    compared = texts.groupBy("document_id").agg(
        F.max("valid").alias("valid"), F.max("stored").alias("stored"),
        F.max(F.col("valid") & F.col("stored")).alias("same"))
    change = F.when(F.col("stored"), F.lit("changed")).otherwise(F.lit("added"))
    fresh = compared.where("valid and not same").select("document_id", change.alias("change"))
    below = store.join(complete.select(F.col("post_id").alias("parent_document_id")), "parent_document_id", "left_semi")
    removed = (below.where(F.col("document_id").isNotNull()).select("document_id").distinct()
               .join(ids, "document_id", "left_anti").withColumn("change", F.lit("removed")))
    return fresh.union(removed)


def distinct_comments(threads: DataFrame) -> DataFrame:
    """Top-level comments with text: ``post_id``, ``comment_id`` and ``comment_text``, each once over all exports."""
    comments = threads.where(F.col("post_id").isNotNull()).select("post_id", F.inline("comments_full"))
    return comments.where(F.col("comment_text").isNotNull()).select("post_id", "comment_id", "comment_text").distinct()


def share_count(shares: Column) -> Column:
    """``1234`` or ``1,2K`` (thousands) as a number; null for anything else."""
    whole, tenths = (F.regexp_extract(shares, r"^([0-9]+)(?:,([0-9]))?K\z", k) for k in (1, 2))
    thousands = whole.try_cast("bigint") * 1000 + F.coalesce(tenths.try_cast("bigint"), F.lit(0)) * 100
    return F.when(F.regexp_like(shares, F.lit(r"^[0-9]+\z")), shares.try_cast("bigint")).otherwise(thousands)


def post_response(threads: DataFrame) -> DataFrame:
    """Per post the greatest sum of reactions and number of shares of its exports; nulls are ignored."""
    reactions = F.aggregate(F.map_values("reactions"), F.lit(0).cast("bigint"), lambda total, n: total + F.coalesce(n, F.lit(0)))
    exports = threads.where(F.col("post_id").isNotNull()).select(
        "post_id", reactions.alias("reactions"), share_count(F.col("shares")).alias("shares"))
    return exports.groupBy("post_id").agg(F.max("reactions").alias("reactions"), F.max("shares").alias("shares"))
