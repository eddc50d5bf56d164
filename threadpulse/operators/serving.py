"""Scored messages to store rows, and maintenance of the store.

Per-record conversions are projections. ``latest_updates`` and the
deduplication operators group by document id or by whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions import envelopes
from threadpulse.functions.labels import name_polarity
from threadpulse.functions.pseudonyms import Pseudonyms, without_links_and_people
from threadpulse.functions.times import parse_strict_time, utc_date

STRING_FIELDS = ["document_type", "document_id", "parent_document_id", "user_id", "username", "document_text"]


def decode_scored(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Flat scored messages decoded to strings; records whose value is not a JSON object are left out."""
    decoded = envelopes.evaluate_once(records, keep, _m=envelopes.decode_flat(F.col("value"), schemas.SCORED_MESSAGE))
    objects = decoded.where(F.col("_m").isNotNull())
    return objects.select(*keep, *[F.col("_m").getField(f).alias(f) for f in schemas.SCORED_MESSAGE.fieldNames()])


def is_empty_object(records: DataFrame) -> F.Column:
    """True for a value that is exactly ``{}`` (white space allowed)."""
    return F.regexp_like(envelopes.utf8_text(F.col("value")), F.lit(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$"))


def conform_serving(decoded: DataFrame, keep=()) -> DataFrame:
    """The store's types: strings, named polarity, strict UTC time and its UTC date."""
    time = parse_strict_time(F.col("document_time"))
    return decoded.select(
        *keep,
        *[F.col(c) for c in STRING_FIELDS],
        time.alias("document_time"),
        name_polarity(F.col("polarity")).alias("polarity"),
        utc_date(time).alias("document_date"),
    )


def scored_to_store(records: DataFrame, keep=()) -> DataFrame:
    """Scored topic records to store rows; non-objects and ``{}`` are left out (they are rejects)."""
    accepted = records.where(~F.coalesce(is_empty_object(records), F.lit(False)))
    return conform_serving(decode_scored(accepted, keep=keep), keep=keep)


def scored_rejects(records: DataFrame) -> DataFrame:
    """Scored topic records the indexer rejects: not a JSON object, or ``{}``."""
    checked = envelopes.evaluate_once(
        records, records.columns, _m=envelopes.decode_flat(F.col("value"), schemas.SCORED_MESSAGE)
    )
    bad = F.col("_m").isNull() | F.coalesce(is_empty_object(records), F.lit(False))
    return checked.where(bad).drop("_m")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per document id the store row with the greatest (timestamp, partition, offset); null ids have none.

    ``max`` over a struct picks it with partial aggregation, so a document
    updated many times is reduced map-side.
    """
    rest = [c for c in schemas.SERVING_COLUMNS if c != "document_id"]
    latest = F.max(F.struct("timestamp", "partition", "offset", *rest)).alias("w")
    return (updates.where(F.col("document_id").isNotNull()).groupBy("document_id").agg(latest)
            .select("document_id", *[F.col("w." + c).alias(c) for c in rest]).select(*schemas.SERVING_COLUMNS))


def deduplicate_documents(store: DataFrame) -> DataFrame:
    """Collapse identical rows (nulls equal); rows differing in any column all stay."""
    return store.select(*schemas.SERVING_COLUMNS).distinct()


def duplicate_documents_report(store: DataFrame) -> DataFrame:
    """Document ids stored more than once: copies, distinct rows, distinct polarities.

    Ids are counted first, so only rows of repeated ids are compared as a whole.
    """
    repeated = (store.where(F.col("document_id").isNotNull()).groupBy("document_id")
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))
    rows = store.join(repeated.select("document_id"), "document_id", "left_semi")
    compared = rows.groupBy("document_id").agg(
        F.count_distinct(F.struct(*schemas.SERVING_COLUMNS)).alias("distinct_rows"),
        F.count_distinct("polarity").alias("polarities"))
    return repeated.join(compared, "document_id").withColumn("conflicting", F.col("polarities") > 1)


def pseudonymous(store: DataFrame, secret: str) -> DataFrame:
    """Store rows with pseudonyms for ids, no user names, and texts without links and mentions.

    All ids share one mapping, so comments still lead to their post and each person's rows stay together.
    """
    names = Pseudonyms(store.sparkSession, secret)
    ids = {name: names.of(F.col(name)) for name in ("document_id", "parent_document_id", "user_id")}
    return store.withColumns({
        **ids, "username": F.lit(None).cast("string"), "document_text": without_links_and_people(F.col("document_text")),
    }).select(*schemas.SERVING_COLUMNS)
