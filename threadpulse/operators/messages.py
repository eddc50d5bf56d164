"""Raw-topic records: decode, flatten, encode, relay, deduplicate, reject.

All per-record operators are projections (stream-safe, no shuffle). Only
``deduplicate_messages`` and ``redelivered_messages`` group, by the message
bytes, with map-side partial aggregation so a value delivered many times is
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.functions import envelopes
from threadpulse.functions.times import format_utc_seconds

UNDECODABLE = "undecodable"
NO_TEXT = "no_text"


def decode_documents(records: DataFrame, fields=tuple(schemas.ENVELOPE_DATA.fieldNames()),
                     keep=("partition", "offset")) -> DataFrame:
    """Decode each record's envelope into the given payload fields (nulls when undecodable).

    Only the requested fields are decoded, and the value is parsed once per
    record even when later filters test the decoded fields.
    """
    from pyspark.sql import types as T

    schema = T.StructType([schemas.ENVELOPE_DATA[f] for f in fields])
    decoded = envelopes.evaluate_once(records, keep, _data=envelopes.decode_envelope(F.col("value"), schema))
    return decoded.select(*keep, *[F.col("_data").getField(f).alias(f) for f in fields])


def read_raw_topic(records: DataFrame) -> DataFrame:
    """Record position plus the seven scorer fields, as strings; times are not parsed."""
    return decode_documents(records, schemas.SCORER_FIELDS, keep=("topic", "partition", "offset", "timestamp"))


def flatten_envelope(records: DataFrame) -> DataFrame:
    """The seven payload fields with ``document_text`` named ``text``; broker columns dropped."""
    return decode_documents(records, schemas.SCORER_FIELDS, keep=()).withColumnRenamed("document_text", "text").select(
        "document_type", "document_id", "parent_document_id", "user_id", "username", "text", "document_time"
    )


def encode_rows(decoded: DataFrame, fields=tuple(schemas.SCORER_FIELDS), keep=("partition", "offset")) -> DataFrame:
    """Flat JSON ``value`` of the given columns, null fields left out (``{}`` when all are null)."""
    return decoded.select(*keep, envelopes.encode_flat(*[F.col(f) for f in fields]).alias("value"))


def drop_transport_fields(records: DataFrame, fields=envelopes.TRANSPORT_FIELDS,
                          keep=("partition", "offset")) -> DataFrame:
    """Re-encode JSON-object values without relay transport keys; other values are left out."""
    text = envelopes.utf8_text(F.col("value"))
    out = records.select(*keep, envelopes.drop_top_level_keys(text, fields).alias("value"))
    return out.where(F.col("value").isNotNull())


def _reason(data) -> F.Column:
    return F.when(data.isNull(), F.lit(UNDECODABLE)).when(data.getField("document_text").isNull(), F.lit(NO_TEXT))


def reject_reason(value_col: str = "value"):
    """Why the scorer rejects a record: undecodable envelope, missing text, or null if accepted."""
    from pyspark.sql import types as T

    schema = T.StructType([schemas.ENVELOPE_DATA["document_text"]])
    return _reason(envelopes.decode_envelope(F.col(value_col), schema))


def decode_and_judge(records: DataFrame) -> DataFrame:
    """Records with the seven scorer fields and their ``reason``; only rejected ones keep their ``value``."""
    from pyspark.sql import types as T

    schema = T.StructType([schemas.ENVELOPE_DATA[f] for f in schemas.SCORER_FIELDS])
    decoded = envelopes.evaluate_once(records, records.columns, _data=envelopes.decode_envelope(F.col("value"), schema))
    judged = decoded.withColumn("reason", _reason(F.col("_data")))
    kept = F.when(F.col("reason").isNotNull(), F.col("value"))
    return judged.withColumn("value", kept).select(
        *records.columns, *[F.col("_data").getField(f).alias(f) for f in schemas.SCORER_FIELDS], "reason")


def with_reject_reason(records: DataFrame) -> DataFrame:
    """All record columns plus ``reason`` (null when the scorer accepts the record)."""
    return envelopes.evaluate_once(records, records.columns, reason=reject_reason())


def rejected(records: DataFrame) -> DataFrame:
    """Records the scorer rejects, with their reason."""
    return with_reject_reason(records).where(F.col("reason").isNotNull())


def reject_report(records: DataFrame) -> DataFrame:
    """Count of rejected records per reason (redelivered copies count separately)."""
    reasons = envelopes.evaluate_once(records, [], reason=reject_reason())
    return reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """One record per distinct non-null value: the first delivered (timestamp, partition, offset).

    ``min`` over a struct orders by its fields left to right; the aggregation
    is partial on the map side, so redeliveries collapse before the shuffle.
    Null values are never grouped and all kept.
    """
    first = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("timestamp", "partition", "offset", "topic", "key")).alias("r"))
        .select("r.topic", "r.partition", "r.offset", "r.timestamp", "r.key", "value")
    )
    nulls = records.where(F.col("value").isNull()).select(*first.columns)
    return first.unionByName(nulls)


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Values delivered more than once, with copies and first/last broker time.

    The payload is decoded only for the (few) redelivered values, after the
    aggregation.
    """
    groups = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )
    return groups.select(
        "value",
        envelopes.decode_envelope(F.col("value"), schemas.ENVELOPE_DATA).getField("document_id").alias("document_id"),
        "copies",
        "first_timestamp",
        "last_timestamp",
    )


def encode_documents(docs: DataFrame, keep=("document_type", "document_id")) -> DataFrame:
    """Envelope each normalized document as ``{"data": {...}}`` for the raw topic.

    Nulls are written as JSON null and the time as UTC ``yyyy-MM-dd HH:mm:ss``.
    """
    payload = envelopes.document_payload(format_utc_seconds(F.col("document_time")))
    return docs.select(*keep, envelopes.encode_envelope(payload).alias("value"))
