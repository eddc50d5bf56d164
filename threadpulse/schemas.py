"""Schemas of every stage, as explicit StructTypes (no inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

_COMMENT_FIELDS = [
    T.StructField("comment_id", S),
    T.StructField("comment_url", S),
    T.StructField("commenter_id", S),
    T.StructField("commenter_name", S),
    T.StructField("comment_time", S),
    T.StructField("comment_text", S),
]
REPLY = T.StructType(list(_COMMENT_FIELDS))
COMMENT = T.StructType(list(_COMMENT_FIELDS) + [T.StructField("replies", T.ArrayType(REPLY))])

# One scraped post with its comments and their replies, as exported.
RAW_THREAD = T.StructType(
    [
        T.StructField("post_id", S),
        T.StructField("post_url", S),
        T.StructField("user_id", S),
        T.StructField("username", S),
        T.StructField("time", S),
        T.StructField("text", S),
        T.StructField("shares", S),
        T.StructField("reactions", T.MapType(S, T.LongType())),
        T.StructField("comments_full", T.ArrayType(COMMENT)),
    ]
)

# The flat document every later stage works on.
DOCUMENT_FIELDS = [
    "document_type",
    "document_id",
    "document_url",
    "parent_document_id",
    "user_id",
    "username",
    "document_time",
    "document_text",
    "shares",
    "reactions",
]
DOCUMENT = T.StructType(
    [
        T.StructField("document_type", S),
        T.StructField("document_id", S),
        T.StructField("document_url", S),
        T.StructField("parent_document_id", S),
        T.StructField("user_id", S),
        T.StructField("username", S),
        T.StructField("document_time", T.TimestampType()),
        T.StructField("document_text", S),
        T.StructField("shares", S),
        T.StructField("reactions", T.MapType(S, T.LongType())),
    ]
)

# Payload of a raw-topic envelope {"data": {...}}: all ten fields, time as text.
ENVELOPE_DATA = T.StructType(
    [
        T.StructField("document_type", S),
        T.StructField("document_id", S),
        T.StructField("document_url", S),
        T.StructField("parent_document_id", S),
        T.StructField("user_id", S),
        T.StructField("username", S),
        T.StructField("document_time", S),
        T.StructField("document_text", S),
        T.StructField("shares", S),
        T.StructField("reactions", T.MapType(S, T.LongType())),
    ]
)
ENVELOPE = T.StructType([T.StructField("data", ENVELOPE_DATA)])

# The seven fields the scorer reads, text before time.
SCORER_FIELDS = [
    "document_type",
    "document_id",
    "parent_document_id",
    "user_id",
    "username",
    "document_text",
    "document_time",
]

# A flat scored message; polarity is kept as text so numbers and numeric
# strings can both be read.
SCORED_MESSAGE = T.StructType(
    [T.StructField(name, S) for name in SCORER_FIELDS] + [T.StructField("polarity", S)]
)

# Broker record layout of a topic landed as a table.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The searchable store; document_date is the partition column.
SERVING_COLUMNS = [
    "document_type",
    "document_id",
    "parent_document_id",
    "user_id",
    "username",
    "document_text",
    "document_time",
    "polarity",
    "document_date",
]
SERVING = T.StructType(
    [
        T.StructField("document_type", S),
        T.StructField("document_id", S),
        T.StructField("parent_document_id", S),
        T.StructField("user_id", S),
        T.StructField("username", S),
        T.StructField("document_text", S),
        T.StructField("document_time", T.TimestampType()),
        T.StructField("polarity", S),
        T.StructField("document_date", T.DateType()),
    ]
)

LABELED_TEXT = T.StructType([T.StructField("text", S), T.StructField("positive", S)])

TARGET_LIST = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", S),
        T.StructField("targets", S),
    ]
)
